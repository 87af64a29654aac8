"""Distributed training by iterative parameter averaging (McDonald, Hall and Mann, 2010).

The weights are broadcast, each block runs one epoch of mini-batch gradient descent on its own rows, and Spark averages
the results. All trials and hyperparameter candidates share the same passes over the data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode

from acclaim.learning.base import Learner, Model, feature_array, with_probability
from acclaim.learning.blocks import (
    Arrays,
    Blocks,
    Key,
    Layout,
    Vectors,
    matrix_to_arrow,
    arrow_to_matrix,
)
from acclaim.learning.nets.layers import Architecture
from acclaim.learning.nets.optimisers import OPTIMISERS
from acclaim.operators.metrics import EPSILON
from acclaim.operators.splitting import SEED
from acclaim.runtime import create_local_df

# Training has plateaued when an epoch improves on the best loss by less than this fraction.
PLATEAU_TOLERANCE = 0.01
# On a plateau, the adaptive schedule divides the learning rate by this, once; the constant schedule stops.
LR_DECAY_DIVISOR = 5
# Minimum optimiser steps per block per epoch. The batch size is reduced if needed to reach it.
LOCAL_STEPS = 12


@dataclass(frozen=True)
class NeuralNetModel(Model):
    """A fitted network. Holds each trial's weights, feature means for centring (`centres`) and training `history`."""

    architecture: Architecture
    centres: dict[int, tuple[float, ...]]
    weights: dict[int, np.ndarray]
    history: dict[int, tuple[tuple[int, float, float, float], ...]]

    def _transform(self, df: DataFrame) -> DataFrame:
        return score_together([self], df).drop("candidate")

    def history_table(self, spark: SparkSession) -> DataFrame:
        """Return training loss, accuracy and F1 per trial and epoch, accumulated over the epoch's mini-batches."""
        rows = [
            (trial, *record)
            for trial, records in self.history.items()
            for record in records
        ]
        return create_local_df(
            spark, rows, "trial int, epoch int, loss double, accuracy double, f1 double"
        )


@dataclass(frozen=True)
class NeuralNet(Learner):
    """Minimises cross-entropy using 'adam' or 'sgd' with momentum, for up to `passes` epochs.

    `schedule` sets the behaviour on a loss plateau: 'constant' stops early, 'adaptive' reduces the learning rate once
    and stops at the next plateau, and 'fixed' keeps training.
    """

    architecture: Architecture
    l2: float = 0.0001
    optimiser: str = "adam"
    schedule: str = "constant"
    step: float = 0.001
    batch: int = 128
    passes: int = 200
    seed: int = SEED

    def __post_init__(self):
        if self.optimiser not in OPTIMISERS or self.schedule not in (
            "constant",
            "adaptive",
            "fixed",
        ):
            raise ValueError(
                f"Unknown optimiser or schedule: {self.optimiser!r}, {self.schedule!r}"
            )

    def _fit(self, df: DataFrame) -> NeuralNetModel:
        return fit_nets([self], df)[0]


@dataclass
class _Run:
    """Training state of one network in one trial."""

    net: NeuralNet
    trial: int
    centre: np.ndarray
    weights: np.ndarray
    step: float
    passes_done: int = 0
    stalled: bool = False
    history: tuple = ()

    @property
    def goes_on(self) -> bool:
        return self.passes_done < self.net.passes and not self.stalled

    def slowed_down(self) -> "_Run":
        return replace(self, step=self.step / LR_DECAY_DIVISOR, stalled=False)

    def advance(self, sums: np.ndarray) -> None:
        num_rows, loss, num_correct, true_positives = sums[:4].tolist()
        best_loss = min((record[1] for record in self.history), default=math.inf)
        self.weights, self.passes_done = sums[4:] / num_rows, self.passes_done + 1
        f1 = (
            2 * true_positives / (2 * true_positives + num_rows - num_correct + EPSILON)
        )
        self.history += (
            (self.passes_done, loss / num_rows, num_correct / num_rows, f1),
        )
        self.stalled = self.net.schedule != "fixed" and loss / num_rows > best_loss * (
            1 - PLATEAU_TOLERANCE
        )


def fit_nets(nets: Sequence[NeuralNet], df: DataFrame) -> list[NeuralNetModel]:
    """Train several networks on every trial. All networks must use the same features."""
    features = nets[0].architecture.features
    layout = Layout.of(df)
    examples_df = df.select(
        "trial", "asin", "label", feature_array(features).alias("features")
    )
    with Blocks.of_rows(examples_df, layout).cached() as blocks:
        feature_sums = blocks.sum(
            lambda key, block, _: {key[0]: block["features"].sum(axis=0)}, None
        )

        def init_run(net: NeuralNet, trial: int, num_rows: int) -> _Run:
            return _Run(
                net,
                trial,
                feature_sums[trial] / num_rows,
                net.architecture.initial_weights(net.seed),
                net.step,
            )

        # The adaptive schedule matches the constant one until the first plateau, so that phase is trained only once.
        base_nets = {
            net: replace(net, schedule="constant")
            for net in nets
            if net.schedule == "adaptive"
        }
        distinct_nets = dict.fromkeys(base_nets.get(net, net) for net in nets)
        runs = _train(
            blocks,
            {
                net: [init_run(net, *trial_size) for trial_size in layout.sizes.items()]
                for net in distinct_nets
            },
        )
        reduced_lr_runs = {
            net: [run.slowed_down() for run in runs[base_net]]
            for net, base_net in base_nets.items()
        }
        runs |= _train(blocks, reduced_lr_runs)
    return [
        NeuralNetModel(
            net.architecture,
            {run.trial: tuple(run.centre.tolist()) for run in runs[net]},
            {run.trial: run.weights for run in runs[net]},
            {run.trial: run.history for run in runs[net]},
        )
        for net in nets
    ]


def score_together(models: Sequence[NeuralNetModel], df: DataFrame) -> DataFrame:
    """Score each row once per model. The `candidate` column holds the model's index in `models`."""

    @arrow_udf("array<double>")
    def predict_probabilities(trial_column: pa.Array, features: pa.Array) -> pa.Array:
        trials = trial_column.to_numpy()
        inputs = arrow_to_matrix(features)
        probabilities = np.zeros((len(features), len(models)))
        for index, model in enumerate(models):
            for trial, weights in model.weights.items():
                centred = inputs[trials == trial] - model.centres[trial]
                probabilities[trials == trial, index] = (
                    model.architecture.probabilities(weights.astype(float), centred)
                )
        return matrix_to_arrow(probabilities.round(9))

    scores = posexplode(
        predict_probabilities("trial", feature_array(models[0].architecture.features))
    )
    return with_probability(
        df.select("*", scores.alias("candidate", "probability")), col("probability")
    )


def _train(
    blocks: Blocks, runs: dict[NeuralNet, list[_Run]]
) -> dict[NeuralNet, list[_Run]]:
    while active_runs := [
        run for net_runs in runs.values() for run in net_runs if run.goes_on
    ]:
        for index, sums in blocks.sum(_run_local_epochs, active_runs).items():
            active_runs[index].advance(sums)
    return runs


def _run_local_epochs(key: Key, block: Arrays, runs: Sequence[_Run]) -> Vectors:
    return {
        index: _run_local_epoch(run, key[1], block)
        for index, run in enumerate(runs)
        if run.trial == key[0]
    }


def _run_local_epoch(run: _Run, shard: int, block: Arrays) -> np.ndarray:
    """Train on a block for one epoch and return its partial aggregates.

    The result holds the row count, summed loss, correct predictions and true positives, followed by the updated
    weights multiplied by the row count.
    """
    net, params = run.net, run.weights.copy()
    inputs = (block["features"] - run.centre).astype(np.float32)
    labels = block["label"].astype(np.float32)
    optimiser = OPTIMISERS[net.optimiser](params, run.step)
    probabilities = np.zeros(len(labels))
    order = np.random.RandomState([net.seed, shard, run.passes_done]).permutation(
        len(labels)
    )
    for batch in np.array_split(
        order, min(max(math.ceil(len(order) / net.batch), LOCAL_STEPS), len(order))
    ):
        gradient, probabilities[batch] = net.architecture.gradient(
            params, inputs[batch], labels[batch], net.l2
        )
        optimiser.update(gradient)
    loss = -np.log(
        np.maximum(np.where(labels == 1, probabilities, 1 - probabilities), EPSILON)
    ).sum()
    is_correct = (probabilities > 0.5) == labels
    return np.concatenate(
        [
            np.float32([len(labels), loss, is_correct.sum(), labels @ is_correct]),
            params * len(labels),
        ]
    )
