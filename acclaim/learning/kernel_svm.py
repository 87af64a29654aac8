"""Approximate RBF-kernel support vector machine that scales linearly with the number of examples.

An exact SVM needs the full pairwise kernel matrix. Random Fourier features (Rahimi and Recht, 2007) instead map
each example to a vector whose inner products approximate the kernel, and a linear SVM is trained on those vectors.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, var_pop

from acclaim.learning import losses, newton
from acclaim.learning.base import Learner, Model, feature_array, with_margin
from acclaim.learning.blocks import Layout, arrow_to_matrix
from acclaim.operators.splitting import SEED

# Newton's method needs a smooth loss. Each solution warm-starts the next fit, which uses less smoothing.
HINGE_WIDTHS = (1.0, 0.3, 0.1)


@dataclass(frozen=True)
class KernelSvmModel(Model):
    """Per-trial kernel coefficients and linear weights. The random frequencies are regenerated from the seed."""

    features: tuple[str, ...]
    frequencies: int
    seed: int
    gammas: dict[int, float]
    weights: dict[int, tuple[float, ...]]

    by_trial = ("gammas", "weights")

    def _transform(self, df: DataFrame) -> DataFrame:
        design = _make_fourier_design(
            len(self.features), self.frequencies, self.seed, self.gammas
        )
        weights = self.weights

        @arrow_udf("double")
        def compute_margin(trial_column: pa.Array, features: pa.Array) -> pa.Array:
            trials = trial_column.to_numpy()
            x = arrow_to_matrix(features)
            margins = np.zeros(len(features))
            for trial, trial_weights in weights.items():
                margins[trials == trial] = (
                    design(trial, x[trials == trial]) * trial_weights
                ).sum(axis=1)
            return pa.array(margins.round(9))

        return with_margin(df, compute_margin("trial", feature_array(self.features)))


@dataclass(frozen=True)
class KernelSvm(Learner):
    """Soft-margin SVM with an intercept and the RBF kernel exp(-d^2 / (num_features * pooled feature variance))."""

    features: tuple[str, ...]
    cost: float = 1.0
    frequencies: int = 96
    seed: int = SEED

    def _fit(self, df: DataFrame) -> KernelSvmModel:
        l2 = np.append(np.full(2 * self.frequencies, 1 / self.cost), 0)
        columns = np.arange(len(l2))
        zeros = np.zeros(len(l2))
        variance_df = (
            df.select("trial", explode(feature_array(self.features)))
            .groupBy("trial")
            .agg(var_pop("col"))
        )
        gammas = {
            trial: 1 / (len(self.features) * var) if var else 1.0
            for trial, var in variance_df.collect()
        }
        design = _make_fourier_design(
            len(self.features), self.frequencies, self.seed, gammas
        )
        solutions = [zeros] * len(gammas)
        with newton.build_training_blocks(
            df, self.features, Layout.of(df)
        ).cached() as blocks:
            for width in HINGE_WIDTHS:
                problems = [
                    newton.Problem(trial, columns, l2, zeros, start)
                    for trial, start in zip(gammas, solutions)
                ]
                solutions = newton.minimise(
                    blocks,
                    design,
                    partial(losses.smooth_hinge, width=width),
                    problems,
                    1e-3,
                )
        weights = {
            trial: tuple(solution.tolist())
            for trial, solution in zip(gammas, solutions)
        }
        return KernelSvmModel(
            self.features, self.frequencies, self.seed, gammas, weights
        )


def _make_fourier_design(
    num_features: int, num_frequencies: int, seed: int, gammas: dict[int, float]
) -> newton.Design:
    # Saved models rely on RandomState producing the same stream across NumPy versions.
    projection = np.random.RandomState(seed).standard_normal(
        (num_features, num_frequencies)
    )

    def build_design_matrix(trial: int, x: np.ndarray) -> np.ndarray:
        angles = (x @ projection * np.sqrt(2 * gammas[trial])).astype(np.float32)
        scale = 1 / np.sqrt(num_frequencies)
        return np.column_stack(
            [np.cos(angles) * scale, np.sin(angles) * scale, np.ones(len(x))]
        )

    return build_design_matrix
