"""Recursive feature elimination (Guyon et al., 2002): repeatedly drop the least important feature and retrain.

Elimination runs independently per trial. The folds determine how many features to keep, and the main trial which ones.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from acclaim.learning.blocks import Blocks
from acclaim.learning.trees.forest import ForestModel
from acclaim.learning.trees.growth import SHALLOW_DEPTH
from acclaim.learning.trees.inputs import QuantileBins
from acclaim.learning.trees.nodes import get_tree_index
from acclaim.learning.trees.rules import ForestConfig, TreeConfig
from acclaim.learning.trees.scoring import Cut
from acclaim.learning.trials import MAIN_TRIAL, Trials
from acclaim.operators.metrics import confusion_counts, summarize_folds
from acclaim.runtime import parallel_map, create_local_df, union_all

Columns = tuple[int, ...]


@dataclass(frozen=True)
class _EliminationStep:
    """One elimination step: `column` was the least important of the `feature_count` features in model `candidate`."""

    candidate: int
    feature_count: int
    column: int
    importance: float


@dataclass
class _EliminationState:
    """The remaining columns and elimination history of one trial."""

    columns: list[int]
    drops: list[_EliminationStep] = field(default_factory=list)

    def drop_weakest(self, candidate: int, gains: np.ndarray) -> None:
        """Drop the column with the lowest gain in a model, breaking ties by column order."""
        importances = gains / gains.sum() if gains.any() else gains
        weakest = min(self.columns, key=lambda column: importances[column])
        self.drops.append(
            _EliminationStep(
                candidate, len(self.columns), weakest, float(importances[weakest])
            )
        )
        self.columns.remove(weakest)

    def follow(
        self, trained_sets: Sequence[Columns], gains: np.ndarray
    ) -> list[Columns]:
        """Advance the elimination using the trees trained so far, and return the column sets likely to be needed next.

        A tree trained on a superset of the remaining columns can be reused if it splits only on remaining columns.
        """
        while self.columns:
            remaining = set(self.columns)
            superset_trees = [
                tree
                for tree, columns in enumerate(trained_sets)
                if remaining <= set(columns)
            ]
            reusable_tree = next(
                (
                    tree
                    for tree in superset_trees
                    if remaining.issuperset(np.flatnonzero(gains[tree]))
                ),
                None,
            )
            if reusable_tree is None:
                closest_gains = gains[
                    min(superset_trees, key=lambda tree: len(trained_sets[tree]))
                ]
                by_gain = sorted(self.columns, key=closest_gains.__getitem__)
                return [
                    tuple(sorted(by_gain[num_dropped:]))
                    for num_dropped in range(len(by_gain))
                ]
            self.drop_weakest(reusable_tree, gains[reusable_tree])
        return []


def rank_by_tree(
    trials: Trials, features: Sequence[str], max_depth: int, criterion: str
) -> DataFrame:
    """Rank features by normalized impurity reduction in a shallow tree. See `_build_ranking` for the output.

    Trees for all remaining steps are trained speculatively in one batch, assuming the importance order stays the same.
    A wrong assumption costs another training round but never changes the result.
    """
    if max_depth > SHALLOW_DEPTH:
        raise ValueError(
            f"Features are ranked by trees of depth {SHALLOW_DEPTH} at most."
        )
    binning, data = QuantileBins.learn(trials.train, features)
    eliminations = {
        trial: _EliminationState(list(range(len(features))))
        for trial in data.layout.sizes
    }
    gains = dict.fromkeys(eliminations, np.zeros((0, len(features))))
    pending_sets, trained_sets, models = [tuple(range(len(features)))], [], {}
    with data.blocks.cached():
        while pending_sets:
            config = ForestConfig(
                tuple(
                    TreeConfig(max_depth, criterion, columns=columns)
                    for columns in pending_sets
                )
            )
            model = models[len(trained_sets)] = ForestModel.grow(config, binning, data)
            trained_sets += pending_sets
            gains = {
                trial: np.vstack([gains[trial], new_gains])
                for trial, new_gains in _compute_gains(model, len(features)).items()
            }
            next_sets = {
                columns
                for trial, state in eliminations.items()
                for columns in state.follow(trained_sets, gains[trial])
            }
            pending_sets = sorted(next_sets - set(trained_sets))

    def score_model(offset: int) -> DataFrame:
        cuts = [Cut((tree,), max_depth) for tree in models[offset].cut.trees]
        return (
            models[offset]
            .score_cuts(cuts, trials.folds.test)
            .withColumn("candidate", expr(f"candidate + {offset}"))
        )

    return _build_ranking(
        union_all(parallel_map(trials.rows.sparkSession, score_model, models)),
        features,
        eliminations,
    )


def rank_by_stumps(
    trials: Trials, features: Sequence[str], num_trees: int
) -> DataFrame:
    """Rank features by normalized impurity reduction in a forest of stumps. See `_build_ranking` for the output.

    A stump's best split on one feature does not depend on the other features, so a single pass over the data finds
    all of them. Each elimination step builds its forest from these splits using newly sampled feature subsets.
    """
    width = len(features)
    stumps = [
        TreeConfig(1, sample=tree, columns=(column,))
        for tree, column in product(range(num_trees), range(width))
    ]
    config = ForestConfig(tuple(stumps))
    model = ForestModel.grow(config, *QuantileBins.learn(trials.train, features))
    eliminations = {
        trial: _EliminationState(list(range(width))) for trial in model.sizes
    }
    cuts = []
    for trial, stump_gains in _compute_gains(model, width).items():
        gains, state = (
            stump_gains.sum(axis=1).reshape(num_trees, width),
            eliminations[trial],
        )
        rng = np.random.RandomState(config.seed)
        while state.columns:
            subset_size = round(math.sqrt(len(state.columns)))
            subsets = [
                np.sort(rng.choice(state.columns, subset_size, replace=False))
                for _ in range(num_trees)
            ]
            best_columns = [
                int(subset[gains[tree, subset].argmax()])
                for tree, subset in enumerate(subsets)
            ]
            state.drop_weakest(
                len(cuts),
                np.bincount(
                    best_columns, gains[np.arange(num_trees), best_columns], width
                ),
            )
            cuts.append(
                Cut(
                    tuple(
                        tree * width + column
                        for tree, column in enumerate(best_columns)
                    ),
                    1,
                )
            )
    return _build_ranking(
        model.score_cuts(cuts, trials.folds.test), features, eliminations
    )


def _compute_gains(model: ForestModel, width: int) -> dict[int, np.ndarray]:
    """Return each trial's impurity reduction by tree and column. The forest must have no subtrees."""
    gains = {trial: np.zeros((len(model.cut.trees), width)) for trial in model.sizes}
    for tree_batch in model.waves:
        for (trial, _), nodes in Blocks(tree_batch.tops, 1).collect():
            np.add.at(
                gains[trial],
                (get_tree_index(nodes["id"]), nodes["column"]),
                nodes["gain"],
            )
    return gains


def _build_ranking(
    scored_df: DataFrame,
    features: Sequence[str],
    eliminations: dict[int, _EliminationState],
) -> DataFrame:
    """Return each feature's `feature_count` and `importance` at elimination, and the folds' `mean_f1` at that count.

    The count with the best F1 (the smallest on ties) determines which features are `selected`. These have `rank` 1,
    and the rest are ranked from 2 in reverse order of elimination.
    """
    spark = scored_df.sparkSession
    step_rows = [
        (trial, step.candidate, step.feature_count)
        for trial, state in eliminations.items()
        for step in state.drops
    ]
    steps_df = broadcast(
        create_local_df(spark, step_rows, "trial int, candidate int, feature_count int")
    )
    confusion_df = confusion_counts(
        scored_df.join(steps_df, ["trial", "candidate"]), "trial", "feature_count"
    )
    f1_by_count = dict(
        summarize_folds(confusion_df, "feature_count")
        .select("feature_count", "mean_f1")
        .collect()
    )
    best_count = min(
        f1_by_count,
        key=lambda count: (-round(f1_by_count[count], 12), count),
        default=1,
    )
    rows = []
    for step in eliminations[MAIN_TRIAL].drops:
        count, rank = step.feature_count, max(step.feature_count - best_count + 1, 1)
        rows.append(
            (
                features[step.column],
                count,
                step.importance,
                f1_by_count.get(count),
                count <= best_count,
                rank,
            )
        )
    schema = "feature string, feature_count int, importance double, mean_f1 double, selected boolean, rank int"
    return create_local_df(spark, rows, schema)
