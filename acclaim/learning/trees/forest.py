"""The decision forest estimator and its fitted model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from acclaim.learning import sparse
from acclaim.learning.base import ROW_KEY, Learner, Model, with_probability
from acclaim.learning.blocks import Blocks
from acclaim.learning.sparse import SparseFeatures
from acclaim.learning.trees.growth import TreeGrower, TreeBatch
from acclaim.learning.trees.inputs import (
    Binning,
    LogarithmicBins,
    QuantileBins,
    TrainingSet,
)
from acclaim.learning.trees.rules import ForestConfig, TreeConfig
from acclaim.learning.trees.scoring import Cut, ForestScorer
from acclaim.learning.trials import MAIN_TRIAL, with_trial
from acclaim.runtime import union_all


@dataclass(frozen=True)
class ForestModel(Model):
    """Predicts the positive-class fraction of a row's leaf, averaged over the trees in `cut`.

    A single-tree model also outputs the `leaf`. `sizes` maps each trial to its number of training rows.
    """

    growth: TreeGrower
    sizes: dict[int, int]
    waves: tuple[TreeBatch, ...]
    cut: Cut

    scores_in_place = False

    @classmethod
    def grow(
        cls, config: ForestConfig, binning: Binning, data: TrainingSet
    ) -> "ForestModel":
        """Train the trees in `config` on binned rows. Nodes with an oversized row exceed the subtree size limit."""
        grower = TreeGrower(config, binning, sparse.ROW_CELLS)
        full_cut = Cut.first(len(config.trees), int(config.max_depths.max()))
        return cls(grower, data.layout.sizes, grower.grow(data), full_cut)

    def _transform(self, rows: DataFrame, *features: SparseFeatures) -> DataFrame:
        leaf_exprs = ["string(leaf) AS leaf"] if len(self.cut.trees) == 1 else []
        scores = self._score([self.cut], rows, *features).selectExpr(
            *ROW_KEY, *leaf_exprs, "probabilities[0] AS probability"
        )
        return with_probability(rows.join(scores, ROW_KEY), col("probability"))

    def score_cuts(
        self, cuts: Sequence[Cut], rows: DataFrame, *features: SparseFeatures
    ) -> DataFrame:
        """Score labelled rows with all `cuts` in a single traversal. `candidate` is the index of the cut."""
        rows = with_trial(rows)
        scores = self._score(cuts, rows, *features).join(
            rows.select(*ROW_KEY, "label"), ROW_KEY
        )
        exploded = scores.selectExpr(
            *ROW_KEY, "label", "posexplode(probabilities) AS (candidate, probability)"
        )
        return with_probability(exploded, col("probability"))

    def without_folds(self) -> "ForestModel":
        def filter_main_trial(nodes: DataFrame | None) -> DataFrame | None:
            return None if nodes is None else nodes.where(f"key[0] = {MAIN_TRIAL}")

        batches = tuple(
            replace(
                batch,
                tops=filter_main_trial(batch.tops),
                subtrees=filter_main_trial(batch.subtrees),
            )
            for batch in self.waves
        )
        return replace(
            self, sizes={MAIN_TRIAL: self.sizes.get(MAIN_TRIAL, 0)}, waves=batches
        )

    def of_trials(self, trial_mapping: Mapping[int, int]) -> "ForestModel":
        trial_expr = f"CASE key[0] {' '.join(f'WHEN {old} THEN {new}L' for old, new in trial_mapping.items())} END"
        key_expr = f"concat(array({trial_expr}), slice(key, 2, size(key))) AS key"

        def remap_trials(nodes: DataFrame | None) -> DataFrame | None:
            return (
                None
                if nodes is None
                else nodes.where(col("key")[0].isin(*trial_mapping)).selectExpr(
                    key_expr, "arrays"
                )
            )

        batches = tuple(
            replace(
                batch,
                tops=remap_trials(batch.tops),
                subtrees=remap_trials(batch.subtrees),
            )
            for batch in self.waves
        )
        grower = replace(
            self.growth, binning=self.growth.binning.of_trials(trial_mapping)
        )
        return ForestModel(
            grower,
            {new: self.sizes[old] for old, new in trial_mapping.items()},
            batches,
            self.cut,
        )

    def _score(
        self, cuts: Sequence[Cut], rows: DataFrame, *features: SparseFeatures
    ) -> DataFrame:
        scorable_rows = rows.where(col("trial").isin(*self.sizes))
        blocks = self.growth.binning.scoring_blocks(
            scorable_rows, self._tested, *features
        )
        return ForestScorer(self.growth, cuts).score(blocks, self.waves)

    def _tested(self) -> DataFrame:
        nodes = union_all(
            table
            for batch in self.waves
            for table in (batch.tops, batch.subtrees)
            if table is not None
        )
        return Blocks(nodes, 1).to_rows(
            lambda _, arrays: pa.record_batch({"column": np.unique(arrays["column"])}),
            "column bigint",
        )


@dataclass(frozen=True)
class Forest(Learner):
    """Fits trees on the numeric `features` columns or, if none are named, on sparse features passed with the rows."""

    rules: ForestConfig
    features: tuple[str, ...] = ()

    takes_weights = True

    @classmethod
    def single_tree(
        cls, max_depth: int, criterion: str, features: Sequence[str] = ()
    ) -> "Forest":
        """Create a single decision tree with no row or feature sampling."""
        return cls(ForestConfig((TreeConfig(max_depth, criterion),)), tuple(features))

    @classmethod
    def random(
        cls, trees: int, max_depth: int, features: Sequence[str] = ()
    ) -> "Forest":
        """Create a random forest that splits on Gini impurity."""
        return cls.covering([Cut.first(trees, max_depth)], features)

    @classmethod
    def covering(cls, cuts: Sequence[Cut], features: Sequence[str] = ()) -> "Forest":
        """Create the smallest random forest that contains all `cuts`."""
        depths = [1] * (max(max(cut.trees) for cut in cuts) + 1)
        for cut in cuts:
            for tree in cut.trees:
                depths[tree] = max(depths[tree], cut.depth)
        trees = tuple(
            TreeConfig(depth, sample=tree) for tree, depth in enumerate(depths)
        )
        return cls(ForestConfig(trees, subsets=True), tuple(features))

    def _fit(
        self, rows: DataFrame, features: SparseFeatures | None = None
    ) -> ForestModel:
        if bool(self.features) == (features is not None):
            raise ValueError("A forest takes either named features or sparse ones.")
        binned = (
            QuantileBins.learn(rows, self.features)
            if self.features
            else LogarithmicBins.learn(rows, features)
        )
        return ForestModel.grow(self.rules, *binned)
