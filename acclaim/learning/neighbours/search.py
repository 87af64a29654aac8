"""Exact k-nearest-neighbour search without a cross join.

Feature space is partitioned into boxes of about `BOX_POINTS` training examples. Each query row is first searched
against its own box, which gives an upper bound on the distance to its k-th neighbour. It is then replicated to the
other boxes within that radius, and the results are merged. Box boundaries are built from a sample, but sampling never
affects which neighbours are returned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, explode, expr, lit

from acclaim.learning.base import (
    ROW_KEY,
    Learner,
    Model,
    feature_array,
    with_probability,
)
from acclaim.learning.blocks import arrow_to_matrix, get_partition_count
from acclaim.learning.neighbours.boxes import KdTree, NeighbourSearch
from acclaim.learning.trials import MAIN_TRIAL, with_trial
from acclaim.operators.splitting import sample_by_key_hash
from acclaim.runtime import checkpoint

BOX_POINTS = 16_384
MIN_LEVELS, MAX_LEVELS = 3, 16
SAMPLE_PER_BOX = 32
# Limits query skew: a box with more queries than this is salted into lanes, with its examples replicated to each.
LANE_QUERIES = 65_536
# Limits example skew: a box with more examples than this is split into parts, each searched by separate tasks.
PART_POINTS = 65_536
MAX_TRIALS = 63

_NEIGHBOURS_SCHEMA = "trial int, asin string, neighbour_asin string, neighbour_label int, distance double"
_QUERIES_SCHEMA = (
    "trial int, asin string, features array<double>, radius double, boxes array<int>"
)
_VOTE_EXPRESSIONS = {
    "uniform": "avg(neighbour_label)",
    "distance": """coalesce(avg(if(distance = 0, neighbour_label, NULL)),
                            round(sum(try_divide(neighbour_label, distance)) / sum(try_divide(1, distance)), 12))""",
}


@dataclass(frozen=True)
class NearestNeighboursModel(Model):
    """Predicts by a vote of the nearest training examples, and adds `nearest_asin` and `farthest_distance` columns.

    `examples` holds (asin, label, features, box) and `trials`, a bitmask of the trials that train on each example.
    `parts` is the number of parts each box is split into. See `predict_for_each_k` for `weighting`.
    """

    features: tuple[str, ...]
    count: int
    power: int
    examples: DataFrame
    tree: KdTree
    parts: np.ndarray
    weighting: str = "uniform"

    scores_in_place = False

    def _transform(self, df: DataFrame) -> DataFrame:
        votes_df = (
            self.neighbours(df)
            .groupBy(ROW_KEY)
            .agg(
                expr("min_by(neighbour_asin, rank) AS nearest_asin"),
                expr("max(distance) AS farthest_distance"),
                expr(f"{_VOTE_EXPRESSIONS[self.weighting]} AS probability"),
            )
        )
        return with_probability(df.join(votes_df, ROW_KEY), col("probability"))

    def neighbours(self, df: DataFrame, thoroughness: float = 1.0) -> DataFrame:
        """Return each row's nearest neighbours as (trial, asin, rank, neighbour_asin, neighbour_label, distance).

        Ties are broken by smallest asin. A `thoroughness` below 1 makes the search approximate: the distance at each
        rank is at most the exact distance at that rank divided by `thoroughness`.
        """
        searcher = NeighbourSearch(self.count, self.power, thoroughness)
        tree = self.tree
        queries_df = with_trial(df).select(
            *ROW_KEY, feature_array(self.features).alias("features")
        )
        assigned_df = checkpoint(
            queries_df.withColumns({"radius": lit(math.inf), "box": _assign_box(tree)})
        )
        first_pass_df = checkpoint(
            self._nearest(self._visit(assigned_df, searcher)).drop("rank")
        )
        radius = expr(f"if(count(*) = {self.count}, max(distance), NULL) AS radius")
        bounded_df = assigned_df.drop("radius").join(
            first_pass_df.groupBy(ROW_KEY).agg(radius), ROW_KEY, "left"
        )
        routed_df = checkpoint(
            bounded_df.mapInArrow(
                partial(_find_candidate_boxes, tree, searcher), _QUERIES_SCHEMA
            )
        )
        exploded_df = routed_df.withColumn("box", explode("boxes"))
        return self._nearest(first_pass_df.union(self._visit(exploded_df, searcher)))

    def _nearest(self, candidates_df: DataFrame) -> DataFrame:
        """Rank the candidates from all boxes and parts, and keep the nearest `count` per query."""
        rank_expr = "row_number() OVER (PARTITION BY trial, asin ORDER BY distance, neighbour_asin) AS rank"
        return candidates_df.selectExpr("*", rank_expr).where(f"rank <= {self.count}")

    def _visit(self, queries_df: DataFrame, near: NeighbourSearch) -> DataFrame:
        """Find the nearest examples within each query's radius in every part of its box.

        Each task handles one (lane, part) pair of a box.
        """
        lanes = _count_splits_per_box(queries_df, self.tree, LANE_QUERIES)
        task_counts = lanes * self.parts
        grid = {
            "box": np.arange(len(lanes)),
            "lanes": lanes,
            "parts": self.parts,
            "first": np.cumsum(task_counts) - task_counts,
        }
        tasks_df = broadcast(
            queries_df.sparkSession.createDataFrame(pa.table(grid)).where(
                "lanes * parts > 0"
            )
        )

        def explode_tasks(index_var: str, count_col: str, offset_expr: str) -> str:
            return f"explode(transform(sequence(0, {count_col} - 1), {index_var} -> int(first + {offset_expr}))) AS task"

        query_tasks = explode_tasks(
            "part", "parts", "pmod(xxhash64(trial, asin), lanes) * parts + part"
        )
        example_tasks = explode_tasks(
            "lane", "lanes", "lane * parts + pmod(xxhash64(asin), parts)"
        )
        example_cols = (
            "asin AS neighbour_asin",
            "label AS neighbour_label",
            "features AS point",
            "trials",
        )
        sides = (
            queries_df.join(tasks_df, "box").selectExpr(
                *ROW_KEY, "features", "radius", query_tasks
            ),
            self.examples.join(tasks_df, "box").selectExpr(
                *example_cols, example_tasks
            ),
        )
        query_groups, example_groups = (
            df.repartitionById(get_partition_count(task_counts.sum()), "task").groupBy(
                "task"
            )
            for df in sides
        )
        return query_groups.cogroup(example_groups).applyInArrow(
            lambda left, right: _search_box(near, left, right), _NEIGHBOURS_SCHEMA
        )


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """k-nearest-neighbours classifier with k = `count`, using Manhattan (`power` 1) or Euclidean (2) distance."""

    features: tuple[str, ...]
    count: int
    power: int = 1

    def _fit(self, df: DataFrame) -> NearestNeighboursModel:
        trial_bit = f"if(trial - {MAIN_TRIAL} < {MAX_TRIALS}, shiftleft(1L, trial - {MAIN_TRIAL}), raise_error('Too many trials'))"
        vectors_df = df.select(
            "trial", "asin", "label", feature_array(self.features).alias("features")
        )
        # Among examples with identical features and trials, only the first `count` by asin can ever be neighbours.
        examples_df = checkpoint(
            vectors_df.groupBy("asin", "label", "features")
            .agg(expr(f"bit_or({trial_bit}) AS trials"))
            .selectExpr(
                "*",
                "row_number() OVER (PARTITION BY features, trials ORDER BY asin) AS copy",
            )
            .where(f"copy <= {self.count}")
            .drop("copy")
        )
        num_examples = examples_df.count()
        depth = min(
            max((num_examples // BOX_POINTS).bit_length(), MIN_LEVELS), MAX_LEVELS
        )
        sample = (
            sample_by_key_hash(examples_df, SAMPLE_PER_BOX << depth, num_examples)
            .select("features")
            .toArrow()
        )
        tree = KdTree.build(
            (
                arrow_to_matrix(sample[0])
                if len(sample)
                else np.zeros((0, len(self.features)))
            ),
            depth,
        )
        assigned_df = checkpoint(examples_df.withColumn("box", _assign_box(tree)))
        parts = _count_splits_per_box(assigned_df, tree, PART_POINTS)
        return NearestNeighboursModel(
            self.features, self.count, self.power, assigned_df, tree, parts
        )


def predict_for_each_k(neighbours_df: DataFrame, max_k: int) -> DataFrame:
    """Return each row's `prediction` for every `k` from 1 to `max_k` and every `weighting`.

    With 'distance' weighting, votes are weighted by 1 / distance. If any neighbours are at distance 0, only those vote.
    """
    window = "PARTITION BY trial, asin ORDER BY distance, neighbour_asin"

    def majority_vote_expr(weight_expr: str) -> str:
        vote_sums = [
            f"sum({weight_expr} * int(neighbour_label = {label}))" for label in (1, 0)
        ]
        return " > ".join(
            f"{vote_sum} OVER ({window} ROWS UNBOUNDED PRECEDING)"
            for vote_sum in vote_sums
        )

    predictions_df = neighbours_df.selectExpr(
        *ROW_KEY,
        f"sequence(rank, lead(rank - 1, 1, {max_k}) OVER ({window})) AS sizes",
        f"int({majority_vote_expr('1')}) AS uniform",
        f"int(coalesce({majority_vote_expr('if(distance = 0, 1, NULL)')}, {majority_vote_expr('try_divide(1, distance)')})) AS weighted",
    )
    unpivot_expr = (
        "stack(2, 'uniform', uniform, 'distance', weighted) AS (weighting, prediction)"
    )
    return predictions_df.selectExpr("*", "explode(sizes) AS k").selectExpr(
        *ROW_KEY, "k", unpivot_expr
    )


def _count_splits_per_box(
    df: DataFrame, tree: KdTree, rows_per_split: int
) -> np.ndarray:
    row_counts = df.groupBy("box").count().toArrow()
    split_counts = np.zeros(len(tree.cuts), int)
    split_counts[row_counts["box"].to_numpy()] = -(
        -row_counts["count"].to_numpy() // rows_per_split
    )
    return split_counts


def _assign_box(tree: KdTree) -> Column:
    @arrow_udf("int")
    def find_box(features: pa.Array) -> pa.Array:
        return pa.array(tree.box_of(arrow_to_matrix(features)), pa.int32())

    return find_box("features")


def _find_candidate_boxes(
    tree: KdTree, near: NeighbourSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        radii = batch["radius"].fill_null(math.inf).to_numpy()
        assigned_boxes = batch["box"].to_numpy()
        box_ids, query_idx = zip(
            *tree.boxes_near(
                arrow_to_matrix(batch["features"]),
                radii * near.thoroughness,
                near.power,
            )
        )
        box_ids = np.repeat(np.int32(box_ids), list(map(len, query_idx)))
        query_idx = np.concatenate(query_idx)
        unsearched = np.flatnonzero(assigned_boxes[query_idx] != box_ids)
        unsearched = unsearched[np.argsort(query_idx[unsearched])]
        box_lists = pa.ListArray.from_arrays(
            np.searchsorted(query_idx[unsearched], np.arange(len(batch) + 1)),
            box_ids[unsearched],
        )
        queries = batch.select([*ROW_KEY, "features"])
        yield queries.append_column("radius", pa.array(radii)).append_column(
            "boxes", box_lists
        )


def _search_box(
    near: NeighbourSearch, queries: pa.Table, examples: pa.Table
) -> pa.Table:
    examples = examples.sort_by("neighbour_asin")
    query_idx, point_idx, distances = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    if len(queries) and len(examples):
        point_args = arrow_to_matrix(examples["point"]), examples["trials"].to_numpy()
        query_args = arrow_to_matrix(queries["features"]), 1 << (
            queries["trial"].to_numpy().astype(np.int64) - MAIN_TRIAL
        )
        query_idx, point_idx, distances = near.search(
            *point_args, *query_args, queries["radius"].to_numpy()
        )
    neighbour_cols = {
        name: examples[name].take(point_idx)
        for name in ("neighbour_asin", "neighbour_label")
    }
    return pa.table(
        {name: queries[name].take(query_idx) for name in ROW_KEY}
        | neighbour_cols
        | {"distance": distances}
    )
