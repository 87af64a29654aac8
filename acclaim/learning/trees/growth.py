"""Distributed two-phase training of all trees across all trials (based on Panda et al., 2009).

Phase 1 grows the upper levels of each tree (`tops`) level by level. Each task computes histograms for the active
nodes, which are hash-partitioned by column into buckets (`lanes`) and aggregated. Only the best splits are collected
to the driver. No rows are shuffled, and shallow trees are complete after this phase.

At deeper levels, histograms would be as large as the rows they summarize. In phase 2, once a node of a deep tree is
small enough, its rows are shuffled to one task that grows the whole subtree. Subtrees stay in a DataFrame and are
never collected.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from acclaim.learning.blocks import (
    Arrays,
    Block,
    Blocks,
    Key,
    Vectors,
    to_numpy_arrays,
    compress_counts,
    decompress_counts,
    get_partition_count,
    shared_value,
)
from acclaim.learning.storable import Storable
from acclaim.learning.trees.inputs import Binning, TrainingSet
from acclaim.learning.trees.matrices import Matrix
from acclaim.learning.trees.nodes import (
    NODE_STATS,
    apply_splits,
    select_best_splits,
    find_best_splits,
    can_split,
    aggregate_histogram,
    concatenate,
    get_node_depth,
    merge_nodes,
    make_leaves,
    make_node_id,
    get_node_position,
    group_indices_by_value,
    take,
    get_tree_index,
)
from acclaim.learning.trees.rules import ForestConfig
from acclaim.runtime import checkpoint, create_local_df

# Trees up to this depth have no subtrees. Deeper trees grow at least `TOP_LEVELS` levels in phase 1.
SHALLOW_DEPTH = 5
TOP_LEVELS = 2
# Consecutive trees form a tree group (`grove`), whose histograms and subtrees are shuffled together.
TREES_PER_GROUP = 8
# Tree groups are trained in batches to limit each broadcast of tree tops to roughly this many nodes.
WAVE_NODES = 2**22
# A batch contains at least one tree group of one trial. Training fails if even that exceeds this size.
MAX_WAVE_BYTES = 2**31
# Each task pre-aggregates its block histograms before the shuffle, buffering roughly this many entries at a time.
HELD_ENTRIES = 2**18
# Target entries per bucket. A tree group's bucket count is based on the maximum size of its aggregated histogram.
LANE_ENTRIES = 2**20
# A task grows several subtrees at once as long as their rows store at most roughly this many values in total.
SUBTREE_CELLS = 2**20

# Columns of a candidate split. All are integers except the gain.
_SPLIT_COLUMNS = ("trial", "grove", "node", "column", "threshold", *NODE_STATS, "gain")

# Upper-level nodes, keyed by (trial, tree group).
TreeTops = dict[tuple[int, int], Arrays]


class Arrival(NamedTuple):
    """Assignment of a block's `rows` to the nodes at indices `at` in one `tree`, with per-row `values`."""

    tree: int
    rows: np.ndarray
    at: np.ndarray
    values: Arrays

    def where(self, node_mask: np.ndarray) -> "Arrival":
        """Filter to the rows assigned to nodes selected by `node_mask`."""
        indices = np.flatnonzero(node_mask[self.at])
        return Arrival(
            self.tree, self.rows[indices], self.at[indices], take(self.values, indices)
        )


@dataclass(frozen=True)
class TreeBatch(Storable):
    """Node blocks: `tops` keyed by (trial, grove) and optional `subtrees` keyed by (trial, grove, root position)."""

    tops: DataFrame
    subtrees: DataFrame | None
    subtree_partitions: int


@dataclass(frozen=True)
class TreeGrower(Storable):
    """Trains the trees configured in `rules`. The rows of a subtree root may store at most `node_cells` values."""

    rules: ForestConfig
    binning: Binning
    node_cells: int

    def grow(self, data: TrainingSet) -> tuple[TreeBatch, ...]:
        """Train all trees for all trials."""
        group_ids = range(math.ceil(len(self.rules.trees) / TREES_PER_GROUP))
        group_keys = [
            (trial, grove) for grove in group_ids for trial in data.layout.sizes
        ]
        batches = []
        batch_size = self._groves_per_wave(data)
        with data.blocks.cached():
            for start in range(0, max(len(group_keys), 1), batch_size):
                tops = self._plant(data, group_keys[start : start + batch_size])
                for depth in range(self.rules.max_depths.max()):
                    tops |= self._grow_level(data, tops, depth)
                local_df = Blocks.of_local(data.blocks.spark, tops.items()).table
                tops_df = (
                    local_df if batch_size >= len(group_keys) else checkpoint(local_df)
                )
                batches.append(TreeBatch(tops_df, *self._grow_subtrees(data, tops)))
        return tuple(batches)

    def read(self, key: Key, arrays: Arrays) -> Matrix:
        """Return the feature matrix of a block."""
        return self.binning.matrix(key[0], arrays, self.rules)

    def trees_of(self, grove: int) -> range:
        """Return the indices of the trees in a tree group."""
        return range(
            grove * TREES_PER_GROUP,
            min((grove + 1) * TREES_PER_GROUP, len(self.rules.trees)),
        )

    def parcels(
        self, matrix: Matrix, top: Arrays, assignments: Iterable[Arrival]
    ) -> dict[int, Arrays]:
        """Group the rows to shuffle to a tree group's subtrees by root position, with their `tree` and values."""
        is_subtree_root = self._roots_subtree(top)
        chunks_by_position = defaultdict(list)
        for tree, rows, node_indices, values in (
            assignment.where(is_subtree_root) for assignment in assignments
        ):
            for node_id, indices in group_indices_by_value(top["id"][node_indices]):
                features = matrix.excerpt(rows[indices])
                trees = np.full(len(indices), tree, np.int32)
                chunks_by_position[get_node_position(node_id)].append(
                    features | take(values, indices) | {"tree": trees}
                )
        return {
            position: concatenate(chunks)
            for position, chunks in chunks_by_position.items()
        }

    def _groves_per_wave(self, data: TrainingSet) -> int:
        """Return the number of tree groups per batch.

        Beyond the first levels, phase 1 only splits nodes larger than `node_cells`, which bounds the size of a top.
        """
        depth = int(self.rules.max_depths.max())
        max_top_nodes = min(
            2 ** (depth + 1),
            2 ** (SHALLOW_DEPTH + 1) + 2 * depth * data.cells // self.node_cells,
        )
        return max(1, WAVE_NODES // (max_top_nodes * TREES_PER_GROUP))

    def _roots_subtree(self, top: Arrays) -> np.ndarray:
        in_deep_tree = self.rules.max_depths[get_tree_index(top["id"])] > SHALLOW_DEPTH
        fits_in_task = (get_node_depth(top["id"]) >= TOP_LEVELS) & (
            top["cells"] <= self.node_cells
        )
        return can_split(top, self.rules) & in_deep_tree & fits_in_task

    def _is_open(self, top: Arrays, depth: int) -> np.ndarray:
        return (
            can_split(top, self.rules)
            & (get_node_depth(top["id"]) == depth)
            & ~self._roots_subtree(top)
        )

    # Driver-side methods that launch Spark jobs.

    def _plant(
        self, data: TrainingSet, group_keys: Sequence[tuple[int, int]]
    ) -> TreeTops:
        totals = _with_oversized_rows(data, {}).sum(self._root_totals, group_keys)
        return {
            (trial, grove): make_leaves(
                make_node_id(self.trees_of(grove)),
                dict(zip(NODE_STATS, totals[index].T)),
            )
            for index, (trial, grove) in enumerate(group_keys)
        }

    def _grow_level(self, data: TrainingSet, tops: TreeTops, depth: int) -> TreeTops:
        """Split the active nodes at `depth` and return only the updated tops."""
        active_tops = {
            key: top for key, top in tops.items() if self._is_open(top, depth).any()
        }
        if not active_tops:
            return {}
        max_entries = {
            key: self.binning.most_entries(
                key[0], top["cells"][self._is_open(top, depth)], self.rules
            )
            for key, top in active_tops.items()
        }
        bucket_counts = {
            key: max(1, math.ceil(count / LANE_ENTRIES))
            for key, count in max_entries.items()
        }
        with broadcast_tops(data.blocks.spark, active_tops) as tops_bc:
            histograms = (
                _with_oversized_rows(data, active_tops)
                .map(partial(self._count, tops_bc, depth))
                .map_partitions(_merge_histograms)
            )
            bucketed = histograms.map(partial(self._deal, bucket_counts))
            candidates = bucketed.regroup(
                3, data.layout.partitions, partial(self._propose, tops_bc)
            )
            candidates_df = candidates.to_rows(
                lambda key, arrays: _to_record_batch(
                    _with_group_key(arrays, *key), _SPLIT_COLUMNS
                ),
                _build_schema_ddl(_SPLIT_COLUMNS),
            )
            if max(bucket_counts.values()) > 1:
                best_split = max_by(
                    struct(*_SPLIT_COLUMNS), struct("gain", -col("column"))
                ).alias("best")
                candidates_df = (
                    candidates_df.groupBy("trial", "grove", "node")
                    .agg(best_split)
                    .select("best.*")
                )
            splits_table = candidates_df.toArrow()
        splits = to_numpy_arrays(splits_table.sort_by("node"))
        indices_by_key = defaultdict(list)
        for index, key in enumerate(
            zip(splits["trial"].tolist(), splits["grove"].tolist())
        ):
            indices_by_key[key].append(index)
        return {
            key: merge_nodes(apply_splits(active_tops[key], take(splits, indices)))
            for key, indices in indices_by_key.items()
        }

    def _grow_subtrees(
        self, data: TrainingSet, tops: TreeTops
    ) -> tuple[DataFrame | None, int]:
        tops = {key: top for key, top in tops.items() if self._roots_subtree(top).any()}
        if not tops:
            return None, 0
        total_cells = sum(
            top["cells"][self._roots_subtree(top)].sum() for top in tops.values()
        )
        num_partitions = get_partition_count(
            total_cells / (TREES_PER_GROUP * self.node_cells)
        )
        with broadcast_tops(data.blocks.spark, tops) as tops_bc:
            subtrees = data.blocks.map(partial(self._dispatch, tops_bc)).regroup(
                3, num_partitions, self._finish
            )
            return checkpoint(subtrees.table), num_partitions

    # Executor-side methods that run inside tasks.

    def _sample(self, arrays: Arrays, tree: int) -> tuple[np.ndarray, Arrays]:
        """Return the block rows in a tree's training sample and each row's contribution to the node statistics."""
        weights = self.rules.weights(tree, arrays["hash"]) * arrays.get("weight", 1)
        rows = np.flatnonzero(weights > 0)
        size = weights[rows]
        return rows, {
            "size": size,
            "positives": size * (arrays["label"][rows] == 1),
            "cells": arrays["cells"][rows],
        }

    def _arrivals(self, matrix: Matrix, top: Arrays, grove: int) -> Iterator[Arrival]:
        for tree in self.trees_of(grove):
            rows, stats = self._sample(matrix.arrays, tree)
            yield Arrival(tree, rows, matrix.descend(top, tree, rows), stats)

    def _root_totals(
        self, key: Key, arrays: Arrays, group_keys: Sequence[tuple[int, int]]
    ) -> Vectors:
        def compute_totals(grove: int) -> np.ndarray:
            samples = (self._sample(arrays, tree)[1] for tree in self.trees_of(grove))
            return np.array(
                [[sample[name].sum() for name in NODE_STATS] for sample in samples],
                float,
            )

        if "part" in arrays and arrays["part"][0] > 0:
            return {}
        return {
            index: compute_totals(grove)
            for index, (trial, grove) in enumerate(group_keys)
            if trial == key[0]
        }

    def _count(
        self, tops: Broadcast, depth: int, key: Key, arrays: Arrays
    ) -> Iterator[Block]:
        """Yield a block's histogram per (trial, grove) and column chunk, with one entry per node, column and bin."""
        trial, matrix = key[0], self.read(key, arrays)
        column_chunks = matrix.strips(HELD_ENTRIES)
        for grove, top in get_trial_tops(tops, trial):
            is_active = self._is_open(top, depth)
            assignments = (
                assignment.where(is_active)
                for assignment in self._arrivals(matrix, top, grove)
            )
            if not (
                non_empty := [
                    assignment for assignment in assignments if len(assignment.rows)
                ]
            ):
                continue
            for chunk in column_chunks:
                entries = concatenate(
                    [
                        _build_histogram(chunk, top, assignment)
                        for assignment in non_empty
                    ]
                )
                if "part" in arrays:
                    entries = take(
                        entries,
                        entries["column"] % arrays["parts"][0] == arrays["part"][0],
                    )
                yield (trial, grove), entries

    def _deal(
        self, lanes: dict[Key, int], key: Key, histogram: Arrays
    ) -> Iterator[Block]:
        """Hash-partition a histogram by column, so that all entries of a column land in the same bucket."""
        bucket_ids = (self.rules.draw(histogram["column"]) % lanes[key]).astype(
            np.min_scalar_type(lanes[key])
        )
        for bucket, indices in group_indices_by_value(bucket_ids):
            yield (*key, bucket), compress_counts(take(histogram, indices))

    def _propose(
        self, tops: Broadcast, key: Key, partial_histograms: Iterator[Block]
    ) -> Iterator[Block]:
        """Incrementally aggregate one bucket's histograms and yield each node's best split among its columns."""
        buffer, pending_entries = [], 0
        for _, histogram in partial_histograms:
            buffer.append(decompress_counts(histogram))
            pending_entries += len(buffer[-1]["node"])
            if pending_entries > max(HELD_ENTRIES, len(buffer[0]["node"])):
                buffer = [aggregate_histogram(concatenate(buffer))]
                pending_entries = 0
        yield key[:2], find_best_splits(
            aggregate_histogram(concatenate(buffer)), tops.value[key[:2]], self.rules
        )

    def _dispatch(self, tops: Broadcast, key: Key, arrays: Arrays) -> Iterator[Block]:
        (trial, shard), matrix = key, self.read(key, arrays)
        for grove, top in get_trial_tops(tops, trial):
            for position, chunk in self.parcels(
                matrix, top, self._arrivals(matrix, top, grove)
            ).items():
                del chunk["cells"]
                yield (trial, grove, position, shard), chunk

    def _finish(self, key: Key, blocks: Iterator[Block]) -> Iterator[Block]:
        """Grow a tree group's subtrees at one root position, in small batches."""
        yield key, merge_nodes(
            self._grow_whole(key, arrays) for arrays in self._batches(key, blocks)
        )

    def _batches(self, key: Key, blocks: Iterator[Block]) -> Iterator[Arrays]:
        chunks = [chunk for _, chunk in blocks]
        trees = np.unique(np.concatenate([chunk["tree"] for chunk in chunks]))
        num_batches = min(
            len(trees),
            math.ceil(sum(chunk["bins"].size for chunk in chunks) / SUBTREE_CELLS),
        )

        def filter_by_trees(chunk: Arrays, batch_trees: np.ndarray) -> Arrays:
            rows = np.flatnonzero(np.isin(chunk["tree"], batch_trees))
            values = {name: chunk[name][rows] for name in ("tree", "size", "positives")}
            return self.read(key, chunk).excerpt(rows) | values

        if num_batches <= 1:
            yield concatenate(chunks)
            return
        for batch_trees in np.array_split(trees, num_batches):
            yield concatenate(filter_by_trees(chunk, batch_trees) for chunk in chunks)

    def _grow_whole(self, key: Key, arrays: Arrays) -> Arrays:
        trees, node_indices = np.unique(arrays["tree"], return_inverse=True)
        stats = {name: arrays[name].astype(float) for name in ("size", "positives")}
        level = make_leaves(
            make_node_id(trees, key[2]),
            {name: np.bincount(node_indices, values) for name, values in stats.items()},
        )
        matrix, rows, levels = self.read(key, arrays), np.arange(len(node_indices)), []
        column_chunks = matrix.strips(HELD_ENTRIES)
        while (is_active := can_split(level, self.rules)[node_indices]).any():
            rows, node_indices = rows[is_active], node_indices[is_active]
            histograms = (
                chunk.histogram(level["id"], rows, node_indices, take(stats, rows))
                for chunk in column_chunks
            )
            parents, level = apply_splits(
                level,
                select_best_splits(
                    find_best_splits(histogram, level, self.rules)
                    for histogram in histograms
                ),
            )
            levels.append(parents)
            is_split = parents["column"] >= 0
            rows, node_indices = (
                rows[is_split[node_indices]],
                node_indices[is_split[node_indices]],
            )
            goes_right = (
                matrix.lookup(rows, parents["column"][node_indices])
                >= parents["threshold"][node_indices]
            )
            node_indices = 2 * (np.cumsum(is_split) - 1)[node_indices] + goes_right
        subtrees = merge_nodes([*levels, level])
        del subtrees["gain"]
        min_dtype = np.min_scalar_type(int(subtrees["size"].max()))
        return subtrees | {name: subtrees[name].astype(min_dtype) for name in stats}


def broadcast_tops(
    spark: SparkSession, tops: TreeTops
) -> AbstractContextManager[Broadcast]:
    """Broadcast a batch's tree tops for one pass, raising `ValueError` if they exceed `MAX_WAVE_BYTES`."""
    size = sum(array.nbytes for top in tops.values() for array in top.values())
    if size > MAX_WAVE_BYTES:
        raise ValueError(
            f"The upper levels of the trees take {size} bytes, too many to broadcast. Lower their depth."
        )
    return shared_value(spark, tops)


def get_trial_tops(tops: Broadcast, trial: int) -> list[tuple[int, Arrays]]:
    """Return the (tree group, top) pairs of one trial."""
    return [
        (grove, top)
        for (top_trial, grove), top in tops.value.items()
        if top_trial == trial
    ]


def _with_oversized_rows(data: TrainingSet, tops: TreeTops) -> Blocks:
    if data.giants is None:
        return data.blocks
    split_columns = {
        (column,) for top in tops.values() for column in top["column"].tolist()
    }
    return data.blocks.union(
        data.giants(create_local_df(data.blocks.spark, split_columns, "column bigint"))
    )


def _merge_histograms(histograms: Iterator[Block]) -> Iterator[Block]:
    """Pre-aggregate a task's histograms by key, summing matching entries (map-side combine)."""
    while True:
        buffers, num_entries = defaultdict(list), 0
        for key, histogram in histograms:
            buffers[key].append(histogram)
            num_entries += len(histogram["node"])
            if num_entries >= HELD_ENTRIES:
                break
        if not buffers:
            return
        yield from (
            (
                key,
                (
                    aggregate_histogram(concatenate(buffer))
                    if len(buffer) > 1
                    else buffer[0]
                ),
            )
            for key, buffer in buffers.items()
        )


def _build_histogram(matrix: Matrix, top: Arrays, assignment: Arrival) -> Arrays:
    first = assignment.at.min()
    last = assignment.at.max()
    entries = matrix.histogram(
        top["id"][first : last + 1],
        assignment.rows,
        assignment.at - first,
        assignment.values,
    )
    return entries | {"node": entries["node"] + first}


def _with_group_key(table: Arrays, trial: int, grove: int) -> Arrays:
    return table | {
        "trial": np.full(len(table["node"]), trial),
        "grove": np.full(len(table["node"]), grove),
    }


def _build_schema_ddl(names: Sequence[str]) -> str:
    return ", ".join(
        f"{name} {'double' if name == 'gain' else 'bigint'}" for name in names
    )


def _to_record_batch(table: Arrays, names: Sequence[str]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: table[name].astype(float if name == "gain" else np.int64)
            for name in names
        }
    )
