"""Tree nodes and their histograms, stored in columnar form as dicts of equal-length arrays.

Nodes are sorted by `id`, which packs the tree index into the high bits and the node position into the low bits. The
root has position 1, and position p has children 2p and 2p + 1. A row goes right if its bin in `column` is at least
`threshold`; leaves have column -1. Nodes, histogram entries and the right sides of splits all track `NODE_STATS`.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np

from acclaim.learning.blocks import Arrays
from acclaim.learning.trees.rules import ForestConfig

POSITION_BITS = 32

# Total row weight, total weight of rows with label 1, and optionally the number of values the rows store.
NODE_STATS = ("size", "positives", "cells")


def get_tree_index(ids: np.ndarray) -> np.ndarray:
    """Return the index of the tree that each node belongs to."""
    return ids >> POSITION_BITS


def get_node_position(ids: np.ndarray) -> np.ndarray:
    """Return each node's position within its tree."""
    return ids & (2**POSITION_BITS - 1)


def get_node_depth(ids: np.ndarray) -> np.ndarray:
    """Return each node's depth, where the root has depth 0."""
    return np.frexp(get_node_position(ids))[1] - 1


def make_node_id(tree, position=1):
    """Build a node id from a tree index and a position, which defaults to the root."""
    return np.asarray(tree, np.int64) << POSITION_BITS | position


def take(table: Arrays, indexer) -> Arrays:
    """Select entries from a dict of arrays by indices, mask or slice."""
    return {name: array[indexer] for name, array in table.items()}


def concatenate(tables: Iterable[Arrays]) -> Arrays:
    """Concatenate one or more dicts of arrays key by key."""
    tables = list(tables)
    return {
        name: np.concatenate([table[name] for table in tables]) for name in tables[0]
    }


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct value with the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    starts = np.flatnonzero(_changes(values[order]))
    return zip(values[order[starts]].tolist(), np.split(order, starts[1:]))


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers. Sorting keys with their indices in the low bits is faster than `np.argsort`."""
    index_bits = len(keys).bit_length()
    if _get_index_size(keys) << index_bits > 2**63:
        return np.argsort(keys)
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )


def merge_nodes(tables: Iterable[Arrays]) -> Arrays:
    """Merge several node tables into one, sorted by id."""
    nodes = concatenate(tables)
    return take(nodes, np.argsort(nodes["id"]))


def make_leaves(ids: np.ndarray, stats: Arrays) -> Arrays:
    """Create leaf nodes with the given ids and statistics."""
    leaf_defaults = {
        "column": np.full(len(ids), -1),
        "threshold": np.zeros(len(ids), np.int32),
        "gain": np.zeros(len(ids)),
    }
    return {"id": ids, **leaf_defaults, **stats}


def positive_share(positives: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Return the fraction of class 1 in each node, or 0.5 where a tree's sample is empty."""
    return np.where(size > 0, positives / np.maximum(size, 1), 0.5)


def can_split(nodes: Arrays, config: ForestConfig) -> np.ndarray:
    """Return a mask of the leaves that contain both classes and have not reached their tree's maximum depth."""
    is_impure = (nodes["positives"] > 0) & (nodes["positives"] < nodes["size"])
    return (
        (nodes["column"] < 0)
        & is_impure
        & (get_node_depth(nodes["id"]) < config.max_depths[get_tree_index(nodes["id"])])
    )


def aggregate_histogram(entries: Arrays) -> Arrays:
    """Sort histogram entries by `node` (an index into the nodes), `column` and `bin`, and sum duplicate entries."""
    coordinates = [entries[name] for name in ("node", "column", "bin")]
    if math.prod(map(_get_index_size, coordinates)) >= 2**63:
        coordinates[1] = np.unique(entries["column"], return_inverse=True)[1]
    keys = np.ravel_multi_index(coordinates, list(map(_get_index_size, coordinates)))
    order = fast_argsort(keys)
    starts = np.flatnonzero(_changes(keys[order]))
    sums = {
        name: np.add.reduceat(entries[name][order], starts, dtype=float)
        for name in NODE_STATS
        if name in entries
    }
    return {
        name: entries[name][order[starts]] for name in ("node", "column", "bin")
    } | sums


def find_best_splits(histogram: Arrays, nodes: Arrays, config: ForestConfig) -> Arrays:
    """Find the split with the largest impurity decrease, if any, for each node of a sorted histogram.

    Rows missing from a column's entries have value 0 there and go left. Ties are broken by lowest column, then bin.
    """
    is_group_start = _changes(histogram["node"]) | _changes(histogram["column"])
    group_ends = (
        np.append(np.flatnonzero(is_group_start)[1:], len(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        - 1
    )
    right = {}
    for name in histogram.keys() & NODE_STATS:
        cumulative = np.cumsum(histogram[name])
        right[name] = cumulative[group_ends] - cumulative + histogram[name]
    size = nodes["size"][histogram["node"]]
    positives = nodes["positives"][histogram["node"]]

    # Impurity is strictly concave, so gain is positive iff the right side's class 1 fraction differs from the node's.
    scaled_rate_diff = positives * right["size"] - right["positives"] * size
    gain = (
        2
        * scaled_rate_diff**2
        / (size * right["size"] * np.maximum(size - right["size"], 1))
    )
    if config.by_entropy.any():
        left = size - right["size"], positives - right["positives"]
        child_entropy = _weighted_entropy(*left) + _weighted_entropy(
            right["size"], right["positives"]
        )
        use_entropy = config.by_entropy[get_tree_index(nodes["id"])][
            histogram["node"]
        ] & (scaled_rate_diff != 0)
        gain = np.where(
            use_entropy, _weighted_entropy(size, positives) - child_entropy, gain
        )

    best = _argmax_by_group(histogram["node"], gain)
    best = best[gain[best] > 0]
    previous_bin = np.where(is_group_start[best], 0, histogram["bin"][best - 1]).astype(
        np.int32
    )
    splits = {
        "node": histogram["node"][best],
        "column": histogram["column"][best],
        "gain": gain[best],
    }
    return (
        splits
        | {"threshold": (previous_bin + histogram["bin"][best] + 1) // 2}
        | take(right, best)
    )


def select_best_splits(candidates: Iterable[Arrays]) -> Arrays:
    """Select each node's best split from the `find_best_splits` results for different columns."""
    splits = concatenate(candidates)
    order = np.lexsort((splits["column"], -splits["gain"], splits["node"]))
    return take(splits, order[_changes(splits["node"][order])])


def apply_splits(nodes: Arrays, splits: Arrays) -> tuple[Arrays, Arrays]:
    """Apply the splits and return the updated nodes and their new children."""
    parents = splits["node"]
    updated_nodes = dict(nodes)
    for name in ("column", "threshold", "gain"):
        updated_nodes[name] = nodes[name].copy()
        updated_nodes[name][parents] = splits[name]

    def interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.column_stack([left, right]).ravel()

    left_ids = nodes["id"][parents] + get_node_position(nodes["id"][parents])
    child_stats = {
        name: interleave(nodes[name][parents] - splits[name], splits[name])
        for name in NODE_STATS
        if name in nodes
    }
    return updated_nodes, make_leaves(interleave(left_ids, left_ids + 1), child_stats)


def _get_index_size(values: np.ndarray) -> int:
    return int(values.max(initial=0)) + 1


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first entry in each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _argmax_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_group_start = _changes(groups)
    max_indices = np.flatnonzero(
        values
        == np.maximum.reduceat(values, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
    )
    return max_indices[_changes(groups[max_indices])]


def _weighted_entropy(size: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return each node's entropy in bits, multiplied by its size."""
    total_term, positive_term, negative_term = (
        count * np.log2(np.maximum(count, 1))
        for count in (size, positives, size - positives)
    )
    return total_term - (positive_term + negative_term)
