"""Dense and sparse matrices of a block's binned features, with tree traversal and histogram operations."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from acclaim.learning.blocks import Arrays
from acclaim.learning.sparse import CHUNK_CELLS
from acclaim.learning.trees.nodes import (
    aggregate_histogram,
    get_node_depth,
    make_node_id,
    fast_argsort,
    get_node_position,
    group_indices_by_value,
    take,
    get_tree_index,
)
from acclaim.learning.trees.rules import ForestConfig

DENSE_BINS = 32

_HASH_RANGE = 2**32
_COLUMN_BITS = 37
# For nodes with at least this many cells, scanning the feature subset by column is faster than scanning by row.
_MANY_CELLS = 2**14
# Looking up one row's bin costs about as much as scanning this many cells of a column.
_CELLS_PER_LOOKUP = 4


@dataclass(frozen=True)
class Matrix(ABC):
    """A block's binned features, stored in `arrays`. `width` is the number of candidate feature columns."""

    arrays: Arrays
    rules: ForestConfig
    width: int

    @abstractmethod
    def __len__(self) -> int:
        """Return the number of rows."""

    @abstractmethod
    def lookup(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the bin for each (row, column) pair."""

    @abstractmethod
    def histogram(
        self, ids: np.ndarray, rows: np.ndarray, node_indices: np.ndarray, stats: Arrays
    ) -> Arrays:
        """Build the sorted histogram of distinct `rows`, assigned to the nodes `ids[node_indices]` on one level.

        Only each node's candidate columns are counted.
        """

    @abstractmethod
    def excerpt(self, rows: np.ndarray) -> Arrays:
        """Return the features of `rows`, which must be in ascending order. The results can be concatenated."""

    def strips(self, entries: int) -> list["Matrix"]:
        """Split the matrix into column chunks if a histogram could otherwise exceed `entries` entries."""
        return [self]

    def walk(
        self, nodes: Arrays, rows: np.ndarray, node_indices: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the leaves that `rows` reach, starting from the nodes at `node_indices`."""
        left_children = np.searchsorted(
            nodes["id"], nodes["id"] + get_node_position(nodes["id"])
        )
        node_indices, active = node_indices.copy(), np.arange(len(node_indices))
        while len(active := active[nodes["column"][node_indices[active]] >= 0]):
            current = node_indices[active]
            node_indices[active] = left_children[current] + (
                self.lookup(rows[active], nodes["column"][current])
                >= nodes["threshold"][current]
            )
        return node_indices

    def descend(self, nodes: Arrays, tree: int, rows: np.ndarray) -> np.ndarray:
        """Return the indices of the leaves that `rows` reach, starting from the root of `tree`."""
        return self.walk(
            nodes,
            rows,
            np.full(len(rows), np.searchsorted(nodes["id"], make_node_id(tree))),
        )


class DenseMatrix(Matrix):
    """Dense matrix whose `bins` array has one row per example and one column per feature."""

    def __len__(self) -> int:
        return len(self.arrays["bins"])

    def lookup(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self.arrays["bins"].take(rows * self.width + columns)

    def histogram(
        self, ids: np.ndarray, rows: np.ndarray, node_indices: np.ndarray, stats: Arrays
    ) -> Arrays:
        columns, allowed = self._choices(ids)
        num_candidates = columns.shape[1]
        flat_indices = self.lookup(
            rows, columns.T.take(node_indices, axis=1)
        ) + node_indices * (num_candidates * DENSE_BINS)
        flat_indices += np.arange(num_candidates)[:, None] * DENSE_BINS
        sums = {
            name: np.bincount(flat_indices.ravel(), np.tile(values, num_candidates))
            for name, values in stats.items()
        }
        non_empty = np.flatnonzero(sums["size"] > 0)
        if not allowed.all():
            non_empty = non_empty[allowed.take(non_empty // DENSE_BINS)]
        candidates = non_empty // DENSE_BINS
        entries = {
            "node": candidates // num_candidates,
            "column": columns.take(candidates),
            "bin": non_empty - candidates * DENSE_BINS,
        }
        return entries | take(sums, non_empty)

    def excerpt(self, rows: np.ndarray) -> Arrays:
        return {"bins": self.arrays["bins"].take(rows, axis=0)}

    def _choices(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the same number of sorted candidate columns for each node, and a mask of those its tree may use."""
        trees, inverse = np.unique(get_tree_index(ids), return_inverse=True)
        allowed = np.zeros((len(trees), self.width), bool)
        for index, tree in enumerate(trees):
            allowed[index, self.rules.trees[tree].columns or slice(None)] = True
        if self.rules.subsets:
            shuffled = np.argsort(
                self.rules.draw(ids[:, None], np.arange(self.width)), kind="stable"
            )
            columns = np.sort(shuffled[:, : round(math.sqrt(self.width))])
        else:
            columns = np.tile(np.flatnonzero(allowed.any(axis=0)), (len(ids), 1))
        return columns, allowed[inverse[:, None], columns]


class SparseMatrix(Matrix):
    """CSR-style matrix: `columns` and `bins` list the non-zero cells row by row, and `lengths` counts them per row.

    Membership in a node's feature subset is determined by hashing the tree, node and column, so each node samples
    its own subset without ever materializing it.
    """

    def __len__(self) -> int:
        return len(self.arrays["lengths"])

    def lookup(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        if not len(self._keys):
            return np.zeros(len(rows), int)
        lookup_keys = (rows << _COLUMN_BITS) + columns
        indices = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        return np.where(
            self._keys[indices] == lookup_keys, self.arrays["bins"][indices], 0
        )

    def descend(self, nodes: Arrays, tree: int, rows: np.ndarray) -> np.ndarray:
        """Find each row's leaf by scanning the split columns for the few rows that branch right.

        A row with no value in the split column always goes left.
        """
        tree_start, tree_end = np.searchsorted(
            nodes["id"], make_node_id([tree, tree + 1], 0)
        )
        tree_nodes = take(nodes, slice(tree_start, tree_end))
        positions = get_node_position(tree_nodes["id"])
        splits = np.flatnonzero(tree_nodes["column"] >= 0)
        order, distinct_columns, offsets = self._by_column
        starts, ends = (
            offsets[
                np.searchsorted(distinct_columns, tree_nodes["column"][splits], side)
            ]
            for side in ("left", "right")
        )
        if (ends - starts).sum() > _CELLS_PER_LOOKUP * len(rows) * get_node_depth(
            tree_nodes["id"][-1]
        ):
            return super().descend(nodes, tree, rows)
        cells = order[_concat_ranges(starts, ends - starts)]
        branch_nodes = np.repeat(splits, ends - starts)
        goes_right = self.arrays["bins"][cells] >= tree_nodes["threshold"][branch_nodes]
        branch_rows = self._owners[cells[goes_right]]
        branch_nodes = branch_nodes[goes_right]
        leftmost_leaves = _find_leftmost_leaves(positions, tree_nodes["column"] < 0)
        right_children = np.searchsorted(positions, 2 * positions + 1)
        leaf_indices = np.full(len(self), leftmost_leaves[0])
        while len(
            on_path := np.flatnonzero(
                leftmost_leaves[branch_nodes] == leaf_indices[branch_rows]
            )
        ):
            active_rows = branch_rows[on_path]
            first_branch = np.full(len(self), len(positions))
            np.minimum.at(first_branch, active_rows, branch_nodes[on_path])
            leaf_indices[active_rows] = leftmost_leaves[
                right_children[first_branch[active_rows]]
            ]
        return tree_start + leaf_indices[rows]

    def histogram(
        self, ids: np.ndarray, rows: np.ndarray, node_indices: np.ndarray, stats: Arrays
    ) -> Arrays:
        if self.rules.subsets:
            cells, row_indices = map(
                np.concatenate, zip(*self._drawn(ids, rows, node_indices))
            )
        else:
            cells = self._cells_of(rows)
            row_indices = np.repeat(np.arange(len(rows)), self.arrays["lengths"][rows])
        entries = {
            "node": node_indices[row_indices],
            "column": self.arrays["columns"][cells],
            "bin": self.arrays["bins"][cells],
        }
        return aggregate_histogram(entries | take(stats, row_indices))

    def excerpt(self, rows: np.ndarray) -> Arrays:
        cells = self._cells_of(rows)
        cell_arrays = {
            name: self.arrays[name].take(cells) for name in ("columns", "bins")
        }
        return cell_arrays | {"lengths": self.arrays["lengths"][rows]}

    def strips(self, entries: int) -> list[Matrix]:
        num_chunks = math.ceil(len(self.arrays["columns"]) / entries)
        if self.rules.subsets or num_chunks <= 1:
            return [self]
        chunks = []
        for _, cells in group_indices_by_value(
            (self._column_hashes % num_chunks).astype(np.min_scalar_type(num_chunks))
        ):
            cell_arrays = {
                name: self.arrays[name][cells] for name in ("columns", "bins")
            }
            lengths = np.bincount(self._owners[cells], minlength=len(self))
            chunks.append(
                SparseMatrix(cell_arrays | {"lengths": lengths}, self.rules, self.width)
            )
        return chunks

    def _drawn(
        self, ids: np.ndarray, rows: np.ndarray, node_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cells in each node's feature subset, with their indices into `rows`. Other rows are ignored."""
        multipliers = self.rules.draw(ids) | 1
        hash_threshold = round((_HASH_RANGE - 1) / math.sqrt(max(self.width, 1)))
        lengths, (row_to_index, row_to_node) = self.arrays["lengths"][rows], np.full(
            (2, len(self)), -1
        )
        row_to_index[rows], row_to_node[rows] = np.arange(len(rows)), node_indices
        is_large = np.bincount(node_indices, lengths) >= _MANY_CELLS
        in_small_node = np.flatnonzero(~is_large[node_indices])
        cells = self._cells_of(rows[in_small_node])
        cells = cells[
            self._column_hashes.take(cells)
            * np.repeat(
                multipliers[node_indices[in_small_node]], lengths[in_small_node]
            )
            <= hash_threshold
        ]
        yield cells, row_to_index[self._owners[cells]]
        for node in np.flatnonzero(is_large):
            order, _, offsets = self._by_column
            sampled = np.flatnonzero(
                self._distinct_hashes * multipliers[node] <= hash_threshold
            )
            cells = order[
                _concat_ranges(
                    offsets[sampled], offsets[sampled + 1] - offsets[sampled]
                )
            ]
            cells = cells[row_to_node[self._owners[cells]] == node]
            yield cells, row_to_index[self._owners[cells]]

    def _cells_of(self, rows: np.ndarray) -> np.ndarray:
        return _concat_ranges(self._starts[rows], self.arrays["lengths"][rows])

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.cumsum(self.arrays["lengths"]) - self.arrays["lengths"]

    @cached_property
    def _by_column(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """CSC-style index: the cell indices sorted by column, the distinct columns, and the column offsets."""
        order = fast_argsort(self.arrays["columns"])
        columns = self.arrays["columns"][order]
        starts = np.flatnonzero(np.diff(columns, prepend=-1))
        return order, columns[starts].astype(np.int64), np.append(starts, len(order))

    @cached_property
    def _distinct_hashes(self) -> np.ndarray:
        return self.rules.draw(-3, self._by_column[1])

    @cached_property
    def _column_hashes(self) -> np.ndarray:
        columns = self.arrays["columns"]
        chunks = np.array_split(columns, len(columns) // CHUNK_CELLS + 1)
        return np.concatenate([self.rules.draw(-3, chunk) for chunk in chunks])

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.arrays["lengths"])

    @cached_property
    def _keys(self) -> np.ndarray:
        return (self._owners << _COLUMN_BITS) + self.arrays["columns"]


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def _find_leftmost_leaves(positions: np.ndarray, is_leaf: np.ndarray) -> np.ndarray:
    """Return the index of the leftmost leaf under each node of a tree."""
    path_ids = np.unique(positions // (positions & -positions), return_inverse=True)[1]
    leaf_by_path = np.empty(len(positions), np.int64)
    leaf_by_path[path_ids[is_leaf]] = np.flatnonzero(is_leaf)
    return leaf_by_path[path_ids]
