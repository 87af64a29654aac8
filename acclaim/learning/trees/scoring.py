"""Forest inference: rows traverse the broadcast top levels map-side, then are shuffled to the subtrees they reach."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from acclaim.learning.blocks import (
    Arrays,
    Block,
    Blocks,
    Key,
    matrix_to_arrow,
    decode_strings,
    shared_value,
)
from acclaim.learning.storable import Storable
from acclaim.learning.trees.growth import (
    Arrival,
    TreeGrower,
    TreeBatch,
    broadcast_tops,
    get_trial_tops,
)
from acclaim.learning.trees.nodes import (
    get_node_depth,
    make_node_id,
    get_node_position,
    group_indices_by_value,
    positive_share,
)
from acclaim.learning.trees.sieves import build_column_filters, apply_column_filter
from acclaim.runtime import checkpoint

# Leaf probabilities are summed as fixed-point integers with this scale, so the result is independent of tree order.
PROBABILITY_SCALE = 2**48
# Approximate number of probabilities per output batch.
SCORES_PER_BATCH = 2**18

_SCHEMA = "trial int, asin string, leaf bigint, probabilities array<double>"
# Sentinel tree group in a block key. Marks a source block, into which the subtree scores of its rows are merged.
_SOURCE_BLOCK = -1


@dataclass(frozen=True)
class Cut(Storable):
    """A sub-forest: a subset of a forest's trees, truncated at a given depth.

    Node splits and random sampling do not depend on deeper levels or later trees, so this is identical to the forest
    that training with the smaller hyperparameters would produce.
    """

    trees: tuple[int, ...]
    depth: int

    @classmethod
    def first(cls, num_trees: int, depth: int) -> "Cut":
        """Return the sub-forest of the first `num_trees` trees."""
        return cls(tuple(range(num_trees)), depth)


@dataclass(frozen=True)
class ForestScorer:
    """Scores rows with several sub-forests (cuts) of one forest in a single traversal."""

    growth: TreeGrower
    cuts: Sequence[Cut]

    def score(self, blocks: Blocks, tree_batches: Sequence[TreeBatch]) -> DataFrame:
        """Return each row's mean positive-class probability per cut, and its `leaf` in the first cut's first tree."""
        for batch_number, tree_batch in enumerate(tree_batches, 1):
            is_last = batch_number == len(tree_batches)
            with (
                broadcast_tops(
                    blocks.spark, dict(Blocks(tree_batch.tops, 1).collect())
                ) as tops,
                shared_value(blocks.spark, self._sieves(tree_batch)) as column_filters,
            ):
                blocks = blocks.map(
                    partial(self._walk_tops, tops, column_filters, is_last)
                )
                if tree_batch.subtrees is not None:
                    combined = blocks.union(
                        Blocks(tree_batch.subtrees, tree_batch.subtree_partitions)
                    )
                    subtree_scores = combined.regroup(
                        3,
                        max(blocks.partitions, tree_batch.subtree_partitions),
                        self._walk_subtrees,
                    )
                    blocks = subtree_scores.regroup(
                        2, blocks.partitions, _merge_subtree_scores
                    )
                scored_df = checkpoint(
                    blocks.map(_split_into_batches).to_rows(self._unfold, _SCHEMA)
                    if is_last
                    else blocks.table
                )
                blocks = Blocks(scored_df, blocks.partitions)
        return scored_df

    def _sieves(self, tree_batch: TreeBatch) -> dict[Key, Arrays]:
        if tree_batch.subtrees is None or not self.growth.binning.is_sparse:
            return {}
        return build_column_filters(
            Blocks(tree_batch.subtrees, tree_batch.subtree_partitions)
        )

    @cached_property
    def _uses(self) -> dict[int, dict[int, list[int]]]:
        """The indices of the cuts that use each tree, keyed by tree and then by truncation depth."""
        cuts_by_tree = {}
        for index, cut in enumerate(self.cuts):
            for tree in cut.trees:
                cuts_by_tree.setdefault(tree, {}).setdefault(cut.depth, []).append(
                    index
                )
        return cuts_by_tree

    def _add_shares(
        self, totals: Arrays, nodes: Arrays, root: int, arrival: Arrival
    ) -> None:
        """Add to `totals` each row's change in probability along its path from the node at index `root`."""
        tree = arrival.tree
        node_offsets = arrival.at - root
        rows = arrival.rows if len(arrival.rows) < len(totals["leaf"]) else slice(None)
        node_ids = nodes["id"][
            root : np.searchsorted(nodes["id"], make_node_id(tree + 1, 0))
        ]
        root_depth = get_node_depth(node_ids[0])
        baseline = _scaled_probabilities(nodes, root) if root_depth else 0
        for depth, cut_indices in self._uses[tree].items():
            ancestors = get_node_position(node_ids) >> np.maximum(
                get_node_depth(node_ids) - max(depth, root_depth), 0
            )
            deltas = (
                _scaled_probabilities(
                    nodes,
                    root + np.searchsorted(node_ids, make_node_id(tree, ancestors)),
                )
                - baseline
            )[node_offsets]
            for cut_index in cut_indices:
                totals["sums"][cut_index, rows] += deltas
            if cut_indices[0] == 0 and tree == self.cuts[0].trees[0]:
                totals["leaf"][rows] = ancestors[node_offsets]

    def _no_shares(self, num_rows: int) -> Arrays:
        return {
            "sums": np.zeros((len(self.cuts), num_rows), np.int64),
            "leaf": np.zeros(num_rows, np.int64),
        }

    def _walk_tops(
        self,
        tops: Broadcast,
        column_filters: Broadcast,
        is_last: bool,
        key: Key,
        arrays: Arrays,
    ) -> Iterator[Block]:
        trial = key[0]
        shard = key[-1]
        matrix = self.growth.read(key, arrays)
        rows = np.arange(len(matrix))
        totals = self._no_shares(len(rows)) | {
            name: arrays[name].copy() for name in ("sums", "leaf") if name in arrays
        }
        for tree_group, top_nodes in get_trial_tops(tops, trial):
            pending = []
            for tree in sorted(self._uses.keys() & self.growth.trees_of(tree_group)):
                root = np.searchsorted(top_nodes["id"], make_node_id(tree))
                arrival = Arrival(
                    tree,
                    rows,
                    matrix.descend(top_nodes, tree, rows),
                    {"row": rows.astype(np.int32)},
                )
                self._add_shares(totals, top_nodes, root, arrival)
                pending.append(
                    arrival.where(
                        get_node_depth(top_nodes["id"]) < max(self._uses[tree])
                    )
                )
            row_batches = self.growth.parcels(matrix, top_nodes, pending)
            if (trial, tree_group) in column_filters.value:
                row_batches = apply_column_filter(
                    row_batches, column_filters.value[trial, tree_group]["sieve"]
                )
            for root_position, row_batch in row_batches.items():
                yield (trial, tree_group, root_position, shard), row_batch
        yield (trial, _SOURCE_BLOCK, shard), (
            {"asin": arrays["asin"]} if is_last else arrays
        ) | totals

    def _walk_subtrees(self, key: Key, blocks: Iterator[Block]) -> Iterator[Block]:
        """Score row batches one at a time against their subtrees, whose block has the shortest key and sorts first."""
        trial, tree_group, root_position = key
        if tree_group == _SOURCE_BLOCK:
            yield from (((trial, shard), source) for (*_, shard), source in blocks)
            return
        _, nodes = next(blocks)
        for (*_, shard), row_batch in blocks:
            roots = np.searchsorted(
                nodes["id"], make_node_id(row_batch["tree"], root_position)
            )
            node_indices = self.growth.read(key, row_batch).walk(
                nodes, np.arange(len(roots)), roots
            )
            rows, positions = np.unique(row_batch["row"], return_inverse=True)
            totals = self._no_shares(len(rows))
            for tree, indices in group_indices_by_value(row_batch["tree"]):
                self._add_shares(
                    totals,
                    nodes,
                    roots[indices[0]],
                    Arrival(tree, positions[indices], node_indices[indices], {}),
                )
            yield (trial, shard, tree_group, root_position), totals | {"row": rows}

    def _unfold(self, key: Key, arrays: Arrays) -> pa.RecordBatch:
        means = arrays["sums"].T / (
            np.array([len(cut.trees) for cut in self.cuts]) * float(PROBABILITY_SCALE)
        )
        key_columns = {
            "trial": np.full(len(means), key[0], np.int32),
            "asin": arrays["asin"],
        }
        return pa.record_batch(
            key_columns
            | {"leaf": arrays["leaf"], "probabilities": matrix_to_arrow(means)}
        )


def _scaled_probabilities(nodes: Arrays, positions: np.ndarray | int) -> np.ndarray:
    """Return the positive-class probabilities of the given nodes as fixed-point integers."""
    probabilities = positive_share(
        nodes["positives"][positions], nodes["size"][positions]
    )
    return np.rint(probabilities * PROBABILITY_SCALE).astype(np.int64)


def _split_into_batches(key: Key, arrays: Arrays) -> Iterator[Block]:
    """Split a scored block into batches with decoded row keys. More cuts mean fewer rows per batch."""
    asins = decode_strings(arrays["asin"])
    batch_size = max(1, SCORES_PER_BATCH // len(arrays["sums"]))
    for start in range(0, len(asins), batch_size):
        rows = slice(start, start + batch_size)
        yield key, {
            "asin": asins[rows],
            "sums": arrays["sums"][:, rows],
            "leaf": arrays["leaf"][rows],
        }


def _merge_subtree_scores(key: Key, blocks: Iterator[Block]) -> Iterator[Block]:
    """Merge subtree scores into their source block, which has the shortest key and sorts first."""
    _, source = next(blocks)
    sums = source["sums"].copy()
    leaf = source["leaf"].copy()
    for _, scores in blocks:
        sums[:, scores["row"]] += scores["sums"]
        leaf[scores["row"]] = np.maximum(leaf[scores["row"]], scores["leaf"])
    yield key, source | {"sums": sums, "leaf": leaf}
