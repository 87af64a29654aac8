"""Bloom filters over the columns that subtrees split on, used to prune sparse rows before they are shuffled.

Each tree group's filter holds a hash of every (subtree root, split column) pair. A false positive is harmless: it only
keeps an entry that is never read.
"""

from collections.abc import Iterator

import numpy as np

from acclaim.learning.blocks import Arrays, Block, Blocks, Key
from acclaim.learning.trees.nodes import make_node_id, take, get_tree_index

_MAX_FILTER_BITS = 2**21
# A filter is halved while it has more than this many bits per set bit.
_BITS_PER_ENTRY = 64


def build_column_filters(subtrees: Blocks) -> dict[Key, Arrays]:
    """Build a Bloom filter, stored under `sieve`, for each (trial, tree group) that has subtrees."""

    def hash_splits(key: Key, nodes: Arrays) -> Iterator[Block]:
        splits = take(nodes, nodes["column"] >= 0)
        yield key[:2], {
            "slots": _hash_to_slots(
                _salts(make_node_id(get_tree_index(splits["id"]), key[2])),
                splits["column"],
            )
        }

    def build_filter(key: Key, blocks: Iterator[Block]) -> Iterator[Block]:
        bits = np.zeros(_MAX_FILTER_BITS, bool)
        for _, arrays in blocks:
            bits[arrays["slots"]] = True
        while len(bits) > _BITS_PER_ENTRY * (bits.sum() + 1):
            bits = np.logical_or(*np.split(bits, 2))
        yield key, {"sieve": np.packbits(bits)}

    return dict(
        subtrees.map(hash_splits)
        .regroup(2, subtrees.partitions, build_filter)
        .collect()
    )


def apply_column_filter(
    row_batches: dict[int, Arrays], bloom_filter: np.ndarray
) -> dict[int, Arrays]:
    """Drop entries that the Bloom filter rules out from batches of sparse rows, keyed by subtree root position."""
    bits = np.unpackbits(bloom_filter).view(bool)

    def filter_batch(root_position: int, batch: Arrays) -> Arrays:
        salts = np.repeat(
            _salts(make_node_id(batch["tree"], root_position)), batch["lengths"]
        )
        matches = np.flatnonzero(
            bits.take(_hash_to_slots(salts, batch["columns"]) & (len(bits) - 1))
        )
        lengths = np.diff(
            np.searchsorted(matches, np.cumsum(batch["lengths"])), prepend=0
        ).astype(np.int32)
        return batch | {
            "columns": batch["columns"][matches],
            "bins": batch["bins"][matches],
            "lengths": lengths,
        }

    return {
        root_position: filter_batch(root_position, batch)
        for root_position, batch in row_batches.items()
    }


def _salts(root_ids: np.ndarray) -> np.ndarray:
    return ((root_ids.astype(np.uint64) * 0x9E3779B97F4A7C15) >> 32).astype(np.uint32)


def _hash_to_slots(salts: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (
        (salts ^ columns.astype(np.uint32)) * 0x9E3779B1 // (2**32 // _MAX_FILTER_BITS)
    )
