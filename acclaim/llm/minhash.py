"""Circulant MinHash (Li and Li, 2022), with a bitmap prefilter and exact Jaccard check for LSH candidate pairs."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from acclaim.llm.batches import lengths_to_offsets, ranges, find_run_offsets, sums
from acclaim.llm.hashing import hash_ngrams, mix64
from acclaim.llm.words import HashedWords, Words

SLOTS = 1 << 20

_SHINGLES_PER_STEP = 1024
_PARITY_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if their `shingle_words`-word shingle sets have a Jaccard index of at least `percent`.

    The signature has enough bands of `band_rows` values to keep the false negative rate below `miss_rate` for pairs
    exactly at the threshold. The rate is far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def admits(self, sizes: np.ndarray, diff_sizes: np.ndarray) -> np.ndarray:
        """Return whether two sets are near-duplicates, given their summed sizes and symmetric difference size."""
        return 100 * (sizes - diff_sizes) >= self.percent * (sizes + diff_sizes)


def iter_shingle_sets(
    texts: pa.Array, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield the hashes of each text's distinct shingles."""
    words = HashedWords.split(pc.ascii_lower(texts))
    for hashes in np.split(words.hashes, words.bounds[1:-1]):
        yield _dedupe_sorted(
            mix64(hash_ngrams(hashes, min(similarity.shingle_words, len(hashes))))
        )


def compute_minhash_sketches(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[list[int], list[np.ndarray], list[bytes]]:
    """Return each text's shingle set size, band keys and parity bitmap. An empty set has no band keys."""
    num_bands = similarity.bands
    band_rows = similarity.band_rows
    weights = mix64(np.arange(1, num_bands * band_rows + 1)) | 1
    sizes, band_keys, bitmaps = [], [], []
    for shingles in iter_shingle_sets(texts, similarity):
        values = (
            minhash_signature(shingles, num_bands * band_rows) + np.uint64(1)
        ) * weights
        sizes.append(len(shingles))
        band_keys.append(
            values.reshape(num_bands, band_rows).sum(axis=1).view(np.int64)
            if len(shingles)
            else []
        )
        bitmaps.append(parity_bitmap(shingles))
    return sizes, band_keys, bitmaps


def minhash_signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """Compute the signature: value `k` is the set's minimum under the first permutation, then the second shifted by `k`."""
    first_perm, shifted_perms = _permutations(length)
    slots = first_perm[shingles % SLOTS]
    signature = np.full(length, SLOTS, np.uint32)
    for start in range(0, len(slots), _SHINGLES_PER_STEP):
        np.minimum(
            signature,
            shifted_perms[slots[start : start + _SHINGLES_PER_STEP]].min(axis=0),
            out=signature,
        )
    return signature


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Flip one bit per shingle. Two bitmaps' Hamming distance is a lower bound on their sets' symmetric difference."""
    num_bits = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount(
        (shingles >> 32 & num_bits - 1).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


class BitmapFilter:
    """Rejects pairs whose sizes or parity bitmaps prove them too dissimilar. Produces no false negatives."""

    def __init__(
        self, similarity: SimilarityConfig, sizes: np.ndarray, bitmaps: list[bytes]
    ):
        self.similarity, self.sizes = similarity, sizes
        self.bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
        self.widths = np.array([len(bitmap) for bitmap in self.bitmaps])
        self.folds = {}

    def __call__(self, member: int, others: np.ndarray) -> np.ndarray:
        size = self.sizes[member]
        sizes = self.sizes[others]
        is_candidate = self.similarity.admits(sizes + size, abs(sizes - size))
        candidates = others[is_candidate]
        if len(candidates):
            rows, folded = self._folded(
                min(self.widths[member], self.widths[candidates].min())
            )
            distances = np.bitwise_count(
                folded[rows[candidates]] ^ folded[rows[member]]
            ).sum(axis=1, dtype=np.int64)
            is_candidate[is_candidate] = self.similarity.admits(
                self.sizes[candidates] + size, distances
            )
        return is_candidate

    def _folded(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's row index and the bitmaps comparable at `width`, XOR-folded to that width."""
        if width not in self.folds:
            max_size = (
                64
                * width
                / _PARITY_BITS_PER_SHINGLE
                * (100 / self.similarity.percent) ** 2
            )
            is_comparable = (self.widths >= width) & (self.sizes <= max_size + 1)
            folded = [
                np.bitwise_xor.reduce(self.bitmaps[idx].reshape(-1, width))
                for idx in np.flatnonzero(is_comparable)
            ]
            self.folds[width] = np.cumsum(is_comparable) - 1, np.array(folded)
        return self.folds[width]


class JaccardVerifier:
    """Verifies pairs by the exact Jaccard index of their full shingle sets, comparing words rather than hashes."""

    def __init__(self, similarity: SimilarityConfig, _: np.ndarray, texts: list[bytes]):
        self.similarity = similarity
        words = Words.split(pc.ascii_lower(pa.array(texts, pa.string())))
        width = similarity.shingle_words
        padded = np.insert(words.ids, np.repeat(words.bounds[1:], width - 1), -1)
        counts = np.maximum(words.lengths - width + 1, 1)
        starts = ranges(
            words.bounds[:-1] + (width - 1) * np.arange(len(counts)), counts
        )
        shingle_buffer = pa.py_buffer(sliding_window_view(padded, width)[starts])
        encoded = pc.dictionary_encode(
            pa.Array.from_buffers(
                pa.binary(4 * width), len(starts), [None, shingle_buffer]
            )
        )
        self.sets = [
            _dedupe_sorted(ids)
            for ids in np.split(
                encoded.indices.to_numpy(), lengths_to_offsets(counts)[1:-1]
            )
        ]
        self.sizes = np.array([len(ids) for ids in self.sets])
        self.marked = np.zeros(len(encoded.dictionary), bool)

    @cached_property
    def _sieve(self) -> BitmapFilter:
        return BitmapFilter(
            self.similarity,
            self.sizes,
            [parity_bitmap(mix64(ids)) for ids in self.sets],
        )

    def __call__(self, member: int, others: np.ndarray) -> np.ndarray:
        is_match = self._sieve(member, others) if len(others) > 1 else np.ones(1, bool)
        candidates = others[is_match]
        if len(candidates):
            self.marked[self.sets[member]] = True
            is_shared = self.marked[
                np.concatenate([self.sets[other] for other in candidates])
            ]
            self.marked[self.sets[member]] = False
            sizes = self.sizes[candidates] + self.sizes[member]
            is_match[is_match] = self.similarity.admits(
                sizes,
                sizes - 2 * sums(is_shared, lengths_to_offsets(self.sizes[candidates])),
            )
        return is_match


@lru_cache(maxsize=2)
def _permutations(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose row `i` holds the images of `i` under all shifts of the second."""
    first, second = (
        np.argsort(mix64(np.arange(SLOTS) + salt)).astype(np.uint32)
        for salt in (SLOTS, 2 * SLOTS)
    )
    return first, sliding_window_view(np.append(second, second[: length - 1]), length)


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]
