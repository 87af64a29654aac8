"""Unseeded 64-bit hash functions that are deterministic across machines."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from acclaim.llm.batches import strings_to_bytes

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
MULTIPLIER = 0x9E3779B97F4A7C15
_MIX_CONSTANTS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
MAX_PACKED_BYTES = 23

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    data, offsets = strings_to_bytes(strings)
    hashes = hash_packed_strings(pack_strings(data, offsets))
    long_idx = np.flatnonzero(np.diff(offsets) > MAX_PACKED_BYTES)
    hashes[long_idx] = np.fromiter(
        map(xxh3_64_intdigest, strings.take(long_idx).cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    return hashes


def pack_strings(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Pack each string delimited by `offsets` into three uint64 values, losslessly for up to `MAX_PACKED_BYTES` bytes."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    packed = [
        uint64_view[starts] & _BYTE_MASKS.take(lengths, mode="clip"),
        np.zeros(len(starts), np.uint64),
    ]
    packed.append(np.minimum(lengths, MAX_PACKED_BYTES + 1).view(np.uint64) << 56)
    for chunk, chunk_offset in zip(packed[1:], (8, 16)):
        longer_idx = np.flatnonzero(lengths > chunk_offset)
        remaining_bytes = (
            np.minimum(lengths[longer_idx], MAX_PACKED_BYTES) - chunk_offset
        )
        chunk[longer_idx] |= uint64_view[
            starts[longer_idx] + chunk_offset
        ] & _BYTE_MASKS.take(remaining_bytes, mode="clip")
    return packed


def hash_packed_strings(packed: list[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each string packed by `pack_strings`."""
    hashes = np.zeros_like(packed[0])
    for chunk, multiplier in zip(packed, (MULTIPLIER, *_MIX_CONSTANTS)):
        hashes += chunk
        hashes *= np.uint64(multiplier)
        hashes ^= hashes >> 32
        hashes *= np.uint64(MULTIPLIER)
    return hashes ^ hashes >> 29


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for multiplier in _MIX_CONSTANTS:
        values ^= values >> 30
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of `length` hashes, computed by repeated doubling."""
    if len(hashes) < length:
        return hashes[:0]
    ngram_hashes, current_length = hashes, 1
    for bit in f"{length:b}"[1:]:
        ngram_hashes = (
            ngram_hashes[:-current_length]
            * np.uint64(pow(MULTIPLIER, current_length, 1 << 64))
            + ngram_hashes[current_length:]
        )
        current_length *= 2
        if bit == "1":
            ngram_hashes = (
                ngram_hashes[:-1] * np.uint64(MULTIPLIER) + hashes[current_length:]
            )
            current_length += 1
    return ngram_hashes
