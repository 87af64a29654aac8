"""NumPy kernels for finding repeated windows: anchor (minimizer) selection and a depth-limited MSD radix sort."""

from functools import lru_cache

import numpy as np

from acclaim.llm.batches import find_run_offsets
from acclaim.llm.hashing import MULTIPLIER

_DIGIT_BYTES = 8
_POSITION_BITS = 20
_WINDOWS_PER_STEP = 1 << 15


def split_runs_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Split the windows of the texts delimited by `offsets` into runs of consecutive windows with the same anchor.

    A window's anchor is its minimizer: the substring of length `anchor_bytes` with the smallest hash, leftmost on
    ties. It depends only on the window's bytes, so equal windows have equal anchors. Returns each run's text index,
    start position in `data`, window count and anchor hash.
    """
    n_windows = max(len(data) - window + 1, 0)
    run_starts = [np.zeros(0, np.int64)]
    anchor_hashes = [np.zeros(0, np.uint64)]
    prev_anchor_position = -1
    for chunk_start in range(0, n_windows, _WINDOWS_PER_STEP):
        hashes = _rolling_hashes(
            data[chunk_start : chunk_start + _WINDOWS_PER_STEP + window - 1],
            anchor_bytes,
        )
        anchor_positions = _sliding_argmin(hashes, window - anchor_bytes + 1)
        change_points = find_run_offsets(anchor_positions)[
            int(chunk_start + anchor_positions[0] == prev_anchor_position) : -1
        ]
        run_starts.append(chunk_start + change_points)
        anchor_hashes.append(hashes[anchor_positions[change_points]])
        prev_anchor_position = chunk_start + anchor_positions[-1]
    run_starts = np.concatenate(run_starts)
    anchor_hashes = np.concatenate(anchor_hashes)

    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    split_points = np.sort(np.concatenate([run_starts, offsets, start_limits]))
    starts = split_points[:-1]
    counts = np.diff(split_points)
    starts = starts[counts > 0]
    counts = counts[counts > 0]
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts < start_limits[text_ids]
    starts = starts[in_bounds]
    return [
        text_ids[in_bounds],
        starts,
        counts[in_bounds],
        anchor_hashes[np.searchsorted(run_starts, starts, side="right") - 1],
    ]


def find_repeated_windows(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, window: int
) -> np.ndarray:
    """Return, in ascending order, the `starts` whose first `window` bytes match another suffix in the same bucket.

    Each pass sorts every group of suffixes by its next eight bytes and drops singleton groups. A group whose members
    all share the digit skips the sort. The groups that remain after the last pass are the repeated windows.
    """
    padded = np.append(data, np.zeros(_DIGIT_BYTES, np.uint8))
    digits = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    suffixes = starts.copy()
    is_group_start = np.zeros(len(starts), bool)
    is_group_start[find_run_offsets(buckets)[:-1]] = True
    for depth in range(0, window, _DIGIT_BYTES):
        digit = digits[depth:].take(suffixes)
        if depth + _DIGIT_BYTES > window:
            digit >>= 8 * (depth + _DIGIT_BYTES - window)
        mismatches = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if len(mismatches):
            group_ids = np.cumsum(is_group_start, dtype=np.int32)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[mismatches]] = True
            indices = np.flatnonzero(needs_sort[group_ids])
            order = indices[np.lexsort((digit[indices], group_ids[indices]))]
            suffixes[indices], digit[indices] = suffixes[order], digit[order]
            is_group_start[1:] |= digit[1:] != digit[:-1]
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        if is_singleton.any():
            suffixes = suffixes[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
    return np.sort(suffixes)


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every substring of `length` bytes, using prefix sums."""
    powers, inverse_powers = _hash_base_powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + 1) * powers[1 : len(data) + 1], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
        : len(data) - length + 1
    ]


@lru_cache
def _hash_base_powers(count: int) -> list[np.ndarray]:
    bases = MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)
    return [
        np.append(np.uint64(1), np.cumprod(np.full(count, base, np.uint64)))
        for base in bases
    ]


def _sliding_argmin(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the position of the leftmost minimum of every `span` consecutive hashes, comparing upper bits only."""
    # Positive floats sort in the same order as their bit patterns, and float minimum is SIMD-vectorized.
    sort_keys = (
        hashes >> _POSITION_BITS + 3 << _POSITION_BITS
        | np.arange(len(hashes), dtype=np.uint64)
        | 1 << 62
    )
    minima = sort_keys.view(np.float64)
    current_span = 1
    while current_span < span:
        step = min(current_span, span - current_span)
        minima = np.minimum(minima[:-step], minima[step:])
        current_span = current_span + step
    return minima.view(np.int64) & (1 << _POSITION_BITS) - 1
