"""Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_ORIGIN_BITS = 32


class Alignment(NamedTuple):
    """An alignment score and the aligned span `passage[start:stop]`."""

    score: int
    start: int
    stop: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment. The scoring matrix is computed and stored one vectorized row at a time.

    Each cell packs the start position of its alignment into its low bits, which avoids a traceback.
    """
    positions = np.arange(len(passage) + 1)
    gap_penalties = positions * (GAP << _ORIGIN_BITS)
    row, best = positions, Alignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH << _ORIGIN_BITS, MISMATCH << _ORIGIN_BITS
        )
        row = np.maximum(row + (GAP << _ORIGIN_BITS), positions)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        stop = int(row.argmax())
        score, start = divmod(int(row[stop]), 1 << _ORIGIN_BITS)
        if score > best.score:
            best = Alignment(score, start, stop)
    return best
