"""Simple-8b encoding of token ids (Anh and Moffat, 2010), with escapes and independently decodable blocks.

The top four bits of each 64-bit word are a selector that specifies how many equal-width values are packed into the
other sixty, least significant bits first. A single rare, large id would widen every value in its word, so large ids
are escaped: a block stores one code per id (`id + 1`, or 0 for an escape), followed by `id - ESCAPE_THRESHOLD` for
each escaped id. Every block starts a new word and no word is padded, so blocks can be decoded separately or together.
"""

import numpy as np

from acclaim.llm.batches import lengths_to_offsets, ranges, sums

# Values per word and bits per value for each of the sixteen selectors.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WORD_DTYPE = np.dtype("<u8")
IDS_PER_BLOCK = 1024
ESCAPE_THRESHOLD = (1 << 15) - 1

_PAYLOAD_BITS = 60


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ids. Return the packed words and the block offsets, ending with the total word count."""
    ids = ids.astype(np.uint32, copy=False)
    is_escaped = ids >= ESCAPE_THRESHOLD
    id_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
    value_offsets = id_offsets + lengths_to_offsets(sums(is_escaped, id_offsets))
    is_code = _locate_codes(value_offsets, len(ids))
    values = np.empty(len(is_code), np.uint32)
    values[is_code], values[~is_code] = (ids + 1) * ~is_escaped, ids[
        is_escaped
    ] - ESCAPE_THRESHOLD
    selectors = _densest_selectors(values, value_offsets)
    word_starts = _find_word_starts(selectors, value_offsets)
    selectors = selectors[word_starts]
    words = selectors.astype(WORD_DTYPE) << _PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors):
        starts = word_starts[word_indices]
        payload = words[word_indices]
        for slot in range(count if width else 0):
            payload |= values[slot:].take(starts).astype(WORD_DTYPE) << slot * width
        words[word_indices] = payload
    return words, np.searchsorted(word_starts, value_offsets)


def decode(words: np.ndarray, offsets: np.ndarray, id_count: int) -> np.ndarray:
    """Decode `id_count` ids from the blocks delimited by `offsets`, any contiguous slice of the `encode` offsets."""
    words = words[offsets[0] : offsets[-1]]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    word_starts = lengths_to_offsets(SELECTOR_COUNTS.take(selectors))
    values = np.zeros(word_starts[-1], np.uint32)
    for word_indices, count, width in _group_by_selector(selectors):
        starts = word_starts[word_indices]
        payload = words[word_indices]
        for slot in range(count if width else 0):
            values[slot:][starts] = (payload >> slot * width & (1 << width) - 1).astype(
                np.uint32
            )
    is_code = _locate_codes(word_starts[offsets - offsets[0]], id_count)
    codes = values[is_code]
    ids = codes - 1
    ids[codes == 0] = values[~is_code] + ESCAPE_THRESHOLD
    return ids


def _locate_codes(value_offsets: np.ndarray, id_count: int) -> np.ndarray:
    """Return a mask over the blocks' values that is true for codes and false for the remainders of escaped ids."""
    code_counts = np.minimum(
        IDS_PER_BLOCK, id_count - IDS_PER_BLOCK * np.arange(len(value_offsets) - 1)
    )
    is_code = np.ones(value_offsets[-1], bool)
    is_code[
        ranges(value_offsets[:-1] + code_counts, np.diff(value_offsets) - code_counts)
    ] = False
    return is_code


def _densest_selectors(values: np.ndarray, value_offsets: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values without crossing a block boundary."""
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    bit_widths = np.frexp(values.astype(np.float32))[1].astype(np.uint8)
    # Maximum bit width of the next `lookahead` values. Block starts get an oversized width so no word crosses them.
    max_next_widths = np.append(bit_widths[1:], np.zeros(SELECTOR_COUNTS[0], np.uint8))
    lookahead = 1
    max_next_widths[value_offsets[1:] - 1] = _PAYLOAD_BITS + 1
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1].tolist(), SELECTOR_WIDTHS[-2::-1].tolist()
    ):
        while (step := min(lookahead, count - 1 - lookahead)) > 0:
            max_next_widths = np.maximum(
                max_next_widths[:-step], max_next_widths[step:]
            )
            lookahead = lookahead + step
        selectors -= np.maximum(bit_widths, max_next_widths[: len(values)]) <= width
    return selectors


def _find_word_starts(selectors: np.ndarray, value_offsets: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, advancing all blocks in lockstep by one word per iteration."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = value_offsets[:-1]
    block_ends = value_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + SELECTOR_COUNTS.take(selectors.take(positions))
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_word_start)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    distinct_selectors = np.flatnonzero(np.bincount(selectors))
    return [
        (
            np.flatnonzero(selectors == selector),
            int(SELECTOR_COUNTS[selector]),
            int(SELECTOR_WIDTHS[selector]),
        )
        for selector in distinct_selectors
    ]
