"""Compute exact token counts for every prefix of a text, using dynamic programming over a BPE vocabulary.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding of its own text
(van Antwerpen and Neubeck, 2024). Of all pieces that end a prefix, only one can therefore follow the last piece of the
preceding text, and the prefix has one more token than that text. Full texts are never encoded; the tokenizer is only
called on pairs of pieces.

Texts are split into *chunks*, mostly words, at boundaries that no piece can span. Each chunk's counts are computed once
and cached.
"""

import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise, permutations
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from acclaim.llm.batches import (
    strings_to_bytes,
    lengths_to_offsets,
    from_bytes,
    offsets_to_segment_ids,
    ranges,
)
from acclaim.llm.tokenizing import splits_on_word_boundaries

REMEMBERED_CHARS = 1 << 22
REMEMBERED_PAIRS = 1 << 20

# The symbol for a space in a SentencePiece vocabulary.
_SPACE_SYMBOL = "▁"
# An out-of-vocabulary character that separates a pair from the space the tokenizer prepends to every text.
_SEPARATOR = "\n"
# Synthetic text that yields different counts if a model normalises, strips spaces or lacks byte fallback.
_PROBE_TEXT = "  Unremarkable   internationalisation, ﬁ Ⅻ 1234\t𒀀\n"
# The byte-level pre-tokenizer always splits between a visible character and a space, regardless of what follows.
_SAFE_SPLIT_PATTERN = re.compile(r"(?= )(?<=[\w!-~])")
# Characters of lookahead the pre-tokenizer needs to determine a word's start and type.
_UNSTABLE_CHARS = 2


@dataclass(frozen=True)
class PrefixCounts:
    """Prefix token counts for concatenated texts, stored as per-character deltas (`steps`), which may be negative."""

    steps: np.ndarray
    bounds: np.ndarray

    @classmethod
    def load(cls, serialized: pa.Array) -> "PrefixCounts":
        """Deserialize the output of `dump`. Nulls are treated as empty texts."""
        data, offsets = strings_to_bytes(serialized.fill_null(b""))
        return cls(data.view(np.int8), offsets)

    def dump(self) -> pa.Array:
        """Serialize each text's deltas as one signed byte per character."""
        return from_bytes(self.steps, self.bounds)

    @property
    def totals(self) -> np.ndarray:
        """The total token count of each text."""
        return np.diff(self._running[self.bounds])

    def tokens_in(self, chars: np.ndarray | int) -> np.ndarray:
        """Return the token count of each text when truncated to `chars` characters."""
        starts = self.bounds[:-1]
        return (
            self._running[starts + np.clip(chars, 0, np.diff(self.bounds))]
            - self._running[starts]
        )

    def longest_within(self, max_tokens: np.ndarray | int) -> np.ndarray:
        """Return the character length of each text's longest prefix within `max_tokens`. Shorter ones may exceed it."""
        starts = self.bounds[:-1]
        text_indices = offsets_to_segment_ids(self.bounds)
        counts = self._running[1:] - self._running[starts][text_indices]
        ends = np.append(
            0,
            np.flatnonzero(
                counts <= np.broadcast_to(max_tokens, len(starts))[text_indices]
            )
            + 1,
        )
        return np.maximum(
            ends[np.searchsorted(ends, self.bounds[1:], "right") - 1] - starts, 0
        )

    @cached_property
    def _running(self) -> np.ndarray:
        return lengths_to_offsets(self.steps)


class _BpePrefixSolver:
    """Dynamic programming solver over `pieces`. `encode` is only called on the text of one or two pieces."""

    def __init__(self, pieces: dict[int, str], encode: Callable[[str], list[int]]):
        self._pieces = pieces
        self._encode = encode
        self._tried = []
        # Caches whether each piece can follow each predecessor checked so far. None marks the start of a chunk.
        self._follows: dict[int, dict[int | None, bool]] = {
            piece_id: {} for piece_id in pieces
        }
        self._matcher = ahocorasick.Automaton()
        for piece_id, piece in pieces.items():
            self._matcher.add_word(
                piece, (piece_id, len(piece), self._follows[piece_id])
            )
        self._matcher.make_automaton()

    def counts(self, symbols: str) -> list[int]:
        """Return the token count of each prefix, from the empty prefix up to the first out-of-vocabulary symbol."""
        if len(self._tried) > REMEMBERED_PAIRS:
            while self._tried:
                self._follows[self._tried.pop()].clear()
        last_piece_ids, counts = [None], [0]
        for end, (piece_id, length, pair_cache) in self._matcher.iter(symbols):
            if len(counts) == end + 1:
                prev_id = last_piece_ids[-length]
                is_compatible = pair_cache.get(prev_id)
                if is_compatible is None:
                    is_compatible = pair_cache[prev_id] = self._stay_apart(
                        prev_id, piece_id
                    )
                if is_compatible:
                    last_piece_ids.append(piece_id)
                    counts.append(counts[-length] + 1)
        return counts

    def _stay_apart(self, prev_id: int | None, piece_id: int) -> bool:
        """Return whether the text of two pieces, or of a single initial piece, encodes to exactly those pieces."""
        self._tried.append(piece_id)
        if prev_id is None:
            return self._encode(self._pieces[piece_id]) == [piece_id]
        return self._encode(self._pieces[prev_id] + self._pieces[piece_id]) == [
            prev_id,
            piece_id,
        ]


class _ChunkStepCache(dict):
    """Cache of token count deltas for recent chunks. Misses are computed with `count_fn`."""

    def __init__(self, count_fn: Callable[[str], list[int]]):
        self._counts, self._chars = count_fn, 0

    def __missing__(self, chunk: str) -> bytes:
        if self._chars > REMEMBERED_CHARS:
            self.clear()
            self._chars = 0
        counts = self._counts(chunk)
        self[chunk] = deltas = array("b", map(sub, counts[1:], counts)).tobytes()
        self._chars += len(chunk)
        return deltas


class PrefixCounter:
    """Prefix token counter for SentencePiece BPE models with byte fallback and no normalisation. Rejects others."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_SYMBOL, " ")
            for piece_id in regular_ids
        }
        num_separator_tokens = len(model.encode(_SEPARATOR))
        self._chains = _BpePrefixSolver(
            pieces, lambda text: model.encode(_SEPARATOR + text)[num_separator_tokens:]
        )
        self._tables = _ChunkStepCache(self._counts)

        bigrams = np.array(
            [pair for piece in pieces.values() for pair in pairwise(map(ord, piece))],
            int,
        )
        alphabet = np.unique(bigrams)
        self._letter_of = np.zeros(0x110000, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joined = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._joined[tuple(self._letter_of[bigrams.reshape(-1, 2).T])] = True

        expected = [
            len(model.encode(_PROBE_TEXT[:end]))
            for end in range(1, len(_PROBE_TEXT) + 1)
        ]
        if (
            self._letter_of[ord(_SEPARATOR)]
            or np.cumsum(self.count(pa.array([_PROBE_TEXT])).steps).tolist() != expected
        ):
            raise ValueError(
                f"{path} is no BPE model with byte fallback and without normalisation."
            )

    def count(self, texts: pa.Array) -> PrefixCounts:
        """Compute prefix token counts for `texts`, which must not contain nulls."""
        concatenated = "".join(f" {text}" for text in texts.to_pylist()).replace(
            _SPACE_SYMBOL, " "
        )
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        added_spaces = offsets[:-1] + np.arange(len(texts))
        char_ids = self._letter_of.take(
            np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
        )
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            char_ids[:-1] * len(self._joined) + char_ids[1:]
        )
        is_boundary[added_spaces] = True

        data = np.frombuffer(f"{concatenated} ".encode(), np.uint8)
        chunks = pc.dictionary_encode(
            from_bytes(
                data, np.flatnonzero(data & 0xC0 != 0x80)[is_boundary], pa.string()
            )
        )
        chunk_deltas, starts = strings_to_bytes(
            pa.array(
                [self._tables[chunk] for chunk in chunks.dictionary.to_pylist()],
                pa.binary(),
            )
        )
        chunk_ids = chunks.indices.to_numpy()
        deltas = chunk_deltas.view(np.int8).take(
            ranges(starts[chunk_ids], np.diff(starts)[chunk_ids])
        )

        # The prepended space is counted with a text's first character, and is not counted for an empty text.
        first_chars = added_spaces[np.diff(offsets) > 0] + 1
        deltas[first_chars] += deltas[first_chars - 1]
        return PrefixCounts(np.delete(deltas, added_spaces), offsets)

    def _counts(self, chunk: str) -> list[int]:
        """Return a chunk's prefix counts. An out-of-vocabulary character is its own chunk, with one token per byte."""
        counts = self._chains.counts(chunk)
        for char in chunk[len(counts) - 1 :]:
            counts.append(counts[-1] + len(char.encode()))
        return counts


class BytePrefixCounter:
    """Prefix token counter for lossless byte-level BPE files from the `tokenizers` library. Rejects others.

    As in that library, an added token's string counts as a single token once it is complete.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        model = tokenizer.model
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if not splits_on_word_boundaries(tokenizer) or any(
            inner in outer for inner, outer in permutations(added_tokens, 2)
        ):
            raise ValueError(
                f"{path} is no byte-level BPE without normalisation and with distinct added tokens."
            )
        pieces = {
            piece_id: piece
            for piece, piece_id in tokenizer.get_vocab(with_added_tokens=False).items()
        }
        self._chains = _BpePrefixSolver(
            pieces, lambda symbols: [token.id for token in model.tokenize(symbols)]
        )
        self._tables = _ChunkStepCache(self._counts)
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )

    def count(self, texts: pa.Array) -> PrefixCounts:
        """Compute prefix token counts for `texts`, which must not contain nulls."""
        return PrefixCounts.load(
            pa.array(
                [b"".join(self._stretches(text)) for text in texts.to_pylist()],
                pa.binary(),
            )
        )

    def _stretches(self, text: str) -> Iterator[bytes]:
        """Yield the deltas up to each added token, whose last character cancels the plain-text count of its others."""
        *parts, tail = self._added.split(text)
        for preceding_text, token in zip(parts[::2], parts[1::2]):
            deltas = self._steps(preceding_text + token[:-1])
            yield deltas + array(
                "b", [1 - sum(array("b", deltas[len(preceding_text) :]))]
            ).tobytes()
        yield self._steps(tail)

    def _steps(self, text: str) -> bytes:
        return b"".join(
            [self._tables[chunk] for chunk in _SAFE_SPLIT_PATTERN.split(text)]
        )

    def _counts(self, chunk: str) -> list[int]:
        """Count word by word. A prefix that ends early in a word may pre-tokenize differently, e.g. "  " and "'r"."""
        counts = [0]
        prev_start = 0
        running_totals = [0, 0]
        for symbols, (start, end) in self._words(chunk):
            counts_by_byte, char_sizes = self._chains.counts(symbols), (
                len(char.encode()) for char in chunk[start:end]
            )
            counts += [
                running_totals[-1] + counts_by_byte[byte_offset]
                for byte_offset in accumulate(char_sizes)
            ]
            if start or chunk[0] == "'":
                for prefix_end in range(
                    start + 1, min(start + _UNSTABLE_CHARS, end) + 1
                ):
                    words = self._words(chunk[prev_start:prefix_end])
                    counts[prefix_end] = running_totals[-2] + sum(
                        self._chains.counts(word)[-1] for word, _ in words
                    )
            prev_start = start
            running_totals.append(running_totals[-1] + counts_by_byte[-1])
        return counts


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounter | BytePrefixCounter:
    """Return a per-process cached counter for a `tokenizers` `.json` file, or otherwise for a SentencePiece model."""
    return BytePrefixCounter(path) if path.endswith(".json") else PrefixCounter(path)
