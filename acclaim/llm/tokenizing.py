"""Token ids of many texts, from a tokenizer file of the `tokenizers` library.

Most words of a corpus have been seen before. With a byte-level tokenizer, texts are therefore cut where its own
pattern is sure to cut, and only the chunks that this process does not remember are encoded. The ids are exactly those
of encoding each text whole.
"""

import os
import string
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from acclaim.llm.batches import (
    strings_to_bytes,
    lengths_to_offsets,
    from_bytes,
    slice_batches,
    ranges,
)
from acclaim.llm.hashing import MAX_PACKED_BYTES, pack_strings, hash_packed_strings

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_CACHED_CHUNKS = 1 << 20
MAX_CACHED_IDS = 1 << 23

# How a byte-level vocabulary spells a space.
_SPACE_SYMBOL = "Ġ"
# A space and then Latin or Cyrillic letters only, which the tokenizer's pattern leaves in one piece.
_PLAIN_WORD_PATTERN = r"^ [A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# The first UTF-8 bytes of all white space outside ASCII.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_ASCII_LETTERS = np.array([bytes([byte]).isalpha() for byte in range(256)])
_WORDS_PER_STRING = 32
_STRINGS_PER_CALL = 64

EncodedBatch = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(path: str | None = None) -> str:
    """The given path, or the default file in the folder `TOKENIZER_DIR`. Every executor must be able to open it."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def encode_documents(path: str, texts: pa.Array, end_id: int) -> EncodedBatch:
    """The ids of the texts end to end, each followed by `end_id` and no other special token, and their bounds."""
    ids, lengths = [], []
    for part in slice_batches([pa.record_batch({"text": texts})]):
        own, bounds = _get_encoder(path)(part["text"])
        ids.append(np.insert(own.astype(TOKEN_DTYPE), bounds[1:], end_id))
        lengths.append(np.diff(bounds) + 1)
    return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> Callable[[pa.Array], EncodedBatch]:
    # A task owns one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _ChunkEncoder(tokenizer).encode
        if splits_on_word_boundaries(tokenizer)
        else partial(_encode_each, tokenizer)
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBatch:
    portions = (
        texts.slice(first, _STRINGS_PER_CALL).to_pylist()
        for first in range(0, len(texts), _STRINGS_PER_CALL)
    )
    lists = [
        own.ids
        for portion in portions
        for own in tokenizer.encode_batch_fast(portion, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(lists), TOKEN_DTYPE), lengths_to_offsets(
        [len(ids) for ids in lists]
    )


def splits_on_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Whether this is a lossless byte-level BPE in which no token reaches from one word into the next."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout
            or model.ignore_merges
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            tokenizer.decode([own]).isspace()
            for token, own in vocabulary.items()
            if _SPACE_SYMBOL in token[1:]
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added
        )
    )


class _ChunkEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.word_tokenizer = Tokenizer(tokenizer.model)
        self.word_tokenizer.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        vocabulary = tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[list(vocabulary.values())] = [
            token[0] == _SPACE_SYMBOL for token in vocabulary
        ]
        # A space starts a chunk before these bytes, none of which can begin white space or an added token.
        self.follows_cut = np.arange(256) > ord(" ")
        self.follows_cut[_UNICODE_SPACE_LEAD_BYTES] = False
        # These marks start a chunk after a letter.
        marks = set(string.punctuation + "\n")
        for token in tokenizer.get_added_tokens_decoder().values():
            self.follows_cut[token.content.encode()[0]] = False
            marks -= set(token.content)
        self.is_mark = bytes(chr(byte) in marks for byte in range(256))
        # A row of the table has the bytes of a short chunk, and then the start and count of its ids in one number.
        self.table = np.zeros((MAX_CACHED_CHUNKS, 4), np.uint64)
        self.ids = np.zeros(0, np.min_scalar_type(len(self.begins_word)))
        self.used = 0

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, bounds = strings_to_bytes(texts)
        cuts = self._cuts(data, bounds)
        starts, counts = self._look_up(data, cuts)
        return (
            self.ids.take(ranges(starts, counts)),
            lengths_to_offsets(counts)[np.searchsorted(cuts, bounds)],
        )

    def _forget(self, room: int) -> None:
        """Start over, with room for at least that many ids. No text has more ids than bytes."""
        self.table[:], self.used = 0, 0
        self.ids.resize(max(room, MAX_CACHED_IDS), refcheck=False)

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Between texts, before the space in front of a word, and between a letter and a mark."""
        cut = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        cut[spaces] = self.follows_cut.take(data[1:].take(spaces))
        before_marks = np.flatnonzero(
            np.frombuffer(data[1:].tobytes().translate(self.is_mark), bool)
        )
        cut[before_marks + 1] = _ASCII_LETTERS.take(data.take(before_marks))
        cut[bounds] = True
        return np.flatnonzero(cut)

    def _look_up(
        self, data: np.ndarray, cuts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where each chunk's ids are in `ids`. Unknown chunks are encoded, and take over their row of the table."""
        if self.used + len(data) > len(self.ids):
            self._forget(len(data))
        spelling = pack_strings(data, cuts)
        rows = (hash_packed_strings(spelling) & MAX_CACHED_CHUNKS - 1).view(np.int64)
        entries = self.table.take(rows, axis=0)
        unknown = np.flatnonzero(
            np.logical_or.reduce(
                [own != stored for own, stored in zip(spelling, entries.T)]
            )
        )
        distinct = pc.dictionary_encode(
            from_bytes(data, cuts, pa.string()).take(unknown)
        )
        places = self._learn(distinct.dictionary)[distinct.indices.to_numpy()]
        entries[unknown] = np.column_stack(
            [*(own[unknown] for own in spelling), places.view(np.uint64)]
        )
        short = unknown[cuts[unknown + 1] - cuts[unknown] <= MAX_PACKED_BYTES]
        self.table[rows[short]] = entries[short]
        places = entries[:, -1].view(np.int64)
        return places >> 32, places & 0xFFFFFFFF

    def _learn(self, chunks: pa.Array) -> np.ndarray:
        """Append the ids of the chunks. Plain words need no pattern, so several of them are encoded as one string."""
        is_word = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        data, bounds = strings_to_bytes(chunks.filter(is_word))
        strings = from_bytes(
            data, np.append(bounds[:-1:_WORDS_PER_STRING], bounds[-1]), pa.string()
        )
        of_words, _ = _encode_each(self.word_tokenizer, strings)
        of_others, other_bounds = _encode_each(self.tokenizer, chunks.filter(~is_word))
        bounds = self.used + np.append(
            np.flatnonzero(self.begins_word[of_words]), len(of_words) + other_bounds
        )
        self.ids[self.used : bounds[-1]], self.used = (
            np.append(of_words, of_others),
            bounds[-1],
        )
        order = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        return (bounds[:-1] << 32 | np.diff(bounds))[order]
