"""Vectorized tokenization and corpus-level term counts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acclaim.learning.blocks import shared_value
from acclaim.llm.batches import (
    BatchIterator,
    strings_to_bytes,
    lengths_to_offsets,
    from_bytes,
    slice_batches,
    map_partitions,
    offsets_to_segment_ids,
    find_run_offsets,
)
from acclaim.llm.documents import select_id_and_text
from acclaim.llm.hashing import hash_strings

# Scripts written without spaces get one term per character; non-ASCII non-word characters become separators.
_NON_ASCII_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{M}\p{N}\x00-\x7f]"
_ASCII_TERM_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def plain(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace everything except letters and digits with spaces."""
    data, offsets = strings_to_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PATTERN, r" \1 ")
    )
    return from_bytes(
        np.frombuffer(data.tobytes().translate(_ASCII_TERM_TABLE), np.uint8),
        offsets,
        pa.string(),
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as vocabulary indices. Text `i` is `ids[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(token_lists.flatten())
        ids = encoded.indices.to_numpy()
        offsets = token_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
        return cls(
            np.delete(ids, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
            encoded.dictionary,
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


@dataclass(frozen=True)
class HashedWords:
    """A batch of tokenized texts, stored as 64-bit hashes so that no vocabulary is needed."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "HashedWords":
        """Tokenize on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
        return cls(
            np.delete(hash_strings(tokens), empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @classmethod
    def terms(cls, texts: pa.Array) -> "HashedWords":
        """Tokenize into lowercase alphanumeric terms. Large inputs are processed in slices."""
        chunks = [
            cls.split(plain(batch[0]))
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
        hashes = np.concatenate(
            [np.zeros(0, np.uint64), *(chunk.hashes for chunk in chunks)]
        )
        return cls(
            hashes,
            lengths_to_offsets(
                [length for chunk in chunks for length in chunk.lengths.tolist()]
            ),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word, text index and count of each distinct (word, text) pair, sorted by word.

        Words are identified by the upper bits of their hash.
        """
        text_index_mask = np.uint64((1 << len(self.bounds).bit_length()) - 1)
        packed_pairs = np.sort(
            self.hashes & ~text_index_mask
            | offsets_to_segment_ids(self.bounds).view(np.uint64)
        )
        run_offsets = find_run_offsets(packed_pairs)
        unique_pairs = packed_pairs[run_offsets[:-1]]
        return (
            unique_pairs & ~text_index_mask,
            (unique_pairs & text_index_mask).view(np.int64),
            np.diff(run_offsets),
        )


def count_terms(docs: DataFrame, hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the exact corpus frequency of each term in a bounded set of hashes, and the corpus's total term count.

    Counts are pre-aggregated within each partition before the shuffle.
    """
    unique_hashes, inverse_indices = np.unique(
        np.append(hashes, np.uint64(0)), return_inverse=True
    )

    def count_partition(batches: BatchIterator) -> Iterator[list]:
        totals = np.zeros(len(shared_hashes.value) + 1, np.int64)
        for batch in batches:
            terms, counts = np.unique(
                HashedWords.terms(batch["text"]).hashes, return_counts=True
            )
            indices = np.searchsorted(shared_hashes.value, terms, "right") - 1
            is_match = shared_hashes.value[indices] == terms
            totals[indices[is_match]] += counts[is_match]
            totals[-1] += counts.sum()
        yield [np.flatnonzero(totals), totals[totals > 0]]

    with shared_value(docs.sparkSession, unique_hashes) as shared_hashes:
        partial_counts = map_partitions(
            select_id_and_text(docs).select("text"),
            count_partition,
            "place long, count long",
        )
        term_counts = partial_counts.groupBy("place").agg(F.sum("count")).toArrow()
    totals = np.zeros(len(unique_hashes) + 1, np.int64)
    totals[term_counts[0].to_numpy()] = term_counts[1].to_numpy()
    return totals[inverse_indices[:-1]], int(totals[-1])
