"""Executor-side logic for exact BM25 search over a sharded inverted index. `packing` runs it on Spark.

Each query batch is scored against every shard using all of its terms. Shards store only counts and the queries carry
the IDF of their terms, so every score uses exact corpus-wide statistics.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from acclaim.llm.batches import (
    strings_to_bytes,
    lengths_to_offsets,
    from_bytes,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    sums,
)
from acclaim.llm.words import HashedWords

# A document id packs the position within the shard above the shard id, so tie-breaking does not favour any shard.
POSITION_BITS = 18
SHARD_BITS = 63 - POSITION_BITS
# A hit holds the `query` index within its batch and the matched document's score, id and remaining tokens (`left`).
# A hit with no tokens is a *truncation marker*: a task's list was cut off there, so lower-ranked hits may be missing.
HIT_DTYPE = np.dtype([("query", "u2"), ("score", "f4"), ("doc", "i8"), ("left", "u4")])

_CELLS = 1 << 20
_PAIRS = 1 << 20
# A term that matches more than this fraction of all query-document pairs is cheaper to score by matrix multiplication.
_DENSE_THRESHOLD = 1 / 100
_DENSE_TERMS = 768


@dataclass(frozen=True)
class RetrievalConfig:
    """BM25 parameters and the shard size, which bounds memory use without limiting the search."""

    k1: float = 1.2
    b: float = 0.75
    shard_bytes: int = 4 << 20


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring for a corpus with the given total numbers of `documents` and `words`."""

    retrieval: RetrievalConfig
    documents: int
    words: int

    def gains(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Return each term's maximum score contribution, IDF * (k1 + 1), which is always positive."""
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5)) * (
            self.retrieval.k1 + 1
        )

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization per document: the term frequency that yields half the maximum score."""
        relative_lengths = lengths * (self.documents / max(self.words, 1))
        return self.retrieval.k1 * (
            1 - self.retrieval.b + self.retrieval.b * relative_lengths
        )


class QueryBatch:
    """A batch of `size` queries, indexed by term.

    Query `query_ids[i]` contains the term `query_terms[i]`. `terms` is a sorted subset of those terms, with document
    frequencies `doc_freqs`. The remaining terms occur in no other document and cannot contribute to a score.
    """

    def __init__(
        self,
        size: int,
        query_ids: np.ndarray,
        query_terms: np.ndarray,
        terms: np.ndarray,
        doc_freqs: np.ndarray,
        bm25: Bm25,
    ):
        order = np.argsort(query_terms)
        starts, ends = (
            np.searchsorted(query_terms[order], terms, side)
            for side in ("left", "right")
        )
        self.size = size
        self.bm25 = bm25
        self.terms = terms
        self.counts = ends - starts
        self.gains = bm25.gains(doc_freqs)
        self.askers = query_ids[order[ranges(starts, self.counts)]].astype(
            HIT_DTYPE["query"]
        )
        densities = self.counts / size * doc_freqs / bm25.documents
        densest_terms = np.argsort(-densities, kind="stable")[:_DENSE_TERMS]
        self.dense = densest_terms[densities[densest_terms] > _DENSE_THRESHOLD]
        self.slots = np.full(len(terms), -1, np.int16)
        self.slots[self.dense] = np.arange(len(self.dense))

    @cached_property
    def matrix(self) -> np.ndarray:
        """The term-query indicator matrix, with one row per `dense` term and 1 for each query that contains it."""
        matrix = np.zeros((len(self.dense), self.size), np.float32)
        matrix[
            offsets_to_segment_ids(lengths_to_offsets(self.counts[self.dense])),
            self.askers_of(self.dense),
        ] = 1
        return matrix

    def askers_of(self, term_indices: np.ndarray) -> np.ndarray:
        """Return the ids of the queries that contain each term in `term_indices`, concatenated in that order."""
        return strings_to_bytes(self._lists.take(term_indices))[0].view(
            self.askers.dtype
        )

    @cached_property
    def _lists(self) -> pa.Array:
        """Each term's query ids as one binary value, which Arrow copies much faster than NumPy gathers elements."""
        return from_bytes(self.askers, lengths_to_offsets(self.counts)).cast(
            pa.large_binary()
        )


@dataclass(frozen=True)
class InvertedIndex:
    """The inverted index of one shard.

    `terms` is sorted and `holders` gives each term's document frequency. `docs` and `counts` hold the postings
    (document position and term frequency), and `lengths` holds the document lengths.
    """

    terms: np.ndarray
    holders: np.ndarray
    docs: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: HashedWords) -> "InvertedIndex":
        """Build an index from hashed texts. A term is a word hash's upper bits, with the same width in every shard."""
        reserved_bits = POSITION_BITS + 1
        terms, docs, term_freqs = HashedWords(
            words.hashes >> reserved_bits << reserved_bits, words.bounds
        ).postings()
        term_offsets = find_run_offsets(terms)
        distinct_terms = (terms[term_offsets[:-1]] >> reserved_bits).view(np.int64)
        return cls(
            distinct_terms,
            *map(narrow, (np.diff(term_offsets), docs, term_freqs, words.lengths))
        )

    @classmethod
    def load(cls, data: bytes) -> "InvertedIndex":
        """Deserialize an index written by `dump`."""
        return cls(*deserialize_arrays(data))

    def dump(self) -> bytes:
        """Serialize the index to bytes."""
        return serialize_arrays(*vars(self).values())

    def only(self, doc_mask: np.ndarray) -> "InvertedIndex":
        """Return the index filtered to the documents in `doc_mask`, preserving their positions."""
        posting_mask = doc_mask.take(self.docs)
        doc_freqs = sums(posting_mask, lengths_to_offsets(self.holders)).astype(
            self.holders.dtype
        )
        term_indices = np.flatnonzero(doc_freqs)
        postings = np.flatnonzero(posting_mask)
        return InvertedIndex(
            self.terms[term_indices],
            doc_freqs[term_indices],
            self.docs[postings],
            self.counts[postings],
            self.lengths,
        )

    def scores(
        self, queries: QueryBatch, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Score the documents at ascending `positions`, yielding chunks of (positions, document-by-query scores)."""
        rows, terms, weights = self._asked_postings(queries, positions)
        chunk_size = max(1, _CELLS // max(queries.size, len(queries.dense)))
        for chunk_start in range(0, len(positions), chunk_size):
            chunk_postings = np.arange(
                *np.searchsorted(rows, [chunk_start, chunk_start + chunk_size])
            )
            chunk_positions = positions[chunk_start : chunk_start + chunk_size]
            is_dense = queries.slots[terms[chunk_postings]] >= 0
            dense_postings = chunk_postings[is_dense]
            sparse_postings = chunk_postings[~is_dense]
            dense_weights = np.zeros(
                (len(chunk_positions), len(queries.dense)), np.float32
            )
            dense_weights[
                rows[dense_postings] - chunk_start, queries.slots[terms[dense_postings]]
            ] = weights[dense_postings]
            scores = dense_weights @ queries.matrix
            for start, end in pairwise(
                find_run_offsets(
                    np.cumsum(queries.counts[terms[sparse_postings]]) // _PAIRS
                )
            ):
                batch = sparse_postings[start:end]
                _add_postings(
                    scores,
                    queries,
                    rows[batch] - chunk_start,
                    terms[batch],
                    weights[batch],
                )
            yield chunk_positions, scores

    def _asked_postings(
        self, queries: QueryBatch, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each matching posting's index in `positions`, query term index and weight, sorted by document."""
        query_term_indices = np.searchsorted(queries.terms, self.terms)
        matched_terms = np.flatnonzero(
            np.append(queries.terms, -1)[query_term_indices] == self.terms
        )
        doc_freqs = self.holders[matched_terms].astype(np.int64)
        doc_to_row = np.full(len(self.lengths), -1)
        doc_to_row[positions] = np.arange(len(positions))
        postings = ranges(lengths_to_offsets(self.holders)[matched_terms], doc_freqs)
        docs = self.docs[postings]
        order = np.argsort(docs, kind="stable")
        order = order[doc_to_row.take(docs[order]) >= 0]
        docs = docs[order]
        term_freqs = self.counts[postings[order]]
        terms = np.repeat(query_term_indices[matched_terms], doc_freqs)[order]
        weights = (
            queries.gains[terms]
            * term_freqs
            / (term_freqs + queries.bm25.damping(self.lengths).take(docs))
        )
        return doc_to_row.take(docs), terms, weights.astype(np.float32)


class TopKHits:
    """Accumulates the top `depth` hits for each query. Ties are broken by the smaller document id."""

    def __init__(self, n_queries: int, depth: int):
        self._depth = depth
        self._parts = [np.zeros(0, HIT_DTYPE)]
        # The lowest-ranked hit of each full top-k list, which a new hit must outrank.
        self._least_scores = np.full(n_queries, -1, np.float32)
        self._least_docs = np.zeros(n_queries, np.int64)

    def search(
        self,
        queries: QueryBatch,
        shard_id: int,
        index: InvertedIndex,
        remaining_tokens: np.ndarray,
    ) -> None:
        """Score a shard's documents that have tokens remaining, and add the hits that could enter the top k."""
        for positions, scores in index.scores(
            queries, np.flatnonzero(remaining_tokens)
        ):
            doc_ids = positions << SHARD_BITS | shard_id
            thresholds = np.where(
                doc_ids[0] < self._least_docs,
                np.nextafter(self._least_scores, -1),
                self._least_scores,
            )
            if len(scores) > self._depth and (thresholds < 0).all():
                thresholds = np.nextafter(
                    np.partition(scores, -self._depth, axis=0)[-self._depth], -1
                )
            flat_indices = np.flatnonzero(scores > thresholds)
            rows = flat_indices // queries.size
            hits = np.empty(len(flat_indices), HIT_DTYPE)
            hits["query"], hits["score"] = (
                flat_indices - rows * queries.size,
                scores.take(flat_indices),
            )
            hits["doc"], hits["left"] = doc_ids[rows], remaining_tokens[positions][rows]
            self.add(hits)

    def add(self, hits: np.ndarray) -> None:
        """Buffer hits, pruning to the top k when the buffer grows too large."""
        self._parts.append(hits)
        if sum(map(len, self._parts)) >= 1.5 * self._depth * len(self._least_docs):
            self.best()

    def best(self) -> np.ndarray:
        """Prune the buffer to the top k hits per query and return them, unsorted."""
        hits = np.concatenate([part.view(np.uint8) for part in self._parts]).view(
            HIT_DTYPE
        )
        query_ids = hits["query"].astype(np.int64)
        keys = query_ids << 32 | 0x7FFFFFFF - hits["score"].view(np.int32)
        sorted_keys = np.append(np.sort(keys), np.iinfo(np.int64).max)
        query_offsets = np.searchsorted(
            sorted_keys, np.arange(len(self._least_docs) + 1) << 32
        )
        cutoff_keys = sorted_keys[
            np.where(
                np.diff(query_offsets) >= self._depth,
                query_offsets[:-1] + self._depth - 1,
                -1,
            )
        ]
        tie_slots = (
            query_offsets[:-1] + self._depth - np.searchsorted(sorted_keys, cutoff_keys)
        )
        keys -= cutoff_keys[query_ids]
        tied = np.flatnonzero(keys == 0)
        tied = tied[np.lexsort((hits["doc"][tied], query_ids[tied]))]
        remaining_slots = tie_slots[query_ids[tied]] - (
            np.arange(len(tied)) - np.searchsorted(query_ids[tied], query_ids[tied])
        )
        cutoff_hits = hits[tied[remaining_slots == 1]]
        (
            self._least_scores[cutoff_hits["query"]],
            self._least_docs[cutoff_hits["query"]],
        ) = (cutoff_hits["score"], cutoff_hits["doc"])
        self._parts = [
            hits.take(np.append(np.flatnonzero(keys < 0), tied[remaining_slots > 0]))
        ]
        return self._parts[0]

    def marked(self) -> np.ndarray:
        """Return `best` with each full list's last hit as a truncation marker, for merging into a longer list."""
        hits = self.best().copy()
        query_ids = hits["query"]
        hits["left"][
            (hits["doc"] == self._least_docs[query_ids])
            & (hits["score"] == self._least_scores[query_ids])
        ] = 0
        return hits

    def is_complete(self) -> bool:
        """Return whether the top hits contain no truncation marker, which guarantees that none are missing."""
        return bool(self.best()["left"].all())

    def ranked(self) -> Iterator[np.ndarray]:
        """Yield the top hits of each query in turn, sorted by descending score."""
        hits = self.best()
        hits = hits.take(np.argsort(hits["query"], kind="stable"))
        for start, end in pairwise(
            np.searchsorted(hits["query"], np.arange(len(self._least_docs) + 1))
        ):
            query_hits = hits[start:end]
            yield query_hits.take(np.lexsort((query_hits["doc"], -query_hits["score"])))


def _add_postings(
    scores: np.ndarray,
    queries: QueryBatch,
    rows: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Add each posting's weight to the scores of the queries containing its term, row by row for cache locality."""
    query_counts = queries.counts.take(terms)
    query_ids = queries.askers_of(terms)
    row_offsets = find_run_offsets(rows)
    row_ranges = pairwise(row_offsets.tolist()), pairwise(
        lengths_to_offsets(query_counts)[row_offsets].tolist()
    )
    for row, (start, end), (query_start, query_end) in zip(
        rows[row_offsets[:-1]].tolist(), *row_ranges
    ):
        np.add.at(
            scores[row],
            query_ids[query_start:query_end].astype(np.intp),
            weights[start:end].repeat(query_counts[start:end]),
        )


def get_shard_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Extract the shard id from each document id."""
    return doc_ids & (1 << SHARD_BITS) - 1


def get_shard_positions(doc_ids: np.ndarray) -> np.ndarray:
    """Extract the position within the shard from each document id."""
    return doc_ids >> SHARD_BITS


def narrow(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a single byte string, preserving their dtypes."""
    stream = io.BytesIO()
    for array in arrays:
        np.save(stream, array)
    return stream.getvalue()


def deserialize_arrays(data: bytes) -> Iterator[np.ndarray]:
    """Yield the arrays written by `serialize_arrays`."""
    stream = io.BytesIO(data)
    while stream.tell() < len(data):
        yield np.load(stream)
