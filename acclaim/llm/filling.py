"""Fill context windows with each seed document's top unused BM25 neighbours, one batch of seeds per index pass.

All per-document state lives in the shards table: the inverted index and the remaining token counts (`left`).
Each pass broadcasts a batch of seeds, and every task computes their top hits within its shards. The hit lists are
tree-merged, and the final task fills the windows. Pieces placed in recent passes are also broadcast, and tasks
subtract them when reading a shard. Once enough have accumulated, the shards are rewritten to apply them and drop fully
placed documents. The constants below bound seed batches, hit lists and pending pieces regardless of corpus size.

Shards are hash-partitioned, so each task holds a roughly equal share of a seed's top hits and returns only that share
plus a margin. If a task's list is truncated within the merged top hits, the search is retried with longer lists. The
result is therefore exact and independent of the number of cores.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from acclaim.learning.blocks import shared_value
from acclaim.llm.batches import BatchIterator, map_partitions, map_slices, iter_rows
from acclaim.llm.retrieval import (
    HIT_DTYPE,
    SHARD_BITS,
    TopKHits,
    Bm25,
    InvertedIndex,
    QueryBatch,
    get_shard_positions,
    get_shard_ids,
)
from acclaim.runtime import stage_large_rows
from acclaim.scratch import delete_staged_tables, scratch_scope
from acclaim.sizes import size_bound, size_of

# Per-pass budgets: total hits across all seeds, and total query terms (the last seed may exceed the term budget).
PASS_HITS = 1 << 20
TERMS_PER_PASS = 1 << 20
# Minimum number of hits per seed. The depth grows while seeds compete for the same documents, and shrinks otherwise.
LEAST_DEPTH = 128
# Number of per-task hit lists merged at a time.
FAN_IN = 16
# Number of pending pieces that triggers a rewrite of the shards.
PENDING_PIECES = 1 << 17

# `sizes` and `left` hold each document's distinct term count and unplaced token count, `queue` holds the positions of
# the unused documents ordered by size, and `pieces` holds the pieces placed so far.
SHARD_SCHEMA = "shard long, sizes array<long>, left array<long>, queue array<long>, index binary, pieces binary"
# A piece is `length` tokens of a document that had `left` tokens remaining, placed at `offset` in `sequence`.
PIECE_DTYPE = np.dtype(
    [(name, "i8") for name in ("doc", "left", "length", "sequence", "offset")]
)

# Safety margin, in standard deviations, added to the expected share of each task or shard.
_MARGIN_STDDEVS = 3
# Skew allowance: a task may hold this many times the average number of shards.
_UNEVENNESS = 2


@dataclass(frozen=True)
class WindowFiller:
    """Fills windows of `window` tokens.

    `vocabulary` holds the document frequency (`holders`) of each `term` that occurs in more than one document.
    """

    window: int
    bm25: Bm25
    vocabulary: DataFrame

    def place(self, shards: DataFrame, tokens: int, first_sequence: int) -> DataFrame:
        """Place all remaining `tokens` of the staged `shards` (`SHARD_SCHEMA`) and return staged `(shard, pieces)`."""
        input_shards = shards
        sequence = first_sequence
        depth = LEAST_DEPTH
        pending = np.zeros(0, PIECE_DTYPE)
        with scratch_scope() as outer_scope:
            while tokens:
                with scratch_scope(), shared_value(
                    shards.sparkSession, _PendingPlacements(pending)
                ) as pending_bc:
                    seeds = _select_next_seeds(
                        shards, pending_bc, max(1, PASS_HITS // depth)
                    )
                    pass_depth = max(depth, PASS_HITS // len(seeds))
                    pieces, num_deferred = self._fill(
                        shards, pending_bc, seeds, pass_depth, tokens, sequence
                    )
                num_filled, pending = int((pieces["offset"] == 0).sum()), np.append(
                    pending, pieces
                )
                tokens, sequence = (
                    tokens - int(pieces["length"].sum()),
                    sequence + num_filled,
                )
                if len(pending) >= PENDING_PIECES or not tokens:
                    stale_shards, shards, pending = (
                        shards,
                        _with_pieces(shards, pending),
                        np.zeros(0, PIECE_DTYPE),
                    )
                    if stale_shards is not input_shards:
                        delete_staged_tables(stale_shards)
                if 2 * num_deferred > num_filled:
                    depth *= 2
                elif 10 * num_deferred < num_filled:
                    depth = max(depth // 2, LEAST_DEPTH)
            return outer_scope.keep(stage_large_rows(shards.select("shard", "pieces")))

    def _fill(
        self,
        shards: DataFrame,
        pending_bc: Broadcast,
        seeds: pa.Table,
        depth: int,
        tokens: int,
        first: int,
    ) -> tuple[np.ndarray, int]:
        """Fill the seeds' windows, numbering sequences from `first`. Return the pieces and the deferred seed count."""
        merge = partial(_merge_hits, len(seeds), depth)
        window = self.window
        seed_rows = list(zip(seeds["doc"].to_pylist(), seeds["left"].to_pylist()))

        def merge_and_fill(batches: BatchIterator) -> Iterator[list]:
            if (top_hits := merge(batches)).is_complete():
                pieces, num_deferred = fill_windows(
                    seed_rows, top_hits.ranked(), window, tokens, first
                )
                yield [[pieces.tobytes()], [num_deferred]]

        index_df = _coalesce_to_cores(shards.select("shard", "index", "left"))
        results = []
        task_depth = min(
            _share(_UNEVENNESS * depth, index_df.rdd.getNumPartitions()), depth + 1
        )
        with shared_value(
            shards.sparkSession, self._queries(shards, seeds["doc"].to_numpy())
        ) as queries:
            while not results:
                lists = _tree_merge_hits(
                    stage_large_rows(
                        _search_shards(index_df, pending_bc, queries, task_depth)
                    ),
                    merge,
                )
                results = map_partitions(
                    lists.coalesce(1), merge_and_fill, "pieces binary, postponed long"
                ).collect()
                task_depth = min(4 * task_depth, depth + 1)
        return np.frombuffer(results[0].pieces, PIECE_DTYPE), results[0].postponed

    def _queries(self, shards: DataFrame, seeds: np.ndarray) -> QueryBatch:
        """Build one query per seed from its indexed terms and their document frequencies in the vocabulary."""

        def extract_terms(batches: BatchIterator) -> Iterator[list]:
            for shard, serialised_index in iter_rows(batches):
                if len(
                    seed_idx := np.flatnonzero(get_shard_ids(seeds) == shard.as_py())
                ):
                    index = InvertedIndex.load(serialised_index.as_py())
                    doc_to_query = np.full(len(index.lengths), -1, np.int32)
                    doc_to_query[get_shard_positions(seeds[seed_idx])] = seed_idx
                    index = index.only(doc_to_query >= 0)
                    yield [
                        doc_to_query[index.docs],
                        np.repeat(index.terms, index.holders),
                    ]

        def filter_to_query_terms(batch: pa.RecordBatch) -> list:
            terms = batch["term"].to_numpy()
            return batch.filter(
                terms_bc.value.take(np.searchsorted(terms_bc.value, terms), mode="clip")
                == terms
            ).columns

        terms_df = map_partitions(
            _coalesce_to_cores(shards.select("shard", "index")),
            extract_terms,
            "query int, term long",
        )
        query_ids, query_terms = (
            column.to_numpy() for column in terms_df.toArrow().columns
        )
        with shared_value(
            shards.sparkSession, np.unique(np.append(query_terms, -1))
        ) as terms_bc:
            doc_freqs = (
                map_slices(
                    self.vocabulary, filter_to_query_terms, "term long, holders long"
                )
                .toArrow()
                .sort_by("term")
            )
        return QueryBatch(
            len(seeds),
            query_ids,
            query_terms,
            doc_freqs["term"].to_numpy(),
            doc_freqs["holders"].to_numpy(),
            self.bm25,
        )


class _PendingPlacements:
    """Placed pieces that have not yet been written to the staged shards."""

    def __init__(self, pieces: np.ndarray):
        self._pieces = pieces[np.argsort(get_shard_ids(pieces["doc"]), kind="stable")]

    @cached_property
    def _homes(self) -> np.ndarray:
        return get_shard_ids(self._pieces["doc"])

    def of(self, shard: int) -> np.ndarray:
        """Return a shard's pending pieces in placement order."""
        return self._pieces[slice(*np.searchsorted(self._homes, [shard, shard + 1]))]

    def left(self, shard: int, stored_counts: pa.ListScalar) -> np.ndarray:
        """Return the remaining token count of each document in a shard: `stored_counts` minus the pending pieces."""
        shard_pieces = self.of(shard)
        remaining = stored_counts.values.to_numpy().copy()
        np.subtract.at(
            remaining, get_shard_positions(shard_pieces["doc"]), shard_pieces["length"]
        )
        return remaining


def fill_windows(
    seeds: list[tuple[int, int]],
    ranked_hits: Iterable[np.ndarray],
    window: int,
    tokens: int,
    sequence: int,
) -> tuple[np.ndarray, int]:
    """Greedily fill one window per unused seed `(doc, left)` with its top hits, placing at most `tokens` in total.

    The last hit is truncated to fit, and its remainder stays available. A seed whose available hits can no longer fill
    the window is deferred without consuming any, so that it can be searched again. Returns the pieces, with sequences
    numbered from `sequence`, and the number of deferred seeds.
    """
    remaining = dict(seeds)
    pieces = []
    num_deferred = 0
    for (seed, _), hits in zip(seeds, ranked_hits):
        if not remaining[seed]:
            continue
        neighbours, capacity, window_pieces, offset = (
            hits[hits["doc"] != seed],
            min(window, tokens),
            [],
            0,
        )
        for doc, hit_tokens in chain(
            [(seed, 0)], zip(neighbours["doc"].tolist(), neighbours["left"].tolist())
        ):
            if available := remaining.get(doc, hit_tokens):
                window_pieces.append(
                    (
                        doc,
                        available,
                        min(available, capacity - offset),
                        sequence,
                        offset,
                    )
                )
                offset += available
                if offset >= capacity:
                    break
        if offset < capacity:
            num_deferred += 1
            continue
        remaining.update(
            (doc, available - length) for doc, available, length, _, _ in window_pieces
        )
        pieces += window_pieces
        tokens, sequence = tokens - capacity, sequence + 1
    return np.array(pieces, PIECE_DTYPE), num_deferred


def _search_shards(
    shards: DataFrame, pending_bc: Broadcast, queries: Broadcast, depth: int
) -> DataFrame:
    """Return one row per task, containing the top `depth` `hits` for every query within that task's shards."""

    def search_partition(batches: BatchIterator) -> Iterator[list]:
        top_hits = TopKHits(queries.value.size, depth)
        for shard, index, stored_counts in iter_rows(batches):
            remaining = pending_bc.value.left(shard.as_py(), stored_counts)
            top_hits.search(
                queries.value,
                shard.as_py(),
                InvertedIndex.load(index.as_py()),
                remaining,
            )
        yield [[top_hits.marked().tobytes()]]

    return map_partitions(shards, search_partition, "hits binary")


def _merge_hits(queries: int, depth: int, lists: BatchIterator) -> TopKHits:
    top_hits = TopKHits(queries, depth)
    for (hits,) in iter_rows(lists):
        top_hits.add(np.frombuffer(hits.as_buffer(), HIT_DTYPE))
    return top_hits


def _tree_merge_hits(
    lists: DataFrame, merge: Callable[[BatchIterator], TopKHits]
) -> DataFrame:
    while size_of(lists).rows > FAN_IN:
        coalesced = lists.coalesce(math.ceil(size_of(lists).rows / FAN_IN))
        merged = map_partitions(
            coalesced,
            lambda batches: [[[merge(batches).best().tobytes()]]],
            "hits binary",
        )
        lists = stage_large_rows(merged)
    return lists


def _share(k: int, parts: int) -> int:
    """Estimate how many results each of `parts` random partitions must return to cover the global top `k`, plus one."""
    expected = k / parts
    return min(k, math.ceil(expected + _MARGIN_STDDEVS * (math.sqrt(expected) + 1))) + 1


def _select_next_seeds(
    shards: DataFrame, pending_bc: Broadcast, max_seeds: int
) -> pa.Table:
    """Return `doc` and `left` for the queue heads with the fewest terms, as these have the fewest candidate neighbours."""
    per_shard_limit = _share(max_seeds, size_bound(shards).rows)

    def get_queue_heads(batches: BatchIterator) -> Iterator[list]:
        for shard, sizes, stored_counts, stored_queue in iter_rows(batches):
            remaining = pending_bc.value.left(shard.as_py(), stored_counts)
            queue = stored_queue.values.to_numpy()
            heads = queue[remaining[queue] > 0][:per_shard_limit]
            yield [
                heads << SHARD_BITS | shard.as_py(),
                sizes.values.to_numpy()[heads],
                remaining[heads],
            ]

    queues = _coalesce_to_cores(shards.select("shard", "sizes", "left", "queue"))
    candidates = map_partitions(
        queues, get_queue_heads, "doc long, size long, left long"
    )
    seeds = candidates.orderBy("size", "doc").limit(max_seeds).toArrow()
    return seeds[
        : np.searchsorted(np.cumsum(seeds["size"].to_numpy()), TERMS_PER_PASS) + 1
    ]


def _with_pieces(shards: DataFrame, pieces: np.ndarray) -> DataFrame:
    def update_shards(batches: BatchIterator) -> Iterator[list]:
        for (
            shard,
            sizes,
            stored_counts,
            stored_queue,
            index,
            stored_pieces,
        ) in iter_rows(batches):
            new_pieces = pending_bc.value.of(shard.as_py())
            remaining = pending_bc.value.left(shard.as_py(), stored_counts)
            queue = stored_queue.values.to_numpy()
            pruned_index = (
                InvertedIndex.load(index.as_py()).only(remaining > 0).dump()
                if len(new_pieces)
                else index.as_py()
            )
            yield [
                [shard],
                [sizes],
                [remaining],
                [queue[remaining[queue] > 0]],
                [pruned_index],
                [stored_pieces.as_py() + new_pieces.tobytes()],
            ]

    with shared_value(shards.sparkSession, _PendingPlacements(pieces)) as pending_bc:
        return stage_large_rows(map_partitions(shards, update_shards, SHARD_SCHEMA))


def _coalesce_to_cores(shards: DataFrame) -> DataFrame:
    """Coalesce to at most one task per core, since a task's hit lists are the same size however few shards it reads."""
    return shards.coalesce(shards.sparkSession.sparkContext.defaultParallelism)
