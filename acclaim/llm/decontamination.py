"""Detect exact and edited copies of benchmark items in training text, using rare n-gram seeds and alignment scoring.

An n-gram's rarity is estimated from the corpus frequencies of its words rather than from its own count, so an item
that leaked a million times is detected as reliably as one that leaked once. The benchmark is broadcast in blocks of
bounded size. Each block needs one corpus scan to count its words and one to find matches. Neither shuffles any text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from acclaim.llm.alignment import MATCH, align
from acclaim.llm.batches import (
    map_slices,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    sums,
)
from acclaim.llm.documents import filled, select_id_and_text, row_key, filter_by_keys
from acclaim.llm.hashing import MULTIPLIER, hash_ngrams
from acclaim.llm.words import HashedWords, count_terms
from acclaim.operators.skew import salted_join
from acclaim.runtime import stage, union_all

# Approximate size of each broadcast block of the benchmark.
BLOCK_BYTES = 16 << 20

_PREFILTER_BITS = 23
# Smoothing term added to the corpus word total, so that words can be rare even in a small corpus.
_UNSEEN_WORDS = 1 << 18
_PAIR_GAPS = (1, 2)
_LEAK_SCHEMA = "key binary, doc_id long, item_id long, score long, similarity double, start long, stop long"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and leak detection. Words are case-insensitive runs of letters and digits.

    A seed starts at every word of an item. It is the shortest n-gram of at least `shortest_seed` words that carries
    `seed_bits` of information, capped at `longest_seed` words. Evenly spaced edits can break all such n-grams, so a
    pair of words separated by at most one word counts as half a seed if it carries `pair_bits`.

    A seed shared by many items, such as a common question stem, is indexed only for the first `sharing_items` of them
    and for items with no more distinctive seed. A passage is a leak if its alignment score reaches `similarity` times
    the score of a verbatim copy, or the score of `enough_words` verbatim words.
    """

    shortest_seed: int = 3
    longest_seed: int = 8
    seed_bits: float = 30.0
    pair_bits: float = 20.0
    sharing_items: int = 8
    similarity: float = 0.5
    enough_words: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best alignment for each document and each benchmark item `(item_id, text)` it contains.

    `similarity` is `score` as a fraction of a verbatim copy's score, and the matched passage is the document's word
    range `[start, stop)`. Items and documents that are null, empty or shorter than the shortest seed never match.
    Texts are searched in full. Duplicate rows in `docs` are each reported, duplicate benchmark rows are reported once,
    and null ids are preserved. Ties go to the first alignment. The result is empty if either input is empty.
    """
    return _compute_leaks(docs, benchmark, config).drop("key")


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Summarise `find_leaks` for each row of `docs`: a `contaminated` flag, the item count and the most similar item.

    Similarity ties go to the smallest item id. Clean documents have a null `item_id` and a similarity of 0.
    """
    best_match = F.min(struct(-col("similarity"), "item_id", "similarity")).alias(
        "closest"
    )
    item_count = count_distinct(struct("item_id")).alias("items")
    leak_stats = (
        _compute_leaks(docs, benchmark, config)
        .groupBy("key")
        .agg(item_count, best_match)
    )
    doc_keys = stage(
        docs.select(
            row_key(docs).alias("key"), docs["doc_id"].cast("long").alias("doc_id")
        )
    )
    return salted_join(doc_keys, leak_stats, ["key"], "left").select(
        "doc_id",
        col("items").isNotNull().alias("contaminated"),
        coalesce("items", lit(0)).alias("n_items"),
        "closest.item_id",
        coalesce("closest.similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` detects a benchmark item, keeping all columns."""
    return filter_by_keys(
        docs,
        row_key(docs),
        _compute_leaks(docs, benchmark, config).select("key").distinct(),
        "anti",
    )


class _SeedTable:
    """Lookup table from prefix hash to a seed's position in the items' words. Holds one seed type, deduplicated per item."""

    def __init__(
        self,
        prefixes: np.ndarray,
        seeds: np.ndarray,
        items: np.ndarray,
        positions: np.ndarray,
        max_items: int,
    ):
        unique_idx = np.unique(
            [prefixes, seeds, items.view(np.uint64)], return_index=True, axis=1
        )[1]
        items = items[unique_idx]
        bounds = find_run_offsets(prefixes[unique_idx], seeds[unique_idx])
        is_distinctive = np.diff(bounds)[offsets_to_segment_ids(bounds)] <= max_items
        within_limit = (
            np.arange(len(unique_idx)) - bounds[offsets_to_segment_ids(bounds)]
            < max_items
        )
        selected_idx = unique_idx[within_limit | ~np.isin(items, items[is_distinctive])]
        self.heads = prefixes[selected_idx]
        self.places = positions[selected_idx]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `hashes` among the seed prefixes. Return each match's index in `hashes` and its seed position."""
        candidates = np.flatnonzero(self._sieve[hashes >> 64 - _PREFILTER_BITS])
        start, end = (
            np.searchsorted(self.heads, hashes[candidates], side)
            for side in ("left", "right")
        )
        return (
            np.repeat(candidates, end - start),
            self.places[ranges(start, end - start)],
        )

    @cached_property
    def _sieve(self) -> np.ndarray:
        """Prefilter on the high bits of the prefix hashes, which lets most lookups skip the binary search."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.heads >> 64 - _PREFILTER_BITS] = True
        return prefilter


class SeedIndex:
    """Seed index over benchmark items whose `words` occur `counts` times in a corpus of `total` words."""

    def __init__(
        self,
        item_ids: list,
        words: HashedWords,
        counts: np.ndarray,
        total: int,
        config: MatchConfig,
    ):
        self.matching = config
        self.item_ids = item_ids
        self.words = words.hashes
        self.bounds = words.bounds
        all_positions = np.arange(len(self.words))
        item_idx = offsets_to_segment_ids(self.bounds)
        bits = np.log2((total + _UNSEEN_WORDS) / (counts + 1))
        item_ends = self.bounds[1:][item_idx]
        cumulative_bits = np.append(0, np.cumsum(bits))
        lengths = (
            np.searchsorted(cumulative_bits, cumulative_bits[:-1] + config.seed_bits)
            - all_positions
        )
        # Cap at the item length, so that an item containing only common words becomes a single seed.
        lengths = np.minimum(
            lengths, np.minimum(words.lengths[item_idx], config.longest_seed)
        )
        self.lengths = lengths = np.maximum(lengths, config.shortest_seed)
        starts = all_positions[all_positions + lengths <= item_ends]
        seeds = np.zeros(len(starts), np.uint64)
        for length in np.unique(lengths[starts]).tolist():
            seeds[lengths[starts] == length] = hash_ngrams(self.words, length)[
                starts[lengths[starts] == length]
            ]
        prefixes = hash_ngrams(self.words, config.shortest_seed)[starts]
        self.grams = _SeedTable(
            prefixes, seeds, item_idx[starts], starts, config.sharing_items
        )

        starts = np.tile(all_positions, len(_PAIR_GAPS))
        pair_ends = starts + np.repeat(_PAIR_GAPS, len(all_positions))
        is_rare = (pair_ends < item_ends[starts]) & (
            bits[starts] + bits.take(pair_ends, mode="clip") >= config.pair_bits
        )
        starts, pair_hashes = starts[is_rare], _hash_pairs(
            self.words[starts[is_rare]], self.words[pair_ends[is_rare]]
        )
        self.pairs = _SeedTable(
            pair_hashes, pair_hashes, item_idx[starts], starts, config.sharing_items
        )

    def leaks(self, words: HashedWords) -> list[tuple]:
        """Return `(text index, item id, score, similarity, start, stop)` for the best alignment of each leak."""
        hashes, best_matches = words.hashes, {}
        for text_idx, item_idx, start, stop in self._passages(hashes, words.bounds):
            item_words = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
            alignment = align(item_words, hashes[start:stop])
            min_score = MATCH * min(
                self.matching.similarity * len(item_words), self.matching.enough_words
            )
            if (
                alignment.score >= min_score
                and alignment.score > best_matches.get((text_idx, item_idx), (0,))[0]
            ):
                offset = start - words.bounds[text_idx]
                similarity = alignment.score / (MATCH * len(item_words))
                best_matches[text_idx, item_idx] = (
                    alignment.score,
                    similarity,
                    offset + alignment.start,
                    offset + alignment.stop,
                )
        return [
            (text_idx, self.item_ids[item_idx], *match)
            for (text_idx, item_idx), match in best_matches.items()
        ]

    def _hits(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text positions, item positions and weights of seed matches (2 per n-gram, 1 per word pair)."""

        def is_within_text(
            positions: np.ndarray, lengths: np.ndarray | int
        ) -> np.ndarray:
            return (
                positions + lengths
                <= bounds[np.searchsorted(bounds, positions, "right")]
            )

        text_pos, seed_pos = self.grams.find(
            hash_ngrams(hashes, self.matching.shortest_seed)
        )
        is_match = is_within_text(text_pos, self.lengths[seed_pos])
        for offset in range(self.matching.shortest_seed, self.matching.longest_seed):
            to_check = np.flatnonzero(is_match & (self.lengths[seed_pos] > offset))
            is_match[to_check] = (
                hashes[text_pos[to_check] + offset]
                == self.words[seed_pos[to_check] + offset]
            )
        yield text_pos[is_match], seed_pos[is_match], np.full(is_match.sum(), 2)
        for gap in _PAIR_GAPS:
            text_pos, seed_pos = self.pairs.find(
                _hash_pairs(hashes[:-gap], hashes[gap:])
            )
            is_match = is_within_text(text_pos, gap + 1)
            yield text_pos[is_match], seed_pos[is_match], np.full(is_match.sum(), 1)

    def _passages(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[int, int, int, int]]:
        """Return `(text index, item index, start, stop)` for each span whose hits add up to at least one full seed.

        Spans are padded to fit a copy twice as long as the item.
        """
        text_pos, seed_pos, weights = map(
            np.concatenate, zip(*self._hits(hashes, bounds))
        )
        texts, items = (
            np.searchsorted(bounds, text_pos, "right") - 1,
            np.searchsorted(self.bounds, seed_pos, "right") - 1,
        )
        padding = 2 * np.diff(self.bounds)[items]
        starts, stops = np.maximum(text_pos - padding, bounds[texts]), np.minimum(
            text_pos + padding, bounds[texts + 1]
        )
        order = np.lexsort((starts, items))
        texts, items, starts, stops = (
            texts[order],
            items[order],
            starts[order],
            stops[order],
        )
        max_stops = np.maximum.accumulate(items << 32 | stops)
        span_offsets = find_run_offsets(
            texts, items, np.cumsum((items << 32 | starts) > np.roll(max_stops, 1))
        )
        seeded_spans = np.flatnonzero(sums(weights[order], span_offsets) >= 2)
        hit_ranges = zip(span_offsets[seeded_spans], span_offsets[seeded_spans + 1])
        return [
            (texts[first], items[first], starts[first], stops[first:end].max())
            for first, end in hit_ranges
        ]


def _hash_pairs(first_hashes: np.ndarray, second_hashes: np.ndarray) -> np.ndarray:
    return first_hashes * np.uint64(MULTIPLIER) + second_hashes


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Compute and stage the rows of `find_leaks`, including each document's row key."""
    doc_texts = select_id_and_text(docs)
    keyed_docs = doc_texts.withColumn("key", row_key(doc_texts))
    items = benchmark.select(
        benchmark["item_id"].cast("long"), filled(benchmark["text"]).alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 16)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)

    def scan_block(block_id: int) -> DataFrame:
        block_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        block_items = block_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        words = HashedWords.terms(block_items["text"].combine_chunks())
        seed_index = SeedIndex(
            block_items["item_id"].to_pylist(),
            words,
            *count_terms(docs, words.hashes),
            config
        )
        index_bc = docs.sparkSession.sparkContext.broadcast(seed_index)

        def search_batch(batch: pa.RecordBatch) -> list:
            text_idx, *leak_columns = (
                list(zip(*index_bc.value.leaks(HashedWords.terms(batch["text"]))))
                or [()] * 6
            )
            row_idx = pa.array(text_idx, pa.int64())
            return [
                batch["key"].take(row_idx),
                batch["doc_id"].take(row_idx),
                *map(list, leak_columns),
            ]

        leaks = stage(map_slices(keyed_docs, search_batch, _LEAK_SCHEMA))
        index_bc.unpersist()
        return leaks

    return union_all(map(scan_block, range(num_blocks)))
