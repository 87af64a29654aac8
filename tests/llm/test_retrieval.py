"""Test sequence packing against a reference BM25 search. All texts are synthetic."""

import math
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acclaim.llm import filling, packing, retrieval
from acclaim.llm.packing import pack_documents, shared_terms
from acclaim.llm.retrieval import (
    HIT_DTYPE,
    TopKHits,
    Bm25,
    InvertedIndex,
    QueryBatch,
    RetrievalConfig,
)
from acclaim.llm.words import HashedWords
from tests.llm import brute_force
from tests.llm.corpora import documents, prose


def reference_bm25_scores(texts):
    """Return the pairwise BM25 score matrix, with one row per query text and one column per document."""
    term_counts = [Counter(brute_force.terms(text)) for text in texts]
    doc_freqs = Counter(term for doc in term_counts for term in doc)
    avg_doc_length = sum(map(Counter.total, term_counts)) / len(term_counts)

    def score_term(term, doc):
        idf = math.log(
            1 + (len(term_counts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * doc[term]
            * 2.2
            / (doc[term] + 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length))
        )

    return np.array(
        [
            [sum(score_term(term, doc) for term in query) for doc in term_counts]
            for query in term_counts
        ]
    )


def get_verified_greedy_sequences(
    spark, texts, sequence_length, config=RetrievalConfig()
):
    """Pack the texts and return the document IDs in each sequence.

    Asserts that each appended document was the seed's highest-scoring neighbour that still had unpacked tokens.
    """
    chunks = pack_documents(
        documents(spark, enumerate(texts)), sequence_length, 1, retrieval=config
    ).collect()
    chunks.sort(key=lambda chunk: (chunk.sequence_id, chunk.offset))
    scores = reference_bm25_scores(texts)
    remaining_tokens = np.array([len(brute_force.token_ids(text, 1)) for text in texts])
    sequences = [
        list(group) for _, group in groupby(chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence_id, (seed, *neighbours) in enumerate(sequences):
        assert seed.sequence_id == sequence_id
        assert seed.length + sum(chunk.length for chunk in neighbours) == min(
            sequence_length, remaining_tokens.sum()
        )
        remaining_tokens[seed.doc_id] -= seed.length
        for chunk in neighbours:
            assert scores[seed.doc_id, chunk.doc_id] == pytest.approx(
                scores[seed.doc_id, remaining_tokens > 0].max(), rel=1e-5
            )
            assert chunk.length == min(
                remaining_tokens[chunk.doc_id], sequence_length - chunk.offset
            )
            remaining_tokens[chunk.doc_id] -= chunk.length
    assert not remaining_tokens.any()
    return [[chunk.doc_id for chunk in sequence] for sequence in sequences]


def test_finds_best_neighbours_across_shards_with_multistage_merge(spark, monkeypatch):
    monkeypatch.setattr(filling, "FAN_IN", 2)
    texts = [prose(i, 5 + 3 * i, "abc") for i in range(60)] + ["", prose(3, 14, "abc")]
    assert (
        len(
            get_verified_greedy_sequences(
                spark, texts, 256, RetrievalConfig(shard_bytes=1500)
            )
        )
        > 20
    )


def test_retries_search_with_larger_top_k_when_neighbours_are_exhausted(
    spark, monkeypatch
):
    for name, value in {"PASS_HITS": 16, "LEAST_DEPTH": 2}.items():
        monkeypatch.setattr(filling, name, value)
    texts = [prose(i, 5 + i, "abc") for i in range(14)] + ["a b c"] * 7
    assert (
        len(
            get_verified_greedy_sequences(
                spark, texts, 96, RetrievalConfig(shard_bytes=1500)
            )
        )
        > 2
    )


def test_no_neighbour_is_missed_when_per_task_top_k_is_too_small(spark, monkeypatch):
    monkeypatch.setattr(filling, "_UNEVENNESS", 0)
    texts = [prose(i, 30 + i, "abc") for i in range(24)]
    assert (
        len(
            get_verified_greedy_sequences(
                spark, texts, 128, RetrievalConfig(shard_bytes=2000)
            )
        )
        > 10
    )


def test_index_rewrites_wait_for_pending_threshold_and_preserve_sequences(
    spark, monkeypatch
):
    original_rewrite = filling._with_pieces
    batch_sizes = []
    monkeypatch.setattr(
        filling,
        "_with_pieces",
        lambda *args: batch_sizes.append(len(args[1])) or original_rewrite(*args),
    )
    for name, value in {"PASS_HITS": 32, "LEAST_DEPTH": 16}.items():
        monkeypatch.setattr(filling, name, value)
    texts = [prose(i, 20 + i, "abc") for i in range(16)]
    config = RetrievalConfig(shard_bytes=1500)
    sequences = get_verified_greedy_sequences(spark, texts, 128, config)
    assert len(sequences) > 4 and batch_sizes == [sum(map(len, sequences))]
    monkeypatch.setattr(filling, "PENDING_PIECES", 10)
    assert get_verified_greedy_sequences(spark, texts, 128, config) == sequences
    assert len(batch_sizes) > 2 and min(batch_sizes[1:-1]) >= 10


def test_rewrite_stores_each_large_shard_in_a_separate_row_group(spark):
    index_expr = "cast(repeat(sha2(string(id), 256), 20000) AS binary) AS index"
    state_exprs = (
        "array(1L) AS sizes",
        "array(1L) AS left",
        "array(0L) AS queue",
        index_expr,
        "X'' AS pieces",
    )
    shards_df = spark.range(0, 12, 1, 1).selectExpr("id AS shard", *state_exprs)
    (path,) = filling._with_pieces(
        shards_df, np.zeros(0, filling.PIECE_DTYPE)
    ).inputFiles()
    metadata = pq.read_metadata(path)
    assert [metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)] == [
        1
    ] * 12
    assert not any(
        metadata.row_group(0).column(i).is_stats_set
        for i in range(metadata.num_columns)
    )


def test_long_lived_shards_use_zstd_compression(spark, monkeypatch):
    paths = []
    monkeypatch.setattr(
        packing,
        "shared_terms",
        lambda shards_df: paths.extend(shards_df.inputFiles())
        or shared_terms(shards_df),
    )
    pack_documents(documents(spark, [(0, prose(0, 30))]), 64, 1)
    assert [
        pq.read_metadata(path).row_group(0).column(0).compression for path in paths
    ] == ["ZSTD"]


def test_lowest_weight_terms_of_long_seed_affect_ranking(spark):
    high_weight_terms = " ".join(f"heavy{i}" for i in range(70))
    low_weight_terms = "pale faint"
    texts = [
        f"{high_weight_terms} {high_weight_terms} {low_weight_terms}",
        *(
            f"{prefix} {prose(0, 120)}"
            for prefix in ("nothing shared", low_weight_terms, high_weight_terms)
        ),
    ]
    assert get_verified_greedy_sequences(spark, texts, 2048) == [[0, 3, 2, 1]]


@pytest.mark.parametrize("dense_terms", [0, 5, 100])
def test_shard_scores_match_bm25_with_exact_corpus_statistics(
    spark, dense_terms, monkeypatch
):
    for name, value in {
        "_DENSE_TERMS": dense_terms,
        "_CELLS": 50,
        "_PAIRS": 20,
    }.items():
        monkeypatch.setattr(retrieval, name, value)
    texts = [prose(i, 10 + 3 * i, "abc") for i in range(12)]
    query_index, target_index = (
        InvertedIndex.of(HashedWords.terms(pa.array(shard_texts)))
        for shard_texts in (texts[:5], texts[5:])
    )
    term_stats = shared_terms(
        documents(
            spark, [(query_index.dump(),), (target_index.dump(),)], "index binary"
        )
    ).toArrow()
    terms, doc_freqs = (
        column.to_numpy() for column in term_stats.sort_by("term").columns
    )
    bm25 = Bm25(
        RetrievalConfig(), 12, sum(len(brute_force.terms(text)) for text in texts)
    )
    queries = QueryBatch(
        5,
        query_index.docs,
        np.repeat(query_index.terms, query_index.holders),
        terms,
        doc_freqs,
        bm25,
    )
    scores = np.vstack(
        [block for _, block in target_index.scores(queries, np.array([0, 2, 3, 6]))]
    )
    np.testing.assert_allclose(
        scores.T, reference_bm25_scores(texts)[:5, [5, 7, 8, 11]], rtol=1e-5
    )


def test_search_adds_only_top_k_hits_and_ties_from_first_batch(monkeypatch):
    texts = [prose(i // 2, 10 + i // 2, "abc") for i in range(40)]
    index = InvertedIndex.of(HashedWords.terms(pa.array(texts)))
    top_hits = TopKHits(40, 3)
    added_counts = []
    bm25 = Bm25(RetrievalConfig(), 40, int(index.lengths.sum()))
    query_terms = np.repeat(index.terms, index.holders)
    queries = QueryBatch(40, index.docs, query_terms, index.terms, index.holders, bm25)
    original_add = top_hits.add
    monkeypatch.setattr(
        top_hits,
        "add",
        lambda hits: added_counts.append(len(hits)) or original_add(hits),
    )
    top_hits.search(queries, 0, index, np.ones(40, np.int64))
    expected = np.argsort(-reference_bm25_scores(texts), axis=1, kind="stable")[:, :3]
    assert [
        retrieval.get_shard_positions(query_hits["doc"]).tolist()
        for query_hits in top_hits.ranked()
    ] == expected.tolist()
    assert added_counts == [40 * 4]


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3))),
    st.integers(1, 5),
    st.randoms(),
)
@settings(deadline=None, database=None)
def test_top_k_matches_full_sort_regardless_of_insertion_order(query_scores, k, rng):
    hits = [
        (query, score, 2**40 + doc, 1)
        for doc, (query, score) in enumerate(query_scores)
    ]
    top_hits = TopKHits(4, k)
    expected = [
        sorted((hit for hit in hits if hit[0] == query), key=lambda hit: -hit[1])
        for query in range(4)
    ]
    for hit in rng.sample(hits, len(hits)):
        top_hits.add(np.array([hit], HIT_DTYPE))
    assert [query_hits.tolist() for query_hits in top_hits.ranked()] == [
        query_hits[:k] for query_hits in expected
    ]


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3))),
    st.integers(1, 4),
    st.integers(1, 8),
)
@settings(deadline=None, database=None)
def test_merged_task_hits_match_global_top_k_or_are_flagged_incomplete(
    task_scores, task_k, global_k
):
    tasks = [TopKHits(1, task_k) for _ in range(3)]
    merged = TopKHits(1, global_k)
    hits = [(0, score, doc, 1) for doc, (_, score) in enumerate(task_scores)]
    for (task, _), hit in zip(task_scores, hits):
        tasks[task].add(np.array([hit], HIT_DTYPE))
    for task in tasks:
        merged.add(task.marked())
    (ranked,) = merged.ranked()
    assert merged.is_complete() == (
        ranked.tolist() == sorted(hits, key=lambda hit: -hit[1])[:global_k]
    )
    assert merged.is_complete() or task_k <= global_k
