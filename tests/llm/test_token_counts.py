from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.normalizers import Lowercase

from acclaim.llm import jobs, prefix_counts
from acclaim.llm.prefix_counts import PrefixCounter, prefix_counter
from acclaim.llm.token_counts import (
    budget_report,
    count_tokens,
    longest_prefix,
    model_path,
    tokens_in_prefix,
    truncate_documents,
)
from acclaim.llm.tokenizing import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, prose

TEXT_FRAGMENTS = [
    *" \n\t\r\0.,-=*▁aeZé7音😀ﬁ",
    "  ",
    " " * 17,
    "----",
    " the",
    "tion",
    "ing",
    " слово",
    "<s>",
    "</s>",
    "<0x0A>",
]
TEXTS_STRATEGY = (
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
    | st.text()
    | st.text("aeinrst")
)
PATTERN_FRAGMENTS = [
    "'",
    "'re",
    "'ll",
    "'s",
    "r",
    "\n\n",
    "\xa0",
    "\x1c",
    "\u2003",
    "2024",
    "<|endoftext|>",
    "<|endof",
]
PATTERN_TEXTS_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS + PATTERN_FRAGMENTS), max_size=30
).map("".join) | st.text("' \nrelv!")


@cache
def tokenizer():
    return SentencePieceProcessor(model_file=model_path())


def tokens(text):
    return len(tokenizer().encode(text or ""))


def max_prefix_length(text, budget):
    return max(
        end
        for end in range(len(text or "") + 1)
        if tokens((text or "")[:end]) <= budget
    )


@given(st.lists(TEXTS_STRATEGY, min_size=1, max_size=4), st.integers(0, 20))
@settings(deadline=None, database=None, max_examples=400)
def test_prefix_counts_match_sentencepiece_tokenizer(texts, limit):
    counts = prefix_counter(model_path()).count(pa.array(texts))
    actual = [
        np.cumsum(deltas).tolist()
        for deltas in np.split(counts.steps, counts.bounds[1:-1])
    ]
    assert actual == [
        [tokens(text[:end]) for end in range(1, len(text) + 1)] for text in texts
    ]
    assert counts.tokens_in(limit).tolist() == [tokens(text[:limit]) for text in texts]
    assert counts.longest_within(limit).tolist() == [
        max_prefix_length(text, limit) for text in texts
    ]


def test_long_runs_are_counted_correctly_with_caching_disabled(monkeypatch):
    monkeypatch.setattr(prefix_counts, "REMEMBERED_CHARS", 0)
    monkeypatch.setattr(prefix_counts, "REMEMBERED_PAIRS", 0)
    for text in ("a" * 100_001, "-" * 20_003, " " * 20_005, prose(0, 200_000)):
        assert prefix_counter(model_path()).count(pa.array([text])).totals.tolist() == [
            tokens(text)
        ]


def test_rejects_model_that_strips_whitespace(tmp_path):
    # Append a hand-encoded protobuf field to enable the model's remove_extra_whitespaces option.
    (tmp_path / "stripping.model").write_bytes(
        tokenizer().serialized_model_proto() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="normalisation"):
        PrefixCounter(f"{tmp_path}/stripping.model")


def test_counts_tokens_for_edge_cases_and_empty_input(spark, tmp_path):
    documents(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, len((text or "").encode()), tokens(text), tokens(text) > 4096)
        for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        jobs.token_counts(spark, str(tmp_path)).drop("fitting_chars")
    ) == to_multiset(expected)
    assert (
        count_tokens(documents(spark, []), 5).count()
        == truncate_documents(documents(spark, []), 5).count()
        == 0
    )


def test_stored_counts_support_prefix_queries_without_source_text(spark, tmp_path):
    rows = [(i, prose(i, i)) for i in range(12)] + [
        (None, "no id"),
        (-3, "negative"),
        (20, None),
    ]
    count_tokens(documents(spark, rows), 4).write.parquet(f"{tmp_path}/counts")
    counts_df = spark.read.parquet(f"{tmp_path}/counts")
    prefix_columns = tokens_in_prefix(counts_df, 5 * col("doc_id")), longest_prefix(
        counts_df, col("doc_id")
    )
    queries = [(doc_id, text or "", max(doc_id or 0, 0)) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            max_prefix_length(text, 4),
            tokens(text[: 5 * limit]),
            max_prefix_length(text, limit),
        )
        for doc_id, text, limit in queries
    ]
    assert to_multiset(
        counts_df.select("doc_id", "fitting_chars", *prefix_columns)
    ) == to_multiset(expected)


def test_truncation_keeps_longest_prefix_within_budget_and_all_columns(spark):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": length("text"), "chars": lit("extra")}
    )
    expected = [
        (doc_id, text and text[: max_prefix_length(text, 9)]) for doc_id, text in rows
    ]
    truncated_df = truncate_documents(docs_df, 9)
    assert truncated_df.dtypes == docs_df.dtypes and to_multiset(
        truncated_df.select("doc_id", "text")
    ) == to_multiset(expected)
    assert (
        truncated_df.where("n_chars != length(text) OR chars != 'extra'").count() == 0
    )


def test_budget_report_matches_truncating_and_retokenizing(spark, tmp_path):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 1000] + [
        (1, "😀𒀀" * 9)
    ]
    texts = [text or "" for _, text in rows]
    counts_df = count_tokens(documents(spark, rows), 1)

    def build_expected_row(budget):
        prefixes = [text[: max_prefix_length(text, budget)] for text in texts]
        sizes = [
            sum(map(size_fn, corpus))
            for size_fn in (tokens, len)
            for corpus in (texts, prefixes)
        ]
        return (
            budget,
            len(texts),
            sum(text != prefix for text, prefix in zip(texts, prefixes)),
            *sizes,
        )

    assert to_multiset(budget_report(counts_df, [7, 100, 7, -1, 5000])) == to_multiset(
        map(build_expected_row, [0, 7, 100, 5000])
    )
    assert (
        budget_report(counts_df.limit(0), [7]).isEmpty()
        and budget_report(counts_df, []).isEmpty()
    )
    documents(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    totals = [tokens(text) for _, text in make_edge_case_rows()]
    report_df = jobs.token_budgets(spark, str(tmp_path)).select(
        "budget", "cut_documents", "tokens"
    )
    assert to_multiset(report_df) == to_multiset(
        (budget, sum(total > budget for total in totals), sum(totals))
        for budget in jobs.TOKEN_BUDGETS
    )


def count_byte_level_tokens(text):
    return len(brute_force.token_ids(text, 1)) - 1


@given(st.lists(PATTERN_TEXTS_STRATEGY | TEXTS_STRATEGY, min_size=1, max_size=4))
@settings(deadline=None, database=None, max_examples=600)
def test_prefix_counts_match_byte_level_tokenizer(texts):
    counts = prefix_counter(resolve_tokenizer_path()).count(pa.array(texts))
    actual = [
        np.cumsum(deltas).tolist()
        for deltas in np.split(counts.steps, counts.bounds[1:-1])
    ]
    assert actual == [
        [count_byte_level_tokens(text[:end]) for end in range(1, len(text) + 1)]
        for text in texts
    ]


def test_byte_level_counting_handles_edge_cases_and_rejects_normalizers(
    spark, tmp_path
):
    rows = [*make_edge_case_rows(), (1, "a" * 50_001 + " " * 9_000 + "-" * 9_001)]
    counts_df = count_tokens(documents(spark, rows), 5, resolve_tokenizer_path())
    assert to_multiset(counts_df.select("doc_id", "n_tokens")) == to_multiset(
        (doc_id, count_byte_level_tokens(text)) for doc_id, text in rows
    )
    lowercase_tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    lowercase_tokenizer.normalizer = Lowercase()
    lowercase_tokenizer.save(f"{tmp_path}/lowering.json")
    with pytest.raises(ValueError, match="normalisation"):
        prefix_counter(f"{tmp_path}/lowering.json")
