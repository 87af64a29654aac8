from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acclaim.llm import decontamination
from acclaim.llm.alignment import align
from acclaim.llm.decontamination import (
    MatchConfig,
    SeedIndex,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from acclaim.llm.words import HashedWords, count_terms
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    prose,
)

BENCHMARK_ITEMS = [(item_id, prose(500 + item_id, 40)) for item_id in range(4)]
SHORT_ITEM = (4, "Zorp blig quanx frell")
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (7, None),
    (8, ""),
    (9, "two words"),
    (None, prose(510, 30)),
]


def benchmark(spark, rows=(*BENCHMARK_ITEMS, SHORT_ITEM, *EDGE_CASE_ITEMS)):
    return documents(spark, rows, "item_id long, text string")


def make_contaminated_corpus():
    """Build documents with benchmark items copied verbatim, reformatted, truncated or edited.

    Edits replace, insert or delete words. One item appears in a third of all documents.
    """
    words = BENCHMARK_ITEMS[3][1].split()
    passages = [
        BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n"),
        replace_random_words(BENCHMARK_ITEMS[2][1], 1, 8),
        " ".join(
            f"{word} um" if pos % 5 == 4 else word for pos, word in enumerate(words)
        ),
        " ".join(word for pos, word in enumerate(words) if pos % 6 != 5),
        " ".join(words[:16]),
        f"{BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[1][1]} {prose(7, 200)} {replace_random_words(BENCHMARK_ITEMS[1][1], 2, 3)}",
        SHORT_ITEM[1],
        EDGE_CASE_ITEMS[-1][1],
        f"{prose(8, 30_000)} {BENCHMARK_ITEMS[0][1]}",
        *[BENCHMARK_ITEMS[0][1]] * 20,
    ]
    rows = [
        (seed, f"{prose(seed, 50)} {passage} {prose(50 + seed, 20)}")
        for seed, passage in enumerate(passages)
    ]
    return [*rows, rows[0], (None, BENCHMARK_ITEMS[1][1])]


def clean():
    """Build uncontaminated documents. Short excerpts and items split across two documents do not count as leaks."""
    partial_matches = [
        (100, f"{prose(100, 50)} {' '.join(BENCHMARK_ITEMS[0][1].split()[:6])}"),
        (101, "Zorp blig"),
        (102, "quanx frell"),
    ]
    return (
        partial_matches
        + [(200 + i, prose(200 + i, 300)) for i in range(15)]
        + make_edge_case_rows()
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 500])
def test_leaks_match_all_pairs_alignment(spark, block_bytes, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rows = [
        (doc_id, text)
        for doc_id, text in make_contaminated_corpus() + clean()
        if len(text or "") < 10_000
    ]
    expected = []
    for (doc_id, text), (item_id, item) in product(
        rows, [*BENCHMARK_ITEMS, SHORT_ITEM, EDGE_CASE_ITEMS[-1]]
    ):
        score = brute_force.alignment_score(
            brute_force.terms(item), brute_force.terms(text)
        )
        # The threshold is half the item's length, capped at 13 words and at least the 3-word seed length.
        if score >= 2 * max(min(len(item.split()) / 2, 13), 3):
            expected.append((doc_id, item_id, score))
    leaks_df = find_leaks(documents(spark, rows), benchmark(spark))
    assert to_multiset(leaks_df.select("doc_id", "item_id", "score")) == to_multiset(
        expected
    )


def test_report_includes_every_row_and_best_matching_item(spark):
    report = build_contamination_report(
        documents(spark, make_contaminated_corpus() + clean()), benchmark(spark)
    ).collect()
    expected_flags = [(doc_id, True) for doc_id, _ in make_contaminated_corpus()] + [
        (doc_id, False) for doc_id, _ in clean()
    ]
    assert to_multiset(row[:2] for row in report) == to_multiset(expected_flags)
    assert {
        (5, True, 2, 1, 1.0),
        (8, True, 1, 0, 1.0),
        (-1, False, 0, None, 0.0),
    } <= set(map(tuple, report))


def find_leaked_pairs(texts, items):
    counts = Counter(term for text in texts for term in brute_force.terms(text))
    item_term_counts = np.array(
        [counts[term] for item in items for term in brute_force.terms(item)]
    )
    index = SeedIndex(
        list(range(len(items))),
        HashedWords.terms(pa.array(items)),
        item_term_counts,
        counts.total(),
        MatchConfig(),
    )
    return {leak[:2] for leak in index.leaks(HashedWords.terms(pa.array(texts)))}


@pytest.mark.parametrize("edit", ["changed", "", "{} added"])
@pytest.mark.parametrize("period", [2, 3, 4])
def test_seed_index_matches_direct_alignment_on_periodically_edited_copies(
    edit, period
):
    items = [prose(i, 12 + 2 * i).split() for i in range(40)]
    copies = [
        [
            edit.format(word) if pos % period == 1 else word
            for pos, word in enumerate(item)
        ]
        for item in items
    ]
    texts = [
        f"{prose(100 + i, 200)} {' '.join(words)}" for i, words in enumerate(copies)
    ]
    term_pairs = [
        [np.array(brute_force.terms(source)) for source in (" ".join(item), text)]
        for item, text in zip(items, texts)
    ]
    expected = {
        (i, i)
        for i, pair in enumerate(term_pairs)
        if align(*pair).score >= min(len(pair[0]), 26)
    }
    assert (
        len(expected) >= 15
        and find_leaked_pairs(texts, [" ".join(item) for item in items]) == expected
    )


def test_prefix_shared_by_many_items_triggers_few_alignments(monkeypatch):
    prefix, align_calls = prose(1, 10), []
    items = [
        f"{prefix} " + " ".join(f"own{i}x{pos}" for pos in range(20))
        for i in range(1000)
    ] + [prefix]
    monkeypatch.setattr(
        decontamination, "align", lambda *pair: align_calls.append(pair) or align(*pair)
    )
    assert find_leaked_pairs([f"{prefix} {prose(2, 50)}", items[777]], items) == {
        (0, 1000),
        (1, 777),
        (1, 1000),
    }
    assert len(align_calls) == 2 * (MatchConfig.sharing_items + 1) + 1


def test_count_terms_returns_exact_frequencies(spark):
    rows = [(doc_id, prose(doc_id, 500)) for doc_id in range(9)] + [(9, None)]
    query = f"{prose(3, 40)} unheard"
    expected_counts = Counter(
        term for _, text in rows for term in brute_force.terms(text)
    )
    counts, total = count_terms(
        documents(spark, rows), HashedWords.terms(pa.array([query])).hashes
    )
    assert (counts.tolist(), total) == (
        [expected_counts[term] for term in brute_force.terms(query)],
        4500,
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, make_contaminated_corpus() + clean())
    clean_df = drop_contaminated(docs, benchmark(spark))
    assert clean_df.columns == docs.columns and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset(clean())


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    assert find_leaks(documents(spark, []), benchmark(spark)).count() == 0
    assert (
        find_leaks(documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])).count() == 0
    )


@given(*[st.lists(st.integers(0, 3), max_size=25)] * 2)
@settings(deadline=None, database=None)
def test_alignment_matches_brute_force_and_span_reproduces_score(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert alignment.score == brute_force.alignment_score(item, passage)
    assert alignment.score == brute_force.alignment_score(
        item, passage[alignment.start : alignment.stop]
    )
