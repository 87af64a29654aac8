import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acclaim.llm import radix, repeats
from acclaim.llm.batches import lengths_to_offsets
from acclaim.llm.repeats import find_repeats, remove_repeats
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    many_partitions,
    make_edge_case_rows,
    prose,
)

TEXTS_STRATEGY = st.lists(
    st.text("ab", max_size=60).map(str.encode), min_size=1, max_size=5
)


def make_repetitive_corpus(window_size):
    """Build rows with several kinds of repeated text.

    Covers duplicates, roughly window-sized passages in different contexts, repeats within a document,
    periodic strings and a passage split in half across documents.
    """
    original = prose(1, window_size)
    passage = prose(2, window_size).replace("é", "e")
    texts = [replace_random_words(original, seed, seed % 3) for seed in range(8)]
    texts += [
        f"{prose(10 + seed, 30)}{passage[: window_size - 15 + seed]}{prose(90 + seed, 30)}"
        for seed in range(40)
    ]
    texts += [
        f"{prose(3, window_size)} once more {prose(3, window_size)}",
        "x" * (window_size + 1),
        "y" * window_size,
        "abc" * window_size,
    ]
    texts += [
        passage[window_size : 2 * window_size - 1],
        passage[2 * window_size - 1 : 3 * window_size - 2],
        passage[window_size : 3 * window_size],
    ]
    return list(enumerate(texts))


def find_repeats_with_spark(spark, rows, window_size):
    result_rows = find_repeats(documents(spark, rows), window_size).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )


def test_repeated_spans_match_brute_force(spark):
    rows = make_repetitive_corpus(400) + make_edge_case_rows()
    assert find_repeats_with_spark(spark, rows, 400) == to_multiset(
        brute_force.find_repeated_spans(rows, 400)
    )


def test_extra_passes_over_large_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_RUNS", 2)
    rng = random.Random(0)
    rows = make_repetitive_corpus(21) + [
        (100 + i, "".join(rng.choices("ab", [4, 1], k=200))) for i in range(30)
    ]
    with many_partitions(spark):
        assert find_repeats_with_spark(spark, rows, 21) == to_multiset(
            brute_force.find_repeated_spans(rows, 21)
        )


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    passage = prose(1, 60)
    # The two accented letters share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = [
        (1, f"first:{passage}é end", 0),
        (2, f"second;{passage}è stop", 0),
        (3, f" {passage}", 0),
        (4, None, 7),
    ]
    docs_df = documents(
        spark, [*rows, (None, "", None)], "doc_id long, text string, n_chars long"
    )
    deduplicated_df = remove_repeats(docs_df, 200)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (1, "first: end", 10),
        (2, "second; stop", 12),
        (4, None, 7),
        (None, "", None),
    ]
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "n_chars")
    ) == to_multiset(expected)


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(documents(spark, []), 400).count() == 0


@given(TEXTS_STRATEGY, st.integers(1, 20))
@settings(deadline=None, database=None)
def test_radix_sort_finds_exactly_the_repeated_windows(texts, window_size):
    data = b"".join(texts)
    starts = np.arange(max(len(data) - window_size + 1, 0))
    counts = Counter(data[start : start + window_size] for start in starts)
    actual = radix.find_repeated_windows(
        np.frombuffer(data, np.uint8), starts, np.zeros(len(starts)), window_size
    )
    assert actual.tolist() == [
        start for start in starts if counts[data[start : start + window_size]] > 1
    ]


@given(TEXTS_STRATEGY, st.integers(1, 8), st.integers(0, 8))
@settings(deadline=None, database=None)
def test_runs_cover_each_window_once_and_identical_windows_share_an_anchor(
    texts, anchor_bytes, extra_bytes
):
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    window_size = anchor_bytes + extra_bytes
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(radix, "_WINDOWS_PER_STEP", 16)
        runs = zip(
            *radix.split_runs_by_anchor(
                np.frombuffer(data, np.uint8), offsets, window_size, anchor_bytes
            )
        )
    windows = [
        (start, anchor)
        for _, run_start, count, anchor in runs
        for start in range(run_start, run_start + count)
    ]
    expected_starts = [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - window_size + 1)
    ]
    assert [start for start, _ in windows] == expected_starts
    window_anchor_pairs = {
        (data[start : start + window_size], anchor) for start, anchor in windows
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))
