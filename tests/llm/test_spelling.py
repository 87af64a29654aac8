"""Test spelling variant detection against brute-force edit enumeration. All words are synthetic test data."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from acclaim import runtime
from acclaim.llm import jobs, spelling
from acclaim.llm.spelling import find_neighbours, group_variants, normalize_spelling
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    documents,
    many_partitions,
    make_edge_case_rows,
)


def collect_variant_groups(spark, rows, min_frequency_ratio=10):
    return sorted(
        group_variants(
            documents(spark, rows, "word string, n long"), min_frequency_ratio
        ).collect()
    )


def test_variant_groups_match_hand_computed_example(spark):
    rows = [
        ("letter", 2000),
        ("leter", 100),
        ("leter", 100),
        ("later", 20),
        ("latér", 2),
    ]
    rows += [("better", 2000), ("etter", 5)]
    invalid_rows = [(None, 5), ("lette", None), ("lettr", 0), ("letter$", 9)]
    assert collect_variant_groups(spark, rows + invalid_rows) == [
        ("better", None, "better", 2000, 2, None),
        ("etter", "better", "better", 5, 2, 2000),
        ("later", "leter", "letter", 20, 2, 200),
        ("latér", "later", "letter", 2, 1, 20),
        ("leter", "letter", "letter", 200, 2, 2000),
        ("letter", None, "letter", 2000, 3, None),
    ]


def test_dense_variant_groups_match_brute_force_across_word_lengths(spark):
    rng = random.Random(0)
    padding = "ab" * spelling.MAX_UNHASHED_CHARS
    stems = ["".join(rng.choices("abé", k=rng.randint(0, 5))) for _ in range(300)]
    affixes = [
        ("", ""),
        (padding[:29], ""),
        ("", padding[:29]),
        (padding[:31], padding[:31]),
        (padding, padding),
    ]
    counts = {
        prefix + stem + suffix: round(2 ** rng.uniform(0, 20))
        for prefix, suffix in affixes
        for stem in stems
    }
    counts |= {"z" * length: 2**length for length in range(10, 50)}
    with many_partitions(spark):
        assert collect_variant_groups(
            spark, counts.items(), 2
        ) == brute_force.find_spelling_variants(counts, 2)


def test_very_long_words_are_compared_without_truncation(spark):
    word = "".join(random.Random(1).choices("ab", k=40_000))
    actual = collect_variant_groups(
        spark, [(word, 20), (word[:20_000] + word[20_001:], 2), (f"c{word[1:-1]}c", 1)]
    )
    expected = [(1, 0, False), (2, 1, True), (20, 1, True)]
    assert sorted((row.n, row.n_near, row.root == word) for row in actual) == expected


def test_spelling_variants_job_handles_edge_case_documents(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        (1, "ÉCLAIRS éclairs2ÉClairs_ÉCLAIRSāéclairs short short"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter(
        word
        for _, text in rows
        for word in brute_force.tokenize_words(text)
        if len(word) >= 7
    )
    expected = brute_force.find_spelling_variants(
        {word: n for word, n in counts.items() if n >= 2}
    )
    assert sorted(jobs.spelling_variants(spark, str(tmp_path)).collect()) == expected
    assert ("Éclairs", None, "Éclairs", 3, 1, None) in expected


def test_empty_input_returns_no_rows_and_frequency_ratio_must_exceed_one(spark):
    assert collect_variant_groups(spark, []) == []
    with pytest.raises(ValueError, match="exceed 1"):
        collect_variant_groups(spark, [], 1)


def test_neighbours_match_brute_force_for_known_and_unknown_words(spark):
    rng = random.Random(2)
    padding = "ab" * spelling.MAX_UNHASHED_CHARS
    stems = ["".join(rng.choices("abé", k=rng.randint(0, 4))) for _ in range(150)]
    words = sorted(
        {prefix + stem for prefix in ("", padding[:30], padding) for stem in stems}
    )
    counts = {word: len(word) + 1 for word in words[::2]}
    query_words = [*words[::3], "zzzz"]

    def generate_edits(word):
        edit_ops = [
            (letter, n_deleted) for letter in ("", *"abé") for n_deleted in (0, 1)
        ]
        return {
            word[:i] + letter + word[i + n_deleted :]
            for i in range(len(word) + 1)
            for letter, n_deleted in edit_ops
        }

    vocabulary_df = documents(spark, counts.items(), "word string, n long")
    queries_df = documents(
        spark,
        [(word, 0) for word in [*query_words, *query_words, None, "a$"]],
        "word string, n long",
    )
    expected = [
        (word, neighbour, counts[neighbour])
        for word in query_words
        for neighbour in generate_edits(word) - {word}
        if neighbour in counts
    ]
    assert (
        sorted(find_neighbours(vocabulary_df, queries_df).collect())
        == sorted(expected)
        != []
    )
    assert find_neighbours(vocabulary_df.limit(0), queries_df).isEmpty()
    assert find_neighbours(vocabulary_df, queries_df.limit(0)).isEmpty()


@pytest.mark.parametrize("broadcast_rows", [runtime.BROADCAST_ROWS, 0])
def test_normalize_spelling_replaces_whole_words_and_preserves_case_and_other_data(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", broadcast_rows)
    roots = [
        ("leter", "letter"),
        ("leter", "litter"),
        ("cafè", "café"),
        ("letter", "letter"),
        ("x", None),
        (None, "y"),
    ]
    groups_df = documents(spark, roots, "word string, root string")
    cases = [
        (
            1,
            "Leter, LETER\nleter2leter leters életer",
            "Letter, LETTER\nletter2letter leters életer",
        ),
        (1, "Cafè 😀 x CAFÈ", "Café 😀 x CAFÈ"),
        *[(None, "leter", "letter")] * 2,
        (2, "leter " * 100_000, "letter " * 100_000),
        *[(doc_id, text, text) for doc_id, text in make_edge_case_rows()],
    ]
    extra_columns = {
        "n_chars": F.length("text"),
        **dict.fromkeys(("word", "root", "roots"), lit("extra")),
    }
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, text, _ in cases]
    ).withColumns(extra_columns)
    expected_df = documents(
        spark, [(doc_id, text) for doc_id, _, text in cases]
    ).withColumns(extra_columns)
    normalized_df = normalize_spelling(docs_df, groups_df)
    assert normalized_df.dtypes == docs_df.dtypes and to_multiset(
        normalized_df
    ) == to_multiset(expected_df)
    assert to_multiset(normalize_spelling(docs_df, groups_df.limit(0))) == to_multiset(
        docs_df
    )
    assert normalize_spelling(docs_df.limit(0), groups_df).isEmpty()


def test_normalization_job_uses_canonical_spellings_from_the_corpus(spark, tmp_path):
    rows = [
        (1, "lettering " * 200),
        (2, "letering " * 20),
        (3, "Leterng, leterng; lettring once"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        rows[0],
        (2, "lettering " * 20),
        (3, "Lettering, lettering; lettring once"),
    ]
    assert to_multiset(
        jobs.respelt_documents(spark, str(tmp_path)).select("doc_id", "text")
    ) == to_multiset(expected)
