import textwrap
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acclaim.llm import jobs, quality_rules
from acclaim.llm.quality_classifier import score_quality, train_quality_model
from acclaim.llm.quality_rules import LineRules, assess_documents, clean_documents
from acclaim.llm.subwords import SubwordModel, Training, extract_document_features
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, prose

BODY = prose(1, 100)
# Each line mapped to its expected rule failures: (punctuation, navigation, boilerplate).
LINES = {
    "a headline without an end": (1, 0, 0),
    "cheap$$$ pills### here!! now!!": (1, 0, 0),
    "News | Sport | Weather | More.": (0, 1, 0),
    "Read more...": (0, 1, 0),
    "This site uses cookies.": (0, 0, 1),
    "It costs $5 & up, he said!": (0, 0, 0),
    "これは文です。": (0, 0, 0),
    " \t": (0, 0, 0),
}
NAV_MENU_TEXT = " | ".join(prose(2, 120).split())


def test_counts_match_reference_sql(spark):
    texts = [
        "a b c a b c d",
        "a a a a",
        "a a a",
        "x\nx\n \n \nx \nx",
        "a b\nc a b c",
        "a b",
        "c a b c",
        "#1 & <é>",
    ]
    docs_df = documents(
        spark,
        [
            *enumerate([*texts, f"{BODY} {BODY}", prose(3, 49), prose(3, 50)]),
            *make_edge_case_rows(),
        ],
    )
    with duckdb.connect() as conn:
        conn.register("documents", docs_df.select("doc_id", "text").toArrow())
        expected = conn.sql(jobs.QUALITY_COUNTS_SQL)
        assert to_multiset(
            assess_documents(docs_df).select(expected.columns)
        ) == to_multiset(expected.fetchall())


def test_rules_remove_failing_lines_and_reject_heavily_filtered_documents(spark):
    texts = [f"{line}\n{BODY}" for line in LINES]
    texts += [
        f"{BODY}\n{NAV_MENU_TEXT}",
        f"We say it twice.\n{BODY}\nWe say it twice.",
        None,
    ]
    *rule_rows, menu_row, duplicate_line_row, null_row = sorted(
        assess_documents(documents(spark, enumerate(texts))).collect()
    )
    for row, failures in zip(rule_rows, LINES.values()):
        assert (
            row.n_punctuation_lines,
            row.n_navigation_lines,
            row.n_boilerplate_lines,
        ) == failures
        assert row.kept and row.cleaned_text == (BODY if any(failures) else None)
    assert not menu_row.kept and not menu_row.base_failed
    assert (
        duplicate_line_row.kept
        and duplicate_line_row.cleaned_text == f"We say it twice.\n{BODY}"
    )
    assert null_row.base_failed and not null_row.kept


def test_punctuation_rule_accepts_wrapped_sentences_but_not_word_lists_or_cross_document_wraps(
    spark,
):
    def make_unpunctuated_text(seed, n_words):
        return prose(seed, n_words).replace(".", "")

    sentences = textwrap.fill(
        " ".join(f"{make_unpunctuated_text(seed, 35)}." for seed in range(6)), 72
    )
    word_list = textwrap.fill(f"{make_unpunctuated_text(7, 400)}.", 72)
    truncated_text = f"{BODY}\n{make_unpunctuated_text(8, 30)[:70]}"
    docs_df = documents(
        spark, enumerate([truncated_text, sentences, word_list])
    ).coalesce(1)
    trimmed, unchanged, rejected = sorted(assess_documents(docs_df).collect())
    assert trimmed.kept and trimmed.cleaned_text == BODY
    assert unchanged.kept and unchanged.cleaned_text is None
    assert not rejected.kept and not rejected.base_failed


def test_cleaning_preserves_other_columns_and_evaluates_udf_once(spark, capsys):
    rows = [
        (1, f"Home\n{BODY}", 0),
        (2, NAV_MENU_TEXT, 0),
        (None, BODY, None),
        (3, None, 0),
        (4, BODY, 7),
        (4, BODY, 7),
    ]
    docs_df = documents(spark, rows, "doc_id long, text string, n_chars long")
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        [(1, BODY, len(BODY)), rows[2], *rows[4:]]
    )
    cleaned_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_rows_and_trains_neutral_model(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, empty_df.selectExpr("doc_id", "1 AS label"))
    assert (
        assess_documents(empty_df).count()
        == clean_documents(empty_df).count()
        == score_quality(empty_df, model).count()
        == 0
    )
    assert model.probabilities(pa.array([BODY, ""])).tolist() == [0.5, 0.5]


def test_rules_and_classifier_agree_with_held_out_labels(spark, sample_tables):
    labels_df = jobs.read_corpus_table(spark, sample_tables, "labels")
    scores_df = (
        jobs.quality_scores(spark, sample_tables)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert scores_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.95
    rule_results_df = (
        jobs.quality_verdicts(spark, sample_tables)
        .where("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    assert rule_results_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_training_on_capped_sample_ignores_row_order_and_invalid_labels(spark):
    rows = [
        (i, prose(i, 60).replace(" ", " " if i % 2 else "!! ")) for i in range(80)
    ] + make_edge_case_rows()
    labels = [(i, i % 2) for i in range(60)]
    config = Training(buckets=1 << 12, sample_rows=40)

    def train(rows, labels):
        labels_df = documents(spark, labels, "doc_id long, label int")
        return train_quality_model(documents(spark, rows), labels_df, config)

    model = train(rows, labels)
    retrained_model = train(
        rows[::-1] + rows[:9],
        [*labels[::-1], *labels[:9], (None, 1), (70, None), (71, 5), (999, 0)],
    )
    assert np.array_equal(model.embeddings, retrained_model.embeddings)
    scores = score_quality(documents(spark, rows), model).collect()
    assert to_multiset(row[:1] for row in scores) == to_multiset(
        row[:1] for row in rows
    ) and all(0 <= row.score <= 1 for row in scores)
    assert all(
        round(score) == doc_id % 2
        for doc_id, score in scores
        if doc_id in range(60, 80)
    )


def test_scores_match_softmax_of_averaged_embeddings():
    rng = np.random.default_rng(0)
    config = Training(buckets=64, dimensions=3)
    model = SubwordModel(
        config, rng.normal(size=(64, 3)), rng.normal(size=(3, 2)), rng.normal(size=2)
    )
    texts = pa.array(
        ["", "a", "so so good", *(text or "" for _, text in make_edge_case_rows())]
    )
    hidden = np.array(
        [
            weights @ model.embeddings[feature_ids]
            for feature_ids, weights in extract_document_features(texts, config)
        ]
    )
    exp_logits = np.exp(hidden @ model.output + model.bias)
    assert model.probabilities(texts) == pytest.approx(
        exp_logits[:, 1] / exp_logits.sum(axis=1), abs=1e-6
    )
    assert model.probabilities(texts[2:3])[0] == model.probabilities(texts)[2]


def test_training_step_matches_numerical_gradient():
    def train(learning_rate):
        return SubwordModel.fit(
            [(feature_ids, weights)],
            [1],
            Training(buckets=4, dimensions=3, epochs=1, learning_rate=learning_rate),
        )

    def loss(hidden, bias):
        logits = hidden @ initial_model.output + bias
        return np.logaddexp(*logits) - logits[1]

    feature_ids = np.array([0, 2])
    weights = np.array([0.25, 0.75], np.float32)
    eps = 1e-6
    initial_model = train(0)
    updated_model = train(0.1)
    hidden_grad = [
        (loss(eps * direction, 0) - loss(-eps * direction, 0)) / (2 * eps)
        for direction in np.eye(3)
    ]
    bias_grad = [
        (loss(np.zeros(3), eps * direction) - loss(np.zeros(3), -eps * direction))
        / (2 * eps)
        for direction in np.eye(2)
    ]
    assert weights @ updated_model.embeddings[feature_ids] == pytest.approx(
        -0.1 * np.array(hidden_grad), abs=1e-6
    )
    assert (
        updated_model.bias == pytest.approx(-0.1 * np.array(bias_grad), abs=1e-6)
        and not updated_model.embeddings[[1, 3]].any()
    )


def reference_quality_result(text):
    """Return the expected counts and filter flags for a text of short lines, assuming ``min_words=5``."""
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if Counter(trigrams)[trigram] > 1
    ]
    n_repeated_words = len({i + offset for i in repeat_starts for offset in range(3)})
    n_removed_chars = 0
    for i, line in enumerate(lines):
        n_words, n_marks = len(line.split()), sum(map(line.count, "#|!"))
        fails_punctuation = not set(line) & set(".!") or n_marks - 2 > n_words / 2
        is_boilerplate = "click here" in line or (n_words >= 4 and line in lines[:i])
        n_removed_chars += len(line.replace(" ", "")) * (
            fails_punctuation or 5 * line.count("|") >= n_words or is_boilerplate
        )
    n_chars = len("".join(words))
    base_failed = len(words) < 5 or 2 * n_repeated_words > len(words)
    counts = (
        len(words),
        n_chars,
        sum(map(text.count, "#|")),
        len(lines) - len(set(lines)),
        n_repeated_words,
    )
    return (
        *counts,
        base_failed,
        not base_failed and 100 * n_removed_chars <= 40 * n_chars,
    )


SHORT_LINES_STRATEGY = st.lists(
    st.sampled_from(["a b", "é", "c d e.", "f.", "#!", "|", "click here", ""]),
    max_size=4,
)


@given(
    st.lists(
        st.lists(SHORT_LINES_STRATEGY.map(" ".join), max_size=8).map("\n".join),
        min_size=1,
        max_size=3,
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_counts_and_filter_flags_match_reference_implementation(texts):
    columns = quality_rules._assess_texts(pa.array(texts), LineRules(min_words=5))[:7]
    assert list(zip(*(column.tolist() for column in columns))) == [
        reference_quality_result(text) for text in texts
    ]
