import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acclaim.llm import jobs
from acclaim.llm.automaton import PADDING, SuffixAutomaton
from acclaim.llm.language import (
    SamplingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, prose

# Two synthetic languages with the same alphabet.
LANGUAGE_SYLLABLES = {"aa": ("ta", "ko", "ri"), "bb": ("tik", "or", "ra")}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@given(
    st.text("abc", max_size=80),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
)
@settings(deadline=None, database=None)
def test_automaton_matches_greedy_longest_match_parsing(sample, texts):
    byte_matrix = np.array(
        [list(text.encode().ljust(31, bytes([PADDING]))) for text in texts], np.uint8
    ).T
    expected = [
        brute_force.count_phrases(text.encode(), sample.encode()) for text in texts
    ]
    assert (
        SuffixAutomaton(sample.encode()).count_phrases(byte_matrix).tolist() == expected
    )


@given(
    st.text("ab", max_size=40),
    st.text("abc", min_size=1, max_size=9),
    st.integers(1, 40),
    st.integers(1, 7),
)
@settings(deadline=None, database=None)
def test_phrase_count_is_independent_of_lane_width(sample, pattern, repeats, width):
    text = (pattern * repeats).encode()
    padded = text + bytes([PADDING]) * (width - len(text) % width)
    byte_matrix = np.frombuffer(padded, np.uint8).reshape(-1, width).T
    assert SuffixAutomaton(sample.encode()).count_phrases(
        byte_matrix
    ).sum() == brute_force.count_phrases(text, sample.encode())


def test_scores_match_brute_force_parsing_of_full_text(spark):
    samples = {
        lang: prose(1, 400, syllables).replace(".", "").encode()
        for lang, syllables in LANGUAGE_SYLLABLES.items()
    }
    texts = [
        prose(2, 2000, syllables).replace(".", "")
        for syllables in LANGUAGE_SYLLABLES.values()
    ]
    texts += [("ta" * 3000)[:size] for size in (254, 255, 256, 511, 6000)]
    model = {lang: SuffixAutomaton(sample) for lang, sample in samples.items()}
    predictions = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    for row, text in zip(predictions, texts, strict=True):
        (best_cost, best_lang), (second_cost, _) = sorted(
            (
                brute_force.count_phrases(f"{text} ".encode(), sample)
                * np.log2(len(sample) + 256),
                lang,
            )
            for lang, sample in samples.items()
        )
        assert (row.lang_pred, row.score) == (
            best_lang,
            pytest.approx(1 - best_cost / second_cost),
        )


def test_held_out_documents_are_identified(spark, sample_tables):
    predictions = jobs.document_languages(spark, sample_tables).join(
        jobs.read_corpus_table(spark, sample_tables), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.98
    )


def test_predicts_from_full_text_despite_imbalanced_training_samples(spark):
    train_rows = [
        (1, prose(1, 9000, LANGUAGE_SYLLABLES["aa"]), "aa"),
        (None, prose(2, 60, LANGUAGE_SYLLABLES["bb"]), "bb"),
    ]
    invalid_rows = [(3, None, "cc"), (4, "123", "dd"), (5, prose(3, 50), None)]
    model = train_language_model(
        documents(spark, train_rows * 2 + invalid_rows, LABELLED_SCHEMA)
    )
    assert sorted(model) == ["aa", "bb"]
    mixed_text = f"{prose(4, 500, LANGUAGE_SYLLABLES['aa'])} {prose(5, 5000, LANGUAGE_SYLLABLES['bb'])}"
    rows = [
        (1, prose(6, 20, LANGUAGE_SYLLABLES["aa"]).upper()),
        (2, prose(7, 20, LANGUAGE_SYLLABLES["bb"])),
        (3, mixed_text),
    ]
    rows += make_edge_case_rows()
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert to_multiset(row[:1] for row in predictions) == to_multiset(
        row[:1] for row in rows
    ) and all(0 <= row.score <= 1 for row in predictions)
    assert {(1, "aa"), (2, "bb"), (3, "bb")} <= {row[:2] for row in predictions}
    assert to_multiset(
        row for row in predictions if row.lang_pred == "und"
    ) == to_multiset((doc_id, "und", 0) for doc_id in (-1, -2, -3, -4, None))


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(spark):
    same_text_df = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], LABELLED_SCHEMA
    )
    assert to_multiset(
        identify_languages(same_text_df, train_language_model(same_text_df))
    ) == to_multiset([(1, "aa", 0), (2, "aa", 0)])
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(same_text_df, SamplingConfig(max_languages=1))


def test_empty_input_returns_no_rows_and_empty_model_predicts_undetermined(spark):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert to_multiset(
        identify_languages(documents(spark, [(1, "word")]), model)
    ) == to_multiset([(1, "und", 0)])
