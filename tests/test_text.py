import math

import pytest
from pyspark.sql.functions import col

from acclaim import runtime
from acclaim.operators import cleaning, word_maps
from acclaim.operators.cleaning import REVIEW_TEXT_COLUMNS
from acclaim.plans import products, text
from acclaim.plans.dataset import Dataset
from acclaim.plans.sql import load_query
from acclaim.runtime import create_local_df
from tests.comparing import assert_same_rows, run_duckdb_query


def make_reviews_df(spark, *texts):
    return create_local_df(
        spark, enumerate(texts), "review_id bigint, review_text string"
    )


def test_clean_and_score_matches_known_values(spark, odd):
    df = make_reviews_df(
        spark, "Not good albums!", None, "good, bad song mp3", "well-made song"
    )
    assert sorted(
        map(tuple, odd.scorer.clean_and_score(df, REVIEW_TEXT_COLUMNS).collect())
    ) == [
        (0, "good album", 2, 0.4588, 0.75, 0.0, 1),
        (1, "", 0, 0.0, 0.0, 0.0, 0),
        (2, "good bad song", 3, -0.128, 0.4, 0.467, 0),
        (3, "song", 1, 0.0, 0.0, 0.0, 0),
    ]


def test_modifiers_adjust_valence_by_type_and_distance(spark, odd):
    valence_sums = {
        "really good": 2.293,
        "really song bad": -2.5 - 0.293 * 0.95,
        "slightly song song good": 2 - 0.293 * 0.9,
        "never the z really good": 2.293 * -0.74,
        "never song song song good": 2,
        "least good": 2 * -0.74,
        "least song good": 2,
        "super good": 2,
    }
    scored = (
        odd.scorer.score(make_reviews_df(spark, *valence_sums), REVIEW_TEXT_COLUMNS)
        .orderBy("review_id")
        .collect()
    )
    assert [row.review_compound for row in scored] == [
        round(s / math.sqrt(s * s + 15), 4) for s in valence_sums.values()
    ]


def test_very_long_text_is_not_truncated(spark, odd):
    df = make_reviews_df(spark, "the wolves sing " * 100_000 + "great")
    (cleaned,) = odd.scorer.clean_and_score(df, REVIEW_TEXT_COLUMNS).collect()
    assert cleaned.review_clean == "wolf sing " * 100_000 + "great"
    assert (
        cleaned.review_compound
        == odd.scorer.score(df, REVIEW_TEXT_COLUMNS).first().review_compound
        == 0.6124
    )


def test_word_map_handles_special_characters_and_is_none_over_size_limit(
    spark, monkeypatch
):
    lexicon = {
        "": 0.1,
        "é音😀": -2.5,
        'a"\\b': 1e-300,
        **{f"word{i}": i / 7 for i in range(99)},
    }
    lexicon_df = create_local_df(spark, lexicon.items(), "word string, valence double")
    words_df = create_local_df(
        spark, [(word,) for word in (*lexicon, "Word1", None)], "word string"
    )
    for lookup_df, expected in ((lexicon_df, lexicon), (lexicon_df.limit(0), {})):
        actual = words_df.select(
            "word", word_maps.build_word_map(lookup_df, "valence")(col("word"))
        ).collect()
        assert dict(actual) == {word: expected.get(word) for word, _ in actual}
    monkeypatch.setattr(word_maps, "MAP_BYTES", 100)
    assert word_maps.build_word_map(lexicon_df, "valence") is None


@pytest.mark.parametrize(
    "job",
    [
        text.content_words,
        text.word_lemmas,
        text.clean_text,
        text.review_sentiment,
        text.sentiment_with_stop_words,
        text.tfidf_weights,
        products.product_text_lengths,
    ],
)
def test_results_are_unchanged_when_word_lists_are_too_large_to_inline_or_broadcast(
    spark, odd, job, monkeypatch
):
    monkeypatch.setattr(cleaning, "INLINE_WORDS", 2)
    monkeypatch.setattr(word_maps, "MAP_ENTRIES", 2)
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 2)
    assert_same_rows(
        job(spark, Dataset(spark, odd.tables)).toArrow(),
        run_duckdb_query(load_query(job.__name__), odd.tables),
    )
