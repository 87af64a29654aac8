"""Lexicon-based sentiment scoring (VADER; Hutto and Gilbert, 2014), implemented with Spark built-in functions.

Each text is scored within its row as an array of words, which avoids a shuffle. Word lists too large for
`build_word_map` fall back to an explode and join, which produces the same scores.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, expr, split, transform

from acclaim.functions.text import letter_words
from acclaim.operators.cleaning import (
    ALL_TEXT_COLUMNS,
    TextCleaner,
    collect_inline_rows,
    word_in_list_sql,
    unpivot_texts,
)
from acclaim.operators.word_maps import WordMap, build_word_map
from acclaim.runtime import broadcast_if_small, checkpoint, run_concurrently
from acclaim.scratch import lasting

# VADER constants: the booster increment and its decay at distances of 1, 2 and 3 words, the negation factor,
# the word that negates only the next word, and the normalization constant of the compound score.
BOOST_INCREMENT = 0.293
BOOST_DECAY = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
ADJACENT_NEGATOR = "least"
NORMALIZATION_ALPHA = 15

# Each score is rounded to the nearest multiple of 1 / scale.
SCORE_SCALES = {"compound": 10_000, "pos": 1_000, "neg": 1_000}
SCORE_NAMES = (*SCORE_SCALES, "flag")
SCORE_COLUMNS = tuple(
    f"{text}_{score}" for text in ALL_TEXT_COLUMNS for score in SCORE_NAMES
)

_MODIFIER_DISTANCES = range(1, len(BOOST_DECAY) + 1)
# Columns too large to use as grouping keys are packed into this struct, set only on the first word of each text.
_PASSTHROUGH_COLUMN = "carried"
_HAS_SENTIMENT_SQL = "valence IS NOT NULL OR shift != 0 OR reach > 0"
# The contribution of a word's `value` to each of the sums used to compute the scores.
_SUM_EXPRESSIONS = {
    "total": "value",
    "positive": "if(value > 0, value + 1, 0)",
    "negative": "if(value < 0, 1 - value, 0)",
}


@dataclass(frozen=True)
class SentimentScorer:
    """Scores texts as NAME_compound in [-1, 1], the proportions NAME_pos and NAME_neg, and NAME_flag (1 if positive).

    `lexicon` is a table (word, valence); `modifiers` is a table (word, kind) of boosters, dampeners and negators.
    Neither may contain duplicate words.
    """

    cleaner: TextCleaner
    lexicon: DataFrame
    modifiers: DataFrame

    def clean_and_score(
        self, df: DataFrame, text_columns: Mapping[str, str], key: str = "review_id"
    ) -> DataFrame:
        """Replace each text with NAME_clean, NAME_words and the scores of the cleaned text. `key` must be unique."""
        cleaned_df, sentiment_map = run_concurrently(
            df.sparkSession,
            lambda: self.cleaner.clean(df, text_columns, key),
            lambda: self._map_by_lemma,
        )
        base_df = cleaned_df.drop(*[f"{name}_words" for name in text_columns])
        clean_columns = {name: f"{name}_clean" for name in text_columns}
        if sentiment_map is None:
            return _score_by_join(base_df, clean_columns, key, self._table_by_lemma)
        return _score_inline(
            _with_words(base_df, clean_columns, _split_cleaned_text),
            text_columns,
            "length(word) > 1",
            sentiment_map,
        )

    def score(
        self, df: DataFrame, text_columns: Mapping[str, str], key: str = "review_id"
    ) -> DataFrame:
        """Score texts like `clean_and_score`, but skip building the cleaned texts, which is cheaper.

        Words are looked up by surface form, in a lexicon extended with plurals. This requires inlining the word lists
        in an expression; if they are too large, scoring falls back to `clean_and_score`.
        """
        (special_words, is_complete), sentiment_map = self._written_forms
        if not is_complete or sentiment_map is None:
            return self.clean_and_score(df, text_columns, key).drop(
                *[f"{name}_clean" for name in text_columns]
            )
        is_stop_word_sql = word_in_list_sql(row for row in special_words if row.stop)
        is_length_exception_sql = word_in_list_sql(
            row for row in special_words if not row.stop
        )
        words_df = _with_words(df, text_columns, letter_words).drop(
            *text_columns.values()
        )
        filtered_df = words_df.withColumn(
            "_words",
            expr(
                f"transform(_words, own -> filter(own, word -> NOT {is_stop_word_sql}))"
            ),
        )
        return _score_inline(
            filtered_df,
            text_columns,
            f"(length(word) > 1) != {is_length_exception_sql}",
            sentiment_map,
        )

    def _tone_words(self) -> DataFrame:
        adjacent_negator_df = self.lexicon.sparkSession.sql(
            f"SELECT '{ADJACENT_NEGATOR}' AS word"
        )
        return (
            self.lexicon.select("word")
            .union(self.modifiers.select("word"))
            .union(adjacent_negator_df)
        )

    def _with_tones(self, words_df: DataFrame) -> DataFrame:
        """Add each `lemma`'s `valence`, and the boost direction (`shift`) and negation scope (`reach`) for later words."""
        return (
            words_df.join(
                self.lexicon.selectExpr("word AS lemma", "valence AS listed"),
                "lemma",
                "left",
            )
            .join(self.modifiers.selectExpr("word AS lemma", "kind"), "lemma", "left")
            .selectExpr(
                *words_df.columns,
                "if(kind IN ('booster', 'dampener'), NULL, listed) AS valence",
                """CASE WHEN listed IS NOT NULL THEN 0 WHEN kind = 'booster' THEN 1
                        WHEN kind = 'dampener' THEN -1 ELSE 0 END AS shift""",
                f"""CASE WHEN listed IS NOT NULL THEN 0 WHEN kind = 'negator' THEN {len(BOOST_DECAY)}
                         WHEN lemma = '{ADJACENT_NEGATOR}' THEN 1 ELSE 0 END AS reach""",
            )
        )

    def _lemma_tones(self) -> DataFrame:
        return self._with_tones(
            self._tone_words().distinct().selectExpr("word", "word AS lemma")
        )

    @cached_property
    @lasting()
    def _table_by_lemma(self) -> DataFrame:
        return broadcast_if_small(checkpoint(self._lemma_tones()))

    @cached_property
    def _map_by_lemma(self) -> WordMap | None:
        return _build_sentiment_map(self._lemma_tones())

    @cached_property
    def _written_forms(self) -> list:
        """The words that need special handling, and a sentiment map keyed by surface form.

        Scoring skips stop words and one-letter lemmas, so the special cases are stop words and words where
        exactly one of the surface form and the lemma is longer than one letter.
        """
        dictionary_df = self.cleaner.dictionary(self._tone_words())
        special_words_df = dictionary_df.where(
            "stop OR (length(word) > 1) != (length(lemma) > 1)"
        )
        return run_concurrently(
            dictionary_df.sparkSession,
            lambda: collect_inline_rows(special_words_df),
            lambda: _build_sentiment_map(self._with_tones(dictionary_df)),
        )


def _build_sentiment_map(sentiment_df: DataFrame) -> WordMap | None:
    return build_word_map(
        sentiment_df.where(_HAS_SENTIMENT_SQL), "struct(valence, shift, reach)"
    )


def _split_cleaned_text(text: Column | str) -> Column:
    return array_remove(split(text, " "), "")


def _with_words(
    df: DataFrame, text_columns: Mapping[str, str], tokenize: Callable[[Column], Column]
) -> DataFrame:
    """Add `_words`, which holds one array of words per text column."""
    return df.withColumn("_words", transform(array(*text_columns.values()), tokenize))


def _apply_modifier_sql(
    value_sql: str, shift_sql: str, reach_sql: str, distance: int
) -> str:
    """Build SQL that adjusts a word's value for a booster or negator `distance` words before it."""
    boosted_sql = f"{value_sql} + coalesce({shift_sql}, 0) * if({value_sql} < 0, -1, 1) * {BOOST_INCREMENT * BOOST_DECAY[distance - 1]!r}D"
    return f"(({boosted_sql}) * if({reach_sql} >= {distance}, {NEGATION_FACTOR}D, 1))"


def _score_expressions(text_names: Collection[str]) -> list[str]:
    """Build each text's output expressions from its `_SUM_EXPRESSIONS` sums and its retained and neutral word counts."""
    score_exprs = []
    for name in text_names:
        denominator = f"greatest({name}_positive + {name}_negative + {name}_neutral, 1)"
        raw_scores = {
            "compound": f"{name}_total / sqrt({name}_total * {name}_total + {NORMALIZATION_ALPHA})",
            "pos": f"{name}_positive / {denominator}",
            "neg": f"{name}_negative / {denominator}",
        }
        scaled_scores = {
            score: f"bigint(rint({raw_scores[score]} * {scale}))"
            for score, scale in SCORE_SCALES.items()
        }
        score_exprs.append(f"{name}_words")
        score_exprs += [
            f"{scaled_scores[score]} / {scale} AS {name}_{score}"
            for score, scale in SCORE_SCALES.items()
        ]
        score_exprs.append(f"int({scaled_scores['compound']} > 0) AS {name}_flag")
    return score_exprs


def _score_inline(
    words_df: DataFrame,
    text_names: Collection[str],
    word_filter_sql: str,
    sentiment_map: WordMap,
) -> DataFrame:
    """Replace `_words` with the scores of the named texts, scoring each `word` only if it matches `word_filter_sql`."""
    passthrough_cols = [f"`{name}`" for name in words_df.drop("_words").columns]
    value_sql = "tone.valence"
    sum_exprs = []
    for distance in _MODIFIER_DISTANCES:
        preceding_sql = f"get(tones, place - {distance})"
        value_sql = _apply_modifier_sql(
            value_sql, f"{preceding_sql}.shift", f"{preceding_sql}.reach", distance
        )
    nonzero_values_sql = f"array_remove(transform(tones, (tone, place) -> if(tone.valence IS NULL, 0D, {value_sql})), 0D)"
    for index, name in enumerate(text_names):
        sum_exprs += [
            f"_kept[{index}] AS {name}_words",
            f"size(_tones[{index}]) - size(_values[{index}]) AS {name}_neutral",
            *[
                f"aggregate(_values[{index}], 0D, (so_far, value) -> so_far + {contribution_sql}) AS {name}_{sum_name}"
                for sum_name, contribution_sql in _SUM_EXPRESSIONS.items()
            ],
        ]
    return (
        words_df.selectExpr(
            *passthrough_cols,
            "transform(_words, own -> size(own)) AS _kept",
            f"transform(_words, own -> filter(own, word -> {word_filter_sql})) AS _scored",
        )
        .withColumn(
            "_tones",
            transform("_scored", lambda words: transform(words, sentiment_map)),
        )
        .withColumn(
            "_values", expr(f"transform(_tones, tones -> {nonzero_values_sql})")
        )
        .selectExpr(*passthrough_cols, *sum_exprs)
        .selectExpr(*passthrough_cols, *_score_expressions(text_names))
    )


def _score_by_join(
    cleaned_df: DataFrame,
    text_columns: Mapping[str, str],
    key: str,
    sentiment_df: DataFrame,
) -> DataFrame:
    """Score cleaned texts against a lexicon of any size: explode to one row per word, join, and aggregate by key."""
    words_df = unpivot_texts(cleaned_df, text_columns).withColumn(
        "content", _split_cleaned_text("content")
    )
    words_df = words_df.selectExpr(
        f"`{key}`",
        f"struct(* EXCEPT (`{key}`, text, content)) AS {_PASSTHROUGH_COLUMN}",
        "text",
        "size(content) AS kept",
        "filter(content, word -> length(word) > 1) AS words",
    )
    agg_exprs = [f"collect_list({_PASSTHROUGH_COLUMN})[0] AS {_PASSTHROUGH_COLUMN}"]
    for name in text_columns:
        text_filter_sql = f"text = '{name}'"
        agg_exprs += [
            f"max(if({text_filter_sql}, kept, 0)) AS {name}_words",
            f"max(if({text_filter_sql}, length, 0)) - count_if({text_filter_sql} AND value != 0) AS {name}_neutral",
            *[
                f"sum(if({text_filter_sql}, {contribution_sql}, 0)) AS {name}_{sum_name}"
                for sum_name, contribution_sql in _SUM_EXPRESSIONS.items()
            ],
        ]
    aggregated_df = (
        _compute_word_valences(words_df, sentiment_df)
        .groupBy(f"`{key}`")
        .agg(*map(expr, agg_exprs))
    )
    return aggregated_df.selectExpr(
        f"`{key}`", f"{_PASSTHROUGH_COLUMN}.*", *_score_expressions(text_columns)
    )


def _compute_word_valences(words_df: DataFrame, sentiment_df: DataFrame) -> DataFrame:
    """Return one row per lexicon word in `words` with its context-adjusted `value`, and at least one row per text.

    Preceding words are read from the text's word array, so no window function is needed.
    """
    preceding_word_exprs = [
        f"get(words, position - {distance}) AS before_{distance}"
        for distance in _MODIFIER_DISTANCES
    ]
    matched_df = (
        words_df.selectExpr("*", "posexplode_outer(words) AS (position, word)")
        .withColumn(
            _PASSTHROUGH_COLUMN, expr(f"if(position > 0, NULL, {_PASSTHROUGH_COLUMN})")
        )
        .selectExpr("* EXCEPT (words)", "size(words) AS length", *preceding_word_exprs)
        .join(sentiment_df.selectExpr("word", "valence AS value"), "word", "left")
        .where("value IS NOT NULL OR coalesce(position, 0) = 0")
    )
    modifiers_df = sentiment_df.where("shift != 0 OR reach > 0")
    for distance in _MODIFIER_DISTANCES:
        preceding_df = modifiers_df.selectExpr(
            f"word AS before_{distance}", "shift", "reach"
        )
        value_sql = _apply_modifier_sql("value", "shift", "reach", distance)
        matched_df = matched_df.join(preceding_df, f"before_{distance}", "left")
        matched_df = matched_df.selectExpr(
            "* EXCEPT (value, shift, reach)", f"coalesce({value_sql}, 0) AS value"
        )
    return matched_df
