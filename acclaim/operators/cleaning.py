"""Stop word removal and noun lemmatization, using inline expressions for small word lists and joins for large ones."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    expr,
    row_number,
    size,
    transform,
)

from acclaim.functions.text import letter_words
from acclaim.operators.word_maps import WordMap, build_word_map
from acclaim.runtime import broadcast_if_small, checkpoint, run_concurrently, union_all
from acclaim.scratch import lasting

# Regular English plurals, as (plural suffix, singular suffix) pairs.
PLURAL_ENDINGS = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)

# Review text fields, as a mapping from output column prefix to source column.
REVIEW_TEXT_COLUMNS = {"review": "review_text"}
ALL_TEXT_COLUMNS = {"review": "review_text", "summary": "summary"}

# Word lists up to this size are inlined in an expression and applied before the explode. Larger ones are joined.
INLINE_WORDS = 5_000
# The dictionary size depends only on the word lists, not on the number of reviews.
DICTIONARY_PARTITIONS = 4

# Sentinel that marks a stop word for removal. It cannot collide with a word, since words contain no spaces.
_DROPPED_MARKER = " "
# For each change, emit the unchanged words before it and then its lemma; finally append the words after the last one.
_APPLY_CHANGES_SQL = """
    flatten(transform(_changes, (change, i) ->
        slice(_words, coalesce(get(_changes, i - 1)._position, -1) + 2,
              change._position - coalesce(get(_changes, i - 1)._position, -1) - 1) || array(change.lemma)))
    || slice(_words, coalesce(try_element_at(_changes, -1)._position, -1) + 2, size(_words))"""


def collect_inline_rows(word_list: DataFrame) -> tuple[list[Row], bool]:
    """Return up to `INLINE_WORDS` rows with an alphabetic `word`, and whether that covers all such rows."""
    rows = (
        word_list.where(r"word RLIKE r'\A\p{L}+\z'").coalesce(1).take(INLINE_WORDS + 1)
    )
    return rows[:INLINE_WORDS], len(rows) <= INLINE_WORDS


def word_in_list_sql(rows: Iterable[Row]) -> str:
    """Build a SQL predicate that checks whether `word` is among the rows from `collect_inline_rows`."""
    literals = ", ".join(sorted({f"'{row.word}'" for row in rows}))
    return f"(word IN ({literals}))" if literals else "false"


def unpivot_texts(df: DataFrame, texts: Mapping[str, str]) -> DataFrame:
    """Return one row per input row and text field, adding the field's name as `text` and its value as `content`."""
    structs = ", ".join(
        f"struct('{name}' AS text, `{column}` AS content)"
        for name, column in texts.items()
    )
    return df.selectExpr("*", f"inline(array({structs}))")


def tokenize(df: DataFrame, column: str, drop_condition: str) -> DataFrame:
    """Replace a text column with an array of its alphabetic words, excluding each `word` matching `drop_condition`."""
    tokenized = df.withColumn(column, letter_words(column))
    return tokenized.withColumn(
        column, expr(f"filter(`{column}`, word -> NOT {drop_condition})")
    )


def drop_stop_words(
    df: DataFrame, text: str, stop_words: DataFrame, key: str = "review_id"
) -> DataFrame:
    """Return (key, position, word) for each alphabetic word of a text that is not a stop word, numbered from 0."""
    inline_rows, is_complete = collect_inline_rows(stop_words)
    # A non-outer explode would make Spark tokenize every text a second time, just to check that it has words.
    words = (
        tokenize(df, text, word_in_list_sql(inline_rows))
        .selectExpr(f"`{key}`", f"posexplode_outer(`{text}`) AS (position, word)")
        .where("word IS NOT NULL")
    )
    if is_complete:
        return words
    position = row_number().over(Window.partitionBy(key).orderBy("position")) - 1
    filtered_words = words.join(broadcast_if_small(stop_words), "word", "left_anti")
    return filtered_words.select(key, position.alias("position"), "word")


@dataclass(frozen=True)
class TextCleaner:
    """Lowercases and lemmatizes text and removes stop words.

    The word lists are DataFrames: `stop_words` (word), `nouns` (lemma) and `irregular_plurals` (form, lemma).
    """

    stop_words: DataFrame
    nouns: DataFrame
    irregular_plurals: DataFrame

    def keeping_stop_words(self) -> "TextCleaner":
        """Return a copy of this cleaner with an empty stop list."""
        return replace(self, stop_words=self.stop_words.where("false"))

    def dictionary(self, *extra_words: DataFrame) -> DataFrame:
        """Return (word, lemma, stop) for every word in the word lists, their generated plurals, and `extra_words`.

        Plurals are generated from the nouns, so the table's size is independent of the corpus.
        A word's lemma is its shortest candidate in `nouns`; ties prefer the word itself, then sort order.
        """
        plurals_sql = ", ".join(
            f"if(endswith(lemma, '{singular}'), left(lemma, length(lemma) - {len(singular)}) || '{plural}', NULL)"
            for plural, singular in PLURAL_ENDINGS
        )
        nouns = self.nouns.selectExpr("lemma", "lemma AS listed")
        irregular = self.irregular_plurals.join(nouns, "lemma", "left")
        sources = [
            nouns.selectExpr(
                f"explode(array(lemma, {plurals_sql})) AS word",
                "listed",
                "'rule' AS origin",
            ),
            irregular.selectExpr("form AS word", "listed", "'list' AS origin"),
            self.stop_words.selectExpr(
                "word", "string(NULL) AS listed", "'stop' AS origin"
            ),
            *[
                words.selectExpr("word", "string(NULL) AS listed", "'more' AS origin")
                for words in extra_words
            ],
        ]
        best_sql = "min_by(listed, struct(listed IS NULL, length(listed), listed != word, listed))"
        lemma_sql = f"if(any(origin = 'list'), {best_sql} FILTER (WHERE origin = 'list' OR listed = word), {best_sql})"
        candidates = union_all(sources).where("word IS NOT NULL")
        by_word = candidates.repartition(DICTIONARY_PARTITIONS, "word").groupBy("word")
        return by_word.agg(
            expr(f"coalesce({lemma_sql}, word) AS lemma"),
            expr("any(origin = 'stop') AS stop"),
        )

    def lemmas(self, df: DataFrame, texts: Mapping[str, str]) -> DataFrame:
        """Return one row per non-stop word, with the non-text columns, `text` (the field name), `word` and `lemma`."""
        changes, stop_condition = self._lookups
        tokenized = tokenize(
            unpivot_texts(df, texts).drop(*texts.values()), "content", stop_condition
        )
        return (
            tokenized.selectExpr("* EXCEPT (content)", "explode_outer(content) AS word")
            .join(changes, "word", "left")
            .where("word IS NOT NULL AND stop IS NOT TRUE")
            .selectExpr("* EXCEPT (lemma, stop)", "coalesce(lemma, word) AS lemma")
        )

    def count_words(
        self, df: DataFrame, texts: Mapping[str, str], key: str = "review_id"
    ) -> DataFrame:
        """Like `clean`, but omit the cleaned text columns.

        Lemmatization does not affect word counts, so it is skipped when the stop list is small enough to inline.
        """
        inline_rows, is_complete = collect_inline_rows(self.stop_words)
        if not is_complete:
            return self.clean(df, texts, key).drop(*[f"{name}_clean" for name in texts])
        for name, column in texts.items():
            df = (
                tokenize(df, column, word_in_list_sql(inline_rows))
                .withColumn(f"{name}_words", size(column))
                .drop(column)
            )
        return df

    def clean(
        self, df: DataFrame, texts: Mapping[str, str], key: str = "review_id"
    ) -> DataFrame:
        """Replace each text column with NAME_clean (space-separated lemmas) and NAME_words (the lemma count).

        `key` must be unique. No shuffle is needed as long as the dictionary is small enough for `build_word_map`.
        """
        lemma_map = self._lemma_map
        if lemma_map is None:
            return self._clean_by_join(df, texts, key)

        def lemmatize(text: Column) -> Column:
            lemmas = transform(
                letter_words(text), lambda word: coalesce(lemma_map(word), word)
            )
            return array_remove(lemmas, _DROPPED_MARKER)

        output_exprs = []
        for index, name in enumerate(texts):
            output_exprs += [
                f"array_join(_words[{index}], ' ') AS {name}_clean",
                f"size(_words[{index}]) AS {name}_words",
            ]
        lemmatized = df.withColumn(
            "_words", transform(array(*texts.values()), lemmatize)
        ).drop(*texts.values())
        return lemmatized.selectExpr("* EXCEPT (_words)", *output_exprs)

    def _clean_by_join(
        self, df: DataFrame, texts: Mapping[str, str], key: str
    ) -> DataFrame:
        """Join-based implementation of `clean` for dictionaries of any size.

        Only the few words that the dictionary changes are regrouped by key. The full text and the other columns are
        packed into a struct on the first word's row, and the changes are applied to it after the aggregation.
        """
        changes, stop_condition = self._lookups
        passthrough_cols = [f"`{name}`" for name in df.drop(*texts.values()).columns]
        for column in texts.values():
            df = tokenize(df, column, stop_condition)
        sizes_sql = ", ".join(f"size(`{column}`)" for column in texts.values())
        words_sql = " || ".join(f"`{column}`" for column in texts.values())
        row_struct_sql = f"struct(* EXCEPT (`{key}`, _words, _position, _word), array_join(_words, ' ') AS _text)"
        aggregated = (
            df.selectExpr(
                *passthrough_cols,
                f"array({sizes_sql}) AS _sizes",
                f"{words_sql} AS _words",
            )
            .selectExpr("*", "posexplode_outer(_words) AS (_position, _word)")
            .selectExpr(
                f"`{key}`",
                "_position",
                "_word AS word",
                f"if(_position > 0, NULL, {row_struct_sql}) AS _row",
            )
            .join(changes, "word", "left")
            .where("stop IS NOT NULL OR _row IS NOT NULL")
            .groupBy(key)
            .agg(
                # first() would copy the row once for every change.
                expr("collect_list(_row)[0] AS _row"),
                expr(
                    """sort_array(collect_list(struct(_position, if(stop, NULL, lemma) AS lemma))
                                  FILTER (WHERE stop IS NOT NULL)) AS _changes"""
                ),
            )
        )
        output_exprs, offset_sql = [], "1"
        for index, name in enumerate(texts):
            slice_sql = f"slice(_words, {offset_sql}, _sizes[{index}])"
            output_exprs += [
                f"array_join({slice_sql}, ' ') AS {name}_clean",
                f"size(array_compact({slice_sql})) AS {name}_words",
            ]
            offset_sql += f" + _sizes[{index}]"
        return (
            aggregated.selectExpr(
                f"`{key}`", "_row.*", "split(_row._text, ' ') AS _words", "_changes"
            )
            .selectExpr(*passthrough_cols, "_sizes", f"{_APPLY_CHANGES_SQL} AS _words")
            .selectExpr(*passthrough_cols, *output_exprs)
        )

    def _changes(self) -> DataFrame:
        """Return the dictionary entries for words that cleaning removes or replaces."""
        return self.dictionary().where("stop OR lemma != word")

    @cached_property
    def _lemma_map(self) -> WordMap | None:
        return build_word_map(self._changes(), f"if(stop, '{_DROPPED_MARKER}', lemma)")

    @cached_property
    @lasting()
    def _lookups(self) -> list:
        """The checkpointed `_changes` lookup table, and a SQL predicate for dropping stop words before the join."""
        return run_concurrently(
            self.nouns.sparkSession,
            lambda: broadcast_if_small(checkpoint(self._changes())),
            lambda: word_in_list_sql(collect_inline_rows(self.stop_words)[0]),
        )
