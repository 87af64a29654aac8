"""Group spelling variants: words that differ by one inserted, deleted or substituted character.

Uses a permuterm index (Garfield, 1976), which holds the *rotations* of each word with a terminator appended. Dropping
a rotation's last character gives a *stem*, "suffix$prefix" around one position of the word. In sorted order, the
rotations that extend a stem by one character form a range: words that differ by a substitution at that position. If
the stem is itself a rotation, it comes first in that range and represents the word with that character deleted.

A range holds at most one word per character of the alphabet, and a single scan yields each word's neighbour count and
most frequent neighbour in that range, without materializing pairs. `find_neighbours` uses the same ranges to list the
neighbours of query words, and `normalize_spelling` replaces variants in the texts with the root of their group.
"""

import json
import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    translate,
    when,
)

from acclaim.llm.batches import BatchIterator, map_partitions, make_sliced_udf
from acclaim.llm.documents import (
    pack_row,
    filled,
    select_id_and_text,
    row_key,
    unpack_row,
)
from acclaim.operators.numbering import number_rows
from acclaim.operators.skew import lookup
from acclaim.runtime import spread, stage
from acclaim.scratch import scratch_scope
from acclaim.sizes import inherit_size_bound

# ASCII and Latin-1 letters.
LETTERS = "A-Za-zÀ-ÿ"
TERMINATOR = "$"
# Longer prefixes and suffixes are hashed; otherwise the total size of a word's rotations is quadratic in its length.
MAX_UNHASHED_CHARS = 32

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_TO_LOWER = str.maketrans(_UPPER_CASE, _UPPER_CASE.lower())
_TO_UPPER = str.maketrans(_UPPER_CASE.lower(), _UPPER_CASE)
# Values of `ending`, i.e. what the stem omits: nothing, a character, or a repeat of the previous character. Deleting
# any character from a run of identical ones gives the same word, so only the first counts as a deletion.
_NOTHING, _CHARACTER, _REPEAT = range(3)
_ROTATIONS_SCHEMA = "rank long, stem string, ending tinyint"
_ROTATIONS_PER_BATCH = 10_000


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return a `(doc_id, word)` row for each maximal run of at least `min_length` letters, with A-Z lowercased.

    Null and empty texts produce no rows, long texts are not truncated, and duplicate rows are not removed.
    """
    return _explode_words(
        select_id_and_text(docs), "doc_id", _extract_letter_runs(min_length, letters)
    )


def count_words(occurrences: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """Return `(word, n)` for each word of at least `min_length` characters that occurs at least `min_count` times."""
    filtered = occurrences.where(length("word") >= min_length)
    return (
        filtered.groupBy("word").agg(count("*").alias("n")).where(col("n") >= min_count)
    )


def group_variants(vocabulary: DataFrame, dominance: float = 10) -> DataFrame:
    """Return the neighbour count `n_near`, `form`, `form_n` and `root` of each word in a `(word, n)` table.

    The form is the most frequent neighbour if its `n` is at least `dominance` times the word's, and null otherwise;
    ties are broken by code point order. The root is the end of the chain of forms, or the word itself if it has none.

    Counts of duplicate words are summed. Rows with a null, a non-positive `n` or a word containing the terminator are
    dropped. Words of any length are compared in full, other columns are ignored, and empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, so dominance must exceed 1."
        )
    with scratch_scope() as scope:
        words = _rank_vocabulary(vocabulary)
        neighbour_stats = words.join(
            _aggregate_neighbours(generate_rotations(spread(words, "rank"))), "rank"
        )
        candidates = words.selectExpr("rank AS best", "word AS form", "n AS form_n")
        is_dominant = col("form_n") >= dominance * col("n")
        form_cols = [
            when(is_dominant, col(name)).alias(name) for name in ("form", "form_n")
        ]
        word_forms = scope.keep(
            stage(
                neighbour_stats.join(candidates, "best").select(
                    "word", "n", "n_near", *form_cols
                )
            )
        )
        roots = scope.keep(_resolve_roots(word_forms, dominance))
    with_roots = lookup(
        word_forms.withColumn("start", coalesce("form", "word")),
        roots,
        ["start"],
        "left",
    )
    return with_roots.select(
        "word", "form", coalesce("root", "start").alias("root"), "n", "n_near", "form_n"
    )


def find_neighbours(vocabulary: DataFrame, queries: DataFrame) -> DataFrame:
    """Return `(word, neighbour, n)` for each `word` in `queries` and each vocabulary word at edit distance 1 from it.

    Queries are deduplicated, need not be in the vocabulary, and never match themselves. A query produces no rows if it
    is null, contains the terminator or has no neighbours. The `(word, n)` vocabulary is read as in `group_variants`.
    """
    valid_queries = (
        queries.select("word").where(~col("word").contains(TERMINATOR)).distinct()
    )
    with scratch_scope() as scope:
        ranked_vocab = _rank_vocabulary(vocabulary)
        ranked_queries = number_rows(valid_queries, "rank", ["word"])
        query_stems = generate_rotations(ranked_queries).selectExpr(
            "rank AS query", "stem"
        )
        matches = (
            query_stems.join(generate_rotations(ranked_vocab), "stem")
            .select("query", "rank")
            .distinct()
        )
        query_matches = matches.join(
            ranked_queries.withColumnRenamed("rank", "query"), "query"
        )
        neighbours = lookup(
            query_matches,
            inherit_size_bound(
                ranked_vocab, ranked_vocab.withColumnRenamed("word", "neighbour")
            ),
            ["rank"],
        )
        return scope.keep(
            stage(
                neighbours.where("word != neighbour").select("word", "neighbour", "n")
            )
        )


def normalize_spelling(
    docs: DataFrame, groups: DataFrame, letters: str = LETTERS
) -> DataFrame:
    """Replace each `word` of `groups` (see `group_variants`) with its `root`, keeping all rows and columns of `docs`.

    Only whole runs of letters are replaced. If a word is uppercase or capitalized, the same casing is applied to the
    letters A-Z of its root. `n_chars` is updated if present. `groups` can be any size: each document is joined only to
    the roots of its own words, and only texts that need replacements are sent to Python.

    Null and empty texts are unchanged, long texts are processed in full, and null ids, duplicate ids and duplicate rows
    pass through. A word with a null root is unchanged, and a word with several roots takes the first in code point
    order. Empty input returns no rows.
    """
    keyed_docs = docs.select(row_key(docs).alias("key"), pack_row(docs))
    texts = keyed_docs.select("key", filled(col("row.text")).alias("text"))
    with scratch_scope() as scope:
        variants = stage(
            groups.groupBy("word")
            .agg(F.min("root").alias("root"))
            .where("word != root")
        )
        matches = lookup(
            _explode_words(
                texts, "key", array_distinct(_extract_letter_runs(1, letters))
            ),
            variants,
            ["word"],
        )
        roots_json = to_json(
            map_from_entries(collect_set(struct("word", "root")))
        ).alias("roots")
        replacements = scope.keep(stage(matches.groupBy("key").agg(roots_json)))
    normalize_udf = make_sliced_udf(
        docs.sparkSession,
        partial(_normalize_batch, re.compile(f"[{letters}]+")),
        "text string",
    )
    text_to_normalize = when(col("roots").isNotNull(), filled(col("row.text")))
    return unpack_row(
        lookup(keyed_docs, replacements, ["key"], "left"),
        normalize_udf(text_to_normalize, col("roots"))["text"],
    )


def generate_rotations(words: DataFrame) -> DataFrame:
    """Expand `(rank, word)` rows into `(rank, stem, ending)`: each rotation with and without its last character."""
    stem_expr = f"substring(word, place + skipped + 1) || '{TERMINATOR}' || left(word, place) AS stem"
    is_repeat_expr = (
        "place > 0 AND substring(word, place, 1) = substring(word, place + 1, 1)"
    )
    ending_expr = f"tinyint(if(skipped = 0, {_NOTHING}, if({is_repeat_expr}, {_REPEAT}, {_CHARACTER}))) AS ending"
    is_short = length("word") <= MAX_UNHASHED_CHARS
    positions = words.where(is_short).selectExpr(
        "rank", "word", "explode(sequence(0, length(word))) AS place"
    )
    splits = positions.selectExpr("*", "explode(array(0, 1)) AS skipped").where(
        "place + skipped <= length(word)"
    )
    long_rotations = map_partitions(
        words.where(~is_short).select("rank", "word"),
        _generate_long_rotations,
        _ROTATIONS_SCHEMA,
    )
    return splits.selectExpr("rank", stem_expr, ending_expr).union(long_rotations)


def _extract_letter_runs(min_length: int, letters: str) -> Column:
    return regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}+"), 0)


def _explode_words(texts: DataFrame, key_col: str, runs: Column) -> DataFrame:
    """Explode the `runs` array into rows of `key_col` and `word`, with A-Z lowercased."""
    words = texts.select(key_col, explode_outer(runs).alias("word")).where(
        "word IS NOT NULL"
    )
    # `lower` is much faster than `translate`, but also changes non-ASCII letters, so use it only for ASCII words.
    ascii_lower = when(octet_length("word") == length("word"), lower("word"))
    return words.withColumn(
        "word",
        ascii_lower.otherwise(translate("word", _UPPER_CASE, _UPPER_CASE.lower())),
    )


def _normalize_batch(runs: re.Pattern, batch: pa.RecordBatch) -> list:
    def replace_word(roots: dict[str, str], match: re.Match) -> str:
        word = match[0]
        if (root := roots.get(word.translate(_TO_LOWER))) is None:
            return word
        n_upper = len(root) if word.isupper() else int(word[0].isupper())
        return root[:n_upper].translate(_TO_UPPER) + root[n_upper:]

    rows = zip(*batch.to_pydict().values())
    return [
        [
            roots_json and runs.sub(partial(replace_word, json.loads(roots_json)), text)
            for text, roots_json in rows
        ]
    ]


def _rank_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Materialize `(word, n, rank)` for the distinct valid words, ranked by descending frequency."""
    valid_words = vocabulary.select("word", "n").where(
        (col("n") > 0) & ~col("word").contains(TERMINATOR)
    )
    word_counts = (
        valid_words.groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
        .withColumn("rarity", -col("n"))
    )
    return number_rows(word_counts, "rank", ["rarity", "word"]).drop("rarity")


def _aggregate_neighbours(rotations: DataFrame) -> DataFrame:
    """Return, per `rank`, the neighbour count and the `best` (lowest) rank among the word and its neighbours."""
    stem_window = Window.partitionBy("stem")
    n_nothing, n_character, n_repeat = (
        count_if(col("ending") == ending).over(stem_window) for ending in range(3)
    )
    n_substitutions = n_character + n_repeat - 1
    n_near = when(col("ending") == _NOTHING, n_character).when(
        col("ending") == _REPEAT, n_substitutions
    )
    stat_cols = n_near.otherwise(n_substitutions + n_nothing).alias("near"), F.min(
        "rank"
    ).over(stem_window).alias("best")
    rotation_stats = rotations.repartitionByRange("stem").select("rank", *stat_cols)
    return rotation_stats.groupBy("rank").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best")
    )


def _resolve_roots(word_forms: DataFrame, dominance: float) -> DataFrame:
    """Return `(start, root)` for each form that has a form of its own, using pointer jumping.

    Each iteration doubles the distance covered. Counts grow by at least a factor of `dominance` at every step, which
    bounds the depth of a chain.
    """
    forms = word_forms.selectExpr("form AS word").distinct()
    roots = stage(
        word_forms.where("form IS NOT NULL")
        .join(forms, "word")
        .selectExpr("word AS start", "form AS root")
    )
    max_depth = math.log(
        word_forms.agg(F.max("n") / F.min("n")).first()[0] or 1, dominance
    )
    for _ in range(math.ceil(math.log2(max(max_depth, 1)))):
        next_hop = lookup(
            roots,
            inherit_size_bound(roots, roots.toDF("root", "further")),
            ["root"],
            "left",
        )
        roots = stage(
            next_hop.select("start", coalesce("further", "root").alias("root"))
        )
    return roots


def _generate_long_rotations(slices: BatchIterator) -> Iterator[list]:
    def rotate(rank: int, word: str) -> Iterator[tuple]:
        prefixes = _prefix_keys(word)
        suffixes = [key[::-1] for key in reversed(_prefix_keys(word[::-1]))]
        for pos in range(len(word) + 1):
            yield rank, suffixes[pos] + TERMINATOR + prefixes[pos], _NOTHING
            if pos < len(word):
                is_repeat = pos and word[pos] == word[pos - 1]
                yield rank, suffixes[pos + 1] + TERMINATOR + prefixes[pos], (
                    _REPEAT if is_repeat else _CHARACTER
                )

    rows = (
        row
        for batch in slices
        for ranked_word in zip(*batch.to_pydict().values())
        for row in rotate(*ranked_word)
    )
    while batch := list(islice(rows, _ROTATIONS_PER_BATCH)):
        yield [list(column) for column in zip(*batch)]


def _prefix_keys(word: str) -> list[str]:
    """Return each prefix of `word`, replacing long ones with a 128-bit hash padded so it cannot equal a literal one."""
    keys = [word[:end] for end in range(MAX_UNHASHED_CHARS + 1)]
    hasher = xxhash.xxh3_128(word[:MAX_UNHASHED_CHARS].encode())
    for char in word[MAX_UNHASHED_CHARS:]:
        hasher.update(char.encode())
        keys.append(hasher.hexdigest().rjust(MAX_UNHASHED_CHARS + 1, "#"))
    return keys
