"""License text detection using only Spark's built-in functions.

Documents and templates are split into overlapping windows of word shingles. Each window gets one MinHash value per
band, and a broadcast join on those values finds the candidate templates for each window. Each candidate is then
verified by computing the exact fraction of its shingles that occur in the words around the window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    rank,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from acclaim.llm.documents import select_id_and_text
from acclaim.llm.license_templates import TEMPLATES, LicenseTemplate
from acclaim.runtime import create_local_df

# The templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARS = 2_000_000


@dataclass(frozen=True)
class ScanConfig:
    """Shingling, MinHash and match threshold settings for license detection.

    A match requires one passage to contain at least the fraction `containment` of a template's distinct shingles, each
    `shingle_words` words long. Windows hold `window_shingles` shingles and start every `stride` shingles. Each band is
    a single MinHash value because a short notice may share only one shingle with a window. The number of bands keeps
    the per-window false negative rate below `miss_rate` even in that case; overlapping windows and longer templates
    reduce it further.
    """

    containment: float = 0.8
    shingle_words: int = 3
    window_shingles: int = 4
    stride: int = 2
    miss_rate: float = 1e-4

    @property
    def bands(self) -> int:
        """The number of bands needed to stay below `miss_rate`."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-1 / self.window_shingles)
        )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: ScanConfig = ScanConfig(),
) -> DataFrame:
    """Return `(doc_id, license, containment)` for each document and detected license, using the best template's score.

    Words are case-insensitive runs of letters and digits, so line breaks and comment markers are ignored. Texts that
    are null, empty or contain no license produce no rows. Long texts are scanned in full. Rows with the same id and
    text are deduplicated, null ids are preserved, and all tied templates within a family are reported. Empty input
    returns no rows. Only the passages around candidate windows are shuffled.
    """
    template_df = _build_template_table(docs, templates, config)
    band_index = _compute_window_bands(
        template_df, ["template", "length"], config
    ).withColumnRenamed("start", "offset")
    texts = select_id_and_text(docs).select(
        "doc_id", xxhash64("text").alias("text_hash"), _words("text").alias("words")
    )
    candidates = _compute_window_bands(
        texts, ["doc_id", "text_hash", "words"], config
    ).join(broadcast(band_index), "band")

    # The template may start up to its own length away from the position a candidate implies. Rounding that position
    # maps the candidates for one occurrence to the same passage, so they can be deduplicated.
    margin = col("length") + config.window_shingles
    passage_start = greatest(
        (floor((col("start") - col("offset")) / margin) - 1) * margin, lit(0)
    )
    passage = F.slice("words", (passage_start + 1).cast("int"), 4 * margin).alias(
        "passage"
    )
    passages = candidates.select("doc_id", "text_hash", "template", passage).distinct()

    template_shingles = template_df.select(
        "template",
        "license",
        "family",
        _distinct_shingles("words", config).alias("wanted"),
    )
    match_count = size(array_intersect("wanted", _distinct_shingles("passage", config)))
    joined = passages.join(broadcast(template_shingles), "template").withColumn(
        "size", size("wanted")
    )
    per_template = joined.groupBy(
        "doc_id", "text_hash", "template", "license", "family", "size"
    )
    scored = per_template.agg(F.max(match_count).alias("matched")).withColumn(
        "containment", expr("matched / size")
    )
    verified = scored.where(col("containment") >= config.containment)

    # Within a family, rank templates by the number of matched shingles minus the number of missing ones.
    family_window = Window.partitionBy("doc_id", "text_hash", "family").orderBy(
        expr("size - 2 * matched")
    )
    best_matches = verified.withColumn("place", rank().over(family_window)).where(
        "family IS NULL OR place = 1"
    )
    licenses = best_matches.groupBy("doc_id", "text_hash", "license").agg(
        F.max("containment").alias("containment")
    )
    return licenses.drop("text_hash")


def _build_template_table(
    docs: DataFrame, templates: Sequence[LicenseTemplate], config: ScanConfig
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time."
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    template_df = create_local_df(
        docs.sparkSession,
        rows,
        "template int, license string, text string, family string",
    )
    template_df = template_df.withColumn("words", _words("text")).withColumn(
        "length", size("words")
    )
    if not template_df.where(col("length") < config.shingle_words).isEmpty():
        raise ValueError(f"Every template needs at least {config.shingle_words} words.")
    return template_df


def _words(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_shingles(words_col: str, config: ScanConfig) -> Column:
    """Return the distinct shingles of a word array as space-separated strings."""
    width = config.shingle_words
    first_words = F.slice(words_col, 1, greatest(size(words_col) - width + 1, lit(0)))
    return array_distinct(
        transform(
            first_words, lambda _, i: concat_ws(" ", F.slice(words_col, i + 1, width))
        )
    )


def _compute_window_bands(
    texts: DataFrame, keep_cols: list[str], config: ScanConfig
) -> DataFrame:
    """Return one row per window of `words` and band, with `keep_cols`, the window's `start` and the `band` hash.

    Avoids higher-order functions so that whole-stage code generation fuses everything from the scan to the join
    without materializing these rows.
    """
    last_start = size("words") - config.shingle_words
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(config.stride)))
    windows = texts.withColumn("start", explode(starts))

    def hash_shingle(offset: int) -> Column:
        position = least(col("start") + offset, last_start)
        return xxhash64(
            *(get("words", position + i) for i in range(config.shingle_words))
        )

    shingle_cols = [f"shingle_{i}" for i in range(config.window_shingles)]
    hashed = windows.select(
        *keep_cols,
        "start",
        *(hash_shingle(i).alias(name) for i, name in enumerate(shingle_cols)),
    )
    seeded = hashed.withColumn("seed", explode(lit(list(range(config.bands)))))
    return seeded.select(
        *keep_cols,
        "start",
        least(*(xxhash64("seed", name) for name in shingle_cols)).alias("band"),
    )
