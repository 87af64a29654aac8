"""Jobs that run each operator on a folder of Parquet tables with production settings.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text), `labels` (doc_id,
quality), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Token ids are reported as checksums.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    crc32,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
)

from acclaim.llm.decontamination import build_contamination_report
from acclaim.llm.language import identify_languages, train_language_model
from acclaim.llm.licenses import find_licenses
from acclaim.llm.minhash import SimilarityConfig
from acclaim.llm.near_duplicates import find_near_duplicates
from acclaim.llm.packing import pack_documents
from acclaim.llm.quality_classifier import score_quality, train_quality_model
from acclaim.llm.quality_rules import assess_documents
from acclaim.llm.repeats import find_repeats
from acclaim.llm.spelling import (
    count_words,
    group_variants,
    normalize_spelling,
    extract_word_occurrences,
)
from acclaim.llm.style_tree import extract_main_text
from acclaim.llm.token_counts import budget_report, count_tokens
from acclaim.llm.token_store import read_tokens, write_tokens
from acclaim.llm.whitening import fit_whitening, whiten
from acclaim.runtime import spread
from acclaim.scratch import new_scratch_path
from acclaim.sources.tables import table_path

SEQUENCE_TOKENS = 2048
SEQUENCE_EOS_ID = 1
STORE_EOS_ID = 2
QUALITY_THRESHOLD = 0.7
TOKEN_LIMIT = 4096
TOKEN_BUDGETS = (512, 1024, 2048, 4096, 8192, 16384, 32768)
WHITENED_COMPONENTS = 32
# Shorter words are too often within one edit of an unrelated word, and words that occur only once may be noise.
VARIANT_CHARS = 7
VARIANT_OCCURRENCES = 2

# DuckDB equivalent of the counts computed by `quality_verdicts`.
QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row, place, word, lead(word, 1) OVER following AS second, lead(word, 2) OVER following AS third
    FROM (SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW following AS (PARTITION BY row ORDER BY place)
), repeated AS (
    SELECT row, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, word, second, third) > 1
), covered AS (
    SELECT row, count(DISTINCT word) AS words_in_repeats
    FROM (SELECT row, unnest([place, place + 1, place + 2]) AS word FROM repeated) GROUP BY row
), counted AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts LEFT JOIN covered USING (row)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(words_in_repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
"""


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(table_path(folder, name))


def read_repartitioned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning them if there are fewer input partitions than cores."""
    return spread(read_corpus_table(spark, folder), "doc_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a verbatim or edited copy of a benchmark item."""
    return build_contamination_report(
        read_corpus_table(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using a Jaccard similarity threshold of 85%."""
    return find_near_duplicates(
        read_corpus_table(spark, folder), SimilarityConfig(percent=85)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts, its failing lines and whether it passes the quality rules."""
    return assess_documents(read_corpus_table(spark, folder)).drop("cleaned_text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier and score each document. A quarter of the labels are held out for evaluation."""
    docs = read_corpus_table(spark, folder)
    is_held_out = _is_held_out(4, 2)
    labels = (
        read_corpus_table(spark, folder, "labels")
        .where(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def stored_token_checksums(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the token store to `output` or a scratch path, then read it back and return per-document checksums."""
    path = output or new_scratch_path(spark, "tokens")
    write_tokens(read_corpus_table(spark, folder), path, STORE_EOS_ID)
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document. A third of the documents are held out for evaluation."""
    docs = read_corpus_table(spark, folder)
    is_held_out = _is_held_out(3, 1)
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 400-byte windows, returning each document's removed size, remaining text and its checksum."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return find_repeats(read_corpus_table(spark, folder), window=400).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        make_valid_utf8(col("kept").cast("string")).alias("text"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_corpus_table(spark, folder), SEQUENCE_TOKENS, SEQUENCE_EOS_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document and detected license, with the fraction of the license text that matched."""
    return find_licenses(read_corpus_table(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply PCA whitening to each embedding. The result is null if it has missing or non-finite values."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return whiten(vectors, fit_whitening(vectors, WHITENED_COMPONENTS)).select(
        "vec_id", "whitened"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts, whether it exceeds the token limit, and how many characters fit."""
    counts = count_tokens(read_repartitioned_documents(spark, folder), TOKEN_LIMIT)
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "fitting_chars"
    )


def token_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """For each common context length, count the documents truncated and the tokens and characters retained."""
    return budget_report(
        count_tokens(read_repartitioned_documents(spark, folder), TOKEN_LIMIT),
        TOKEN_BUDGETS,
    )


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each long word in the documents to the much more frequent word it is a misspelling of, if any."""
    occurrences = extract_word_occurrences(
        read_repartitioned_documents(spark, folder), VARIANT_CHARS
    )
    return group_variants(count_words(occurrences, VARIANT_CHARS, VARIANT_OCCURRENCES))


def respelt_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents with each misspelled long word replaced by the canonical spelling of its group."""
    return normalize_spelling(
        read_repartitioned_documents(spark, folder), spelling_variants(spark, folder)
    )


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether a document belongs to the given fold, based on a checksum of its id. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
