"""Approximate distinct counts with HyperLogLog, which shuffles small sketches instead of every key-value pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    when,
    xxhash64,
)

from acclaim.operators.tfidf import smoothed_idf
from acclaim.operators.totals import PRODUCT_KEY

# 2^13 registers give a standard error of about 1.2%. Low-cardinality sketches are stored as short exact lists.
REGISTER_BITS = 13


def estimate_distinct_count(column: str) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values, capped at the non-null count."""
    # Hash the values first, because the sketch ignores empty strings.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return least(
        hll_sketch_estimate(hll_sketch_agg(hashed, REGISTER_BITS)), count(column)
    )


def estimate_reviewers(reviews: DataFrame) -> DataFrame:
    """Return each product's exact count of reviews with a known reviewer and its estimated distinct reviewer count."""
    return (
        reviews.where("asin IS NOT NULL")
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("reviewer_id").alias("review_count"),
            estimate_distinct_count("reviewer_id").alias("reviewer_estimate"),
        )
    )


def estimate_document_frequency(
    occurrences_df: DataFrame, num_documents: int
) -> DataFrame:
    """Return each term's exact count, estimated document frequency and resulting IDF, from (asin, term) rows."""
    document_frequency = least(
        estimate_distinct_count("asin"), lit(num_documents)
    ).alias("document_estimate")
    term_stats_df = occurrences_df.groupBy("term").agg(
        expr("count(*) AS occurrences"), document_frequency
    )
    return term_stats_df.withColumn(
        "idf", smoothed_idf(num_documents, "document_estimate")
    )
