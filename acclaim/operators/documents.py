"""Concatenate reviews into one document per product. For export only: the text classifiers count terms per review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from acclaim.operators.skew import lookup
from acclaim.operators.totals import PRODUCT_KEY
from acclaim.runtime import checkpoint

# Maps each concatenated output column to its cleaned source column.
JOINED_TEXT_COLUMNS = {
    "joined_reviews": "review_clean",
    "joined_summaries": "summary_clean",
}
# Products with more reviews than this are hot keys, which are sorted and concatenated across multiple tasks.
POPULAR_REVIEWS = 100_000


def build_document_parts(cleaned_reviews: DataFrame) -> DataFrame:
    """Concatenate each product's cleaned texts with spaces, in consecutive parts starting at `first_review_id`.

    Range partitioning splits a heavily reviewed product into parts no larger than a partition, while nearly all other
    products get a single part. It scans `cleaned_reviews` twice, so the input should be materialized.
    """
    reviews = cleaned_reviews.where("asin IS NOT NULL").select(
        *PRODUCT_KEY, "review_id", *JOINED_TEXT_COLUMNS.values()
    )
    partitioned = reviews.repartitionByRange(*PRODUCT_KEY, "review_id").withColumn(
        "part", spark_partition_id()
    )
    text_aggs = [
        _joined(text, "review_id").alias(name)
        for name, text in JOINED_TEXT_COLUMNS.items()
    ]
    metadata_aggs = [
        expr("min(review_id) AS first_review_id"),
        expr("count(*) AS review_rows"),
    ]
    return (
        partitioned.groupBy(*PRODUCT_KEY, "part")
        .agg(*metadata_aggs, *text_aggs)
        .drop("part")
    )


def whole_documents(cleaned_reviews: DataFrame) -> DataFrame:
    """Concatenate each product's texts in full. Spark strings are limited to 2 GB; beyond that, use `build_document_parts`.

    Only hot keys are pre-aggregated into parts. All other text is shuffled once.
    """
    reviews = cleaned_reviews.where("asin IS NOT NULL").select(
        *PRODUCT_KEY, "review_id", *JOINED_TEXT_COLUMNS.values()
    )
    hot_keys = checkpoint(
        reviews.groupBy(*PRODUCT_KEY)
        .count()
        .where(f"count > {POPULAR_REVIEWS}")
        .drop("count")
    )
    text_aliases = [f"{text} AS {name}" for name, text in JOINED_TEXT_COLUMNS.items()]
    part_exprs = "review_id AS first_review_id", "1L AS review_rows", *text_aliases
    parts = lookup(reviews, hot_keys, PRODUCT_KEY, "anti").selectExpr(
        *PRODUCT_KEY, *part_exprs
    )
    parts = parts.unionByName(
        build_document_parts(lookup(reviews, hot_keys, PRODUCT_KEY, "semi"))
    )
    text_aggs = [
        _joined(name, "first_review_id").alias(name) for name in JOINED_TEXT_COLUMNS
    ]
    return parts.groupBy(*PRODUCT_KEY).agg(
        expr("sum(review_rows) AS review_rows"), *text_aggs
    )


def build_product_documents(
    products: DataFrame, cleaned_reviews: DataFrame
) -> DataFrame:
    """Add `review_rows` and the concatenated texts to every product. Products without reviews get 0 and empty strings."""
    joined = products.join(whole_documents(cleaned_reviews), PRODUCT_KEY, "left")
    filled = joined.fillna({"review_rows": 0, **dict.fromkeys(JOINED_TEXT_COLUMNS, "")})
    return filled.select(*products.columns, "review_rows", *JOINED_TEXT_COLUMNS)


def _joined(text: str, order_col: str) -> Column:
    return expr(f"listagg({text}, ' ') WITHIN GROUP (ORDER BY {order_col})")
