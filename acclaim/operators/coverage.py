"""Join coverage between reviews and products. Reviews are pre-aggregated per product to avoid join skew on hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from acclaim.operators.skew import lookup
from acclaim.operators.totals import PRODUCT_KEY
from acclaim.runtime import checkpoint


def key_coverage(
    reviews: DataFrame, products: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return `review_rows`, `status` (matched, no_reviews or no_product) and `labelled` per key in either table."""
    review_counts = reviews.where("asin IS NOT NULL").groupBy(*join_keys).count()
    product_flags = products.selectExpr(
        *join_keys, "(awesomeness IN (0, 1)) IS TRUE AS labelled"
    )
    return review_counts.join(product_flags, list(join_keys), "full").selectExpr(
        *join_keys,
        "coalesce(count, 0) AS review_rows",
        """CASE WHEN count IS NULL THEN 'no_reviews' WHEN labelled IS NULL THEN 'no_product'
                ELSE 'matched' END AS status""",
        "labelled IS TRUE AS labelled",
    )


def folder_coverage(
    folders: DataFrame, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate `key_coverage` for each (category, split) in `folders`, including those with no records."""
    folder_keys = ["category", "split"]
    totals = (
        key_coverage(reviews, products, [*folder_keys, "asin"])
        .groupBy(folder_keys)
        .agg(
            expr("sum(review_rows) AS review_rows"),
            expr("count_if(status != 'no_product') AS product_count"),
            expr("count_if(labelled) AS labelled_products"),
            expr("count_if(status = 'matched') AS reviewed_products"),
            expr("sum(if(status = 'no_product', review_rows, 0)) AS unmatched_reviews"),
        )
    )
    return (
        folders.select(folder_keys)
        .distinct()
        .join(totals, folder_keys, "left")
        .fillna(0)
    )


def filter_listed_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Keep reviews with a matching product. Reviews are not shuffled if the unmatched keys can be broadcast."""
    keyed_reviews = reviews.where("asin IS NOT NULL")
    # An anti join would be pushed below the aggregation, where hot keys are not yet deduplicated.
    product_keys = products.selectExpr(*PRODUCT_KEY, "true AS listed")
    joined_keys = (
        keyed_reviews.select(PRODUCT_KEY)
        .distinct()
        .join(product_keys, PRODUCT_KEY, "left")
    )
    unmatched_keys = checkpoint(joined_keys.where("listed IS NULL").select(PRODUCT_KEY))
    return lookup(keyed_reviews, unmatched_keys, PRODUCT_KEY, "left_anti")
