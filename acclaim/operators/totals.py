"""Per-product review aggregates: sums, counts, minimums and maximums.

Every product feature except the distinct reviewer count is derived from these totals, and totals of disjoint sets
of reviews can be merged. Batch, incremental and streaming jobs therefore share one definition of each feature.
All totals are partially aggregated before the shuffle, so even a product with a third of all reviews causes no skew.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from acclaim.functions.numbers import truncate_to_long
from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.operators.sentiment import SCORE_SCALES

PRODUCT_KEY = ["split", "asin"]

# Maps each total's name to (aggregate function that builds and merges it, SQL for one review's contribution).
AggregateSpecs = Mapping[str, tuple[str, str]]

ACTIVITY_TOTALS: AggregateSpecs = {
    "review_rows": ("sum", "1"),
    "review_count": ("sum", "int(has_author)"),
    "verified_count": ("sum", "int(verified IS TRUE)"),
    "verified_known": ("sum", "int(verified IS NOT NULL)"),
    "vote_sum": ("sum", "double(votes)"),
    "max_votes": ("max", "votes"),
    "image_count": ("sum", "int(has_image)"),
    "first_review_time": ("min", "unix_review_time"),
    "last_review_time": ("max", "unix_review_time"),
}
LENGTH_TOTALS: AggregateSpecs = {
    f"{text}_word_sum": ("sum", f"{text}_words") for text in ALL_TEXT_COLUMNS
}
# Scores are summed as scaled integers, which makes their means independent of row order.
SENTIMENT_TOTALS: AggregateSpecs = {
    f"{text}_{score}_sum": ("sum", f"bigint(rint({text}_{score} * {scale}))")
    for text in ALL_TEXT_COLUMNS
    for score, scale in (SCORE_SCALES | {"flag": 1}).items()
}
ALL_TOTALS: AggregateSpecs = {**ACTIVITY_TOTALS, **LENGTH_TOTALS, **SENTIMENT_TOTALS}


def parse_votes_and_images(reviews: DataFrame) -> DataFrame:
    """Replace the raw `vote` and `image` columns with a numeric `votes` and a boolean `has_image`."""
    parsed_cols = {
        "votes": truncate_to_long("vote"),
        "has_image": expr("image IS NOT NULL"),
    }
    return reviews.withColumns(parsed_cols).drop("vote", "image")


def prepare_product_reviews(reviews: DataFrame) -> DataFrame:
    """Drop reviews with a null `asin`, and reduce the vote, image and reviewer columns to what the totals need."""
    product_reviews_df = reviews.where("asin IS NOT NULL")
    return parse_votes_and_images(
        product_reviews_df.selectExpr(
            "* EXCEPT (reviewer_id)", "reviewer_id IS NOT NULL AS has_author"
        )
    )


def to_partial_totals(reviews: DataFrame, specs: AggregateSpecs) -> DataFrame:
    """Convert each review to a row of partial totals, to be combined by `merge_totals`."""
    return reviews.selectExpr(
        *PRODUCT_KEY,
        *[f"{value_sql} AS {name}" for name, (_, value_sql) in specs.items()],
    )


def aggregate_product_totals(
    reviews: DataFrame, specs: AggregateSpecs = ALL_TOTALS
) -> DataFrame:
    """Aggregate the totals by split and asin. Spark prunes any that are unused."""
    return merge_totals(to_partial_totals(reviews, specs), specs)


def with_unique_reviewers(totals_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add `unique_reviewers`, counted separately so that only three columns are shuffled by product and reviewer."""
    reviews_by_product = reviews.where("asin IS NOT NULL").groupBy(*PRODUCT_KEY)
    return totals_df.join(
        reviews_by_product.agg(expr("count(DISTINCT reviewer_id) AS unique_reviewers")),
        PRODUCT_KEY,
        "left",
    )


def merge_totals(partial_totals_df: DataFrame, specs: AggregateSpecs) -> DataFrame:
    """Merge partial totals computed from disjoint sets of reviews."""
    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}") for name, (agg_func, _) in specs.items()
    ]
    return partial_totals_df.groupBy(*PRODUCT_KEY).agg(*agg_exprs)
