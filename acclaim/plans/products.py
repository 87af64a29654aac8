"""Product-level jobs: activity, timing, sentiment, and the feature tables built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from acclaim.functions.numbers import truncate_to_long
from acclaim.operators import features, sketches
from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.operators.features import (
    ACTIVITY_FEATURES,
    ENSEMBLE_FEATURES,
    NUMERIC_FEATURES,
    SCALED_TIMING_COLUMNS,
    derive_features,
)
from acclaim.operators.totals import (
    ACTIVITY_TOTALS,
    LENGTH_TOTALS,
    prepare_product_reviews,
    aggregate_product_totals,
    with_unique_reviewers,
    parse_votes_and_images,
)
from acclaim.plans.dataset import TRAIN_SPLIT, Dataset, Source, filter_splits
from acclaim.runtime import checkpoint

PREVIEW_ROWS = 4


def parse_votes(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each review's vote count, with and without thousands separators, and flag reviews with images."""
    reviews_df = Dataset.of(spark, source).table("reviews")
    parsed_df = parse_votes_and_images(
        reviews_df.selectExpr("*", "replace(vote, ',') AS without_commas")
    )
    return parsed_df.select(
        "review_id",
        "votes",
        truncate_to_long("without_commas").alias("votes_with_commas"),
        "has_image",
    )


def product_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Count each product's reviews, distinct reviewers, verified purchases, votes and images."""
    return derive_features(
        _compute_product_activity(Dataset.of(spark, source)), ACTIVITY_FEATURES
    )


def approx_unique_reviewers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct reviewers per product without shuffling every (product, reviewer) pair."""
    return sketches.estimate_reviewers(Dataset.of(spark, source).table("reviews"))


def product_timing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's first review time and review time span, both raw and scaled to 0-10 within its split."""
    return derive_features(
        _compute_product_activity(Dataset.of(spark, source)),
        [*SCALED_TIMING_COLUMNS, *SCALED_TIMING_COLUMNS.values()],
    )


def product_text_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean word count of each product's cleaned reviews and summaries."""
    data = Dataset.of(spark, source)
    totals_df = aggregate_product_totals(
        data.cleaner.count_words(
            prepare_product_reviews(data.reviews), ALL_TEXT_COLUMNS
        ),
        {**ACTIVITY_TOTALS, **LENGTH_TOTALS},
    )
    return derive_features(totals_df, ["mean_review_words", "mean_summary_words"])


def product_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean sentiment per product, plus positive-to-negative and summary-to-review ratios."""
    sentiment_cols = [
        f"{text}_{score}"
        for score in ("compound", "pos", "neg", "pos_neg_ratio")
        for text in ALL_TEXT_COLUMNS
    ]
    return derive_features(
        Dataset.of(spark, source).totals(), [*sentiment_cols, "summary_review_ratio"]
    )


def majority_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Flag products with majority-positive sentiment, separately for reviews and summaries."""
    name_templates = ("positive_{}_share", "{}_majority", "{}_mean_high")
    return derive_features(
        Dataset.of(spark, source).totals(),
        [
            template.format(text)
            for template in name_templates
            for text in ALL_TEXT_COLUMNS
        ],
    )


def product_features(
    spark: SparkSession, source: Source, scale_like: str = ""
) -> DataFrame:
    """Aggregate reviews into the 16 per-product features used by the sentiment ensemble.

    Timing features are scaled per split, unless `scale_like` names a reference split whose range is used for all.
    """
    data = Dataset.of(spark, source)
    if not scale_like:
        return data.feature_table(ENSEMBLE_FEATURES)
    totals_df = checkpoint(data.totals())
    ranges_df = features.timing_ranges(filter_splits(totals_df, [scale_like]))
    return features.feature_table(
        totals_df, data.products, ENSEMBLE_FEATURES, ranges_df
    )


def feature_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first rows of the product feature table, ordered by asin."""
    return product_features(spark, source).orderBy("asin").limit(PREVIEW_ROWS)


def feature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the classifier input to one row per product and numeric feature, with nulls filled with 0."""
    inputs_df = features.model_inputs(Dataset.of(spark, source).feature_table())
    unpivoted_df = features.unpivot_features(
        inputs_df, ["asin", "split", "label"], NUMERIC_FEATURES
    )
    return unpivoted_df.select("asin", "position", "feature", "split", "label", "value")


def scaled_features(spark: SparkSession, source: Source) -> DataFrame:
    """Min-max scale every product feature to 0-10 using its range among labelled training products."""
    features_df = checkpoint(Dataset.of(spark, source).feature_table())
    ranges_df = checkpoint(features.training_ranges(features_df))
    stack_args = ", ".join(
        f"'{name}', {name}_low, {name}_high" for name in NUMERIC_FEATURES
    )
    bounds_df = ranges_df.selectExpr(
        f"stack({len(NUMERIC_FEATURES)}, {stack_args}) AS (feature, low, high)"
    )
    unpivoted_df = features.unpivot_features(
        features.scale_model_inputs(features_df, ranges_df),
        ["asin", "split"],
        NUMERIC_FEATURES,
    )
    return unpivoted_df.join(broadcast(bounds_df), "feature").select(
        "asin", "feature", "split", "low", "high", "value"
    )


def class_feature_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the two classes by size, and by the mean and variance of every feature."""
    return features.compute_class_stats(
        Dataset.of(spark, source).feature_table(splits=[TRAIN_SPLIT])
    )


def _compute_product_activity(data: Dataset) -> DataFrame:
    reviews_df = data.table("reviews")
    return with_unique_reviewers(
        aggregate_product_totals(prepare_product_reviews(reviews_df), ACTIVITY_TOTALS),
        reviews_df,
    )
