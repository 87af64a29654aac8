"""Jobs that materialize expensive stages for later runs to reuse.

Each version is tagged with the fingerprint of its input tables and is reused only while that fingerprint matches.
"""

from pyspark.sql import DataFrame, SparkSession

from acclaim.operators import features
from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.operators.documents import whole_documents
from acclaim.operators.totals import (
    ACTIVITY_TOTALS,
    LENGTH_TOTALS,
    prepare_product_reviews,
    aggregate_product_totals,
    with_unique_reviewers,
)
from acclaim.plans.dataset import WORD_LISTS, Dataset, Source, filter_splits
from acclaim.scratch import scratch_scope
from acclaim.sources.versions import (
    PartitionedOutput,
    VersionedFolder,
    publish,
    read_published,
)

SCORED_REVIEWS = "scored_reviews"
BASE_FEATURES = "base_features"
NUMERIC_FEATURES = "numeric_features"
EXTENDED_FEATURES = "extended_features"

_FEATURE_INPUTS = ("products", "reviews", *WORD_LISTS)


def scored_reviews_checkpoint(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Clean and score every review once, and write the result partitioned by split for later runs to reuse."""
    return materialize_scored_reviews(Dataset.of(spark, source), output).drop(
        "review_words", "summary_words"
    )


@scratch_scope()
def base_feature_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build and publish the 16 base product features. `read_published` reloads them without scanning reviews."""
    data = Dataset.of(spark, source)
    return _publish_base_features(
        data, data.fingerprint(*_FEATURE_INPUTS), data.totals(), output
    )


@scratch_scope()
def extended_features(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Add seven extra features and each product's concatenated texts to the base features, and publish the result.

    The numeric columns are published first, as `numeric_features`, so experiments never wait for the text columns.
    """
    data = Dataset.of(spark, source)
    tag = data.fingerprint(*_FEATURE_INPUTS)
    scored_df = materialize_scored_reviews(data, output)
    base_path = data.workspace(output, BASE_FEATURES)
    if VersionedFolder(spark, base_path).is_at(tag):
        base_df = read_published(spark, base_path)
    else:
        totals_df = with_unique_reviewers(
            aggregate_product_totals(prepare_product_reviews(scored_df)), scored_df
        )
        base_df = _publish_base_features(data, tag, totals_df, output)
    numeric_df = publish(
        with_extra_features(base_df, scored_df),
        data.workspace(output, NUMERIC_FEATURES),
        tag=tag,
    )
    return publish(
        with_joined_texts(numeric_df, scored_df),
        data.workspace(output, EXTENDED_FEATURES),
        tag=tag,
    )


def with_extra_features(table: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Add the seven extra features to a feature table. Idempotent."""
    totals_df = aggregate_product_totals(
        prepare_product_reviews(scored_df), {**ACTIVITY_TOTALS, **LENGTH_TOTALS}
    )
    return features.join_features(
        table, features.derive_features(totals_df, features.EXTRA_FEATURES)
    )


def with_joined_texts(table: DataFrame, scored_df: DataFrame) -> DataFrame:
    """Add each product's concatenated texts to a feature table. Idempotent."""
    return features.join_features(table, whole_documents(scored_df).drop("review_rows"))


def materialize_scored_reviews(data: Dataset, output: str | None) -> DataFrame:
    """Return the materialized cleaned and scored reviews, refreshing stale splits first.

    Only splits without a committed, up-to-date version are scored, all in one pass. A split stays up to date as long
    as the word lists and the files containing its reviews are unchanged.
    """
    partitioned_output = PartitionedOutput(
        data.spark, data.workspace(output, SCORED_REVIEWS), "split"
    )
    tags_by_split = data.split_fingerprints(*WORD_LISTS)
    if not tags_by_split:
        return data.scorer.clean_and_score(data.reviews, ALL_TEXT_COLUMNS)
    if stale_splits := {
        split: tag
        for split, tag in tags_by_split.items()
        if not partitioned_output.part(split).is_at(tag)
    }:
        partitioned_output.publish(
            data.scorer.clean_and_score(
                filter_splits(data.reviews, list(stale_splits)), ALL_TEXT_COLUMNS
            ),
            stale_splits,
        )
    return data.spark.read.parquet(
        *[partitioned_output.part(split).current_path() for split in tags_by_split],
        recursiveFileLookup=True,
    )


def _publish_base_features(
    data: Dataset, tag: str, totals_df: DataFrame, output: str | None
) -> DataFrame:
    features_df = features.feature_table(
        totals_df, data.products, features.BASE_FEATURES
    )
    return publish(features_df, data.workspace(output, BASE_FEATURES), tag=tag)
