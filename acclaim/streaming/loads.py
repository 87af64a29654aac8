"""Product feature and vocabulary stores, updated incrementally from review batches without rereading earlier text.

Sums are additive. Distinct counts are not, so previously seen pairs are also stored and only new pairs are counted.
All tables are bucketed by key, so a small batch reads only the buckets that contain its keys.
Each table commits a batch under its name, so an interrupted or replayed batch resumes where it stopped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from acclaim.operators import tfidf
from acclaim.operators.cleaning import (
    ALL_TEXT_COLUMNS,
    REVIEW_TEXT_COLUMNS,
    TextCleaner,
)
from acclaim.operators.features import ENSEMBLE_FEATURES, feature_table
from acclaim.operators.sentiment import SentimentScorer
from acclaim.operators.skew import lookup
from acclaim.operators.totals import (
    ALL_TOTALS,
    PRODUCT_KEY,
    merge_totals,
    prepare_product_reviews,
    aggregate_product_totals,
)
from acclaim.runtime import checkpoint, run_concurrently, stage
from acclaim.scratch import scratch_scope
from acclaim.sizes import size_of
from acclaim.sources.files import compute_fingerprint
from acclaim.sources.growing_tables import AppendTable, KeyedTable
from acclaim.sources.versions import publish

_STORED_AGGREGATES = {
    **ALL_TOTALS,
    "unique_reviewers": ("sum", "0"),
    "all_early": ("min", "early"),
    "any_early": ("max", "early"),
}


@dataclass(frozen=True)
class ReviewBatch:
    """A named batch of reviews, disjoint from other batches. All are before the cutoff if `early`, else all after."""

    name: str
    reviews: DataFrame
    early: bool


@dataclass(frozen=True)
class FeatureStore:
    """Stores per-product totals and the feature table derived from them under `folder`."""

    spark: SparkSession
    folder: str

    def loads(self) -> list[str]:
        """Return the names of the committed batches."""
        return self._totals.batches()

    @scratch_scope()
    def apply(self, batch: ReviewBatch, scorer: SentimentScorer) -> None:
        """Upsert totals for the products in `batch`, unless a batch with that name is already committed."""
        batch_name = batch.name
        reviews = batch.reviews
        totals_table = self._totals
        if batch_name in self.loads():
            return
        pairs = reviews.select(*PRODUCT_KEY, "reviewer_id").dropna()

        def aggregate_batch() -> DataFrame:
            scored = scorer.score(
                prepare_product_reviews(reviews), ALL_TEXT_COLUMNS
            ).withColumn("early", lit(batch.early))
            return checkpoint(aggregate_product_totals(scored, _STORED_AGGREGATES))

        # Include the reviewer in the key to avoid skew: a popular product's reviewers spread across all buckets.
        reviewers_table = AppendTable(
            self.spark, f"{self.folder}/authors", tuple(pairs.columns)
        )
        batch_totals, new_pairs = run_concurrently(
            self.spark,
            aggregate_batch,
            lambda: reviewers_table.append_unseen(pairs, batch_name),
        )
        new_reviewers = new_pairs.selectExpr(*PRODUCT_KEY, "1L AS unique_reviewers")
        partial_totals = totals_table.with_stored(batch_totals).unionByName(
            new_reviewers, allowMissingColumns=True
        )
        totals_table.upsert(
            merge_totals(partial_totals, _STORED_AGGREGATES), batch_name
        )

    @scratch_scope()
    def publish_features(self, products: DataFrame) -> DataFrame:
        """Publish and return the feature table, with flags for whether all or any of a product's reviews are early.

        The table is fully recomputed from the totals, because a new minimum or maximum time rescales every product.
        """
        features_df = feature_table(
            self._totals.read(),
            products,
            [*ENSEMBLE_FEATURES, "all_early", "any_early"],
        )
        return publish(features_df, f"{self.folder}/features")

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/totals", tuple(PRODUCT_KEY))


@dataclass(frozen=True)
class VocabularyStore:
    """Stores (product, term) pairs under `folder` and derives document frequencies for a list of products."""

    spark: SparkSession
    folder: str

    def loads(self) -> list[str]:
        """Return the names of the committed batches."""
        return self._uses.batches()

    @scratch_scope()
    def apply(self, batch: ReviewBatch, cleaner: TextCleaner) -> None:
        """Append the (product, term) pairs that are new (`first`) or appear in an `early` batch for the first time."""
        pairs_table = self._uses
        committed_batches = self.loads()
        key_cols = ["asin", "term"]
        if batch.name in committed_batches:
            return
        pairs = (
            tfidf.extract_term_occurrences(batch.reviews, cleaner, REVIEW_TEXT_COLUMNS)
            .select(key_cols)
            .distinct()
        )
        if committed_batches:
            pairs = stage(pairs)
            existing_pairs = (
                pairs_table.read(pairs)
                .groupBy(key_cols)
                .agg(F.max("early").alias("was_early"))
            )
            pairs = pairs.join(existing_pairs, key_cols, "left")
        else:
            pairs = pairs.withColumn("was_early", lit(None).cast("boolean"))
        flagged = pairs.withColumns(
            {"first": expr("was_early IS NULL"), "early": lit(batch.early)}
        )
        pairs_table.append(
            flagged.where("first OR early > was_early").drop("was_early"), batch.name
        )

    def vocabulary(self, products: DataFrame) -> DataFrame:
        """Return (term, previous_count, document_count, idf), treating each of `products` as a document.

        `previous_count` covers early reviews only. Counts are upserted batch by batch, and are rebuilt from the
        stored pairs if the product list changes.
        """
        product_ids = products.select("asin")
        terms_table = KeyedTable(
            self.spark,
            f"{self.folder}/terms-{compute_fingerprint(product_ids)}",
            ("term",),
        )
        for batch_name in self.loads()[len(terms_table.batches()) :]:
            with scratch_scope():
                pairs = lookup(
                    self._uses.batch(batch_name), product_ids, ["asin"], "left_semi"
                )
                count_exprs = count_if("early").alias("previous_count"), count_if(
                    "first"
                ).alias("document_count")
                batch_counts = checkpoint(pairs.groupBy("term").agg(*count_exprs))
                terms_table.upsert(
                    terms_table.with_stored(batch_counts)
                    .groupBy("term")
                    .sum()
                    .toDF(*batch_counts.columns),
                    batch_name,
                )
        return terms_table.read().withColumn(
            "idf", tfidf.smoothed_idf(size_of(product_ids).rows, "document_count")
        )

    @property
    def _uses(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/uses", ("asin",))
