"""Access to job inputs and to the intermediate tables shared across jobs."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from acclaim.operators import features, tfidf
from acclaim.operators.cleaning import (
    ALL_TEXT_COLUMNS,
    REVIEW_TEXT_COLUMNS,
    TextCleaner,
)
from acclaim.operators.numbering import number_rows
from acclaim.operators.sentiment import SentimentScorer
from acclaim.operators.splitting import labelled_products, with_holdout
from acclaim.operators.totals import (
    prepare_product_reviews,
    aggregate_product_totals,
    with_unique_reviewers,
)
from acclaim.runtime import checkpoint, create_local_df, run_concurrently, spread, stage
from acclaim.scratch import lasting, scratch_scope, get_checkpoint_dir
from acclaim.sizes import inherit_size_bound
from acclaim.sources import files
from acclaim.sources.json_folders import JsonFolderReader
from acclaim.sources.tables import SCHEMAS, read_table, table_path
from acclaim.sources.versions import read_published

TRAIN_SPLIT = "train"
CLEANING_LISTS = ("stop_words", "noun_lemmas", "noun_exceptions")
SENTIMENT_LISTS = ("sentiment_lexicon", "sentiment_modifiers")
WORD_LISTS = (*CLEANING_LISTS, *SENTIMENT_LISTS)

_FILE_METADATA_COLUMNS = (
    "_metadata.file_path",
    "_metadata.file_size",
    "_metadata.file_modification_time",
)


@dataclass(frozen=True)
class Dataset:
    """The input locations for a job. Tables are loaded lazily.

    `tables` is a directory of Parquet tables. If `json_category` is set to a directory with one subdirectory of raw
    JSON files per split, reviews and products are read from there and the rest from `tables`. If `stored_features`
    is set to the path of a table of all features, experiments load it instead of reprocessing the reviews.
    """

    spark: SparkSession
    tables: str
    json_category: str | None = None
    stored_features: str | None = None

    @staticmethod
    def of(spark: SparkSession, source: "Source") -> "Dataset":
        """Return `source` if it is already a dataset, otherwise create one from the table directory path."""
        return source if isinstance(source, Dataset) else Dataset(spark, str(source))

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if self.json_category and name in ("reviews", "products"):
            return self._json_tables[name]
        return read_table(self.spark, self.tables, name)

    def workspace(self, output: str | None, name: str) -> str:
        """Return the path for `name` under `output`, or by default under a per-dataset checkpoint subdirectory."""
        default = f"{get_checkpoint_dir(self.spark)}/acclaim/outputs-{_digest([self.tables, self.json_category or ''])}"
        return f"{output or default}/{name}"

    def listing(self, *names: str) -> DataFrame:
        """List the files of the given tables, with their sizes and modification times."""
        raw = ("reviews", "products") if self.json_category else ()
        return files.listing(
            self.spark,
            {self.json_category if name in raw else self._path(name) for name in names},
        )

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes when any file of the given tables does, for detecting stale results."""
        return files.compute_fingerprint(self.listing(*names))

    def split_fingerprints(self, *names: str) -> dict[str, str]:
        """Return a `fingerprint` per review split, covering that split's files and the given tables."""
        reviews = self.table("reviews")
        shared_hash = self.fingerprint(*names)
        if self.json_category:
            sources = reviews.select("split", lit(self.fingerprint("reviews")))
        else:
            sources = reviews.select("split", *_FILE_METADATA_COLUMNS)
        return {
            split: f"{split_hash}-{shared_hash}"
            for split, split_hash in files.compute_fingerprints_by(
                sources.distinct(), "split"
            ).items()
        }

    def reviews_in(self, listing: DataFrame) -> DataFrame:
        """Read the reviews from the listed files. Raw JSON input and single-file tables are always read in full."""
        if self.json_category or not files.is_directory(
            self.spark, self._path("reviews")
        ):
            return self.reviews
        reader = self.spark.read.schema(SCHEMAS["reviews"]).option(
            "basePath", self._path("reviews")
        )
        return spread(
            reader.parquet(*[files.literal(row.path) for row in listing.collect()]),
            "review_id",
        )

    @cached_property
    def reviews(self) -> DataFrame:
        """The reviews, with enough partitions to parallelise text processing."""
        return spread(self.table("reviews"), "review_id")

    @cached_property
    def products(self) -> DataFrame:
        """The products of all splits."""
        return self.table("products")

    @cached_property
    def cleaner(self) -> TextCleaner:
        """The text cleaner built from this dataset's word lists."""
        return TextCleaner(*map(self.table, CLEANING_LISTS))

    @cached_property
    def scorer(self) -> SentimentScorer:
        """The sentiment scorer built from this dataset's word lists."""
        return SentimentScorer(self.cleaner, *map(self.table, SENTIMENT_LISTS))

    def totals(self, splits: Sequence[str] = ()) -> DataFrame:
        """Aggregate reviews by product key in a single pass over the given splits (default: all)."""
        scored = self.scorer.score(
            prepare_product_reviews(filter_splits(self.reviews, splits)),
            ALL_TEXT_COLUMNS,
        )
        return with_unique_reviewers(
            aggregate_product_totals(scored),
            filter_splits(self.table("reviews"), splits),
        )

    def feature_table(
        self,
        names: Sequence[str] = features.NUMERIC_FEATURES,
        splits: Sequence[str] = (),
    ) -> DataFrame:
        """Return the requested features for every reviewed product in the given splits (default: all)."""
        if self.stored_features:
            stored = read_published(self.spark, self.stored_features)
            return filter_splits(stored, splits).selectExpr(
                *features.PRODUCT_COLUMNS, *names
            )
        return features.feature_table(
            self.totals(splits), filter_splits(self.products, splits), names
        )

    def model_inputs(
        self, names: Sequence[str], splits: Sequence[str] = ()
    ) -> DataFrame:
        """Return `feature_table` in classifier input format, for both labelled and unlabelled products."""
        return checkpoint(features.model_inputs(self.feature_table(names, splits)))

    def examples(self, names: Sequence[str]) -> DataFrame:
        """Return the labelled products with the requested features, split into training and holdout sets."""
        return _to_examples(
            features.model_inputs(self.feature_table(names, [TRAIN_SPLIT]))
        )

    def scaled_examples(self) -> DataFrame:
        """Return `examples` with all features, min-max scaled to 0-10 using the training ranges."""
        return _to_examples(
            features.scale_model_inputs(self._training_features, self.training_ranges)
        )

    @cached_property
    def training_ranges(self) -> DataFrame:
        """A single-row DataFrame with each feature's range over the labelled products of the train split."""
        ranges = features.training_ranges(self._training_features)
        return create_local_df(self.spark, ranges.collect(), ranges.schema.toDDL())

    def bare_examples(self) -> DataFrame:
        """Return `examples` without feature columns, which avoids text processing."""
        return _to_examples(
            labelled_products(
                self.products, filter_splits(self.table("reviews"), [TRAIN_SPLIT])
            )
        )

    def text_examples(self) -> list[DataFrame]:
        """Return `bare_examples` and the term counts of their reviews."""
        return run_concurrently(
            self.spark, self.bare_examples, lambda: self.term_counts([TRAIN_SPLIT])
        )

    def mixed_examples(self) -> list[DataFrame]:
        """Return `scaled_examples` and the term counts of their reviews and summaries."""
        return run_concurrently(
            self.spark,
            self.scaled_examples,
            lambda: self.term_counts([TRAIN_SPLIT], ALL_TEXT_COLUMNS),
        )

    def term_counts(
        self,
        splits: Sequence[str] = (),
        text_cols: Mapping[str, str] = REVIEW_TEXT_COLUMNS,
    ) -> DataFrame:
        """Count term occurrences per product in the given splits (default: all)."""
        reviews = filter_splits(self.reviews, splits)
        products = filter_splits(self.products, splits)
        return stage(tfidf.term_counts(reviews, products, self.cleaner, text_cols))

    def _path(self, name: str) -> str:
        return table_path(self.tables, name)

    @cached_property
    @lasting()
    def _training_features(self) -> DataFrame:
        return self.feature_table(splits=[TRAIN_SPLIT])

    @cached_property
    @lasting()
    def _json_tables(self) -> dict[str, DataFrame]:
        root, _, category = self.json_category.rstrip("/").rpartition("/")
        with scratch_scope() as scope:
            records, products = JsonFolderReader(self.spark, root or ".").load(category)
            numbered = number_rows(
                stage(records), "review_id", ["file_path", "record_no"]
            )
            tables = {
                "reviews": numbered.selectExpr(
                    "review_id", "* EXCEPT (review_id, category, file_path, record_no)"
                ),
                "products": products.select(*features.PRODUCT_COLUMNS),
            }
            return {name: scope.keep(stage(df)) for name, df in tables.items()}


Source = str | Dataset


def filter_splits(df: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Filter to the given splits, or return all rows if `splits` is empty."""
    return (
        inherit_size_bound(df, df.where(col("split").isin(*splits))) if splits else df
    )


def _digest(parts: Sequence[str]) -> str:
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def _to_examples(inputs: DataFrame) -> DataFrame:
    return checkpoint(with_holdout(inputs.where("label IS NOT NULL").drop("split")))
