"""Jobs that load a table from the reviews before a cutoff, then update it incrementally with the remaining reviews.

Each store is keyed by its word lists and cutoff, and tracks the review files it has loaded. Later runs read only new
files. A full rebuild happens only if a word list or a previously loaded file has changed.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from acclaim.plans.dataset import (
    CLEANING_LISTS,
    TRAIN_SPLIT,
    WORD_LISTS,
    Dataset,
    Source,
    filter_splits,
)
from acclaim.sources.deliveries import Deliveries
from acclaim.streaming.loads import FeatureStore, ReviewBatch, VocabularyStore

START_OF_2018 = 1_514_764_800


def incremental_feature_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: int = START_OF_2018,
) -> DataFrame:
    """Upsert product features from newer reviews. `origin` shows whether a product's reviews are old, new or both."""
    dataset = Dataset.of(spark, source)
    deliveries = _get_deliveries(
        dataset, dataset.workspace(output, "feature_store"), WORD_LISTS, cutoff
    )
    store = FeatureStore(spark, deliveries.folder)
    for batch in _get_pending_loads(dataset, deliveries, store, cutoff):
        store.apply(batch, dataset.scorer)
        if batch.name == "first":
            store.publish_features(dataset.products)
    origin_expr = "CASE WHEN all_early THEN 'first' WHEN any_early THEN 'both' ELSE 'update' END AS origin"
    return store.publish_features(dataset.products).selectExpr(
        "* EXCEPT (all_early, any_early)", origin_expr
    )


def incremental_vocabulary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: int = START_OF_2018,
) -> DataFrame:
    """Update the stored vocabulary with newer reviews, and return each term's document frequency before and after."""
    dataset = Dataset.of(spark, source)
    deliveries = _get_deliveries(
        dataset, dataset.workspace(output, "vocabulary_store"), CLEANING_LISTS, cutoff
    )
    store = VocabularyStore(spark, deliveries.folder)
    for batch in _get_pending_loads(dataset, deliveries, store, cutoff, [TRAIN_SPLIT]):
        store.apply(batch, dataset.cleaner)
    return store.vocabulary(filter_splits(dataset.products, [TRAIN_SPLIT]))


def _get_deliveries(
    dataset: Dataset, base_dir: str, word_lists: Sequence[str], cutoff: int
) -> Deliveries:
    """Register the review files. Raw JSON review IDs span all files, so any change to them requires a new store."""
    static_tables = [*word_lists, "reviews"] if dataset.json_category else word_lists
    return Deliveries.register(
        f"{base_dir}/{dataset.fingerprint(*static_tables)}-{cutoff}",
        dataset.listing("reviews"),
    )


def _get_pending_loads(
    dataset: Dataset,
    deliveries: Deliveries,
    store: FeatureStore | VocabularyStore,
    cutoff: int,
    splits: Sequence[str] = (),
) -> Iterator[ReviewBatch]:
    """Yield batches not yet applied. Each delivery is split in two at the cutoff; null timestamps count as new."""
    is_early = f"unix_review_time < {cutoff:d}"
    applied_batches = set(store.loads())
    for index, delivery in enumerate(deliveries.listings.batches()):
        for kind, condition in (
            ("first", is_early),
            ("update", f"NOT {is_early} OR unix_review_time IS NULL"),
        ):
            batch_name = f"{kind}.{index}" if index else kind
            if batch_name not in applied_batches:
                reviews = filter_splits(
                    dataset.reviews_in(deliveries.listings.batch(delivery)), splits
                )
                yield ReviewBatch(
                    batch_name, reviews.where(condition), early=kind == "first"
                )
