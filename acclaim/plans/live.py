"""Streaming jobs that process files added to an inbox directory since the last run and return the updated table."""

from pyspark.sql import DataFrame, SparkSession

from acclaim.learning.persistence import save_model
from acclaim.plans import models
from acclaim.plans.dataset import TRAIN_SPLIT, Dataset, Source
from acclaim.sources.versions import VersionedFolder
from acclaim.streaming.activity import ProductActivityStream
from acclaim.streaming.base import FILES_PER_BATCH
from acclaim.streaming.ingest import FileIngestStream
from acclaim.streaming.predictions import PredictionStream, TotalsClassifier
from acclaim.streaming.scoring import ReviewScoringStream


def live_file_ingest(
    spark: SparkSession, inbox: str, output: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Append the records from new raw review files to a typed table."""
    return FileIngestStream(
        spark, inbox, output, files_per_batch=files_per_batch
    ).catch_up()


def live_activity(
    spark: SparkSession, inbox: str, output: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Update each product's review counts, votes and review timestamps."""
    return ProductActivityStream(
        spark, inbox, output, files_per_batch=files_per_batch
    ).catch_up()


def live_review_scores(
    spark: SparkSession,
    source: Source,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean and score new reviews using the word lists from `source`, and append them to a table."""
    scorer = Dataset.of(spark, source).scorer
    return ReviewScoringStream(
        spark, inbox, output, scorer, files_per_batch=files_per_batch
    ).catch_up()


def live_predictions(
    spark: SparkSession,
    source: Source,
    inbox: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the predictions for unlabelled products. The first run trains naive Bayes on `source`."""
    dataset = Dataset.of(spark, source)
    model_path = f"{output}/model"
    if VersionedFolder(spark, model_path).latest() is None:
        totals = dataset.totals([TRAIN_SPLIT])
        classifier = TotalsClassifier.train(
            models.NAIVE_BAYES, models.NAIVE_BAYES_FEATURES, totals, dataset.products
        )
        save_model(spark, classifier, model_path)
    stream = PredictionStream(
        spark,
        inbox,
        output,
        dataset.scorer,
        dataset.products,
        model_path,
        files_per_batch=files_per_batch,
    )
    return stream.catch_up()
