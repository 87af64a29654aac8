"""Jobs that ingest raw files and validate the inputs before training."""

from pyspark.sql import DataFrame, SparkSession

from acclaim.operators import labels
from acclaim.operators.coverage import folder_coverage, key_coverage
from acclaim.operators.totals import PRODUCT_KEY
from acclaim.plans.dataset import Dataset, Source
from acclaim.sources import json_records
from acclaim.sources.json_folders import JsonFolderReader
from acclaim.sources.long_rows import split_large_files
from acclaim.sources.versions import publish


def ingest_review_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load raw review files into a typed table partitioned by category and split, and quarantine invalid records."""
    return _ingest(Dataset.of(spark, source), "review", output)


def ingest_product_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load raw product files into a typed table with one row per product, and quarantine invalid records."""
    dataset = Dataset.of(spark, source)
    products = json_records.merge_product_records(_ingest(dataset, "product", output))
    return publish(
        products,
        dataset.workspace(output, "ingested_products"),
        partition_by=["category", "split"],
    )


def source_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each raw file is readable and how many of its records pass validation."""
    return json_records.audit_files(_read_source_files(Dataset.of(spark, source)))


def rejection_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count rejected records and files by category, split, file kind and rejection reason."""
    return json_records.summarize_rejections(
        _read_source_files(Dataset.of(spark, source))
    )


def folder_report(spark: SparkSession, root: str) -> DataFrame:
    """Load raw reviews and products for every category and split under `root`, and report their key coverage."""
    reader = JsonFolderReader(spark, root)
    return folder_coverage(reader.folders(), *reader.load())


def split_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Find products without reviews and review keys without a matching product."""
    dataset = Dataset.of(spark, source)
    return key_coverage(dataset.table("reviews"), dataset.products, PRODUCT_KEY)


def label_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the released labels to report each test split's size and class balance."""
    return labels.label_totals(Dataset.of(spark, source).table("released_labels"))


def _read_source_files(dataset: Dataset) -> DataFrame:
    return split_large_files(dataset.table("source_files"))


def _ingest(dataset: Dataset, kind: str, output: str | None) -> DataFrame:
    """Write records to the status=accepted and status=quarantined partitions, and return the accepted records."""
    records = json_records.validate_records(_read_source_files(dataset), kind).hint(
        "rebalance", *json_records.PARTITION_COLUMNS
    )
    stored = publish(
        records,
        dataset.workspace(output, f"{kind}_records"),
        partition_by=json_records.PARTITION_COLUMNS,
    )
    return json_records.accepted(stored, kind)
