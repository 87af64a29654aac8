"""Incrementally update each product's review counts, votes and review times."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from acclaim.operators.features import (
    ACTIVITY_FEATURES,
    SCALED_TIMING_COLUMNS,
    derive_features,
)
from acclaim.operators.totals import (
    ACTIVITY_TOTALS,
    PRODUCT_KEY,
    to_partial_totals,
    merge_totals,
    prepare_product_reviews,
)
from acclaim.runtime import stage
from acclaim.scratch import scratch_scope
from acclaim.sources.growing_tables import KeyedTable
from acclaim.streaming.base import CheckpointedStream

_ACTIVITY_AGGREGATES = {**ACTIVITY_TOTALS, "unique_reviewers": ("sum", "0")}


class ProductActivityStream(CheckpointedStream):
    """A streaming aggregation that upserts changed rows after each micro-batch.

    There is no watermark, because reviews must be counted however late they arrive. The deduplication state is
    keyed by product and reviewer, so a popular product's state is spread across all partitions.
    """

    def table(self) -> DataFrame:
        return self._stored.read()

    @property
    def _stored(self) -> KeyedTable:
        return KeyedTable(self.spark, self._table_path, tuple(PRODUCT_KEY))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        reviewers_df = (
            stream_df.select(*PRODUCT_KEY, "reviewer_id").dropna().dropDuplicates()
        )
        partial_totals_df = to_partial_totals(
            prepare_product_reviews(stream_df), _ACTIVITY_AGGREGATES
        ).unionByName(
            reviewers_df.selectExpr(*PRODUCT_KEY, "1 AS unique_reviewers"),
            allowMissingColumns=True,
        )
        writer = derive_features(
            merge_totals(partial_totals_df, _ACTIVITY_AGGREGATES),
            [*ACTIVITY_FEATURES, *SCALED_TIMING_COLUMNS],
        ).writeStream.outputMode("update")
        return writer.foreachBatch(self._upsert)

    @scratch_scope()
    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Already committed batches are still evaluated, which updates the state store."""
        self._stored.upsert(stage(batch_df), f"batch.{batch_id}")
