"""Clean and score a stream of reviews."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.operators.sentiment import SCORE_COLUMNS, SentimentScorer
from acclaim.sources.growing_tables import AppendTable
from acclaim.streaming.base import CheckpointedStream

_PASSTHROUGH_COLUMNS = ("review_id", "split", "asin", "unix_review_time")


@dataclass(frozen=True)
class ReviewScoringStream(CheckpointedStream):
    """Cleans and scores each review and appends it to a table. Replayed batches are skipped."""

    scorer: SentimentScorer

    def table(self) -> DataFrame:
        return AppendTable(self.spark, self._table_path).read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(
            *_PASSTHROUGH_COLUMNS, *ALL_TEXT_COLUMNS.values()
        ).writeStream.foreachBatch(self._append)

    def _append(self, reviews: DataFrame, batch_id: int) -> None:
        scored = self.scorer.clean_and_score(reviews, ALL_TEXT_COLUMNS)
        output_df = scored.select(
            *_PASSTHROUGH_COLUMNS, "review_clean", "summary_clean", *SCORE_COLUMNS
        )
        AppendTable(self.spark, self._table_path).append(output_df, f"batch.{batch_id}")
