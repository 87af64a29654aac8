"""Ingest raw review files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from acclaim.runtime import create_local_df
from acclaim.scratch import scratch_scope
from acclaim.sources import json_records
from acclaim.sources.growing_tables import AppendTable
from acclaim.sources.long_rows import split_large_files
from acclaim.sources.tables import SCHEMAS
from acclaim.streaming.base import CheckpointedStream


class FileIngestStream(CheckpointedStream):
    """Appends records from incoming review files exactly once to a typed table partitioned by category and split.

    A batch's accepted and quarantined records are committed atomically, and replayed batches are skipped. Large files
    are parsed in parallel. The table is compacted automatically to keep the file count low.
    """

    input_table = "source_files"

    def table(self) -> DataFrame:
        return json_records.accepted(self._records(), "review")

    def quarantine(self) -> DataFrame:
        """Return the rejected records and unreadable files, with the reason for each."""
        return json_records.get_quarantined_records(self._records())

    @property
    def _stored(self) -> AppendTable:
        return AppendTable(
            self.spark, self._table_path, partition_by=json_records.PARTITION_COLUMNS
        )

    def _records(self) -> DataFrame:
        if self._stored.segments():
            return self._stored.read()
        return json_records.validate_records(
            create_local_df(self.spark, [], SCHEMAS[self.input_table]), "review"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._append)

    @scratch_scope()
    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        if (tag := f"batch.{batch_id}") not in self._stored.batches():
            self._stored.append(
                json_records.validate_records(split_large_files(batch_df), "review"),
                tag,
            )
