"""Base class for streams that update an output table from Parquet files arriving in an input folder."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from acclaim.sources.tables import SCHEMAS

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class CheckpointedStream(ABC):
    """A stream that checkpoints next to its table in `output`, so a restart resumes exactly where it stopped."""

    spark: SparkSession
    inbox: str
    output: str
    files_per_batch: int = field(default=FILES_PER_BATCH, kw_only=True)

    # Name of the input table whose schema is used to read incoming files.
    input_table = "reviews"

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the streaming query, passing `trigger_options` to `DataStreamWriter.trigger`."""
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table])
        stream_df = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.inbox
        )
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.output}/progress"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self) -> DataFrame:
        """Process all currently available files, stop, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.table()

    @property
    def _table_path(self) -> str:
        return f"{self.output}/table"

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...
