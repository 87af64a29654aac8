"""Incrementally updated Parquet tables whose reads stay fast as the number of batches grows.

A table is a chain of *segments*. Each is a committed version of the table folder that references its predecessor.
Every batch appends a segment. Compaction merges the newest segments into one that references their predecessor, so
it replaces them atomically on commit. Segments record their batch tags, which makes writes idempotent.

A table with a `key` hash-buckets each segment by that key, with a bucket count based on the segment's size. Small key
lookups then read a few buckets instead of the whole table. A single writer is assumed; compaction counts as a write.

A table without a key can be partitioned by the `partition_by` columns, which enables partition pruning.
"""

import json
import math
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from acclaim.operators.skew import lookup
from acclaim.runtime import checkpoint, stage, union_all
from acclaim.scratch import scratch_scope
from acclaim.sizes import has_exact_size, observe_size, size_of
from acclaim.sources import files
from acclaim.sources.versions import VersionedFolder

BUCKET_ROWS = 1 << 20
MAX_BUCKETS = 1 << 16
FILE_BYTES = 128 << 20
# Auto-compact the newest segments once there are at least this many and the oldest of them has no more rows than the
# rest combined. This keeps the segment count low while rewriting each row only a logarithmic number of times.
MERGED_SEGMENTS = 8

_SEGMENT_METADATA_FILE = "_segment.json"
_COMPACTED = "compacted"


@dataclass(frozen=True)
class Segment:
    """Metadata for consecutive `batches` stored in the folder `name`, hashed by `key` into `buckets` (a power of 2)."""

    name: str
    below: str | None
    batches: list[str]
    rows: int
    schema: str
    key: list[str]
    buckets: int
    kind: str
    partition_by: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class GrowingTable:
    """Base class for append-only and keyed tables. Stored rows carry their batch number in `_batch`."""

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.key and self.partition_by:
            raise ValueError(
                "A table is laid out either by its key or by partitions, not by both."
            )

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first."""
        latest, segments = self._versions.latest(), []
        name = latest and latest.name
        while name:
            segments.append(
                Segment(
                    **json.loads(
                        files.read_bytes(
                            self.spark, f"{self.path}/{name}/{_SEGMENT_METADATA_FILE}"
                        )
                    )
                )
            )
            name = segments[-1].below
        return segments[::-1]

    def batches(self) -> list[str]:
        """Return the tags of all committed batches, oldest first."""
        return _batches(self.segments())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows. If `keys_df` is given, return only matching keys and scan only their buckets."""
        segments = self._written()
        if keys_df is None:
            return self._current(self._scan(segments), segments).drop("_batch")
        schema = StructType.fromDDL(segments[-1].schema)
        distinct_keys_df = checkpoint(
            keys_df.to(StructType([schema[name] for name in self.key])).distinct()
        )
        max_buckets = max(segment.buckets for segment in segments)
        hashes = (
            [
                key_hash
                for (key_hash,) in distinct_keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else None
        )
        matched_df = lookup(
            self._scan(segments, hashes), distinct_keys_df, self.key, "semi"
        ).select(schema.names)
        return self._current(matched_df, segments).drop("_batch")

    def compact(self) -> None:
        """Atomically rewrite the table as a single segment, with a file count based on its size."""
        segments = self._written()
        if len(segments) > 1 or not self._versions.is_at(_COMPACTED):
            self._merge([], segments)

    def superseded(self) -> list[str]:
        """Return the committed folders replaced by compaction. They can be expired once their readers finish."""
        active_names = {segment.name for segment in self.segments()}
        return [
            version.path
            for version in self._versions.history()
            if version.name not in active_names
        ]

    def _current(self, df: DataFrame, segments: list[Segment]) -> DataFrame:
        """Return the rows of `df` that are not superseded by a newer row in `segments`."""
        return df

    def _add(self, df: DataFrame, tag: str) -> None:
        segments = self.segments()
        if tag in _batches(segments):
            return
        with scratch_scope():
            if self.key and not has_exact_size(df):
                df = stage(df)
            batch_df = df.withColumn("_batch", lit(len(_batches(segments))))
            segments.append(
                self._write(
                    batch_df, size_of(df).rows if self.key else 0, [tag], segments, []
                )
            )
        for start, oldest in enumerate(segments[: 1 - MERGED_SEGMENTS]):
            if 2 * oldest.rows <= sum(segment.rows for segment in segments[start:]):
                self._merge(segments[:start], segments[start:])
                break

    def _merge(self, retained: list[Segment], to_merge: list[Segment]) -> None:
        df = self._current(self._scan(to_merge), to_merge)
        if not (self.key or self.partition_by):
            size_bytes = sum(
                files.total_bytes(self.spark, f"{self.path}/{segment.name}")
                for segment in to_merge
            )
            df = df.coalesce(math.ceil(size_bytes / FILE_BYTES))
        self._write(
            df,
            sum(segment.rows for segment in to_merge),
            _batches(to_merge),
            retained,
            to_merge,
        )

    def _write(
        self,
        df: DataFrame,
        max_rows: int,
        batches: list[str],
        retained: list[Segment],
        replaced: list[Segment],
    ) -> Segment:
        """Commit a segment that follows the `retained` segments and supersedes the `replaced` ones."""
        buckets = (
            min(
                1 << max(math.ceil(max_rows / BUCKET_ROWS) - 1, 0).bit_length(),
                MAX_BUCKETS,
            )
            if self.key
            else 1
        )
        existing = [*retained, *replaced]
        kind = type(self).__name__
        schema = df.schema.toNullable().toDDL()
        if existing and (existing[-1].kind, existing[-1].key) != (kind, list(self.key)):
            raise ValueError(
                f"{self.path} was written as {existing[-1].kind} with the key {existing[-1].key}"
            )
        partition_cols = list(self.partition_by)
        with self._versions.next_version(
            _COMPACTED if replaced else batches[0]
        ) as folder:
            if self.key:
                bucketed_df, get_size = observe_size(
                    df.withColumn("_bucket", self._bucket(buckets)).hint(
                        "rebalance", "_bucket"
                    )
                )
                bucketed_df.sortWithinPartitions("_bucket", *self.key).write.parquet(
                    folder, partitionBy="_bucket"
                )
            else:
                observed_df, get_size = observe_size(
                    df.hint("rebalance", *partition_cols) if partition_cols else df
                )
                observed_df.write.parquet(folder, partitionBy=partition_cols)
            name = folder.rpartition("/")[2]
            parent_name = retained[-1].name if retained else None
            segment = Segment(
                name,
                parent_name,
                batches,
                get_size().rows,
                schema,
                list(self.key),
                buckets,
                kind,
                partition_cols,
            )
            files.write_bytes(
                self.spark,
                f"{folder}/{_SEGMENT_METADATA_FILE}",
                json.dumps(asdict(segment)).encode(),
            )
            latest = self._versions.latest()
            if (latest and latest.name) != (existing[-1].name if existing else None):
                raise RuntimeError(
                    f"Another writer has changed {self.path} meanwhile, so nothing was committed."
                )
        return segment

    def _scan(
        self, segments: list[Segment], hashes: list[int] | None = None
    ) -> DataFrame:
        """Read the stored rows of `segments`, pruning to the matching buckets if key `hashes` are given."""
        paths = []
        partitioned_dfs = []
        schema = segments[-1].schema
        for segment in segments:
            folder = f"{self.path}/{segment.name}"
            if segment.partition_by:
                partitioned_dfs.append(
                    self.spark.read.schema(schema).parquet(files.literal(folder))
                )
            elif hashes is None or segment.key != list(self.key):
                paths.append(folder)
            else:
                bucket_dirs = {
                    f"_bucket={key_hash % segment.buckets}" for key_hash in hashes
                }
                paths += [
                    f"{folder}/{name}"
                    for name in files.list_subdirectories(self.spark, folder)
                    if name in bucket_dirs
                ]
        unpartitioned_df = self.spark.read.schema(schema).parquet(
            *map(files.literal, paths), recursiveFileLookup=True
        )
        return union_all([unpartitioned_df, *partitioned_dfs])

    def _written(self) -> list[Segment]:
        if segments := self.segments():
            return segments
        raise FileNotFoundError(f"No completely written batch under {self.path}")

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(buckets))

    @property
    def _versions(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path)


class AppendTable(GrowingTable):
    """An append-only table containing the rows of all committed batches."""

    def append(self, df: DataFrame, tag: str) -> None:
        """Atomically append `df`. Skip the batch if its tag is already committed."""
        self._add(df, tag)

    def batch(self, tag: str) -> DataFrame:
        """Return the rows added by the batch with this tag."""
        segments = self._written()
        batch_segments = [segment for segment in segments if tag in segment.batches]
        return (
            self._scan(batch_segments)
            .where(col("_batch") == _batches(segments).index(tag))
            .drop("_batch")
        )

    def append_unseen(self, df: DataFrame, tag: str) -> DataFrame:
        """Append the distinct rows not yet in the table and return the rows added under `tag`. Requires a `key`."""
        committed_tags = self.batches()
        if tag not in committed_tags:
            with scratch_scope():
                distinct_df = df.distinct()
                self.append(
                    (
                        distinct_df.join(self.read(df), df.columns, "anti")
                        if committed_tags
                        else distinct_df
                    ),
                    tag,
                )
        return self.batch(tag)


class KeyedTable(GrowingTable):
    """A merge-on-read table with one row per key. Upserts write only changed rows; reads take the latest per key."""

    def upsert(self, df: DataFrame, tag: str) -> None:
        """Atomically upsert `df`, whose keys must be unique. Skip the batch if its tag is already committed."""
        self._add(df, tag)

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union `df` with the same columns of the stored rows that match its keys. `df` is evaluated twice."""
        return (
            df.unionByName(self.read(df).select(df.columns)) if self.segments() else df
        )

    def _current(self, df: DataFrame, segments: list[Segment]) -> DataFrame:
        if len(segments) == 1:
            return df
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        return df.withColumn("_age", recency_rank).where("_age = 1").drop("_age")


def open_table(spark: SparkSession, path: str) -> GrowingTable:
    """Open the table at `path` using the table type, key and partitioning it was written with."""
    latest = GrowingTable(spark, path)._written()[-1]
    table_classes = {cls.__name__: cls for cls in (AppendTable, KeyedTable)}
    return table_classes[latest.kind](
        spark, path, tuple(latest.key), tuple(latest.partition_by)
    )


def _batches(segments: list[Segment]) -> list[str]:
    return [tag for segment in segments for tag in segment.batches]
