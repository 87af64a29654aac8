"""Versioned outputs with atomic commits.

An output is a folder of numbered versions, and a version becomes visible once its `_COMMITTED` marker exists. A failed
write therefore leaves the previous version current. This also holds on object stores, since nothing is renamed.
Nothing is deleted either: cleanup of superseded versions is left to the storage's retention policy.

A version written in the same pass as those of sibling outputs holds a `_DATA` pointer file instead of data. The file
contains the data path, relative to the parent folder of these outputs.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, lit

from acclaim.runtime import parallel_map
from acclaim.sources import files

COMMIT_MARKER = "_COMMITTED"

_DATA_POINTER_FILE = "_DATA"
_TAG_PATTERN = r"[\w.-]*"
_VERSION_NAME_PATTERN = re.compile(
    rf"v(?P<number>\d{{8}})-(?P<tag>{_TAG_PATTERN})-[0-9a-f]{{8}}"
)


@dataclass(frozen=True)
class Version:
    """A committed write. `tag` identifies its source, such as an input fingerprint or a batch number."""

    name: str
    number: int
    tag: str
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    """Manages the versions under one path. Assumes a single writer; concurrent readers are safe."""

    spark: SparkSession
    path: str

    def history(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(files.list_subdirectories(self.spark, self.path)):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            if match and files.exists(
                self.spark, f"{self.path}/{name}/{COMMIT_MARKER}"
            ):
                yield Version(
                    name, int(match["number"]), match["tag"], f"{self.path}/{name}"
                )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.history(), None)

    def current_path(self) -> str:
        """Return the data path of the latest committed version. Raises `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No completely written output under {self.path}")
        if files.exists(
            self.spark, pointer_path := f"{version.path}/{_DATA_POINTER_FILE}"
        ):
            return f"{self.path.rstrip('/').rpartition('/')[0]}/{files.read_bytes(self.spark, pointer_path).decode()}"
        return version.path

    def is_at(self, tag: str) -> bool:
        """Return whether the latest committed version has this tag."""
        version = self.latest()
        return version is not None and version.tag == tag

    @contextmanager
    def next_version(self, tag: str = "run") -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block exits without an error."""
        if not re.fullmatch(_TAG_PATTERN, tag):
            raise ValueError(
                f"A version tag may hold only letters, digits, '_', '.' and '-': {tag!r}"
            )
        latest = self.latest()
        path = f"{self.path}/v{latest.number + 1 if latest else 0:08d}-{tag}-{uuid.uuid4().hex[:8]}"
        yield path
        files.write_bytes(self.spark, f"{path}/{COMMIT_MARKER}", b"")


@dataclass(frozen=True)
class PartitionedOutput:
    """Separately versioned COLUMN-VALUE outputs under `path`, one per value of a low-cardinality string column."""

    spark: SparkSession
    path: str
    column: str

    def part(self, value: str) -> VersionedFolder:
        """Return the output for one partition value, which `read_published` can read independently."""
        return VersionedFolder(
            self.spark, f"{self.path}/{self.column}-{quote(value, safe='')}"
        )

    def publish(self, df: DataFrame, tags: Mapping[str, str]) -> None:
        """Write all partitions in `tags` in one pass, then commit each under its tag. Each must be non-empty."""
        data_dir = f"writes/{uuid.uuid4().hex}"
        values = list(tags)
        indexed_df = df.withColumn(
            "_part", array_position(lit(values), df[self.column])
        )
        indexed_df.write.parquet(f"{self.path}/{data_dir}", partitionBy="_part")
        for partition_id, value in enumerate(values, 1):
            with self.part(value).next_version(tags[value]) as version_path:
                files.write_bytes(
                    self.spark,
                    f"{version_path}/{_DATA_POINTER_FILE}",
                    f"{data_dir}/_part={partition_id}".encode(),
                )


def publish(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    tag: str = "run",
) -> DataFrame:
    """Commit `df` as the latest version of the output at `path`, and return it as read back from storage."""
    spark = df.sparkSession
    options = {"ignoreNullFields": "false"} if file_format == "json" else {}
    with VersionedFolder(spark, path).next_version(tag) as version_path:
        df.write.save(
            version_path, file_format, partitionBy=list(partition_by), **options
        )
    return spark.read.load(version_path, file_format, df.schema).select(df.columns)


def publish_all(folder: str, **tables: DataFrame) -> None:
    """Publish several small or independent tables concurrently, each under its name in `folder`."""
    spark = next(iter(tables.values())).sparkSession
    parallel_map(spark, lambda name: publish(tables[name], f"{folder}/{name}"), tables)


def read_published(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest committed version of an output written by `publish`."""
    return spark.read.load(VersionedFolder(spark, path).current_path(), file_format)
