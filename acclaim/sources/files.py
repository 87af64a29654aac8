"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

_FINGERPRINT_EXPR = "count(*) || '.' || hex(coalesce(bit_xor(xxhash64(*)), 0))"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory. The path must exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_subdirectories(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )


def literal(path: str) -> str:
    """Escape glob characters so that Spark treats `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def listing(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Recursively list the `path`, `length` and modification time of data files under `paths`, without opening them."""
    files_df = spark.read.load(
        [literal(path) for path in paths], "binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS changed"
    )


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files at or under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(df: DataFrame) -> str:
    """Return an order-independent hash of distinct rows, such as a `listing`, that changes when any row changes."""
    return df.selectExpr(_FINGERPRINT_EXPR).first()[0]


def compute_fingerprints_by(df: DataFrame, group_col: str) -> dict[str, str]:
    """Return a fingerprint, as in `compute_fingerprint`, for each value of the low-cardinality column `group_col`."""
    return dict(df.groupBy(group_col).agg(expr(_FINGERPRINT_EXPR)).collect())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write `content` to a new small file. Fails if the file already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories that this process created for its own use."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
