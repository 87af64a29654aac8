"""Read the prefixes of any number of large files on the executors in a single job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from acclaim.sources import files

# A file may be a single line, so split on colons, which every JSON object contains.
_SEPARATOR = ":"
# Skip longer fragments so that a file in an unexpected format cannot exhaust a task's memory.
_MAX_FRAGMENT_LENGTH_OPTIONS = {
    "mapreduce.input.linerecordreader.line.maxlength": 1 << 24
}
# The lower 33 bits of `monotonically_increasing_id` hold the row index within a partition.
_ROW_INDEX_IN_PARTITION_EXPR = f"monotonically_increasing_id() % {1 << 33}"


def read_file_prefixes(
    spark: SparkSession, paths: Sequence[str], length: int
) -> DataFrame:
    """Return (uri, body) with the first `length` characters of each JSON file.

    Spark's readers cannot stop early, so file splits are scanned in parallel without parsing, and only the prefixes
    are shuffled. The result belongs to a separate session that runs one task per split.
    """
    reader = _new_session_with_task_per_split(spark).read.options(
        **_MAX_FRAGMENT_LENGTH_OPTIONS
    )
    fragments_df = reader.text(
        list(map(files.literal, paths)), lineSep=_SEPARATOR
    ).where("_metadata.file_block_start = 0")
    indexed_df = fragments_df.selectExpr(
        "_metadata.file_path AS uri",
        f"{_ROW_INDEX_IN_PARTITION_EXPR} AS place",
        "value",
    )
    concat_expr = (
        f"listagg(left(value, {length}), '{_SEPARATOR}') WITHIN GROUP (ORDER BY place)"
    )
    return (
        indexed_df.where(f"place <= {length}")
        .groupBy("uri")
        .agg(expr(f"left({concat_expr}, {length}) AS body"))
    )


def _new_session_with_task_per_split(spark: SparkSession) -> SparkSession:
    """Create a session with one task per file split, copying other settings such as file system credentials."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session
