"""Execution helpers for materializing intermediate results, choosing join strategies and running jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acclaim.scratch import (
    register_staged_table,
    new_scratch_path,
    delete_staged_tables,
    scratch_scope,
    get_checkpoint_dir,
)
from acclaim.sizes import observe_size, size_bound, size_of, record_size

BROADCAST_ROWS = 1_000_000
BROADCAST_TEXT_BYTES = 64 << 20
CONCURRENT_JOBS = 12

# Parquet writers first check their buffer size after 100 rows, and readers batch thousands of rows from a row group.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    # Min/max statistics for single-row row groups would keep every row in memory until the file is closed.
    "parquet.column.statistics.enabled": "false",
}

_CACHE_LOCK = threading.Lock()
_CACHE_REF_COUNTS: Counter[int] = Counter()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared checkpoint directory, so the result survives executor loss.

    The table size is recorded during the write. See `acclaim.scratch` for when the files are cleaned up.
    """
    get_checkpoint_dir(rows.sparkSession)
    observed_df, get_size = observe_size(rows)
    checkpointed_df = observed_df.checkpoint()
    return register_staged_table(
        record_size(checkpointed_df, get_size()),
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
    )


def stage(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which is several times smaller and supports pruning in later scans."""
    path, (observed_df, get_size) = new_scratch_path(
        rows.sparkSession, "stage"
    ), observe_size(rows)
    observed_df.write.options(**options).parquet(path, partitionBy=partition_by)
    return register_staged_table(
        record_size(
            rows.sparkSession.read.schema(rows.schema).parquet(path), get_size()
        ),
        path,
    )


def stage_large_rows(rows: DataFrame, **options: str) -> DataFrame:
    """Stage megabyte-sized rows. Writers and readers buffer about one row at a time, regardless of file size."""
    return stage(rows, **_SMALL_ROW_GROUP_OPTIONS, **options)


def run_stages(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` to `rows` in order, staging each result.

    Once a result is written, the previous result and the step's intermediate tables are deleted. The input is kept.
    """
    for step_index, step in enumerate(steps):
        with scratch_scope() as scope:
            previous_df, rows = rows, scope.keep(stage(step(rows)))
        if step_index:
            delete_staged_tables(previous_df)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block, for use by iterative algorithms.

    Concurrent callers with the same plan share one reference-counted copy, which is unpersisted when the last exits.
    """
    if rows.is_cached:
        yield rows
        return
    plan_hash = rows.semanticHash()
    with _CACHE_LOCK:
        _CACHE_REF_COUNTS[plan_hash] += 1
        rows.persist()
    try:
        yield rows
    finally:
        with _CACHE_LOCK:
            _CACHE_REF_COUNTS[plan_hash] -= 1
            if not _CACHE_REF_COUNTS[plan_hash]:
                del _CACHE_REF_COUNTS[plan_hash]
                rows.unpersist()


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small materialized table by `key` to use every core, unless it already has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.select(key).rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow materialized table is within the `BROADCAST_ROWS` and `BROADCAST_TEXT_BYTES` limits."""
    sizes = (size_fn(df) for size_fn in (size_bound, size_of))
    return any(
        size.rows <= BROADCAST_ROWS and size.text_bytes <= BROADCAST_TEXT_BYTES
        for size in sizes
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a narrow materialized table: broadcast if it fits, sort-merge otherwise."""
    return broadcast(df) if can_broadcast(df) else df.hint("merge")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation for settings or model parameters. It is inlined in the plan, so needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def parallel_map(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply `action` to each item in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)
