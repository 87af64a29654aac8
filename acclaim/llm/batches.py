"""Utilities for running NumPy and Arrow code over a DataFrame in slices of about one megabyte."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from acclaim.learning.shipping import settle_worker, ship_package

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_VARIABLE_TYPES = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())

BatchIterator = Iterator[pa.RecordBatch]


def map_partitions(
    df: DataFrame,
    func: Callable[[BatchIterator], Iterable[Sequence]],
    schema: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Apply `func` to each partition, passed as non-empty slices. It must yield lists of columns in `schema` order.

    A slice holds at most `slice_bytes` of text (default `SLICE_BYTES`), plus one extra row.
    """
    _prepare_session(df.sparkSession)
    spark_schema, slice_bytes = StructType.fromDDL(schema), slice_bytes or SLICE_BYTES
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: BatchIterator) -> BatchIterator:
        settle_worker()
        # Workers are reused across tasks. Make Arrow share NumPy's allocator so memory freed by either can be released.
        pa.set_memory_pool(pa.system_memory_pool())
        for columns in func(slice_batches(batches, slice_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int | None = None,
) -> DataFrame:
    """Like `map_partitions`, but `func` maps a single slice to a single list of columns."""
    return map_partitions(df, lambda slices: map(func, slices), schema, slice_bytes)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Shuffle by `keys` and call `func(slice, offsets)` on slices of complete groups. Group sizes must be bounded."""

    def process_groups(slices: BatchIterator) -> Iterator[Sequence]:
        buffered = []
        for next_slice in slices:
            batch = pa.concat_batches([*buffered, next_slice])
            offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))
            if len(offsets) > 2:
                yield func(batch.slice(0, offsets[-2]), offsets[:-1])
            buffered = [batch.slice(offsets[-2])]
        for batch in buffered:
            yield func(batch, np.array([0, len(batch)]))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def make_sliced_udf(
    spark: SparkSession, func: Callable[..., Sequence], schema: str
) -> Callable[..., Column]:
    """Create a struct-returning UDF that works like `map_slices`. Columns not passed to it stay in the JVM."""
    _prepare_session(spark)
    spark_schema = StructType.fromDDL(schema)
    slice_bytes = SLICE_BYTES
    arrow_schema = to_arrow_schema(spark_schema)

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(index) for index in range(len(columns))]
        )
        results = [
            pa.record_batch(list(func(chunk)), schema=arrow_schema)
            for chunk in slice_batches([batch], slice_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark as nondeterministic to prevent pushdown of filters on the result, which would evaluate the UDF twice.
    return arrow_udf(run, spark_schema).asNondeterministic()


def iter_rows(slices: BatchIterator) -> Iterator[tuple[pa.Scalar, ...]]:
    """Iterate over individual rows. Intended for tables with a small number of large rows."""
    return (row for batch in slices for row in zip(*batch.columns))


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array, inverting `strings_to_bytes`. `offsets` counts elements of `data`, not bytes."""
    byte_offsets = (np.asarray(offsets) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        data_type,
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    shifts = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    return shifts + np.arange(len(shifts))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> BatchIterator:
    """Split batches into zero-copy slices with about `slice_bytes` of string data each."""
    for batch in batches:
        row_sizes = np.full(len(batch), 8 * batch.num_columns)
        for column in batch.columns:
            if column.type in _VARIABLE_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(row_sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and, unless already configured, cap the Arrow batch size for the JVM and Python."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
