"""DataFrames in which each row is a block of NumPy arrays.

Iterative learners make many passes over the training data. Rows are sharded by key and each shard is serialised
once, so every pass is a `mapInArrow` that runs vectorised operations on whole blocks while Spark handles shuffles.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from acclaim.learning.shipping import returning_memory, ship_package
from acclaim.learning.trials import trial_sizes
from acclaim.runtime import cached, create_local_df

BLOCK_ROWS = 32_768
MIN_BLOCKS = 8
MAX_PARTITIONS = 16_384
# Maximum number of partial results per key that any task or the driver receives.
FAN_IN = 16

SCHEMA = "key array<bigint>, arrays binary"
ARROW_SCHEMA = pa.schema({"key": pa.list_(pa.int64()), "arrays": pa.binary()})

Key = tuple[int, ...]
Arrays = dict[str, np.ndarray]
Block = tuple[Key, Arrays]
Vectors = dict[int, np.ndarray]

_ALIGNMENT = 8


@dataclass(frozen=True)
class Layout:
    """Block partitioning scheme. It depends only on row counts, so results are reproducible on any cluster.

    `shards` is the number of blocks in the largest trial.
    """

    sizes: dict[int, int]
    shards: int
    partitions: int

    @property
    def largest(self) -> int:
        """The number of rows in the largest trial."""
        return max(self.sizes.values(), default=0)

    @classmethod
    def of(cls, df: DataFrame) -> "Layout":
        """Compute the layout for a DataFrame."""
        return cls.for_sizes(trial_sizes(df))

    @classmethod
    def for_sizes(cls, sizes: dict[int, int]) -> "Layout":
        """Compute the layout from per-trial row counts."""
        shards = _get_shard_count(max(sizes.values(), default=0), len(sizes))
        return cls(sizes, shards, get_partition_count(sum(sizes.values()) / BLOCK_ROWS))


def _get_shard_count(num_rows: int, num_trials: int) -> int:
    """Return the shard count for one trial: at least two, each with up to roughly `BLOCK_ROWS` rows."""
    return max(
        2, math.ceil(MIN_BLOCKS / max(num_trials, 1)), math.ceil(num_rows / BLOCK_ROWS)
    )


def get_partition_count(num_tasks: float) -> int:
    """Round a task count up to a multiple of `MIN_BLOCKS` partitions, capped at `MAX_PARTITIONS`."""
    return min(MIN_BLOCKS * max(1, math.ceil(num_tasks / MIN_BLOCKS)), MAX_PARTITIONS)


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with `SCHEMA`, its partition count, and the `steps` to apply lazily to each partition.

    Consecutive steps are pipelined in one Python worker, with no serialisation between them.
    """

    source: DataFrame
    partitions: int
    steps: tuple[Callable[[Iterator[Block]], Iterable[Block]], ...] = ()

    @cached_property
    def table(self) -> DataFrame:
        """The blocks as a DataFrame with `SCHEMA`, with all pending steps applied."""
        return self.to_rows(as_batch, SCHEMA) if self.steps else self.source

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the source DataFrame."""
        return self.source.sparkSession

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        layout: Layout,
        convert: Callable[[int, pa.Table], Arrays] | None = None,
    ) -> "Blocks":
        """Build one block per shard, keyed by (trial, shard), from its numeric columns or `convert(trial, table)`."""
        ship_package(df.sparkSession)
        trials = range(min(layout.sizes, default=0), max(layout.sizes, default=0) + 1)
        shard_counts = [
            _get_shard_count(layout.sizes.get(trial, 0), len(layout.sizes))
            for trial in trials
        ]
        offsets = [0, *accumulate(shard_counts)]

        def serialize_shard(shard: pa.Table) -> pa.Table:
            trial = shard["trial"][0].as_py()
            sorted_shard = shard.drop_columns(["trial", "_block"]).sort_by("asin")
            arrays = (
                convert(trial, sorted_shard)
                if convert
                else to_numpy_arrays(sorted_shard.drop_columns("asin"))
            )
            shard_id = shard["_block"][0].as_py() - offsets[trials.index(trial)]
            return pa.Table.from_batches([as_batch((trial, shard_id), arrays)])

        offset, count = (
            f"array({', '.join(map(str, values))})[trial - {trials.start}]"
            for values in (offsets, shard_counts)
        )
        sharded_df = df.selectExpr(
            "*", f"int({offset} + pmod(xxhash64(asin), {count})) AS _block"
        )
        grouped = sharded_df.repartitionById(layout.partitions, "_block").groupBy(
            "_block"
        )
        return cls(grouped.applyInArrow(serialize_shard, SCHEMA), layout.partitions)

    @classmethod
    def of_local(cls, spark: SparkSession, blocks: Iterable[Block]) -> "Blocks":
        """Create blocks from model parameters held on the driver."""
        return cls(
            create_local_df(
                spark,
                [(list(key), _serialize_arrays(arrays)) for key, arrays in blocks],
                SCHEMA,
            ),
            1,
        )

    @contextmanager
    def cached(self) -> Iterator["Blocks"]:
        """Cache the source blocks on the executors. Lost blocks are recomputed from lineage."""
        with cached(self.source):
            yield self

    def union(self, other: "Blocks") -> "Blocks":
        """Return the union of these blocks and `other`."""
        return Blocks(self.table.union(other.table), self.partitions + other.partitions)

    def map(self, func: Callable[[Key, Arrays], Iterable[Block]]) -> "Blocks":
        """Apply `func(key, arrays)` to each block and flatten the results."""
        return self.map_partitions(
            lambda blocks: (result for block in blocks for result in func(*block))
        )

    def map_partitions(
        self, step: Callable[[Iterator[Block]], Iterable[Block]]
    ) -> "Blocks":
        """Lazily apply `step(blocks)` to each partition."""
        return Blocks(self.source, self.partitions, (*self.steps, step))

    def regroup(
        self,
        prefix: int,
        num_partitions: int,
        func: Callable[[Key, Iterator[Block]], Iterable[Block]],
    ) -> "Blocks":
        """Shuffle and group the blocks by the first `prefix` elements of their key.

        `func(group_key, blocks)` receives each group as an iterator sorted by key and yields new blocks.
        """

        def process_partition(blocks: Iterator[Block]) -> Iterator[Block]:
            for group_key, group in groupby(blocks, lambda block: block[0][:prefix]):
                yield from func(group_key, group)

        shuffled_df = self.table.repartition(
            num_partitions, expr(f"slice(key, 1, {prefix})")
        ).sortWithinPartitions("key")
        return Blocks(shuffled_df, num_partitions).map_partitions(process_partition)

    def sum(
        self, func: Callable[[Key, Arrays, Any], Vectors], parameters: Any
    ) -> Vectors:
        """Apply `func(key, arrays, parameters)` to each block and sum the vectors by ID in a deterministic order.

        `parameters` is broadcast, so the caller must bound its size.
        """

        def sum_partition(blocks: Iterator[Block]) -> Iterator[Block]:
            sums, key = {}, None
            for key, arrays in blocks:
                for vector_id, vector in func(key, arrays, broadcast.value).items():
                    sums[vector_id] = (
                        sums[vector_id] + vector if vector_id in sums else vector
                    )
            yield from (
                ((vector_id, *key), {"sum": vector})
                for vector_id, vector in sums.items()
            )

        with shared_value(self.spark, parameters) as broadcast:
            totals = self.map_partitions(sum_partition).merge(
                lambda parts: {"sum": sum(part["sum"] for part in parts)}
            )
        return {vector_id: total["sum"] for vector_id, total in totals.items()}

    def merge(self, combine: Callable[[Iterator[Arrays]], Arrays]) -> dict[int, Arrays]:
        """Tree-reduce partial results (one per partition) by first key element, combining `FAN_IN` at a time."""

        def combine_bucket(bucket_key: Key, parts: Iterator[Block]) -> Iterator[Block]:
            yield (bucket_key[0], bucket_key[1] // FAN_IN, bucket_key[1]), combine(
                arrays for _, arrays in parts
            )

        num_buckets = math.ceil(self.partitions / FAN_IN)
        remaining = self.partitions
        partials = self.map(
            lambda key, arrays: [
                ((key[0], hash(key[1:]) % num_buckets, *key[1:]), arrays)
            ]
        )
        while remaining > FAN_IN:
            remaining = math.ceil(remaining / FAN_IN)
            partials = partials.regroup(
                2, get_partition_count(remaining), combine_bucket
            )
        grouped = groupby(partials.collect(), lambda block: block[0][0])
        return {
            group_id: combine(arrays for _, arrays in parts)
            for group_id, parts in grouped
        }

    def collect(self) -> list[Block]:
        """Collect all blocks to the driver, sorted by key. Use only for bounded-size parameters and statistics."""
        return sorted(
            read_blocks(self.table.toArrow().to_batches()), key=lambda block: block[0]
        )

    def to_rows(
        self, to_batch: Callable[[Key, Arrays], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Convert to a regular DataFrame by expanding each block into rows with `to_batch(key, arrays)`."""
        steps = self.steps

        def apply_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with returning_memory():
                blocks = read_blocks(batches)
                for step in steps:
                    blocks = step(blocks)
                yield from (to_batch(*block) for block in blocks)

        return self.source.mapInArrow(apply_steps, schema)


@contextmanager
def shared_value(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast model parameters for one pass and destroy the broadcast variable on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def arrow_to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a NumPy matrix."""
    combined = (
        arrays.combine_chunks() if isinstance(arrays, pa.ChunkedArray) else arrays
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def to_numpy_arrays(table: pa.Table) -> Arrays:
    """Convert each column to NumPy: numbers to a vector, arrays to a matrix, strings to bytes for `decode_strings`."""

    def convert(column: pa.ChunkedArray) -> np.ndarray:
        if pa.types.is_primitive(column.type):
            return column.to_numpy()
        if pa.types.is_nested(column.type):
            return arrow_to_matrix(column)
        return np.frombuffer(json.dumps(column.to_pylist()).encode(), np.uint8)

    return {name: convert(table[name]) for name in table.column_names}


def decode_strings(encoded: np.ndarray) -> pa.Array:
    """Decode a string column encoded by `to_numpy_arrays`."""
    return pa.array(json.loads(encoded.tobytes()), pa.string())


def as_batch(key: Key, arrays: Arrays) -> pa.RecordBatch:
    """Serialise a block as a single-row record batch with `SCHEMA`."""
    return pa.record_batch([[key], [_serialize_arrays(arrays)]], schema=ARROW_SCHEMA)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialise blocks from record batches with `SCHEMA`."""
    for batch in batches:
        for key, payload in zip(batch["key"].to_pylist(), batch["arrays"]):
            yield tuple(key), deserialize_arrays(payload.as_py())


def compress_counts(counts: Arrays) -> Arrays:
    """Downcast and compress non-negative integer arrays to reduce shuffle size."""
    downcast = {
        name: array.astype(np.min_scalar_type(int(array.max(initial=0))))
        for name, array in counts.items()
    }
    payload = _serialize_arrays(downcast)
    return {
        "bytes": np.array([len(payload)]),
        "zstd": np.frombuffer(pa.compress(payload, "zstd"), np.uint8),
    }


def decompress_counts(compressed: Arrays) -> Arrays:
    """Decompress the output of `compress_counts` into 64-bit integer arrays."""
    payload = pa.decompress(
        compressed["zstd"], int(compressed["bytes"][0]), "zstd", asbytes=True
    )
    return {
        name: array.astype(np.int64)
        for name, array in deserialize_arrays(payload).items()
    }


def _serialize_arrays(arrays: Arrays) -> bytes:
    """Serialise arrays as a JSON header line of names, dtypes and shapes, followed by each array's bytes."""
    header = (
        json.dumps(
            [(name, array.dtype.str, array.shape) for name, array in arrays.items()]
        ).encode()
        + b"\n"
    )
    parts = [header, *(array.tobytes() for array in arrays.values())]
    return b"".join(
        chunk for part in parts for chunk in (part, bytes(-len(part) % _ALIGNMENT))
    )


def deserialize_arrays(payload: bytes) -> Arrays:
    """Deserialise one row's `arrays` column into named NumPy arrays."""
    end, arrays = payload.index(b"\n") + 1, {}
    for name, dtype, shape in json.loads(payload[:end]):
        start = end + -end % _ALIGNMENT
        arrays[name] = np.frombuffer(payload, dtype, math.prod(shape), start).reshape(
            shape
        )
        end = start + arrays[name].nbytes
    return arrays
