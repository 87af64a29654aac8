"""Sparse features, such as term weights, as a table with one row per non-zero value."""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from acclaim.learning.base import ROW_KEY
from acclaim.learning.blocks import (
    ARROW_SCHEMA,
    SCHEMA,
    Arrays,
    Blocks,
    Key,
    Layout,
    to_numpy_arrays,
    as_batch,
    decode_strings,
    get_partition_count,
    read_blocks,
)
from acclaim.learning.shipping import returning_memory, ship_package
from acclaim.learning.trials import trial_sizes, trial_suffix
from acclaim.operators.numbering import number_rows
from acclaim.operators.skew import lookup
from acclaim.runtime import checkpoint
from acclaim.sizes import inherit_size_bound

BLOCK_CELLS = 2**20
# Rows with more cells are oversized (`giants`), e.g. a product with a third of all reviews. No task loads one in full.
ROW_CELLS = 2**22
# Tasks process cells in chunks of this size, even within a row, so peak memory stays close to the output block size.
CHUNK_CELLS = 2**16

BlockConverter = Callable[[Arrays], Arrays]


class PackableCells(Protocol):
    """Cells that are cheaper to pack into blocks than to materialize as a `table` with the given `columns`."""

    columns: list[str]
    table: DataFrame

    def most_cells(self) -> int:
        """Return an upper bound on the number of cells per row."""

    def pack(
        self, add_shard_column: Callable[[DataFrame], DataFrame], partitions: int
    ) -> DataFrame:
        """Materialize one block per shard, storing each cell as a `count` of an `entry` (column, section, values)."""


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix in coordinate format.

    `cells` holds about `size` rows (asin, column, section, value), with columns below `width` and positive values.
    A product's values are L2-normalized per `section` when read, except for section 0, which is left unscaled.

    If trials have different features, `trial_widths` gives the number of columns in each. Trials with overlapping
    products, such as folds, each have their own value column, which is null where the trial lacks the cell. Disjoint
    trials share a single `value` column, and each indexes its columns from 0.
    """

    cells: DataFrame | PackableCells
    width: int
    size: int
    trial_widths: Mapping[int, int] = field(default_factory=dict)
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    def width_of(self, trial: int) -> int:
        """Return the exclusive upper bound on a trial's column indexes."""
        return (
            self.width
            if self._value_columns
            else self.trial_widths.get(trial, self.width)
        )

    def of_rows(self, rows: DataFrame) -> DataFrame:
        """Return the unnormalized cells of `rows` as (trial, asin, column, section, value)."""
        cases = " ".join(
            f"WHEN {trial} THEN {name}" for trial, name in self._value_columns.items()
        )
        value_expr = f"CASE trial {cases} END AS value" if cases else "value"
        joined = lookup(
            self._table, inherit_size_bound(rows, rows.select(*ROW_KEY)), ["asin"]
        )
        return joined.selectExpr(*ROW_KEY, "column", "section", value_expr).where(
            "value IS NOT NULL"
        )

    def cell_counts(self, rows: DataFrame) -> DataFrame:
        """Count the cells per row as (trial, asin, count), omitting rows that have none."""
        if not self.whole_in_blocks:
            return self.of_rows(rows).groupBy(ROW_KEY).count()
        blocks = self.blocks(
            rows.select(*ROW_KEY).distinct(),
            lambda block: {"asin": block["asin"], "n": block["lengths"]},
        )
        return blocks.to_rows(
            _to_count_batch, "trial int, asin string, count bigint"
        ).where("count > 0")

    def section_sizes(self) -> DataFrame:
        """Count the cells present in any trial as (asin, section, count). Requires `whole_in_blocks`."""
        with self._lock:
            packed = Blocks(self._packed, self._partitions)
        return packed.to_rows(
            _compute_section_sizes, "asin string, section bigint, count bigint"
        )

    def scaled(self, rows: DataFrame) -> DataFrame:
        """Return the normalized cells of `rows` as (trial, asin, column, value), using joins to support any row size."""
        cells = self.of_rows(rows)
        join_keys = [*ROW_KEY, "section"]
        norms = cells.groupBy(join_keys).agg(
            expr("if(section = 0, 1, sqrt(sum(value * value))) AS length")
        )
        return lookup(cells, checkpoint(norms), join_keys).selectExpr(
            *ROW_KEY, "column", "value / length AS value"
        )

    def layout(self, rows: DataFrame) -> Layout:
        """Return the layout that `blocks` uses to partition `rows`."""
        return Layout(trial_sizes(rows), self._shards, self._partitions)

    def blocks(
        self, rows: DataFrame, convert: BlockConverter, dtype: type = np.float32
    ) -> Blocks:
        """Build one block per trial and shard, excluding oversized rows. The cells are shuffled once and then reused.

        `convert` receives the rows' columns, their `lengths`, and their ordered, normalized cells as `columns` and
        `values`.
        """
        with self._lock:
            packed = self._packed
        return _join_packed_cells(
            self._sharded(rows),
            packed,
            self._partitions,
            self._value_columns,
            convert,
            dtype,
        )

    @property
    def whole_in_blocks(self) -> bool:
        """Whether `blocks` can return every row, in double precision."""
        return not self._is_listed and self.giants is None

    @cached_property
    def giants(self) -> DataFrame | None:
        """The (asin, cells) of rows with more than `ROW_CELLS` cells, or None if there are no such rows."""
        if self.width <= ROW_CELLS or (
            not self._is_listed and self.cells.most_cells() <= ROW_CELLS
        ):
            return None
        oversized = checkpoint(
            self._table.groupBy("asin")
            .agg(expr("count(*) AS cells"))
            .where(f"cells > {ROW_CELLS}")
        )
        return None if oversized.isEmpty() else oversized

    def giant_parts(
        self, rows: DataFrame, convert: BlockConverter, whole: bool
    ) -> Callable[[DataFrame], Blocks]:
        """Return a function that builds single-row blocks for the oversized rows in `rows`.

        The function takes a DataFrame listing each `column` to include. With `whole`, each row is split into `parts`
        such blocks, and each block also holds the remaining columns for which `column % parts == part`.
        """
        parts_expr = f"int(ceil(cells / {ROW_CELLS}))" if whole else "1"
        row_parts = rows.join(self.giants, "asin").selectExpr(
            "*", f"{parts_expr} AS parts"
        )
        row_parts = row_parts.selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        row_parts = number_rows(row_parts, "shard", [*ROW_KEY, "part"])
        row_parts = checkpoint(
            row_parts.withColumn("shard", expr(f"int(shard + {self._shards})"))
        )
        part_shards = row_parts.select(*ROW_KEY, "parts", "part", "shard")
        oversized_rows = row_parts.where("part = 0").select(*ROW_KEY, "parts")
        cells = checkpoint(lookup(self.scaled(oversized_rows), oversized_rows, ROW_KEY))

        def build_blocks(required_columns: DataFrame) -> Blocks:
            sharded = lookup(
                cells.join(required_columns, "column", "left_semi"),
                part_shards,
                [*ROW_KEY, "parts"],
            )
            if whole:
                remaining = cells.join(
                    required_columns, "column", "left_anti"
                ).withColumn("part", expr("int(column % parts)"))
                sharded = sharded.unionByName(
                    remaining.join(part_shards, [*ROW_KEY, "parts", "part"])
                )
            packed = _pack_cells(
                sharded.selectExpr("shard", "asin", "column", "0 AS section", "value"),
                self._partitions,
            )
            return _join_packed_cells(row_parts, packed, self._partitions, {}, convert)

        return build_blocks

    @property
    def _is_listed(self) -> bool:
        return isinstance(self.cells, DataFrame)

    @property
    def _table(self) -> DataFrame:
        return self.cells if self._is_listed else self.cells.table

    @property
    def _value_columns(self) -> dict[int, str]:
        if "value" in self.cells.columns:
            return {}
        return {trial: f"value{trial_suffix(trial)}" for trial in self.trial_widths}

    @property
    def _partitions(self) -> int:
        return get_partition_count(self.size / BLOCK_CELLS)

    @property
    def _shards(self) -> int:
        return max(self._partitions, math.ceil(self.size / BLOCK_CELLS))

    def _sharded(self, table: DataFrame) -> DataFrame:
        regular_rows = (
            table
            if self.giants is None
            else lookup(table, self.giants, ["asin"], "left_anti")
        )
        return regular_rows.selectExpr(
            "*", f"int(pmod(xxhash64(asin), {self._shards})) AS shard"
        )

    @cached_property
    def _packed(self) -> DataFrame:
        if self._is_listed:
            return checkpoint(_pack_cells(self._sharded(self.cells), self._partitions))
        return self.cells.pack(self._sharded, self._partitions)


def per_shard(
    left: DataFrame,
    right: DataFrame,
    partitions: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by `shard` and apply `func` to each pair of groups."""
    ship_package(left.sparkSession)

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        with returning_memory():
            return func(left_group, right_group)

    return (
        _group_by_shard(left, partitions)
        .cogroup(_group_by_shard(_realias_columns(right), partitions))
        .applyInArrow(run, schema)
    )


def _realias_columns(table: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references when cogrouping DataFrames with shared lineage."""
    return table.toDF(*table.columns)


def _group_by_shard(table: DataFrame, partitions: int) -> GroupedData:
    return table.repartitionById(partitions, "shard").groupBy("shard")


def _pack_cells(cells: DataFrame, partitions: int) -> DataFrame:
    """Pack each shard's cells into one block, sorted by product and column."""
    value_exprs = [
        f"float({name}) AS {name}" for name in cells.columns if name.startswith("value")
    ]
    typed_cells = cells.selectExpr(
        "shard",
        "asin",
        "bigint(column) AS column",
        "tinyint(section) AS section",
        *value_exprs,
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        asins = shard["asin"].combine_chunks().dictionary_encode()
        row_indices = asins.indices.to_numpy()
        arrays = to_numpy_arrays(shard.drop_columns(["shard", "asin"]))
        order = np.argsort(
            row_indices * (arrays["column"].max() + 1) + arrays["column"]
        )
        products = to_numpy_arrays(
            pa.table({"asin": asins.dictionary, "lengths": np.bincount(row_indices)})
        )
        sorted_arrays = {name: array[order] for name, array in arrays.items()}
        block = as_batch((shard["shard"][0].as_py(),), products | sorted_arrays)
        return pa.Table.from_batches([block])

    def run(shard: pa.Table) -> pa.Table:
        with returning_memory():
            return pack_shard(shard)

    return (
        _group_by_shard(typed_cells, partitions)
        .applyInArrow(run, SCHEMA)
        .selectExpr("*", "int(key[0]) AS shard")
    )


def _join_packed_cells(
    rows: DataFrame,
    packed: DataFrame,
    partitions: int,
    value_columns: dict[int, str],
    convert: BlockConverter,
    dtype: type = np.float32,
) -> Blocks:
    """Join each shard's rows to its packed cells, producing one block per trial and shard."""

    def join_shard(shard_rows: pa.Table, packed_shard: pa.Table) -> pa.Table:
        shard = next(
            (arrays for _, arrays in read_blocks(packed_shard.to_batches())), None
        )
        batches = []
        for trial in sorted(shard_rows["trial"].unique().to_pylist()):
            trial_rows = (
                shard_rows.filter(pc.equal(shard_rows["trial"], trial))
                .drop_columns(["trial", "shard"])
                .sort_by("asin")
            )
            cells = _cells_of(
                trial_rows["asin"], shard, value_columns.get(trial, "value"), dtype
            )
            batches.append(
                as_batch(
                    (trial, shard_rows["shard"][0].as_py()),
                    convert(to_numpy_arrays(trial_rows) | cells),
                )
            )
        return pa.Table.from_batches(batches, ARROW_SCHEMA)

    return Blocks(per_shard(rows, packed, partitions, join_shard, SCHEMA), partitions)


def _to_count_batch(key: Key, block: Arrays) -> pa.RecordBatch:
    key_columns = {
        "trial": np.full(len(block["n"]), key[0], np.int32),
        "asin": decode_strings(block["asin"]),
    }
    return pa.record_batch(key_columns | {"count": block["n"].astype(np.int64)})


def _compute_section_sizes(_: Key, shard: Arrays) -> pa.RecordBatch:
    lengths = shard["lengths"]
    num_sections = int(shard["section"].max(initial=0)) + 1
    sizes = np.bincount(
        np.repeat(np.arange(len(lengths)) * num_sections, lengths)
        + shard["section"][shard["entry"]]
    )
    nonzero = np.flatnonzero(sizes)
    key_columns = {
        "asin": decode_strings(shard["asin"]).take(nonzero // num_sections),
        "section": nonzero % num_sections,
    }
    return pa.record_batch(key_columns | {"count": sizes[nonzero]})


def _cells_of(
    asins: pa.ChunkedArray, shard: Arrays | None, value_column: str, dtype: type
) -> Arrays:
    """Extract the normalized cells of the given products from a packed shard."""
    if shard is None:
        empty_cells = {"columns": np.zeros(0, int), "values": np.zeros(0, dtype)}
        return {"lengths": np.zeros(len(asins), np.int32), **empty_cells}
    positions = (
        pc.index_in(asins, decode_strings(shard["asin"])).fill_null(-1).to_numpy()
    )
    stored_lengths = np.append(shard["lengths"], 0)
    lengths = stored_lengths[positions]
    end_offsets = np.cumsum(stored_lengths)[positions]
    num_sections = int(shard["section"].max(initial=0)) + 1
    max_cells = lengths.sum()
    offset = 0
    squared_norms = np.zeros(len(asins) * num_sections)
    output_lengths = np.zeros(len(asins), int)
    chunks = []
    columns = np.empty(max_cells, shard["column"].dtype)
    values = np.empty(max_cells, dtype)
    for row_indices, cell_indices in _stretches(lengths, end_offsets):
        entries, counts = (
            (shard["entry"][cell_indices], shard["count"][cell_indices])
            if "entry" in shard
            else (cell_indices, 1)
        )
        raw_values = (shard[value_column][entries] * counts).astype(dtype)
        positive = np.flatnonzero(raw_values > 0)
        row_indices = row_indices[positive]
        entries = entries[positive]
        chunk = slice(offset, offset + len(positive))
        columns[chunk], values[chunk], offset = (
            shard["column"][entries],
            raw_values[positive],
            chunk.stop,
        )
        group_ids = row_indices * num_sections + shard["section"][entries]
        np.add.at(squared_norms, group_ids, values[chunk].astype(float) ** 2)
        np.add.at(output_lengths, row_indices, 1)
        chunks.append((chunk, group_ids.astype(np.min_scalar_type(len(squared_norms)))))
    squared_norms[::num_sections] = 1
    for chunk, group_ids in chunks:
        values[chunk] = values[chunk] / np.sqrt(squared_norms[group_ids])
    return {
        "lengths": output_lengths.astype(np.int32),
        "columns": columns[:offset],
        "values": values[:offset],
    }


def _stretches(
    lengths: np.ndarray, end_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's row index and storage position in chunks, given the rows' `lengths` and `end_offsets`."""
    cumulative_lengths = np.cumsum(lengths)
    total = lengths.sum()
    for start in range(0, total, CHUNK_CELLS):
        positions = np.arange(start, min(start + CHUNK_CELLS, total))
        row_indices = np.searchsorted(cumulative_lengths, positions, "right")
        yield row_indices, positions + end_offsets[row_indices] - cumulative_lengths[
            row_indices
        ]
