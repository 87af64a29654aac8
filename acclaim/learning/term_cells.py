"""Term weights as sparse feature cells, packed into shards before the vocabulary join.

A shard has about ten counts per distinct term, so the counts are shuffled into their shards only once, as lists, and
only each shard's distinct terms are joined to the vocabulary. Neither the products nor the terms need to be small
enough to broadcast, and per-trial IDF values are stored per term rather than per cell.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from acclaim.learning.blocks import (
    ARROW_SCHEMA,
    SCHEMA,
    to_numpy_arrays,
    as_batch,
    read_blocks,
)
from acclaim.learning.sparse import per_shard
from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.operators.skew import lookup, tiered_lookup
from acclaim.operators.term_lists import UNESCAPE_TERM_SQL, collect_term_lists
from acclaim.runtime import broadcast_if_small, checkpoint, can_broadcast, stage
from acclaim.scratch import delete_staged_tables
from acclaim.sizes import inherit_size_bound, size_bound

# Each text field gets its own section, so its term weights are L2-normalized independently.
SECTION_EXPR = f"array_position(array{tuple(ALL_TEXT_COLUMNS)}, text) AS section"
# Larger (wide) vocabularies use a shuffle join, because a broadcast would pass through the driver.
MAX_BROADCAST_TERMS = 2**17


@dataclass(frozen=True)
class TermCells:
    """The `numeric` columns of `products`, followed by their term `counts` times each IDF column of `vocabulary`."""

    products: DataFrame
    counts: DataFrame
    vocabulary: DataFrame
    numeric: tuple[str, ...]
    suffixes: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The column names of `table`."""
        return [
            "asin",
            "column",
            "section",
            *(f"value{suffix}" for suffix in self.suffixes),
        ]

    @property
    def is_wide(self) -> bool:
        """Whether the vocabulary is too large to broadcast."""
        return size_bound(self.vocabulary).rows > MAX_BROADCAST_TERMS

    @cached_property
    def table(self) -> DataFrame:
        """One row per cell, built with joins to support any number of cells per product."""
        product_keys = inherit_size_bound(self.products, self.products.select("asin"))
        term_counts = lookup(self.counts, product_keys, ["asin"])
        if not can_broadcast(product_keys):
            term_counts = stage(
                term_counts.select("asin", "text", "term", "term_count")
            )
        value_exprs = [
            f"term_count * idf{suffix} AS value{suffix}" for suffix in self.suffixes
        ]
        known_terms = tiered_lookup(
            term_counts, self.vocabulary, ["text", "term"], store=stage
        )
        term_cells = known_terms.selectExpr(
            "asin", self._column, SECTION_EXPR, *value_exprs
        )
        if not self.numeric:
            return term_cells
        numeric_cells = self.products.selectExpr(
            "asin", f"posexplode({self._numbers}) AS (column, value)"
        ).where("value > 0")
        return term_cells.union(
            numeric_cells.selectExpr(
                "asin", "column", "0", *["value"] * len(self.suffixes)
            )
        )

    def most_cells(self) -> int:
        """Return an upper bound on the number of cells per product."""
        return (
            self.counts.groupBy("asin").count().agg(F.max("count")).first()[0] or 0
        ) + len(self.numeric)

    def pack(
        self, add_shard_column: Callable[[DataFrame], DataFrame], partitions: int
    ) -> DataFrame:
        """Materialize one block per shard, storing each cell as a `count` of an `entry` (column, section, values)."""
        term_lists = collect_term_lists(
            self.counts.select("asin", "text", "term", "term_count").dropna(),
            "term_count",
        )
        products = self.products.where("asin IS NOT NULL").selectExpr(
            "asin", f"{self._numbers} AS numbers"
        )
        schema = f"{SCHEMA}, terms array<struct<text: string, term: string>>"
        count_blocks = per_shard(
            add_shard_column(term_lists),
            add_shard_column(products),
            partitions,
            _pack_term_counts,
            schema,
        )
        count_blocks = checkpoint(count_blocks.selectExpr("*", "int(key[0]) AS shard"))
        shard_terms = count_blocks.selectExpr(
            "shard", "posexplode(terms) AS (entry, own)"
        ).select("shard", "entry", "own.*")
        shard_terms = shard_terms.withColumn("term", expr(UNESCAPE_TERM_SQL))
        vocabulary = (
            self.vocabulary.hint("merge")
            if self.is_wide
            else broadcast_if_small(self.vocabulary)
        )
        known_terms = shard_terms.join(vocabulary, ["text", "term"]).selectExpr(
            "shard",
            "entry",
            self._column,
            SECTION_EXPR,
            *[f"idf{suffix} AS value{suffix}" for suffix in self.suffixes],
        )
        weighted = per_shard(
            count_blocks.drop("terms"),
            known_terms,
            partitions,
            _apply_idf_weights,
            SCHEMA,
        )
        packed = checkpoint(weighted.selectExpr("*", "int(key[0]) AS shard"))
        delete_staged_tables(count_blocks)
        return packed

    @property
    def _column(self) -> str:
        return f"term_index + {len(self.numeric)} AS column"

    @property
    def _numbers(self) -> str:
        value_exprs = ", ".join(f"double(`{name}`)" for name in self.numeric)
        return f"CAST(array({value_exprs}) AS array<double>)"


def _pack_term_counts(lists: pa.Table, products: pa.Table) -> pa.Table:
    """Pack a shard's term counts into one block, encoding each term as its index in the `terms` list."""
    terms_type = pa.list_(pa.struct({"text": pa.string(), "term": pa.string()}))
    if not len(products):
        return ARROW_SCHEMA.append(pa.field("terms", terms_type)).empty_table()
    asins = products["asin"].unique()
    lists = lists.filter(pc.is_in(lists["asin"], asins))
    lengths = pc.list_value_length(lists["term_count"]).to_numpy()
    texts = _dictionary_encode(lists["text"])
    words = _dictionary_encode(pc.list_flatten(pc.split_pattern(lists["terms"], " ")))
    num_texts = max(len(texts.dictionary), 1)
    cell_text_ids = np.repeat(_downcast(texts.indices.to_numpy()), lengths)
    pairs = pa.array(
        words.indices.to_numpy().astype(np.int64) * num_texts + cell_text_ids
    ).dictionary_encode()
    word_ids, text_ids = np.divmod(pairs.dictionary.to_numpy(), num_texts)
    terms = pa.StructArray.from_arrays(
        [texts.dictionary.take(text_ids), words.dictionary.take(word_ids)],
        ["text", "term"],
    )
    arrays = to_numpy_arrays(pa.table({"asin": asins})) | {
        "owner": np.repeat(
            _downcast(pc.index_in(lists["asin"], asins).to_numpy()), lengths
        ),
        "entry": _downcast(pairs.indices.to_numpy()),
        "count": _downcast(pc.list_flatten(lists["term_count"]).to_numpy()),
        "numbers": pc.list_flatten(products["numbers"])
        .to_numpy()
        .reshape(len(products), -1),
        "number_owner": pc.index_in(products["asin"], asins).to_numpy(),
    }
    block = pa.Table.from_batches([as_batch((products["shard"][0].as_py(),), arrays)])
    return block.append_column(
        "terms", pa.ListArray.from_arrays([0, len(terms)], terms).cast(terms_type)
    )


def _apply_idf_weights(stored: pa.Table, known: pa.Table) -> pa.Table:
    """Build a block of a shard's positive numeric values and `known` terms with IDFs, sorted by product and column."""
    key, shard = next(read_blocks(stored.to_batches()))
    terms = to_numpy_arrays(known.drop_columns("shard").sort_by("column"))
    num_numeric = shard["numbers"].shape[1]
    entry_map = np.full(int(shard["entry"].max(initial=0)) + 1, -1, np.int32)
    entry_map[terms.pop("entry")] = num_numeric + np.arange(len(known))
    numeric_entries = dict.fromkeys(terms, np.ones(num_numeric)) | {
        "column": np.arange(num_numeric),
        "section": np.zeros(num_numeric),
    }
    entry_arrays = {
        name: np.append(numeric_entries[name], array) for name, array in terms.items()
    }
    entry_arrays["section"] = entry_arrays["section"].astype(np.int8)
    is_known = entry_map[shard["entry"]] >= 0
    row_indices = shard["owner"][is_known]
    entries = entry_map[shard["entry"][is_known]]
    counts = shard["count"][is_known]
    if num_numeric:
        rows, columns = np.nonzero(shard["numbers"] > 0)
        row_indices = np.append(row_indices, shard["number_owner"][rows])
        entries = np.append(entries, columns)
        counts = np.append(counts, shard["numbers"][rows, columns])
    order = np.argsort(
        row_indices.astype(np.int64) * len(entry_arrays["column"]) + entries
    )
    lengths = np.bincount(row_indices, minlength=shard["number_owner"].max() + 1)
    cells = {
        "asin": shard["asin"],
        "lengths": lengths,
        "entry": _downcast(entries[order]),
        "count": counts[order],
    }
    return pa.Table.from_batches([as_batch(key, cells | entry_arrays)])


def _dictionary_encode(strings: pa.ChunkedArray) -> pa.DictionaryArray:
    return strings.dictionary_encode().combine_chunks()


def _downcast(numbers: np.ndarray) -> np.ndarray:
    """Downcast to the smallest dtype that fits if all values are non-negative integers."""
    downcast = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return downcast if (downcast == numbers).all() else numbers
