"""A compact shuffle format for term counts: one row per list of a document's terms, instead of one row per term.

A term count row is mostly keys and padding. Lists are built map-side, one Arrow batch at a time, so a long document
yields several lists of bounded length. The savings are largest when a product's counts are contiguous.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from acclaim.learning.shipping import returning_memory, ship_package

# Term lists are space-delimited, so spaces within a term are escaped, as are nulls.
_ESCAPE_TERM_SQL = (
    "coalesce(replace(replace(term, '%', '%25'), ' ', '%20'), '%') AS term"
)
UNESCAPE_TERM_SQL = "replace(replace(nullif(term, '%'), '%20', ' '), '%25', '%')"


def collect_term_lists(counts_df: DataFrame, *value_cols: str) -> DataFrame:
    """Return (asin, text, terms) plus an array per value column. Decode each `term` with `UNESCAPE_TERM_SQL`."""
    ship_package(counts_df.sparkSession)
    document_key = ["asin", "text"]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for batch in batches:
                grouped = pa.table(batch).group_by(document_key, use_threads=False)
                aggregated = grouped.aggregate(
                    [(name, "list") for name in ("term", *value_cols)]
                )
                terms = pc.binary_join(
                    aggregated["term_list"], pa.scalar(" ", batch["term"].type)
                )
                key_arrays, value_arrays = {
                    name: aggregated[name] for name in document_key
                }, {column: aggregated[f"{column}_list"] for column in value_cols}
                yield from pa.table(
                    key_arrays | {"terms": terms} | value_arrays
                ).to_batches()

    schema_df = counts_df.selectExpr(
        *document_key,
        "term AS terms",
        *[f"array({name}) AS {name}" for name in value_cols],
    )
    schema = ", ".join(map(" ".join, schema_df.dtypes))
    return counts_df.selectExpr(
        *document_key, _ESCAPE_TERM_SQL, *value_cols
    ).mapInArrow(aggregate_batches, schema)
