"""Helpers for normalising document tables, computing row keys, and filtering or updating rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

from acclaim.operators.skew import lookup

_DIGEST_BYTES = 16


def filled(text: Column) -> Column:
    """Cast `text` to string, converting nulls to empty strings and replacing invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null `text` column."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), filled(docs["text"]).alias("text")
    )


def digest(*columns: Column) -> Column:
    """Return a 128-bit hash of the column values. Nulls are treated as empty strings."""
    concatenated = concat_ws(
        "\x00", *(coalesce(column.cast("string"), lit("")) for column in columns)
    )
    return substring(unhex(sha2(concatenated, 256)), 1, _DIGEST_BYTES)


def row_key(docs: DataFrame) -> Column:
    """Return the key for joining results back to documents. Rows share a key only if both id and text are equal."""
    return digest(docs["doc_id"].cast("long"), filled(docs["text"]))


def filter_by_keys(
    df: DataFrame, key: Column, staged_keys: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose key is in `staged_keys` (which must be distinct), or drop them with `how="anti"`.

    The keys are broadcast when small enough, which avoids shuffling the text.
    """
    return lookup(
        df.select(key.alias("key"), pack_row(df)), staged_keys.toDF("key"), ["key"], how
    ).select("row.*")


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns of `docs` into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(docs["*"]).alias("row")


def unpack_row(df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the `row` struct, updating `text` (and `n_chars`, if present) wherever `new_text` is not null."""
    row = col("row").withField("text", coalesce("new_text", "row.text"))
    row_schema = df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        new_length = length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(new_length, "row.n_chars"))
    return (
        df.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
