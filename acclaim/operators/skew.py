"""Skew-resistant joins for data where a few hot keys account for most of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType

from acclaim import runtime
from acclaim.runtime import checkpoint, can_broadcast
from acclaim.sizes import size_of

# Maximum number of keys to salt. Any other key holds less than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000
# Target number of rows per salt, which prevents a key from being split too finely.
ROWS_PER_SALT = 256
_SAMPLE_FRACTION = 1 / 32
_SALTS_PER_PARTITION = 4


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a narrow, materialized table, using a broadcast join if it fits and `salted_join` otherwise."""
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def tiered_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    store: Callable[[DataFrame], DataFrame] = lambda shuffled_df: shuffled_df,
) -> DataFrame:
    """Run an inner or left `lookup` where a small fraction of the keys covers most rows, as with terms in text.

    If `lookup_df` is too large to broadcast, its most frequent keys are still broadcast and only the remaining rows
    are shuffled. Those rows are passed through `store`, which can materialize them if the result is read more than
    once. `df` must be cheap to recompute.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    frequent_df = _select_frequent_entries(df, lookup_df, keys)
    if not size_of(frequent_df).rows or not can_broadcast(frequent_df):
        return store(salted_join(df, lookup_df, keys, how))
    infrequent_df = df.join(broadcast(frequent_df.select(*keys)), list(keys), "anti")
    return df.join(broadcast(frequent_df), list(keys)).unionByName(
        store(salted_join(infrequent_df, lookup_df, keys, how))
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run `df.join(table, keys, how)` with salting, for inner, left, semi or anti joins with few `table` rows per key.

    The rows of each hot key are distributed across many tasks, and its `table` rows are replicated to each of them.
    Hot keys are detected by sampling, which affects partitioning but never the result. Sampling rescans the key
    columns of `df`; if that is expensive, pass a materialized table with the same key distribution as `counted`.
    """
    hot_keys_df = _find_hot_keys(df if counted is None else counted, keys)
    if hot_keys_df is None:
        return df.join(table, list(keys), how)
    exploded_salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    replicated_df = (
        table.join(hot_keys_df, list(keys), "left")
        .withColumn("_salt", exploded_salts)
        .drop("_salts")
    )
    return (
        _assign_salts(df, hot_keys_df, keys, "_salt")
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def with_salt(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a salt column `name` that splits the rows of each hot key and is 0 for all other keys."""
    hot_keys_df = _find_hot_keys(df, keys)
    return (
        df.withColumn(name, lit(0).cast("long"))
        if hot_keys_df is None
        else _assign_salts(df, hot_keys_df, keys, name)
    )


def _select_frequent_entries(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all `lookup_df` rows for the most frequent keys in a sample of `df`, up to the broadcast row limit."""
    key_counts_df = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(expr("count(*) AS _uses"))
    )
    candidates_df = checkpoint(lookup_df.join(key_counts_df, list(keys)))
    remaining_capacity = runtime.BROADCAST_ROWS
    cutoff_frequency = 0
    for frequency, num_rows in sorted(
        candidates_df.groupBy("_uses").count().collect(), reverse=True
    ):
        remaining_capacity -= num_rows
        if remaining_capacity < 0:
            cutoff_frequency = frequency
            break
    return checkpoint(candidates_df.where(f"_uses > {cutoff_frequency}").drop("_uses"))


def _assign_salts(
    df: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Salt each row by hashing its values and partition ID, which also spreads duplicates and is stable on retry."""
    hash_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType | BinaryType)
    ]
    hashed_df = df.withColumn(
        name, xxhash64(spark_partition_id(), *(df[column] for column in hash_cols))
    )
    salt = pmod(name, coalesce("_salts", lit(1)))
    return (
        hashed_df.join(hot_keys_df, list(keys), "left")
        .withColumn(name, salt)
        .drop("_salts")
    )


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys and their salt counts, collected once so that both sides of a join use the same values."""
    spark = df.sparkSession
    max_salts = _SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts_df = (
        df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    num_salts = least(
        ceil(col("count") / _SAMPLE_FRACTION / ROWS_PER_SALT), lit(max_salts)
    )
    hot_keys_df = (
        key_counts_df.where(num_salts > 1)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_salts.alias("_salts"))
    )
    arrow_table = hot_keys_df.toArrow()
    return (
        broadcast(spark.createDataFrame(arrow_table, hot_keys_df.schema))
        if len(arrow_table)
        else None
    )
