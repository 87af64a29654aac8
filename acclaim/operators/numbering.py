"""Consecutive row numbers for groups of any size. A plain window function would sort each group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from acclaim.runtime import checkpoint
from acclaim.sizes import size_of, record_size


def number_by_bucket(
    df: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add `output_col` with a 0-based row number within each group, ordered by `order_cols`.

    `bucket` must split the sort order into many contiguous ranges. Each bucket is numbered independently and offset
    by the sizes of the preceding buckets. `df` is scanned twice and its group keys must not be null.
    """
    return with_running_totals(
        df.withColumn("_bucket", bucket),
        {output_col: "1"},
        group_cols,
        "_bucket",
        order_cols,
    ).drop("_bucket")


def with_running_totals(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Like `number_by_bucket`, but add a running sum of each named SQL expression, excluding the current row."""
    bucket_keys = [*group_cols, bucket_col]
    bucket_window = Window.partitionBy(*group_cols).orderBy(bucket_col)
    row_window = (
        Window.partitionBy(bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket_sums = df.groupBy(bucket_keys).agg(
        *[F.sum(F.expr(expr)).alias(name) for name, expr in value_exprs.items()]
    )
    offsets = bucket_sums.select(
        *bucket_keys,
        *[
            (F.sum(name).over(bucket_window) - col(name)).alias(name)
            for name in value_exprs
        ],
    )
    running_totals = [
        (col(name) + F.sum(F.expr(expr)).over(row_window) - F.expr(expr)).alias(name)
        for name, expr in value_exprs.items()
    ]
    return df.join(offsets, bucket_keys).select(*df.columns, *running_totals)


def number_rows(df: DataFrame, output_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Add `output_col` with a global 0-based row number, ordered by `order_cols`, whose distribution may be unknown.

    A global sort produces balanced range partitions. Their boundaries come from a random sample, so the result is
    checkpointed before anything depends on them. Only one summary row per partition is collected to the driver.
    """
    id_exprs = (
        "spark_partition_id() AS _stretch",
        "monotonically_increasing_id() AS _id",
    )
    sorted_df = checkpoint(df.orderBy(*order_cols).selectExpr("*", *id_exprs))
    partition_stats = sorted(
        sorted_df.groupBy("_stretch")
        .agg(F.expr("min(_id)"), F.expr("count(*)"))
        .collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    rows_seen = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id], rows_seen = rows_seen - first_id, rows_seen + row_count
    row_number_sql = f"_id + array({', '.join(f'{offset}L' for offset in offsets)})[_stretch] AS `{output_col}`"
    return record_size(
        sorted_df.selectExpr("* EXCEPT (_stretch, _id)", row_number_sql),
        size_of(sorted_df),
    )
