"""Min-max scaling in two steps, so that ranges fitted on one table can be stored and applied to another."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from acclaim.functions.numbers import rescale
from acclaim.runtime import create_local_df

# Broadcast the ranges for up to this many groups; above that, use a shuffle join.
BROADCAST_GROUPS = 10_000


def compute_min_max(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute COLUMN_low and COLUMN_high for each column: one row per group, or a single row without `group_cols`."""
    bound_exprs = [
        f"double({agg_func}(`{column}`)) AS `{column}_{suffix}`"
        for column in columns
        for agg_func, suffix in (("min", "low"), ("max", "high"))
    ]
    return (
        df.groupBy(*group_cols).agg(*map(expr, bound_exprs))
        if group_cols
        else df.selectExpr(*bound_exprs)
    )


def min_max_scale(
    df: DataFrame,
    ranges_df: DataFrame,
    columns: Mapping[str, str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Scale values to the range 0-10. `columns` maps each input column to its output column."""
    range_rows = ranges_df.take(BROADCAST_GROUPS + 1)
    if not group_cols:
        bound_exprs = [
            f"try_cast('{bound}' AS double) AS `{name}`"
            for name, bound in range_rows[0].asDict().items()
        ]
        with_bounds_df = df.selectExpr("*", *bound_exprs)
    elif len(range_rows) <= BROADCAST_GROUPS:
        with_bounds_df = df.join(
            broadcast(
                create_local_df(df.sparkSession, range_rows, ranges_df.schema.toDDL())
            ),
            list(group_cols),
            "left",
        )
    else:
        with_bounds_df = df.join(ranges_df, list(group_cols), "left")
    scaled_cols = {
        output: rescale(column, f"{column}_low", f"{column}_high")
        for column, output in columns.items()
    }
    return with_bounds_df.withColumns(scaled_cols).drop(
        *ranges_df.drop(*group_cols).columns
    )
