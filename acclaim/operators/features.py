"""Product feature definitions over per-product totals, and operators for building feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, NumericType

from acclaim.operators.scaling import min_max_scale, compute_min_max
from acclaim.operators.sentiment import SCORE_SCALES
from acclaim.operators.totals import PRODUCT_KEY
from acclaim.runtime import checkpoint

PRODUCT_COLUMNS = ("asin", "split", "awesomeness")

# All numeric features, in feature matrix column order.
NUMERIC_FEATURES = (
    "unique_reviewers",
    "mean_votes",
    "verified_share",
    "review_majority",
    "summary_majority",
    "review_compound",
    "summary_compound",
    "review_pos",
    "summary_pos",
    "review_neg",
    "summary_neg",
    "review_pos_neg_ratio",
    "summary_pos_neg_ratio",
    "summary_review_ratio",
    "image_share",
    "first_review_scaled",
    "max_votes",
    "mean_review_words",
    "review_count",
    "review_span_scaled",
    "mean_summary_words",
    "verified_count",
    "first_review_time",
)
BASE_FEATURES = (*NUMERIC_FEATURES[:15], "first_review_time")
EXTRA_FEATURES = NUMERIC_FEATURES[15:22]
ENSEMBLE_FEATURES = (
    "unique_reviewers",
    "verified_share",
    "review_pos",
    "review_neg",
    "summary_pos",
    "summary_neg",
    "review_compound",
    "summary_compound",
    "review_pos_neg_ratio",
    "summary_pos_neg_ratio",
    "summary_review_ratio",
    "first_review_scaled",
    "max_votes",
    "mean_review_words",
    "review_count",
    "review_span_scaled",
)
ACTIVITY_FEATURES = (
    "review_rows",
    "review_count",
    "unique_reviewers",
    "verified_count",
    "verified_share",
    "mean_votes",
    "max_votes",
    "image_share",
)

# Maps each timing feature to the name of its scaled column.
SCALED_TIMING_COLUMNS = {
    "first_review_time": "first_review_scaled",
    "review_span": "review_span_scaled",
}


def _mean_score_sql(prefix: str, score: str) -> str:
    return f"({prefix}_{score}_sum / ({SCORE_SCALES[score]} * review_rows))"


def _text_feature_expressions(prefix: str) -> dict[str, str]:
    return {
        **{
            f"{prefix}_{score}": _mean_score_sql(prefix, score)
            for score in SCORE_SCALES
        },
        f"{prefix}_pos_neg_ratio": f"({_mean_score_sql(prefix, 'pos')} + 1) / ({_mean_score_sql(prefix, 'neg')} + 1)",
        f"mean_{prefix}_words": f"{prefix}_word_sum / review_rows",
        f"positive_{prefix}_share": f"{prefix}_flag_sum / review_rows",
        f"{prefix}_majority": f"int(2 * {prefix}_flag_sum >= review_rows)",
        f"{prefix}_mean_high": f"int(round({_mean_score_sql(prefix, 'compound')}, 9) >= 0.5)",
    }


# Features not listed here are read directly from the totals.
FEATURE_EXPRESSIONS = {
    "verified_share": "try_divide(verified_count, verified_known)",
    "mean_votes": "vote_sum / review_rows",
    "image_share": "image_count / review_rows",
    "review_span": "try_subtract(last_review_time, first_review_time)",
    **_text_feature_expressions("review"),
    **_text_feature_expressions("summary"),
    "summary_review_ratio": (
        f"try_divide({_mean_score_sql('summary', 'compound')} + 1, {_mean_score_sql('review', 'compound')} + 1)"
    ),
}


def derive_features(
    totals: DataFrame, features: Sequence[str], ranges: DataFrame | None = None
) -> DataFrame:
    """Return the product key and the requested features, computed from per-product totals.

    Timing features are min-max scaled to 0-10 per split, or with the single-row `ranges` from `timing_ranges` if given.
    """
    if not set(features) & set(SCALED_TIMING_COLUMNS.values()):
        return totals.selectExpr(
            *PRODUCT_KEY,
            *[f"{FEATURE_EXPRESSIONS.get(name, name)} AS {name}" for name in features],
        )
    raw_features = [
        name
        for name in dict.fromkeys([*features, *SCALED_TIMING_COLUMNS])
        if name not in SCALED_TIMING_COLUMNS.values()
    ]
    unscaled = derive_features(totals, raw_features)
    group_cols = []
    if ranges is None:
        unscaled = checkpoint(unscaled)
        group_cols = ["split"]
        ranges = compute_min_max(unscaled, list(SCALED_TIMING_COLUMNS), group_cols)
    return min_max_scale(
        unscaled, ranges, SCALED_TIMING_COLUMNS, group_cols
    ).selectExpr(*PRODUCT_KEY, *features)


def timing_ranges(totals: DataFrame) -> DataFrame:
    """Return a single row with the min and max of the first review time and the review span."""
    return compute_min_max(
        derive_features(totals, list(SCALED_TIMING_COLUMNS)),
        list(SCALED_TIMING_COLUMNS),
    )


def feature_table(
    totals: DataFrame,
    products: DataFrame,
    features: Sequence[str],
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Return one row per reviewed product, with its label and features. Nulls are not imputed."""
    return (
        derive_features(totals, features, ranges)
        .join(products, PRODUCT_KEY)
        .selectExpr(*PRODUCT_COLUMNS, *features)
    )


def join_features(df: DataFrame, new_features: DataFrame) -> DataFrame:
    """Left join `new_features` on the product key, replacing columns of the same name. The row count is preserved."""
    new_cols = new_features.drop(*PRODUCT_KEY).columns
    base_df = df.drop(*new_cols)
    return base_df.join(new_features, PRODUCT_KEY, "left").select(
        *base_df.columns, *new_cols
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the numeric and boolean columns of a feature table, excluding the label."""
    numeric_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    return [name for name in numeric_cols if name not in PRODUCT_COLUMNS]


def with_label(products: DataFrame) -> DataFrame:
    """Add the training `label`: `awesomeness` if it is 0 or 1 and in the train split, otherwise null."""
    return products.withColumn(
        "label",
        expr("if(split = 'train' AND awesomeness IN (0, 1), awesomeness, NULL)"),
    )


def model_inputs(df: DataFrame) -> DataFrame:
    """Convert a feature table to classifier input: key, `label` and numeric columns as doubles, with 0 for nulls."""
    feature_exprs = [
        f"coalesce(double(`{name}`), 0) AS `{name}`" for name in numeric_columns(df)
    ]
    return with_label(df).selectExpr("asin", "split", "label", *feature_exprs)


def training_ranges(df: DataFrame) -> DataFrame:
    """Compute the min and max of every numeric column over the labelled training products."""
    return compute_min_max(
        with_label(df).where("label IS NOT NULL"), numeric_columns(df)
    )


def scale_model_inputs(df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return `model_inputs` with every feature scaled to 0-10 using `ranges`. Out-of-range values are not clipped."""
    return model_inputs(
        min_max_scale(df, ranges, {name: name for name in numeric_columns(df)})
    )


def unpivot_features(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot features to long format: `id_cols`, `position` (1-based), `feature` and `value`."""
    stack_args = ", ".join(
        f"{position}, '{name}', double(`{name}`)"
        for position, name in enumerate(features, 1)
    )
    return df.selectExpr(
        *id_cols, f"stack({len(features)}, {stack_args}) AS (position, feature, value)"
    )


def compute_class_stats(df: DataFrame) -> DataFrame:
    """Compute the class size and the count, mean and sample variance of non-null values, per class and feature."""
    labelled = with_label(df).where("label IS NOT NULL")
    return (
        unpivot_features(labelled, ["label"], numeric_columns(df))
        .groupBy("label", "feature")
        .agg(
            expr("count(*) AS product_count"),
            expr("count(value) AS value_count"),
            expr("avg(value) AS mean"),
            expr("var_samp(value) AS variance"),
        )
    )
