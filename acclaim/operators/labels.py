"""Late-arriving ground truth labels, used for evaluating predictions and for training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from acclaim.operators.metrics import OUTCOMES, confusion_counts
from acclaim.operators.totals import PRODUCT_KEY

# Name of the baseline model, which always predicts 1.
BASELINE = "baseline"

_VALID_LABEL_SQL = "if(awesomeness IN (0, 1), awesomeness, NULL)"


def label_totals(released_labels: DataFrame) -> DataFrame:
    """Compute the size and class balance of each split, by rows and by distinct products."""
    row_counts = released_labels.groupBy(*PRODUCT_KEY, "awesomeness").agg(
        expr("count(*) AS copies")
    )
    totals = row_counts.groupBy("split").agg(
        expr("sum(copies) AS row_count"),
        expr("coalesce(sum(copies * awesomeness), 0) AS label_sum"),
        expr("count(*) AS product_count"),
        expr("count_if(awesomeness = 1) AS positive_products"),
        expr("count_if(awesomeness = 0) AS negative_products"),
    )
    positive_share = expr(
        "try_divide(positive_products, positive_products + negative_products)"
    )
    return totals.withColumn("positive_share", positive_share)


def deduplicate_labels(released_labels: DataFrame) -> DataFrame:
    """Return distinct (split, asin, label) rows. Labels other than 0 and 1 become null."""
    return released_labels.selectExpr(
        *PRODUCT_KEY, f"{_VALID_LABEL_SQL} AS label"
    ).distinct()


def merge_labels(products: DataFrame, released_labels: DataFrame) -> DataFrame:
    """Update `products` with the released labels where available. The merge is idempotent."""
    merged = products.join(deduplicate_labels(released_labels), PRODUCT_KEY, "left")
    return merged.withColumn(
        "awesomeness", expr(f"coalesce(label, {_VALID_LABEL_SQL})")
    ).select(products.columns)


def evaluate_predictions(
    predictions: DataFrame, released_labels: DataFrame
) -> DataFrame:
    """Compute confusion counts per split, and the number of labelled products without a prediction."""
    joined = deduplicate_labels(released_labels).join(
        predictions.select(*PRODUCT_KEY, "prediction"), PRODUCT_KEY, "left"
    )
    return confusion_counts(joined, "split").selectExpr(
        "split",
        "labelled",
        "labelled - (tp + fp + fn + tn) AS unscored",
        *OUTCOMES,
        "accuracy",
        "f1",
    )


def join_scores_and_labels(
    products: DataFrame, scores: Mapping[str, DataFrame], released_labels: DataFrame
) -> DataFrame:
    """Return every product with its released `label` and each model's NAME_probability, null where missing.

    `judged` flags the products that have all of these, so that models can be compared on the same products.
    """
    joined = products.select("asin", "split").join(
        deduplicate_labels(released_labels), PRODUCT_KEY, "left"
    )
    probability_cols = [f"{name}_probability" for name in scores]
    for column, model_scores in zip(probability_cols, scores.values()):
        joined = joined.join(
            model_scores.selectExpr(*PRODUCT_KEY, f"probability AS {column}"),
            PRODUCT_KEY,
            "left",
        )
    all_present_sql = " AND ".join(
        f"{column} IS NOT NULL" for column in ("label", *probability_cols)
    )
    return joined.selectExpr(
        "asin", "split", "label", f"{all_present_sql} AS judged", *probability_cols
    )


def confusion_counts_by_model(
    scores_and_labels: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Compute confusion counts per `model`, including `BASELINE`, on the `judged` rows of `join_scores_and_labels`."""
    stack_args = [
        f"'{name}', int({name}_probability > 0.5)" for name in model_names
    ] + [f"'{BASELINE}', 1"]
    stack_sql = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (model, prediction)"
    )
    return confusion_counts(
        scores_and_labels.where("judged").selectExpr("label", stack_sql), "model"
    )
