"""Classification metrics for DataFrames with `label` and `prediction` columns. Class 1 is the positive class."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

EPSILON = 1e-7

# Maps each confusion matrix cell to its (label, prediction) pair.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def confusion_counts(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `labelled`, `tp`, `fp`, `fn`, `tn`, `accuracy` (null if nothing was scored) and class 1 `f1` per group."""
    outcome_aggs = [
        expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in OUTCOMES.items()
    ]
    counts = predictions.groupBy(*group_cols).agg(
        expr("count(label) AS labelled"), *outcome_aggs
    )
    return counts.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        f"{_safe_divide_sql('2 * tp', '2 * tp + fp + fn')} AS f1",
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Unpivot a `confusion_counts` row into four (label, prediction, product_count) rows, including zero counts."""
    stack_args = ", ".join(
        f"{label}, {prediction}, {name}"
        for name, (label, prediction) in OUTCOMES.items()
    )
    return counts.selectExpr(
        f"stack(4, {stack_args}) AS (label, prediction, product_count)"
    )


def class_report(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute per-class precision, recall and F1, as two rows per `confusion_counts` row. 0/0 is treated as 0."""
    per_label = counts.selectExpr(
        *group_cols,
        "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp) AS (label, support, predicted, correct)",
        "accuracy",
    )
    return per_label.selectExpr(
        "* EXCEPT (accuracy)",
        f"{_safe_divide_sql('correct', 'predicted')} AS precision",
        f"{_safe_divide_sql('correct', 'support')} AS recall",
        f"{_safe_divide_sql('2 * correct', 'predicted + support')} AS f1",
        "coalesce(accuracy, 0) AS accuracy",
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Expand a `confusion_counts` row into metrics for classes '0' and '1' and their 'macro' and 'weighted' averages."""
    scopes = class_report(counts).selectExpr(
        "*",
        "stack(3, string(label), 1L, 'macro', 1L, 'weighted', support) AS (scope, weight)",
    )
    averages = [
        expr(
            f"{_safe_divide_sql(f'sum(weight * {metric})', 'sum(weight)')} AS {metric}"
        )
        for metric in ("precision", "recall", "f1")
    ]
    return scopes.groupBy("scope").agg(
        *averages, expr("sum(support) AS support"), expr("max(accuracy) AS accuracy")
    )


def summarize_folds(fold_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the mean and population standard deviation of F1, and the mean accuracy, across folds."""
    return fold_counts.groupBy(*group_cols).agg(
        expr("avg(f1) AS mean_f1"),
        expr("stddev_pop(f1) AS std_f1"),
        expr("avg(accuracy) AS mean_accuracy"),
    )


def error_rate(prediction_col: str = "prediction", among: str = "true") -> Column:
    """Return an aggregate for the misclassification rate of rows matching the predicate `among`; null if none match."""
    return expr(f"avg(int(`{prediction_col}` != label)) FILTER (WHERE {among})")


def probability_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the log loss of `probability`, and accuracy, precision, recall and F1 at a threshold of 0.5.

    `EPSILON` guards against log(0) and division by zero.
    """
    true_class_prob_sql = f"least(greatest(if(label = 1, probability, 1 - probability), {EPSILON}), 1 - {EPSILON})"
    true_positives_sql = "count_if(label = 1 AND probability > 0.5)"
    metrics = predictions.groupBy(*group_cols).agg(
        expr("count(*) AS example_count"),
        expr(f"avg(-ln({true_class_prob_sql})) AS log_loss"),
        expr("avg(int(label = int(probability > 0.5))) AS accuracy"),
        expr(
            f"{true_positives_sql} / (count_if(probability > 0.5) + {EPSILON}) AS precision"
        ),
        expr(f"{true_positives_sql} / (count_if(label = 1) + {EPSILON}) AS recall"),
    )
    return metrics.withColumn(
        "f1", expr(f"2 * precision * recall / (precision + recall + {EPSILON})")
    )
