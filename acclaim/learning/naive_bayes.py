"""Gaussian naive Bayes. One aggregation computes the class moments for all trials, reusable for any feature subset."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acclaim.functions.numbers import sigmoid
from acclaim.learning.base import (
    Learner,
    Model,
    feature_array,
    row_weight,
    join_parameters,
    with_probability,
)
from acclaim.learning.storable import Storable

SMOOTHING = 1e-9


@dataclass(frozen=True)
class ClassMoments(Storable):
    """Total weight and per-feature mean and population variance for one class. A missing class has weight 0."""

    weight: float
    means: tuple[float, ...]
    variances: tuple[float, ...]


def compute_class_moments(
    df: DataFrame, features: Sequence[str]
) -> dict[int, tuple[ClassMoments, ClassMoments]]:
    """Compute the moments of class 0 and class 1 for each trial."""
    weight = row_weight(df)
    summary = Summarizer.metrics("mean", "variance").summary(
        array_to_vector(feature_array(features)), weight
    )
    class_stats = (
        df.groupBy("trial", "label")
        .agg(F.sum(weight), F.sum(weight * weight), summary)
        .collect()
    )
    zeros, moments = (0.0,) * len(features), {}
    for (
        trial,
        label,
        weight_sum,
        squared_weight_sum,
        (means, sample_variances),
    ) in class_stats:
        variances = sample_variances.toArray() * (
            1 - squared_weight_sum / weight_sum**2
        )
        moments[trial, label] = ClassMoments(
            weight_sum, tuple(means.toArray().tolist()), tuple(variances.tolist())
        )
    empty = ClassMoments(0.0, zeros, zeros)
    return {
        trial: (moments.get((trial, 0), empty), moments.get((trial, 1), empty))
        for trial, _ in sorted(moments)
    }


@dataclass(frozen=True)
class GaussianNaiveBayesModel(Model):
    """Predicts the posterior probability of class 1, using log odds to avoid underflow on extreme values."""

    features: tuple[str, ...]
    moments: dict[int, tuple[ClassMoments, ClassMoments]]

    by_trial = ("moments",)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.score_subsets(df, [self.features]).drop("candidate")

    def score_subsets(
        self, df: DataFrame, subsets: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Score each row once per feature subset, as if trained on that subset. `candidate` is the subset's index."""
        parameters = [
            (
                trial,
                index,
                *_log_odds_terms(class_moments, np.isin(self.features, subset)),
            )
            for trial, class_moments in self.moments.items()
            for index, subset in enumerate(subsets)
        ]
        prefixes = ("_mean0", "_mean1", "_scale0", "_scale1")
        param_cols = [
            "_offset",
            *(
                f"{prefix}_{i}"
                for prefix in prefixes
                for i in range(len(self.features))
            ),
        ]
        schema = "trial int, candidate int, " + ", ".join(
            f"{name} double NOT NULL" for name in param_cols
        )
        terms = [
            f"(pow(`{name}` - _mean0_{i}, 2) * _scale0_{i} - pow(`{name}` - _mean1_{i}, 2) * _scale1_{i})"
            for i, name in enumerate(self.features)
        ]
        log_odds = " + ".join(["_offset", *terms])
        return with_probability(
            join_parameters(df, parameters, schema), sigmoid(log_odds)
        ).selectExpr(f"* EXCEPT ({', '.join(param_cols)})")


def _log_odds_terms(
    class_moments: tuple[ClassMoments, ClassMoments], feature_mask: np.ndarray
) -> tuple:
    """Return the log-odds intercept, class means and squared-deviation coefficients (0 for unselected features)."""
    priors = np.array([moments.weight for moments in class_moments]) / sum(
        moments.weight for moments in class_moments
    )
    means = np.array([moments.means for moments in class_moments])
    variances = np.array([moments.variances for moments in class_moments])
    total_variances = priors @ variances + priors.prod() * (means[1] - means[0]) ** 2
    variances += SMOOTHING * (total_variances[feature_mask].max() or 1)
    prior_log_odds = (
        math.log(priors[1] / priors[0])
        if priors.all()
        else math.copysign(math.inf, priors[1] - priors[0])
    )
    offset = (
        prior_log_odds + np.log(variances[0] / variances[1])[feature_mask].sum() / 2
    )
    return (
        float(offset),
        *means.ravel().tolist(),
        *(feature_mask / (2 * variances)).ravel().tolist(),
    )


@dataclass(frozen=True)
class GaussianNaiveBayes(Learner):
    """Assumes independent Gaussian features. Adds `SMOOTHING` times the largest total variance to every variance."""

    features: tuple[str, ...]

    takes_weights = True

    def _fit(self, df: DataFrame) -> GaussianNaiveBayesModel:
        return GaussianNaiveBayesModel(
            self.features, compute_class_moments(df, self.features)
        )


@dataclass(frozen=True)
class MomentRuleModel(Model):
    """Adds the class scores `score_0` and `score_1`, `prediction` and `prediction_squared`. Ties resolve to class 1.

    `prediction_squared` divides the squared deviations by the square of the variance instead of the variance.
    """

    features: tuple[str, ...]
    moments: dict[int, tuple[ClassMoments, ClassMoments]]

    by_trial = ("moments",)

    def _transform(self, df: DataFrame) -> DataFrame:
        parameters = [
            (trial, *map(_to_sample_moments, class_moments))
            for trial, class_moments in self.moments.items()
        ]
        moments_type = (
            "struct<size: double, means: array<double>, variances: array<double>>"
        )
        joined_df = join_parameters(
            df,
            parameters,
            f"trial int, _class_0 {moments_type}, _class_1 {moments_type}",
        )

        def score_expr(label: int, power: int) -> str:
            mean = f"_class_{label}.means"
            variance = f"_class_{label}.variances"
            terms = [
                f"(ln(2 * pi() * {variance}[{i}]) + pow(`{name}` - {mean}[{i}], 2) / pow({variance}[{i}], {power})) / 2"
                for i, name in enumerate(self.features)
            ]
            return f"ln(_class_{label}.size) - ({' + '.join(terms)})"

        def prediction_expr(power: int) -> str:
            return f"if(_class_1.size = 0 OR {score_expr(0, power)} > {score_expr(1, power)}, 0, 1)"

        output_exprs = {
            "score_0": score_expr(0, 1),
            "score_1": score_expr(1, 1),
            "prediction": prediction_expr(1),
            "prediction_squared": prediction_expr(2),
        }
        scored_df = joined_df.withColumns(
            {name: F.expr(expr) for name, expr in output_exprs.items()}
        )
        return scored_df.drop("_class_0", "_class_1")


def _to_sample_moments(moments: ClassMoments) -> tuple:
    correction = moments.weight / (moments.weight - 1) if moments.weight > 1 else 0
    return (
        moments.weight,
        list(moments.means),
        [max(value * correction, SMOOTHING) for value in moments.variances],
    )


@dataclass(frozen=True)
class MomentRule(Learner):
    """Naive Bayes using class counts, means and sample variances, with variances floored at `SMOOTHING`."""

    features: tuple[str, ...]

    def _fit(self, df: DataFrame) -> MomentRuleModel:
        return MomentRuleModel(self.features, compute_class_moments(df, self.features))
