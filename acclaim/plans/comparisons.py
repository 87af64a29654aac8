"""Experiments that compare several classifiers on the same holdout set and cross-validation folds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from acclaim.learning.base import Learner
from acclaim.learning.naive_bayes import GaussianNaiveBayes
from acclaim.learning.trees.shallow import entropy_tree, random_forest
from acclaim.learning.trials import MAIN_TRIAL, Trials
from acclaim.learning.voting import Ensemble, mean_probability_expr
from acclaim.operators import metrics
from acclaim.operators.features import NUMERIC_FEATURES
from acclaim.plans import models
from acclaim.plans.classifiers import score_holdout
from acclaim.plans.dataset import Dataset, Source
from acclaim.plans.text_classifiers import term_features
from acclaim.runtime import checkpoint
from acclaim.sources.versions import publish

NUM_FOLDS = 10


def baseline_model_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare naive Bayes, a decision tree, a random forest, a kernel SVM and k-nearest neighbours."""
    members = {
        "naive_bayes": GaussianNaiveBayes(models.CORE_FEATURES),
        "tree": entropy_tree(models.SMALL_TREE_FEATURES, 3),
        "forest": models.FOREST,
        "svm": models.KERNEL_SVM,
        "knn": models.KNN,
    }
    examples = Dataset.of(spark, source).examples(
        [*models.CORE_FEATURES, "first_review_time"]
    )
    return _summarize_comparison(
        _counts(_score_trials(members, examples), list(members))
    )


def fusion_model_comparison(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compare four tuned classifiers and a soft-voting ensemble, and publish their per-class reports."""
    dataset = Dataset.of(spark, source)
    voters = models.build_numeric_ensemble(models.WIDE_FEATURES).members
    reported_models = {
        "naive_bayes": models.NAIVE_BAYES,
        "tree": models.TREE,
        "forest": voters["forest"],
        "softmax": models.SOFTMAX,
    }
    ensemble_only_models = {
        "wide_tree": voters["tree"],
        "wide_softmax": voters["softmax"],
    }
    scored = _score_trials(
        reported_models | ensemble_only_models, dataset.examples(models.WIDE_FEATURES)
    )
    counts = _counts(scored, list(reported_models), ["forest", *ensemble_only_models])
    return _summarize_comparison(
        counts, dataset.workspace(output, "fusion_class_report")
    )


def scaled_model_comparison(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Compare a random forest, a decision tree, their soft vote and logistic regression on all scaled features."""
    dataset = Dataset.of(spark, source)
    members = {
        "forest": random_forest(NUMERIC_FEATURES, trees=48, max_depth=1),
        "tree": entropy_tree(NUMERIC_FEATURES, 4),
        "logistic": models.LOGISTIC,
    }
    counts = _counts(
        _score_trials(members, dataset.scaled_examples()),
        list(members),
        ["forest", "tree"],
    )
    return _summarize_comparison(
        counts, dataset.workspace(output, "scaled_class_report")
    )


def text_model_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare per-class holdout metrics for four classifiers and a soft-voting ensemble trained on term weights."""
    members = {**models.TEXT_ENSEMBLE.members, "svm": models.TEXT_SVM}
    scored = score_holdout(Ensemble(members), *term_features(Dataset.of(spark, source)))
    return metrics.class_report(
        _counts(scored, list(members), list(models.TEXT_ENSEMBLE.members)), "model"
    )


def _score_trials(members: Mapping[str, Learner], examples: DataFrame) -> DataFrame:
    trials = Trials.cross_validation(examples, NUM_FOLDS)
    return Ensemble(members).fit(trials.train).transform(trials.test)


def _counts(
    scored: DataFrame, model_names: Sequence[str], voter_names: Sequence[str] = ()
) -> DataFrame:
    """Return confusion counts by model and trial, for each of `model_names` and the soft vote of `voter_names`."""
    prediction_exprs = [f"'{name}', {name}_prediction" for name in model_names]
    if voter_names:
        prediction_exprs.append(
            f"'vote', int({mean_probability_expr(*voter_names)} > 0.5)"
        )
    stack_expr = f"stack({len(prediction_exprs)}, {', '.join(prediction_exprs)}) AS (model, prediction)"
    unpivoted = scored.selectExpr("trial", "label", stack_expr)
    return checkpoint(metrics.confusion_counts(unpivoted, "model", "trial"))


def _summarize_comparison(
    counts: DataFrame, report_path: str | None = None
) -> DataFrame:
    holdout = counts.where(f"trial = {MAIN_TRIAL}")
    folds = counts.where(f"trial != {MAIN_TRIAL}")
    if report_path:
        publish(metrics.class_report(holdout, "model"), report_path)
    return holdout.join(
        metrics.summarize_folds(folds, "model"), "model", "left"
    ).selectExpr(
        "model",
        "labelled AS holdout_count",
        "tp + fn AS holdout_positives",
        *metrics.OUTCOMES,
        "accuracy",
        "mean_f1 AS cv_mean_f1",
        "std_f1 AS cv_std_f1",
    )
