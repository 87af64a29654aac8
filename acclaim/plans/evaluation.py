"""Jobs that evaluate classifier performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from acclaim.learning.naive_bayes import GaussianNaiveBayes
from acclaim.learning.trees.shallow import entropy_tree
from acclaim.learning.trials import Trials
from acclaim.learning.voting import Ensemble
from acclaim.operators import metrics
from acclaim.plans import models
from acclaim.plans.classifiers import gaussian_nb
from acclaim.plans.dataset import Dataset, Source
from acclaim.runtime import checkpoint


def confusion_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the confusion matrix for naive Bayes on the holdout set."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(gaussian_nb(spark, source))
    )


def classification_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report per-class precision, recall and F1, their averages and accuracy for naive Bayes on the holdout set."""
    return metrics.classification_report(
        metrics.confusion_counts(gaussian_nb(spark, source))
    )


def probability_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate the probabilities predicted by naive Bayes on the training and holdout sets."""
    trial = Trials.holdout(
        Dataset.of(spark, source).examples(models.NAIVE_BAYES_FEATURES)
    )
    return metrics.probability_metrics(
        models.NAIVE_BAYES.fit(trial.train).transform(trial.rows), "subset"
    )


def train_test_error(spark: SparkSession, source: Source) -> DataFrame:
    """Compare training and holdout error for a decision tree and naive Bayes to check for overfitting."""
    features = models.WIDE_FEATURES
    ensemble = Ensemble(
        {"tree": entropy_tree(features, 3), "naive_bayes": GaussianNaiveBayes(features)}
    )
    trial = Trials.holdout(Dataset.of(spark, source).examples(features))
    error_cols = [
        metrics.error_rate(f"{name}_prediction").alias(f"{name}_error")
        for name in ensemble.members
    ]
    scored = ensemble.fit(trial.train).transform(trial.rows)
    return scored.groupBy("subset").agg(expr("count(*) AS example_count"), *error_cols)


def cross_validate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the mean and standard deviation of naive Bayes F1 with stratified ten-fold cross-validation."""
    folds = Trials.cross_validation(
        Dataset.of(spark, source).examples(models.NAIVE_BAYES_FEATURES), 10
    ).folds
    counts = checkpoint(
        metrics.confusion_counts(
            models.NAIVE_BAYES.fit(folds.train).transform(folds.test), "fold"
        )
    )
    summary = metrics.summarize_folds(counts).first()
    summary_cols = [
        lit(summary[name]).cast("double").alias(name) for name in ("mean_f1", "std_f1")
    ]
    return counts.select("fold", *metrics.OUTCOMES, "f1", *summary_cols)
