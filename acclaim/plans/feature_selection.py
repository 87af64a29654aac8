"""Feature selection jobs: importance ranking and backward elimination."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from acclaim.learning import logistic
from acclaim.learning.naive_bayes import GaussianNaiveBayes
from acclaim.learning.selection import (
    Attempt,
    Features,
    eliminate_backwards,
    mean_scores,
)
from acclaim.learning.trees.forest import Forest
from acclaim.learning.trees.ranking import rank_by_stumps, rank_by_tree
from acclaim.learning.trials import Trials
from acclaim.operators.features import NUMERIC_FEATURES
from acclaim.plans.classifiers import SCORED_COLUMNS, score_holdout
from acclaim.plans.dataset import Dataset, Source
from acclaim.plans.models import WIDE_FEATURES
from acclaim.runtime import checkpoint, create_local_df, spread
from acclaim.sources.versions import publish


def tree_feature_ranking(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rank features by importance in a shallow tree, and publish predictions from a tree fit on the selected ones."""
    dataset = Dataset.of(spark, source)
    examples = dataset.examples(WIDE_FEATURES)
    ranking = rank_by_tree(Trials.tuning(examples, 10), WIDE_FEATURES, 3, "entropy")
    selected = {row.feature for row in ranking.collect() if row.selected}
    tree = Forest.single_tree(
        3, "entropy", [name for name in WIDE_FEATURES if name in selected]
    )
    predictions = score_holdout(tree, examples).select(*SCORED_COLUMNS)
    publish(
        predictions,
        dataset.workspace(output, "tree_feature_ranking/holdout_predictions"),
    )
    return ranking


def scaled_tree_feature_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all scaled features by importance in a depth-4 tree, and select the best by five-fold cross-validation."""
    return rank_by_tree(
        Trials.tuning(Dataset.of(spark, source).scaled_examples(), 5),
        NUMERIC_FEATURES,
        4,
        "entropy",
    )


def forest_feature_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank scaled features by importance in a 49-stump forest, and select the best by five-fold cross-validation."""
    return rank_by_stumps(
        Trials.tuning(Dataset.of(spark, source).scaled_examples(), 5),
        NUMERIC_FEATURES,
        49,
    )


def eliminate_by_f1(spark: SparkSession, source: Source) -> DataFrame:
    """Run backward elimination for naive Bayes while ten-fold cross-validated F1 on the training set improves."""
    return _eliminate_for_naive_bayes(
        Trials.tuning(Dataset.of(spark, source).examples(WIDE_FEATURES), 10).folds, "f1"
    )


def eliminate_by_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Run backward elimination for naive Bayes while holdout accuracy improves."""
    return _eliminate_for_naive_bayes(
        Trials.holdout(Dataset.of(spark, source).examples(WIDE_FEATURES)), "accuracy"
    )


def softmax_feature_elimination(spark: SparkSession, source: Source) -> DataFrame:
    """Run backward elimination for softmax regression on holdout accuracy, and report the outcome per feature."""
    trial = Trials.holdout(Dataset.of(spark, source).examples(WIDE_FEATURES))
    with logistic.shared_passes(trial.train, WIDE_FEATURES) as fit_models:
        models_by_subset: dict[frozenset, logistic.LogisticModel] = {}

        def score_subsets(subsets: list[Features]) -> list[float]:
            parent_model = models_by_subset.get(frozenset().union(*subsets))
            models = fit_models(
                [logistic.LogisticRegression.softmax(subset) for subset in subsets],
                near=parent_model,
            )
            models_by_subset.update(zip(map(frozenset, subsets), models))
            return mean_scores(
                logistic.score_together(models, trial.test), len(subsets), "accuracy"
            )

        attempts = eliminate_backwards(WIDE_FEATURES, score_subsets)
    schema = (
        "feature string, removed_round int, score_with double, score_without double"
    )
    return create_local_df(spark, _summarize_elimination(attempts), schema)


def _eliminate_for_naive_bayes(trials: Trials, metric: str) -> DataFrame:
    """Run backward elimination with one fit and one test pass per step, as all subsets reuse the class moments."""
    model = GaussianNaiveBayes(WIDE_FEATURES).fit(trials.train)
    test_df = checkpoint(spread(trials.test, "asin"))
    attempts = eliminate_backwards(
        WIDE_FEATURES,
        lambda subsets: mean_scores(
            model.score_subsets(test_df, subsets), len(subsets), metric
        ),
    )
    schema = (
        "round int, removed string, feature_count int, score double, accepted boolean"
    )
    return create_local_df(trials.rows.sparkSession, map(astuple, attempts), schema)


def _summarize_elimination(attempts: Sequence[Attempt]) -> list[tuple]:
    """Return each feature's removal step, if any, and the scores with and without it when it was last evaluated."""
    best_scores = [attempt.score for attempt in attempts if attempt.accepted]
    outcomes = dict.fromkeys(WIDE_FEATURES, (None, best_scores[-1], None))
    for attempt in attempts[1:]:
        if attempt.accepted or attempt.step == len(best_scores):
            removal_step = attempt.step if attempt.accepted else None
            outcomes[attempt.removed] = (
                removal_step,
                best_scores[attempt.step - 1],
                attempt.score,
            )
    return [(feature, *outcome) for feature, outcome in outcomes.items()]
