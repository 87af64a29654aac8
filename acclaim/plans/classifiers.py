"""Jobs that train a classifier on numeric features of the training (`fit`) subset and score the holdout set."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from acclaim.learning.base import Learner
from acclaim.learning.boosting import AdaBoost
from acclaim.learning.naive_bayes import MomentRule
from acclaim.learning.trials import Trials
from acclaim.learning.voting import Ensemble
from acclaim.operators import metrics
from acclaim.operators.splitting import with_fit_folds, with_folds
from acclaim.plans import models
from acclaim.plans.dataset import Dataset, Source
from acclaim.runtime import checkpoint
from acclaim.sources.versions import publish_all

SCORED_COLUMNS = ("asin", "label", "probability", "prediction")
MARGIN_OUTPUT_COLUMNS = ("asin", "label", "margin", "prediction")
LEAF_OUTPUT_COLUMNS = ("asin", "label", "subset", "leaf", "probability", "prediction")

# Approximate nearest neighbour search prunes candidates beyond this fraction of the search radius.
APPROX_SEARCH_EFFORT = 0.5


def holdout_split(spark: SparkSession, source: Source) -> DataFrame:
    """Split the labelled products 70/30 into training and holdout sets by hashing the product key."""
    return Dataset.of(spark, source).bare_examples()


def stratified_folds(spark: SparkSession, source: Source) -> DataFrame:
    """Assign all examples to ten stratified folds, and the training examples to five."""
    examples = Dataset.of(spark, source).bare_examples()
    fit_folds = with_fit_folds(examples, 5, "fit_fold").select("asin", "fit_fold")
    return (
        with_folds(examples, 10)
        .join(fit_folds, "asin")
        .select("asin", "label", "fold", "fit_fold")
    )


def moment_naive_bayes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify all examples with a naive Bayes rule built from class counts, means and sample variances."""
    examples = Dataset.of(spark, source).examples(models.CORE_FEATURES)
    scored = MomentRule(models.CORE_FEATURES).fit(examples).transform(examples)
    return scored.select(
        "asin", "label", "score_0", "score_1", "prediction", "prediction_squared"
    )


def gaussian_nb(spark: SparkSession, source: Source) -> DataFrame:
    """Score the holdout set with Gaussian naive Bayes on 11 features."""
    return _score_unscaled_holdout(spark, source, models.NAIVE_BAYES).select(
        *SCORED_COLUMNS
    )


def decision_tree(spark: SparkSession, source: Source) -> DataFrame:
    """Return each example's leaf and prediction from an entropy-based decision tree on five features."""
    trial = Trials.holdout(Dataset.of(spark, source).examples(models.TREE_FEATURES))
    return (
        models.TREE.fit(trial.train).transform(trial.rows).select(*LEAF_OUTPUT_COLUMNS)
    )


def random_forest(spark: SparkSession, source: Source) -> DataFrame:
    """Score the holdout set with a random forest of decision stumps on seven features."""
    return _score_unscaled_holdout(spark, source, models.FOREST).select(*SCORED_COLUMNS)


def logistic_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Score the holdout set with L2-regularised logistic regression on the scaled features."""
    return score_holdout(
        models.LOGISTIC, Dataset.of(spark, source).scaled_examples()
    ).select(*SCORED_COLUMNS)


def softmax_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Score the holdout set with two-class softmax regression (no intercept) on 18 unscaled features."""
    return _score_unscaled_holdout(spark, source, models.SOFTMAX).select(
        *SCORED_COLUMNS
    )


def rbf_svm(spark: SparkSession, source: Source) -> DataFrame:
    """Score the holdout set with an SVM that uses an approximate RBF kernel."""
    return _score_unscaled_holdout(spark, source, models.KERNEL_SVM).select(
        *MARGIN_OUTPUT_COLUMNS
    )


def knn_classify(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each holdout product by majority vote of its nine nearest training examples."""
    scored = _score_unscaled_holdout(spark, source, models.KNN)
    return scored.select(
        "asin",
        "label",
        "nearest_asin",
        "farthest_distance",
        "probability",
        "prediction",
    )


def approx_nearest_products(spark: SparkSession, source: Source) -> DataFrame:
    """Find nine approximate nearest training examples per holdout product, searching only nearby bounding boxes."""
    trial = Trials.holdout(Dataset.of(spark, source).examples(models.CORE_FEATURES))
    neighbours = models.KNN.fit(trial.train).neighbours(
        trial.test, APPROX_SEARCH_EFFORT
    )
    return neighbours.select(
        "asin", "rank", "neighbour_asin", "neighbour_label", "distance"
    )


def mlp_classify(spark: SparkSession, source: Source) -> DataFrame:
    """Score the holdout set with a multilayer perceptron (four hidden layers) on the scaled features."""
    return score_holdout(
        models.DEEP_NET, Dataset.of(spark, source).scaled_examples()
    ).select(*SCORED_COLUMNS)


def shallow_net_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train a shallow network on majority sentiment and verified share; publish its history and holdout reports."""
    dataset = Dataset.of(spark, source)
    trial = Trials.holdout(dataset.examples(models.SHALLOW_NET_FEATURES))
    model = models.SHALLOW_NET.fit(trial.train)
    scored = checkpoint(model.transform(trial.test))
    history = model.history_table(spark).drop("trial").coalesce(1)
    publish_all(
        dataset.workspace(output, "shallow_net"),
        history=history,
        **build_holdout_reports(scored),
    )
    feature_exprs = "int(review_majority) AS review_majority", "verified_share"
    return scored.selectExpr(
        "asin", "label", *feature_exprs, "probability", "prediction"
    )


def soft_vote(spark: SparkSession, source: Source) -> DataFrame:
    """Score the holdout set by averaging the probabilities of a forest, a decision tree and softmax regression."""
    ensemble = models.build_numeric_ensemble(models.WIDE_FEATURES)
    scored = score_holdout(
        ensemble, Dataset.of(spark, source).examples(models.WIDE_FEATURES)
    )
    probability_cols = [f"{name}_probability" for name in ensemble.members]
    return scored.select(
        "asin", "label", *probability_cols, "probability", "prediction"
    )


def adaboost_mixed(spark: SparkSession, source: Source) -> DataFrame:
    """Run AdaBoost over four different base learners and return each example's weight, vote and margin per round."""
    weighted = _fit_boosting_stages(spark, source).withColumn(
        "weight", expr("if(subset = 'fit', weight, NULL)")
    )
    stage_cols = "weight", "vote", "round_error", "alpha", "margin", "prediction"
    return weighted.select("asin", "round", "label", "subset", *stage_cols)


def boosting_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return the training and holdout error after each boosting round."""
    filters = {name: f"subset = '{name}'" for name in ("fit", "holdout")}
    return (
        _fit_boosting_stages(spark, source)
        .groupBy("round", "learner")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}_count")
                for name, condition in filters.items()
            ],
            expr("max(alpha) AS alpha"),
            *[
                metrics.error_rate(among=condition).alias(f"{name}_error")
                for name, condition in filters.items()
            ],
        )
    )


def weighted_classifiers(spark: SparkSession, source: Source) -> DataFrame:
    """Train each base learner with the sample weights from the first boosting round, and score all examples."""
    trial = Trials.holdout(Dataset.of(spark, source).examples(models.WIDE_FEATURES))
    members = models.BOOSTING.members
    first_stage = (
        AdaBoost(dict(islice(members.items(), 1))).fit(trial.train).stages(trial.rows)
    )
    weight_col = expr(
        "if(training, exp(if(vote = label, -alpha, alpha)), NULL) AS weight"
    )
    reweighted = checkpoint(first_stage.select(*trial.rows.columns, weight_col))
    # There are only two distinct weights, so computing the mean from their counts makes it independent of row order.
    counts = sorted(reweighted.where("training").groupBy("weight").count().collect())
    mean_weight = (
        sum(weight * count for weight, count in counts)
        / sum(count for _, count in counts)
        if counts
        else 1
    )
    weighted_trial = Trials(
        reweighted.withColumn("weight", col("weight") / mean_weight)
    )
    stack_args = ", ".join(
        f"'{name}', {name}_probability, {name}_prediction" for name in members
    )
    scored = Ensemble(members).fit(weighted_trial.train).transform(weighted_trial.rows)
    unpivoted = scored.selectExpr(
        "*", f"stack({len(members)}, {stack_args}) AS (model, probability, prediction)"
    )
    return unpivoted.select(
        "model", "asin", "label", "subset", "weight", "probability", "prediction"
    )


def score_holdout(learner: Learner, examples: DataFrame, *tables) -> DataFrame:
    """Fit the learner on the training set and score the holdout set."""
    trial = Trials.holdout(examples)
    return learner.fit(trial.train, *tables).transform(trial.test, *tables)


def build_holdout_reports(scored: DataFrame) -> dict[str, DataFrame]:
    """Return the confusion matrix and classification report for scored examples, keyed by output table name."""
    counts = checkpoint(metrics.confusion_counts(scored))
    return {
        "confusion_matrix": metrics.confusion_matrix(counts),
        "class_report": metrics.classification_report(counts),
    }


def _score_unscaled_holdout(
    spark: SparkSession, source: Source, learner: Learner
) -> DataFrame:
    return score_holdout(learner, Dataset.of(spark, source).examples(learner.features))


def _fit_boosting_stages(spark: SparkSession, source: Source) -> DataFrame:
    trial = Trials.holdout(Dataset.of(spark, source).examples(models.WIDE_FEATURES))
    return models.BOOSTING.fit(trial.train).stages(trial.rows)
