"""Jobs that train one sentiment or text ensemble per category, directly from the raw files of all categories."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    substring_index,
)

from acclaim.learning.groups import GroupedModel, GroupedLearner
from acclaim.learning.persistence import save_model
from acclaim.learning.vocabularies import GroupVocabularyPipeline
from acclaim.operators import features, tfidf
from acclaim.operators.cleaning import ALL_TEXT_COLUMNS, REVIEW_TEXT_COLUMNS
from acclaim.operators.features import ENSEMBLE_FEATURES
from acclaim.operators.skew import lookup
from acclaim.operators.totals import (
    prepare_product_reviews,
    aggregate_product_totals,
    with_unique_reviewers,
)
from acclaim.plans import ingest, models
from acclaim.plans.dataset import Dataset, Source
from acclaim.plans.predictors import (
    NON_TRAINING_FILTER,
    REVIEW_TERMS_RECIPE,
    Predictor,
    Recipe,
)
from acclaim.runtime import checkpoint, parallel_map, run_concurrently, spread, stage
from acclaim.scratch import scratch_scope
from acclaim.sources.versions import publish

_KEY_COLUMNS = ["category", "split", "asin"]
_SCORE_COLUMNS = (
    "forest_probability",
    "tree_probability",
    "softmax_probability",
    "probability",
    "prediction",
)
_TEXT_SCORE_COLUMNS = (
    "forest_probability",
    "tree_probability",
    "logistic_probability",
    "probability",
    "prediction",
)
_HAS_BOTH_CLASSES_SQL = "positives BETWEEN 1 AND training_count - 1"


@scratch_scope()
def category_ensembles_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train and save a sentiment ensemble for each category in the raw files, and predict all its test splits.

    Every pass processes all categories, so the number of Spark jobs does not grow with the number of categories.
    Rejected records are quarantined. A category whose training data is missing a class is listed in the `untrained`
    output, and its products get no prediction.
    """
    dataset = Dataset.of(spark, source)
    folder = dataset.workspace(output, "category_ensembles")
    inputs_df = _build_model_inputs(dataset, *_ingest_categories(dataset, folder))
    reviewed_df = inputs_df.where("review_rows > 0")
    training_filter = "label IS NOT NULL AND review_rows > 0"
    category_counts_df = _count_training_rows(inputs_df, training_filter, folder)
    train_df = lookup(
        reviewed_df.where(training_filter), category_counts_df, ["category"]
    ).where(_HAS_BOTH_CLASSES_SQL)
    model = GroupedLearner(
        models.build_numeric_ensemble(ENSEMBLE_FEATURES), "category"
    ).fit(train_df)
    _save_category_models(spark, model, Recipe(ENSEMBLE_FEATURES), folder)
    scores_df = model.transform(reviewed_df.where(NON_TRAINING_FILTER)).select(
        *_KEY_COLUMNS, *_SCORE_COLUMNS
    )
    test_df = lookup(
        inputs_df.where(NON_TRAINING_FILTER), category_counts_df, ["category"]
    )
    return _publish_predictions(
        test_df.select(*_KEY_COLUMNS, "training_count", "review_rows"),
        scores_df,
        folder,
    )


@scratch_scope()
def category_text_ensembles_job(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Train and save a TF-IDF ensemble for each category in the raw files, and predict all its test splits.

    Each category has its own vocabulary, and a product without reviews is treated as an empty document. All categories
    share the training and scoring passes; only saving runs Spark jobs per category. Rejected records and categories
    missing a class are handled as in `category_ensembles_job`.
    """
    dataset = Dataset.of(spark, source)
    folder = dataset.workspace(output, "category_text_ensembles")
    reviews, products = _ingest_categories(dataset, folder)
    counts_df = tfidf.term_counts(
        _with_review_id(reviews),
        _encode_category_in_split(products),
        dataset.cleaner,
        REVIEW_TEXT_COLUMNS,
    )
    counts_df, labels_df = stage(
        _decode_category_from_split(counts_df)
    ), features.with_label(products).select(*_KEY_COLUMNS, "label")
    inputs_df = lookup(
        labels_df,
        _count_training_rows(labels_df, "label IS NOT NULL", folder),
        ["category"],
    )
    learner = GroupedLearner(
        GroupVocabularyPipeline(models.TEXT_ENSEMBLE, tuple(_KEY_COLUMNS)), "category"
    )
    test_df = inputs_df.where(NON_TRAINING_FILTER)
    model = learner.fit(
        inputs_df.where(f"NOT {NON_TRAINING_FILTER} AND {_HAS_BOTH_CLASSES_SQL}"),
        counts_df,
    )
    scores_df, _ = run_concurrently(
        spark,
        lambda: model.transform(test_df, counts_df),
        lambda: _save_category_models(spark, model, REVIEW_TERMS_RECIPE, folder),
    )
    return _publish_predictions(
        test_df.select(*_KEY_COLUMNS, "training_count"),
        scores_df.select(*_KEY_COLUMNS, *_TEXT_SCORE_COLUMNS),
        folder,
    )


def _ingest_categories(dataset: Dataset, folder: str) -> list[DataFrame]:
    """Ingest the raw files of all categories and return the valid reviews and products."""
    return run_concurrently(
        dataset.spark,
        lambda: ingest.ingest_review_files(dataset.spark, dataset, folder),
        lambda: ingest.ingest_product_files(dataset.spark, dataset, folder),
    )


def _count_training_rows(df: DataFrame, training_filter: str, folder: str) -> DataFrame:
    """Count the rows matching `training_filter` per category, and publish categories missing a class to `untrained`."""
    count_exprs = (
        f"count_if({training_filter}) AS training_count",
        f"count_if({training_filter} AND label = 1) AS positives",
    )
    category_counts_df = checkpoint(df.groupBy("category").agg(*map(expr, count_exprs)))
    publish(
        category_counts_df.where(f"NOT {_HAS_BOTH_CLASSES_SQL}"), f"{folder}/untrained"
    )
    return category_counts_df


def _save_category_models(
    spark: SparkSession, model: GroupedModel, recipe: Recipe, folder: str
) -> None:
    def save_category_model(category: str) -> None:
        save_model(
            spark,
            Predictor(model.of(category), recipe),
            f"{folder}/models/category-{quote(category, safe='')}",
        )

    parallel_map(spark, save_category_model, model.groups)


def _publish_predictions(
    test_df: DataFrame, scores_df: DataFrame, folder: str
) -> DataFrame:
    return publish(
        test_df.join(scores_df, _KEY_COLUMNS, "left"),
        f"{folder}/predictions",
        "json",
        partition_by=_KEY_COLUMNS[:2],
    )


def _encode_category_in_split(df: DataFrame) -> DataFrame:
    """Prefix `split` with the category, so that a single pass can process all categories as separate splits."""
    return df.withColumn("split", expr("category || '/' || split")).drop("category")


def _decode_category_from_split(df: DataFrame) -> DataFrame:
    """Restore the `category` and `split` columns combined by `_encode_category_in_split`."""
    decoded_cols = {
        "category": substring_index("split", "/", 1),
        "split": substring_index("split", "/", -1),
    }
    return df.withColumns(decoded_cols)


def _with_review_id(reviews: DataFrame) -> DataFrame:
    """Stage the reviews of all categories as one table with a `review_id`, in enough partitions for text processing."""
    with_id_df = _encode_category_in_split(reviews).withColumn(
        "review_id", monotonically_increasing_id()
    )
    return spread(stage(with_id_df.drop("file_path", "record_no")), "review_id")


def _build_model_inputs(
    dataset: Dataset, reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Build and stage a table of every product with its `label`, `review_rows` and features."""
    staged_reviews_df = _with_review_id(reviews)
    totals_df = with_unique_reviewers(
        aggregate_product_totals(
            dataset.scorer.score(
                prepare_product_reviews(staged_reviews_df), ALL_TEXT_COLUMNS
            )
        ),
        staged_reviews_df,
    )
    features_df = _decode_category_from_split(
        features.derive_features(totals_df, [*ENSEMBLE_FEATURES, "review_rows"])
    )
    joined_df = (
        features.with_label(products)
        .join(features_df, _KEY_COLUMNS, "left")
        .fillna(0, ["review_rows", *ENSEMBLE_FEATURES])
    )
    feature_cols = [col(name).cast("double") for name in ENSEMBLE_FEATURES]
    return stage(joined_df.select(*_KEY_COLUMNS, "label", "review_rows", *feature_cols))
