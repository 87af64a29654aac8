import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator

from acclaim.learning.estimators import Classifier
from acclaim.learning.naive_bayes import GaussianNaiveBayes
from acclaim.learning.text_features import TextPipeline
from acclaim.learning.trees.forest import Forest
from tests.made_up import to_sorted_pandas, examples


def test_learner_can_be_tuned_and_saved_in_mllib_pipeline(spark, tmp_path):
    x = np.random.default_rng(0).normal(size=(200, 2))
    df = examples(spark, x, (x.sum(axis=1) > 0).astype(int))
    classifier = Classifier(GaussianNaiveBayes(("x0",)))
    cross_validator = CrossValidator(
        estimator=Pipeline(
            stages=[
                SQLTransformer(statement="SELECT *, x0 + x1 AS total FROM __THIS__"),
                classifier,
            ]
        ),
        estimatorParamMaps=classifier.grid(features=[("x0",), ("total",)]),
        evaluator=MulticlassClassificationEvaluator(
            metricName="fMeasureByLabel", metricLabel=1.0
        ),
        numFolds=2,
    )
    cross_validator.fit(df).bestModel.save(f"{tmp_path}/best")
    scored = to_sorted_pandas(PipelineModel.load(f"{tmp_path}/best").transform(df))
    assert (scored.prediction == scored.label).mean() > 0.95


def test_text_weighting_and_classifier_can_be_saved_as_single_stage(spark, tmp_path):
    raw_text_expr = "if(label = 1, 'GEM', 'flaw') AS raw"
    df = spark.range(40).selectExpr(
        "string(id) AS asin", "int(id % 2) AS label", raw_text_expr
    )
    classifier = Classifier(
        TextPipeline(Forest.single_tree(1, "gini"), columns={"review": "clean"})
    )
    cleaner = SQLTransformer(
        statement="SELECT *, lower(raw) || ' song w' || asin AS clean FROM __THIS__"
    )
    Pipeline(stages=[cleaner, classifier]).fit(df.where("int(asin) < 30")).save(
        f"{tmp_path}/chain"
    )
    scored = to_sorted_pandas(
        PipelineModel.load(f"{tmp_path}/chain").transform(df.where("int(asin) >= 30"))
    )
    assert len(scored) == 10 and (scored.prediction == scored.label).all()
