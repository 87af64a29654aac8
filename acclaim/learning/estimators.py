"""Adapters that expose learners as `pyspark.ml` stages for use in `Pipeline` and `CrossValidator`."""

from collections.abc import Iterable
from dataclasses import replace
from itertools import product

from pyspark import ml
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from acclaim.learning.base import Learner, Model
from acclaim.learning.persistence import load_model, save_model


class ClassifierModel(ml.Model, MLReadable, MLWritable):
    """Pipeline stage that wraps a fitted model. Its output columns have the types that MLlib evaluators expect."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.transform(dataset).withColumn(
            "prediction", expr("double(prediction)")
        )
        if "margin" in scored_df.columns:
            return scored_df.withColumn(
                "rawPrediction", array_to_vector(expr("array(-margin, margin)"))
            )
        if "probability" in scored_df.columns:
            class_probabilities = array_to_vector(
                expr("array(1 - probability, probability)")
            )
            return scored_df.withColumns(
                {
                    "rawPrediction": class_probabilities,
                    "probability": class_probabilities,
                }
            )
        return scored_df

    def write(self) -> MLWriter:
        return _ClassifierModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class Classifier(ml.Estimator):
    """Estimator that fits a learner on `asin`, `label` and its feature columns (text columns for a `TextPipeline`)."""

    learner = Param(Params._dummy(), "learner", "the learner, with all its settings")

    def __init__(self, learner: Learner):
        super().__init__()
        self._set(learner=learner)

    def grid(self, **param_grid: Iterable) -> list[dict]:
        """Build a param map for every combination of the given hyperparameter values."""
        learner = self.getOrDefault(self.learner)
        return [
            {self.learner: replace(learner, **dict(zip(param_grid, values)))}
            for values in product(*param_grid.values())
        ]

    def _fit(self, dataset: DataFrame) -> ClassifierModel:
        return ClassifierModel(self.getOrDefault(self.learner).fit(dataset))


class _ClassifierModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_model(self.sparkSession, self.instance.model, f"{path}/model")


class _Reader(MLReader):
    def load(self, path: str) -> ClassifierModel:
        return ClassifierModel(load_model(self.sparkSession, f"{path}/model"))
