"""Base classes and shared helpers for learners and models.

Input DataFrames have the key `asin`, a binary `label` (0 or 1), feature columns and an optional `trial` column.
Sparse features are passed as an additional table. A `weight` column is either applied or rejected, never silently
ignored. Rows whose trial has no training data are not scored.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from acclaim.functions.numbers import binarize
from acclaim.learning.shipping import ship_package
from acclaim.learning.storable import Storable
from acclaim.learning.trials import with_trial
from acclaim.runtime import create_local_df

ROW_KEY = ["trial", "asin"]
# Holds the original `asin` when the key has been extended to distinguish groups. Random sampling is keyed on it.
ORIGINAL_KEY_COLUMN = "_own_asin"


class Model(Storable, ABC):
    """Base class for fitted classifiers, holding one model per trial."""

    # Whether scoring only appends columns without a shuffle, so that several models can be chained cheaply.
    scores_in_place = True
    # Names of the fields that map each trial to its fitted state. Set only if they hold all of that state.
    by_trial = ()

    def transform(self, df: DataFrame, *tables) -> DataFrame:
        """Score each row with its trial's model, adding `prediction` and either `probability` (class 1) or `margin`."""
        ship_package(df.sparkSession)
        scored_df = self._transform(with_trial(df), *tables)
        return scored_df if "trial" in df.columns else scored_df.drop("trial")

    def without_folds(self) -> "Model":
        """Return the model to persist, dropping any large state that only the folds need."""
        return self

    def of_trials(self, trial_mapping: Mapping[int, int]) -> "Model":
        """Return a model with only the given trials, renumbered using the old-to-new `trial_mapping`."""
        if not self.by_trial:
            raise TypeError(
                f"{type(self).__name__} keeps its trials together and cannot be split."
            )
        fields = {
            name: {new: getattr(self, name)[old] for old, new in trial_mapping.items()}
            for name in self.by_trial
        }
        return replace(self, **fields)

    @abstractmethod
    def _transform(self, df: DataFrame, *tables) -> DataFrame: ...


class Learner(ABC):
    """Base class for learners, which hold a classifier's hyperparameters and fit a `Model`."""

    takes_weights = False

    def fit(self, df: DataFrame, *tables) -> Model:
        """Train one model per trial."""
        if "weight" in df.columns and not self.takes_weights:
            raise ValueError(f"{type(self).__name__} cannot train with row weights.")
        ship_package(df.sparkSession)
        return self._fit(with_trial(df), *tables)

    @abstractmethod
    def _fit(self, df: DataFrame, *tables) -> Model: ...


def require_both_classes(df: DataFrame) -> None:
    """Raise ValueError unless the DataFrame contains examples of both class 0 and class 1."""
    labels = sorted(
        row.label
        for row in df.where("label IN (0, 1)").select("label").distinct().collect()
    )
    if labels != [0, 1]:
        raise ValueError(
            f"Training needs labelled products of both classes 0 and 1, but found classes {labels}."
        )


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in features)})")


def row_weight(df: DataFrame) -> Column:
    """Return the `weight` column, defaulting to 1 if the DataFrame has none."""
    return (col("weight") if "weight" in df.columns else lit(1.0)).alias("weight")


def join_parameters(
    df: DataFrame, parameters: Iterable[Sequence], schema: str
) -> DataFrame:
    """Broadcast join parameters on `trial`. Their size depends on trials, candidates and features, not row count."""
    return df.join(
        broadcast(create_local_df(df.sparkSession, parameters, schema)), "trial"
    )


def with_probability(df: DataFrame, probability: Column) -> DataFrame:
    """Add `probability` and a `prediction` thresholded at 0.5. Ties resolve to class 0."""
    return df.withColumn("probability", probability).withColumn(
        "prediction", binarize("probability", 0.5)
    )


def with_margin(df: DataFrame, margin: Column) -> DataFrame:
    """Add `margin` and a `prediction` thresholded at 0. Ties resolve to class 0."""
    return df.withColumn("margin", margin).withColumn(
        "prediction", binarize("margin", 0)
    )
