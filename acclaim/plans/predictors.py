"""Predictors saved by jobs: a model bundled with the preprocessing needed to score new products from raw reviews."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from acclaim.learning.base import Model
from acclaim.learning.storable import Storable
from acclaim.operators import features
from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.operators.totals import PRODUCT_KEY
from acclaim.plans.dataset import TRAIN_SPLIT, Dataset, filter_splits
from acclaim.runtime import checkpoint, run_concurrently

NON_TRAINING_FILTER = f"split != '{TRAIN_SPLIT}'"

_RANGE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Recipe(Storable):
    """Model input spec: numeric `features`, scaled by the training `ranges` if given, and term counts for `texts`."""

    features: tuple[str, ...] = ()
    ranges: DataFrame | None = None
    texts: tuple[str, ...] = ()

    @classmethod
    def scaled(cls, data: Dataset, texts: tuple[str, ...] = ()) -> "Recipe":
        """Create a recipe with all numeric features, scaled as in `Dataset.scaled_examples`."""
        return cls(features.NUMERIC_FEATURES, data.training_ranges, texts)

    def numeric_inputs(self, data: Dataset, splits: list[str]) -> DataFrame:
        """Return features for reviewed products. `out_of_range` counts scaled features outside the training range."""
        if self.ranges is None:
            return data.model_inputs(self.features, splits)
        scaled_df = features.scale_model_inputs(
            data.feature_table(self.features, splits), self.ranges
        )
        out_of_range_exprs = [
            f"int({name} NOT BETWEEN -{_RANGE_TOLERANCE} AND 10 + {_RANGE_TOLERANCE})"
            for name in self.features
        ]
        return checkpoint(
            scaled_df.withColumn("out_of_range", expr(" + ".join(out_of_range_exprs)))
        )


REVIEW_TERMS_RECIPE = Recipe(texts=("review",))


@dataclass(frozen=True)
class Predictor(Storable):
    """A `model`, its input `recipe`, and its `settings` and scores from hyperparameter search, if any."""

    model: Model
    recipe: Recipe
    settings: dict[str, object] = field(default_factory=dict)

    def score(self, data: Dataset) -> DataFrame:
        """Score every product outside the training split and add `has_reviews`. No training rows are read.

        Products without reviews have no numeric features, so they get null scores if the model requires any.
        """
        recipe = self.recipe
        products_df = data.products.where(NON_TRAINING_FILTER).select("asin", "split")
        splits = [row.split for row in products_df.select("split").distinct().collect()]
        inputs_df, term_counts_df = run_concurrently(
            data.spark,
            lambda: (
                recipe.numeric_inputs(data, splits) if recipe.features else products_df
            ),
            lambda: recipe.texts
            and data.term_counts(
                splits, {name: ALL_TEXT_COLUMNS[name] for name in recipe.texts}
            ),
        )
        if recipe.texts:
            scored_df = self.model.transform_and_count(inputs_df, term_counts_df)
        else:
            scored_df = self.model.transform(inputs_df)
        reviewed_df = (
            filter_splits(data.table("reviews"), splits)
            .selectExpr(*PRODUCT_KEY, "true AS has_reviews")
            .distinct()
        )
        flagged_df = products_df.join(reviewed_df, PRODUCT_KEY, "left").fillna(
            {"has_reviews": False}
        )
        return flagged_df.join(
            scored_df.drop("label", *recipe.features), PRODUCT_KEY, "left"
        )
