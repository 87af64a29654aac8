"""Maintain an up-to-date prediction for every unlabelled product as its reviews arrive."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from acclaim.learning.base import Learner, Model
from acclaim.learning.persistence import load_model
from acclaim.learning.storable import Storable
from acclaim.operators import features
from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.operators.sentiment import SentimentScorer
from acclaim.operators.totals import (
    ALL_TOTALS,
    PRODUCT_KEY,
    merge_totals,
    prepare_product_reviews,
    aggregate_product_totals,
)
from acclaim.runtime import checkpoint, create_local_df
from acclaim.scratch import scratch_scope
from acclaim.sources.growing_tables import KeyedTable
from acclaim.streaming.base import CheckpointedStream


@dataclass(frozen=True)
class TotalsClassifier(Storable):
    """A classifier that stores the timing ranges of its training split, so each product is scored independently."""

    model: Model
    features: tuple[str, ...]
    ranges: dict[str, float | None]

    @classmethod
    def train(
        cls,
        learner: Learner,
        feature_names: Sequence[str],
        totals: DataFrame,
        products: DataFrame,
    ) -> "TotalsClassifier":
        """Fit `learner` on the training split's totals. `feature_names` must not include a distinct count."""
        totals = checkpoint(totals.select(*PRODUCT_KEY, *ALL_TOTALS))
        ranges = features.timing_ranges(totals)
        features_df = features.feature_table(totals, products, feature_names, ranges)
        model = learner.fit(
            features.model_inputs(features_df).where("label IS NOT NULL")
        )
        return cls(model, tuple(feature_names), ranges.first().asDict())

    def predict(self, totals: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` to per-product totals."""
        schema = ", ".join(f"{name} double" for name in self.ranges)
        ranges = create_local_df(totals.sparkSession, [self.ranges.values()], schema)
        packed_totals = totals.selectExpr("*", "struct(*) AS totals")
        feature_exprs = [
            f"coalesce(double({name}), 0) AS {name}" for name in self.features
        ]
        inputs = features.derive_features(
            packed_totals, ["totals", *self.features], ranges
        ).selectExpr("asin", "totals", *feature_exprs)
        return self.model.transform(inputs).select(
            "totals.*", "probability", "prediction"
        )


@dataclass(frozen=True)
class PredictionStream(CheckpointedStream):
    """Scores the `products` outside the training split with the `TotalsClassifier` saved at `model_path`.

    Review scoring is itself an aggregation, so it runs per micro-batch, with running totals stored in the output table.
    Totals and predictions are committed together, and replayed batches are skipped.
    """

    scorer: SentimentScorer
    products: DataFrame
    model_path: str

    def table(self) -> DataFrame:
        return self._stored.read().select(
            "asin", "split", "review_rows", "probability", "prediction"
        )

    @property
    def _stored(self) -> KeyedTable:
        return KeyedTable(self.spark, self._table_path, tuple(PRODUCT_KEY))

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        classifier = load_model(self.spark, self.model_path)
        return stream_df.where("split != 'train'").writeStream.foreachBatch(
            partial(self._update, classifier)
        )

    @scratch_scope()
    def _update(
        self, classifier: TotalsClassifier, reviews: DataFrame, batch_id: int
    ) -> None:
        table = self._stored
        batch_name = f"batch.{batch_id}"
        if batch_name in table.batches():
            return
        scored = self.scorer.score(prepare_product_reviews(reviews), ALL_TEXT_COLUMNS)
        batch_totals = aggregate_product_totals(scored).join(
            self.products, PRODUCT_KEY, "left_semi"
        )
        table.upsert(
            classifier.predict(
                merge_totals(table.with_stored(checkpoint(batch_totals)), ALL_TOTALS)
            ),
            batch_name,
        )
