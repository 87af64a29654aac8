"""TF-IDF features for classifiers, and a pipeline that fits the vocabulary together with the classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acclaim.learning.base import Learner, Model
from acclaim.learning.sparse import SparseFeatures
from acclaim.learning.storable import Storable
from acclaim.learning.term_cells import SECTION_EXPR, TermCells
from acclaim.learning.trials import MAIN_TRIAL, trial_sizes, trial_suffix
from acclaim.operators import tfidf
from acclaim.operators.cleaning import ALL_TEXT_COLUMNS
from acclaim.operators.numbering import number_rows
from acclaim.operators.skew import tiered_lookup
from acclaim.runtime import checkpoint, stage
from acclaim.sizes import inherit_size_bound, size_bound, size_of


@dataclass(frozen=True)
class TermWeighting(Storable):
    """A fitted `vocabulary` (text, term, term_index, idf) of `size` terms.

    If non-empty, `trial_sizes` maps each trial to its vocabulary size, and each trial has its own IDF column, which is
    null for terms outside its vocabulary. The main trial's terms come first, so their indexes are independent of the
    other trials. In the feature vector, the `numeric` columns precede the terms and must be non-negative.
    """

    vocabulary: DataFrame
    size: int
    numeric: tuple[str, ...]
    trial_sizes: dict[int, int]

    @classmethod
    def learn(
        cls, counts: DataFrame, rows: DataFrame, numeric: Sequence[str] = ()
    ) -> "TermWeighting":
        """Fit a vocabulary on all terms of the products in `rows`."""
        terms = tfidf.fit_vocabulary(counts, rows.select("asin").distinct())
        vocabulary = tfidf.with_term_index(terms.drop("document_count"))
        return cls(vocabulary, size_of(vocabulary).rows, tuple(numeric), {})

    @classmethod
    def learn_per_trial(
        cls, counts: DataFrame, rows: DataFrame, numeric: Sequence[str] = ()
    ) -> "TermWeighting":
        """Fit one vocabulary per trial in a single pass, so that test rows cannot leak into a fold through the IDF."""
        trials = sorted({MAIN_TRIAL, *trial_sizes(rows)})
        documents = rows.groupBy("asin").agg(F.expr("collect_list(trial) AS trials"))
        trial_filters = {
            trial_suffix(trial): f"array_contains(trials, {trial})" for trial in trials
        }
        idf_columns = [f"idf{suffix}" for suffix in trial_filters]
        terms = tfidf.fit_vocabulary(counts, checkpoint(documents), trial_filters)
        terms = terms.selectExpr(
            "text",
            "term",
            *idf_columns,
            f"idf{trial_suffix(MAIN_TRIAL)} IS NULL AS later",
        )
        vocabulary = number_rows(terms, "term_index", ["later", "text", "term"]).drop(
            "later"
        )
        size, *vocabulary_sizes = vocabulary.selectExpr(
            *[f"count({name})" for name in ("*", *idf_columns)]
        ).first()
        return cls(
            vocabulary, size, tuple(numeric), dict(zip(trials, vocabulary_sizes))
        )

    def features(self, products: DataFrame, counts: DataFrame) -> SparseFeatures:
        """Return the numeric features and term weights of `products`, which must have one row per product."""
        suffixes = tuple(map(trial_suffix, self.trial_sizes)) or ("",)
        num_numeric = len(self.numeric)
        cells = TermCells(products, counts, self.vocabulary, self.numeric, suffixes)
        size = size_bound(counts).rows + size_bound(
            inherit_size_bound(products, products.select("asin"))
        ).rows * (num_numeric + 1)
        widths = {
            trial: num_numeric + num_terms
            for trial, num_terms in self.trial_sizes.items()
        }
        return SparseFeatures(cells, num_numeric + self.size, size, widths)

    def with_term_counts(
        self, rows: DataFrame, counts: DataFrame, features: SparseFeatures | None = None
    ) -> DataFrame:
        """Add distinct term counts per product: `known_terms`, `{text}_terms` per text field, and `unknown_terms`.

        Passing the rows' `features` avoids rejoining a wide vocabulary, as their cells already list the known terms.
        """
        if features is not None and features.cells.is_wide and features.whole_in_blocks:
            known_counts = (
                features.section_sizes()
                .where("section > 0")
                .selectExpr("asin", "section", "count", "0")
            )
            partial_counts = counts.selectExpr(
                "asin", SECTION_EXPR, "0 AS known", "1 AS seen"
            ).union(known_counts)
        else:
            joined = tiered_lookup(counts, self.vocabulary, ["text", "term"], "left")
            partial_counts = joined.selectExpr(
                "asin", SECTION_EXPR, "int(idf IS NOT NULL) AS known", "1 AS seen"
            )
        count_exprs = {"known_terms": "known", "unknown_terms": "seen - known"}
        count_exprs |= {
            f"{text}_terms": f"if(section = {section}, known, 0)"
            for section, text in enumerate(ALL_TEXT_COLUMNS, 1)
        }
        totals = partial_counts.groupBy("asin").agg(
            *[F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()]
        )
        return rows.join(totals, "asin", "left").fillna(0, list(count_exprs))

    def without_folds(self) -> "TermWeighting":
        """Keep only the main trial's terms, preserving their indexes."""
        if not self.trial_sizes:
            return self
        main_terms = self.vocabulary.selectExpr(
            "text", "term", "term_index", f"idf{trial_suffix(MAIN_TRIAL)} AS idf"
        )
        return replace(
            self,
            vocabulary=inherit_size_bound(
                self.vocabulary, main_terms.where("idf IS NOT NULL")
            ),
            trial_sizes={},
        )


@dataclass(frozen=True)
class TextModel(Model):
    """A fitted vocabulary and classifier that score rows from their term counts or text `columns`."""

    weighting: TermWeighting
    classifier: Model
    columns: dict[str, str] = field(default_factory=dict)

    scores_in_place = False

    def features(
        self, rows: DataFrame, counts: DataFrame | None = None
    ) -> SparseFeatures:
        """Return the classifier's input features for `rows`."""
        return self.weighting.features(
            _select_distinct_products(rows, self.weighting),
            _counts(rows, counts, self.columns),
        )

    def transform_and_count(self, rows: DataFrame, counts: DataFrame) -> DataFrame:
        """Score `rows` and add the `TermWeighting.with_term_counts` columns, computing the features only once."""
        features = self.features(rows, counts)
        return self.weighting.with_term_counts(
            self.classifier.transform(rows, features), counts, features
        )

    def _transform(self, rows: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        return self.classifier.transform(rows, self.features(rows, counts))

    def without_folds(self) -> "TextModel":
        return replace(
            self,
            weighting=self.weighting.without_folds(),
            classifier=self.classifier.without_folds(),
        )


@dataclass(frozen=True)
class TextPipeline(Learner):
    """Fits each trial's TF-IDF weights on all its rows, then fits a sparse-feature `classifier` on the labelled rows.

    Terms come from a term count table passed with the rows. Alternatively, `columns` names the rows' cleaned text
    columns, e.g. `{"review": "joined_reviews"}`, which allows use as a stage in a `pyspark.ml` pipeline.
    """

    classifier: Learner
    numeric: tuple[str, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)

    takes_weights = True

    def _fit(self, rows: DataFrame, counts: DataFrame | None = None) -> TextModel:
        counts = _counts(rows, counts, self.columns)
        labelled = inherit_size_bound(rows, rows.where("label IS NOT NULL"))
        fit_weighting = (
            TermWeighting.learn
            if rows.where(f"trial != {MAIN_TRIAL}").isEmpty()
            else TermWeighting.learn_per_trial
        )
        weighting = fit_weighting(counts, rows, self.numeric)
        features = weighting.features(
            _select_distinct_products(labelled, weighting), counts
        )
        return TextModel(
            weighting, self.classifier.fit(labelled, features), dict(self.columns)
        )


def _select_distinct_products(rows: DataFrame, weighting: TermWeighting) -> DataFrame:
    return inherit_size_bound(rows, rows.select("asin", *weighting.numeric).distinct())


def _counts(
    rows: DataFrame, counts: DataFrame | None, columns: Mapping[str, str]
) -> DataFrame:
    if counts is not None:
        return counts
    if not columns or not columns.keys() <= ALL_TEXT_COLUMNS.keys():
        raise ValueError(
            f"Pass term counts, or name the columns that hold any of the texts {list(ALL_TEXT_COLUMNS)}."
        )
    return stage(tfidf.count_cleaned_terms(rows.dropDuplicates(["asin"]), columns))
