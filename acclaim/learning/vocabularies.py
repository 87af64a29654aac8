"""Text classifiers with a separate vocabulary per group (e.g. category), fitted in shared passes over the data.

`TextPipeline` stores one vocabulary with a column per fold, which suits a few folds. Groups are numerous and use
different terms, so their vocabularies are stored in long format, each with term indices starting at 0. A group's model
then has one feature per term in its own vocabulary, and is identical to `TextPipeline` fitted on that group alone.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from acclaim.learning.base import ORIGINAL_KEY_COLUMN, Learner, Model, join_parameters
from acclaim.learning.sparse import SparseFeatures
from acclaim.learning.storable import Storable
from acclaim.learning.term_cells import SECTION_EXPR
from acclaim.learning.text_features import TermWeighting, TextModel
from acclaim.learning.trials import trial_sizes
from acclaim.operators import tfidf
from acclaim.operators.skew import lookup
from acclaim.runtime import checkpoint, stage
from acclaim.sizes import inherit_size_bound, size_of


@dataclass(frozen=True)
class Vocabularies(Storable):
    """A table of `terms` (trial, text, term, term_index, idf) and the vocabulary size of each trial."""

    terms: DataFrame
    sizes: dict[int, int]

    @classmethod
    def learn(cls, df: DataFrame, counts_df: DataFrame) -> "Vocabularies":
        """Fit each trial's vocabulary on all its terms. Terms are stored by trial, so each can be read separately."""
        terms_df = stage(
            tfidf.fit_vocabularies(counts_df, df, "trial").drop("document_count"),
            "trial",
        )
        return cls(terms_df, dict.fromkeys(trial_sizes(df), 0) | trial_sizes(terms_df))

    def features(self, counts_df: DataFrame) -> SparseFeatures:
        """Compute TF-IDF features from term counts, ignoring terms outside the vocabulary of their `trial`."""
        matched_df = lookup(counts_df, self.terms, ["trial", "text", "term"])
        entries_df = stage(
            matched_df.selectExpr(
                "asin",
                "term_index AS column",
                SECTION_EXPR,
                "term_count * idf AS value",
            )
        )
        return SparseFeatures(
            entries_df,
            max(self.sizes.values(), default=0),
            size_of(entries_df).rows,
            self.sizes,
        )


@dataclass(frozen=True)
class GroupVocabularyModel(Model):
    """The fitted `vocabularies` and `classifier` of all trials. `key` is the join key between rows and term counts."""

    key: tuple[str, ...]
    vocabularies: Vocabularies
    classifier: Model

    scores_in_place = False

    def of_trials(self, trial_mapping: Mapping[int, int]) -> Model:
        """Select and renumber trials. A single trial gives a plain `TextModel`, which joins counts on `asin` only."""
        all_terms_df = self.vocabularies.terms
        sizes = {
            new: self.vocabularies.sizes[old] for old, new in trial_mapping.items()
        }
        mapped_df = join_parameters(
            all_terms_df.where(col("trial").isin(*trial_mapping)),
            trial_mapping.items(),
            "trial int, new int",
        )
        terms_df = mapped_df.drop("trial").withColumnRenamed("new", "trial")
        classifier = self.classifier.of_trials(trial_mapping)
        if len(trial_mapping) > 1:
            return GroupVocabularyModel(
                self.key,
                Vocabularies(inherit_size_bound(all_terms_df, terms_df), sizes),
                classifier,
            )
        return TextModel(
            TermWeighting(
                inherit_size_bound(all_terms_df, terms_df.drop("trial")),
                sum(sizes.values()),
                (),
                {},
            ),
            classifier,
        )

    def _transform(self, df: DataFrame, counts_df: DataFrame) -> DataFrame:
        df, counts_df = _assign_unique_keys(df, counts_df, self.key)
        scored_df = self.classifier.transform(df, self.vocabularies.features(counts_df))
        return scored_df.withColumn("asin", col(ORIGINAL_KEY_COLUMN)).drop(
            ORIGINAL_KEY_COLUMN
        )


@dataclass(frozen=True)
class GroupVocabularyPipeline(Learner):
    """For `GroupedLearner`: fits each group's TF-IDF weights on all its rows, then `classifier` on the labelled rows.

    Rows and term counts are joined on the `key` columns, which must include `asin` and be non-null. This allows the
    same product to have different texts in different groups.
    """

    classifier: Learner
    key: tuple[str, ...] = ("asin",)

    takes_weights = True

    def _fit(self, df: DataFrame, counts_df: DataFrame) -> GroupVocabularyModel:
        df, counts_df = _assign_unique_keys(df, counts_df, self.key)
        vocabularies = Vocabularies.learn(df, counts_df)
        labelled_df = inherit_size_bound(df, df.where("label IS NOT NULL"))
        return GroupVocabularyModel(
            self.key,
            vocabularies,
            self.classifier.fit(labelled_df, vocabularies.features(counts_df)),
        )


def _assign_unique_keys(
    df: DataFrame, counts_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and their term counts, both with `trial` and with `asin` replaced by a unique composite key."""
    checkpointed_df = checkpoint(df)
    composite_key = concat_ws(
        "\0", *(col(name).cast("string") for name in ("trial", *join_keys))
    )
    keyed_counts_df = lookup(
        counts_df,
        inherit_size_bound(
            checkpointed_df, checkpointed_df.select("trial", *join_keys)
        ),
        join_keys,
    ).withColumn("asin", composite_key)
    return (
        inherit_size_bound(
            checkpointed_df,
            checkpointed_df.withColumns(
                {ORIGINAL_KEY_COLUMN: col("asin"), "asin": composite_key}
            ),
        ),
        keyed_counts_df,
    )
