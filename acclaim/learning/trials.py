"""Trials: multiple train/test splits of the same examples, represented in a single DataFrame."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from acclaim.operators.splitting import with_fit_folds, with_folds
from acclaim.runtime import checkpoint
from acclaim.sizes import inherit_size_bound

# The trial that trains on the whole fit subset and tests on the holdout set. Folds are trials 0, 1, 2 and so on.
MAIN_TRIAL = -1


def with_trial(df: DataFrame) -> DataFrame:
    """Add a `trial` column set to the main trial if the column is missing."""
    return (
        df
        if "trial" in df.columns
        else inherit_size_bound(df, df.withColumn("trial", lit(MAIN_TRIAL)))
    )


def trial_suffix(trial: int) -> str:
    """Return a trial's column name suffix, for wide tables with separate columns per trial."""
    return "_main" if trial == MAIN_TRIAL else f"_{trial}"


def trial_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty trial."""
    return dict(sorted(df.groupBy("trial").count().collect()))


@dataclass(frozen=True)
class Trials:
    """One row per trial and example, with `trial` and `training` columns. Per-trial copies are never materialized."""

    rows: DataFrame

    @classmethod
    def holdout(cls, examples_df: DataFrame) -> "Trials":
        """Create only the main trial."""
        return cls(
            inherit_size_bound(
                examples_df,
                with_trial(examples_df).withColumn("training", expr("subset = 'fit'")),
            )
        )

    @classmethod
    def cross_validation(cls, examples_df: DataFrame, num_folds: int) -> "Trials":
        """Create the main trial and stratified folds of all examples, for evaluating a final model configuration."""
        return cls._expand(with_folds(examples_df, num_folds), num_folds)

    @classmethod
    def tuning(cls, examples_df: DataFrame, num_folds: int) -> "Trials":
        """Create the main trial and stratified folds of the fit subset, so the holdout set cannot leak into tuning."""
        return cls._expand(with_fit_folds(examples_df, num_folds), num_folds)

    @classmethod
    def _expand(cls, folds_df: DataFrame, num_folds: int) -> "Trials":
        trial_col = expr(
            f"explode(sequence({MAIN_TRIAL}, if(fold IS NULL, {MAIN_TRIAL}, {num_folds - 1})))"
        )
        is_training = expr(f"if(trial = {MAIN_TRIAL}, subset = 'fit', trial != fold)")
        return cls(
            checkpoint(folds_df)
            .withColumn("trial", trial_col)
            .withColumn("training", is_training)
        )

    @property
    def train(self) -> DataFrame:
        """The training rows of each trial."""
        return inherit_size_bound(self.rows, self.rows.where("training"))

    @property
    def test(self) -> DataFrame:
        """The test rows of each trial."""
        return inherit_size_bound(self.rows, self.rows.where("NOT training"))

    @property
    def main(self) -> "Trials":
        """The main trial only."""
        return Trials(self.rows.where(f"trial = {MAIN_TRIAL}"))

    @property
    def folds(self) -> "Trials":
        """All trials except the main trial."""
        return Trials(self.rows.where(f"trial != {MAIN_TRIAL}"))
