"""Ensembles of classifiers on the same rows, either compared side by side or combined by soft voting."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from acclaim.learning.base import ROW_KEY, Learner, Model, with_probability
from acclaim.runtime import parallel_map


@dataclass(frozen=True)
class PanelModel(Model):
    """Adds a NAME_prediction column for each ensemble member, and NAME_probability for probabilistic members."""

    members: dict[str, Model]

    def of_trials(self, trial_mapping: Mapping[int, int]) -> "PanelModel":
        return replace(
            self,
            members={
                name: model.of_trials(trial_mapping)
                for name, model in self.members.items()
            },
        )

    def _transform(self, df: DataFrame, *tables) -> DataFrame:
        def score_member(
            name: str, input_df: DataFrame, passthrough_columns: list[str]
        ) -> DataFrame:
            scored_df = self.members[name].transform(input_df, *tables)
            output_columns = [
                output
                for output in ("probability", "prediction")
                if output in scored_df.columns
            ]
            alias_exprs = [f"{output} AS {name}_{output}" for output in output_columns]
            return scored_df.selectExpr(
                *[f"`{column}`" for column in passthrough_columns], *alias_exprs
            )

        members_to_join = [
            name
            for name, model in self.members.items()
            if tables or not model.scores_in_place
        ]
        score_dfs = parallel_map(
            df.sparkSession,
            lambda name: score_member(name, df, ROW_KEY),
            members_to_join,
        )
        result_df = df
        for name in self.members:
            if name not in members_to_join:
                result_df = score_member(name, result_df, result_df.columns)
        for score_df in score_dfs:
            result_df = result_df.join(score_df, ROW_KEY, "left")
        return result_df


@dataclass(frozen=True)
class Ensemble(Learner):
    """Fits each named member once, in parallel."""

    members: Mapping[str, Learner]

    takes_weights = True

    def _fit(self, df: DataFrame, *tables) -> PanelModel:
        models = parallel_map(
            df.sparkSession,
            lambda learner: learner.fit(df, *tables),
            self.members.values(),
        )
        return PanelModel(dict(zip(self.members, models)))


def mean_probability_expr(*members: str) -> str:
    """Return a SQL expression for the mean probability (soft vote) of the given ensemble members."""
    return f"({' + '.join(f'{name}_probability' for name in members)}) / {len(members)}"


class SoftVoteModel(PanelModel):
    """Adds each member's NAME_probability, and their unweighted mean as `probability`."""

    def _transform(self, df: DataFrame, *tables) -> DataFrame:
        scored_df = (
            super()
            ._transform(df, *tables)
            .drop(*[f"{name}_prediction" for name in self.members])
        )
        return with_probability(scored_df, expr(mean_probability_expr(*self.members)))


class SoftVote(Ensemble):
    """An ensemble of probabilistic classifiers that predicts from their mean probability."""

    def _fit(self, df: DataFrame, *tables) -> SoftVoteModel:
        return SoftVoteModel(super()._fit(df, *tables).members)
