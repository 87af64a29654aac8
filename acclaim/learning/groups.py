"""Train one model per value of a grouping column, such as category, in shared passes over the data.

Each group is mapped to a trial of the underlying learner. Spark jobs and query plans are therefore independent of
the number of groups, and large groups are split across as many blocks as needed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from acclaim.learning.base import Learner, Model
from acclaim.runtime import create_local_df

# All group models are held on the driver and broadcast together, so their number must be capped.
MAX_GROUPS = 4_096

Group = str | int | bool | None


@dataclass(frozen=True)
class GroupedModel(Model):
    """Scores each row with the model for its value of `column`. Rows from groups unseen in training are dropped.

    Trial n of `model` corresponds to `members[n]`, a (group, original trial) pair.
    """

    column: str
    members: tuple[tuple[Group, int], ...]
    model: Model

    scores_in_place = False

    @property
    def groups(self) -> list[Group]:
        """The distinct groups that have a trained model, in order."""
        return list(dict.fromkeys(group for group, _ in self.members))

    def of(self, group: Group) -> Model:
        """Extract one group's model. It holds no state from other groups and does not need the grouping column."""
        trial_mapping = {
            index: trial
            for index, (member_group, trial) in enumerate(self.members)
            if member_group == group
        }
        if not trial_mapping:
            raise KeyError(f"No model was trained for {self.column} {group!r}")
        return self.model.of_trials(trial_mapping)

    def _transform(self, df: DataFrame, *tables) -> DataFrame:
        scored_df = self.model.transform(
            _map_groups_to_trials(df, self.column, self.members), *tables
        )
        return scored_df.withColumn("trial", col("_own_trial")).drop("_own_trial")


@dataclass(frozen=True)
class GroupedLearner(Learner):
    """Fits `learner` independently for each value of `column`, including null.

    The same key may appear in several groups. If the input has trials, such as folds, each group gets one model
    per trial.
    """

    learner: Learner
    column: str

    takes_weights = True

    def _fit(self, df: DataFrame, *tables) -> GroupedModel:
        group_trials = (
            df.select(self.column, "trial")
            .distinct()
            .orderBy(self.column, "trial")
            .take(MAX_GROUPS + 1)
        )
        if len(group_trials) > MAX_GROUPS:
            raise ValueError(
                f"At most {MAX_GROUPS} models are trained together, but {self.column} asks for more."
            )
        members = tuple(map(tuple, group_trials))
        return GroupedModel(
            self.column,
            members,
            self.learner.fit(_map_groups_to_trials(df, self.column, members), *tables),
        )


def _map_groups_to_trials(
    df: DataFrame, column: str, members: tuple[tuple[Group, int], ...]
) -> DataFrame:
    """Inner join to `members`, setting `trial` to the member's index and keeping the original in `_own_trial`."""
    schema = f"_number int, _group {df.schema[column].dataType.simpleString()}, _own_trial int"
    lookup_df = create_local_df(
        df.sparkSession,
        [(index, *member) for index, member in enumerate(members)],
        schema,
    )
    joined_df = df.join(
        broadcast(lookup_df), expr(f"`{column}` <=> _group AND trial = _own_trial")
    )
    return joined_df.withColumn("trial", col("_number")).drop("_number", "_group")
