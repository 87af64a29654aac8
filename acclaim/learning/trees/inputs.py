"""Feature binning for tree models: converts rows into blocks with feature values replaced by bin indices."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, count, expr, sort_array

from acclaim.learning.base import ORIGINAL_KEY_COLUMN, feature_array, join_parameters
from acclaim.learning.blocks import Arrays, Blocks, Layout, to_numpy_arrays
from acclaim.learning.sparse import SparseFeatures
from acclaim.learning.storable import Storable
from acclaim.learning.trees.matrices import (
    DENSE_BINS,
    DenseMatrix,
    Matrix,
    SparseMatrix,
)
from acclaim.learning.trees.rules import ForestConfig

# Steps per power of two in the logarithmic grid used to aggregate dense features before computing quantiles.
GRID_STEPS = 64
# Row weights are quantized to integer multiples of (max weight / WEIGHT_UNITS) so that sums are order-independent.
WEIGHT_UNITS = 2**24


@dataclass(frozen=True)
class TrainingSet:
    """Training blocks with per-row `label`, `hash`, `cells` and optional `weight`.

    The `cells` field is the maximum number of stored values in any trial. `giants` is set if any row is too large for
    one block; it returns those rows split into parts, each of which includes the given split columns.
    """

    blocks: Blocks
    layout: Layout
    cells: int
    giants: Callable[[DataFrame], Blocks] | None = None


class Binning(Storable, ABC):
    """Strategy for discretizing features into bins."""

    is_sparse = False

    @abstractmethod
    def matrix(self, trial: int, arrays: Arrays, config: ForestConfig) -> Matrix:
        """Return the feature matrix for one block of a trial."""

    @abstractmethod
    def most_entries(
        self, trial: int, cells: np.ndarray, config: ForestConfig
    ) -> float:
        """Estimate the maximum number of histogram entries, given each node's number of stored values in `cells`."""

    @abstractmethod
    def scoring_blocks(
        self,
        df: DataFrame,
        get_split_columns: Callable[[], DataFrame],
        *sparse: SparseFeatures,
    ) -> Blocks:
        """Build scoring blocks with each row's `asin`. `get_split_columns()` lists each `column` the trees split on."""

    @abstractmethod
    def of_trials(self, trial_mapping: Mapping[int, int]) -> "Binning":
        """Return the binning for a subset of trials, renumbered by the old-to-new `trial_mapping`."""


@dataclass(frozen=True)
class QuantileBins(Binning):
    """Quantile binning for a few numeric features, with up to `DENSE_BINS` - 1 thresholds per feature and trial."""

    features: tuple[str, ...]
    cuts: dict[int, tuple[tuple[float, ...], ...]]

    @property
    def width(self) -> int:
        """The number of feature columns."""
        return len(self.features)

    def matrix(self, trial: int, arrays: Arrays, config: ForestConfig) -> Matrix:
        return DenseMatrix(arrays, config, self.width)

    def most_entries(
        self, trial: int, cells: np.ndarray, config: ForestConfig
    ) -> float:
        return len(cells) * self.width * DENSE_BINS

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str]
    ) -> tuple["QuantileBins", TrainingSet]:
        """Fit the bin thresholds from a histogram of all rows, then bin the rows."""
        df = df.withColumn("values", feature_array(features))
        min_values = array(
            *[F.min(col("values")[column]) for column in range(len(features))]
        )
        trial_stats = sorted(df.groupBy("trial").agg(count("*"), min_values).collect())
        layout = Layout.for_sizes({trial: size for trial, size, _ in trial_stats})
        with_mins_df = join_parameters(
            df,
            [(trial, mins) for trial, _, mins in trial_stats],
            "trial int, _lows array<double>",
        )
        thresholds = {
            (trial, column): tuple(values)
            for trial, column, values in _compute_quantile_thresholds(
                _compute_grid_stats(with_mins_df)
            ).collect()
        }
        columns = range(len(features))
        cuts = {
            trial: tuple(thresholds.get((trial, column), ()) for column in columns)
            for trial in layout.sizes
        }
        binning = cls(tuple(features), cuts)
        training_df = _prepare_training_rows(df, f"{binning.width} AS cells", "values")
        return binning, TrainingSet(
            binning._blocks(training_df, layout), layout, layout.largest * binning.width
        )

    def scoring_blocks(
        self, df: DataFrame, get_split_columns: Callable[[], DataFrame]
    ) -> Blocks:
        return self._blocks(
            df.select("trial", "asin", feature_array(self.features).alias("values")),
            Layout.of(df),
        )

    def of_trials(self, trial_mapping: Mapping[int, int]) -> "QuantileBins":
        return QuantileBins(
            self.features, {new: self.cuts[old] for old, new in trial_mapping.items()}
        )

    def _blocks(self, df: DataFrame, layout: Layout) -> Blocks:
        cuts = self.cuts

        def bin_shard(trial: int, shard: pa.Table) -> Arrays:
            arrays = to_numpy_arrays(
                shard.drop_columns("asin") if "label" in shard.column_names else shard
            )
            columns = [
                np.searchsorted(thresholds, values)
                for thresholds, values in zip(cuts[trial], arrays.pop("values").T)
            ]
            return arrays | {"bins": np.column_stack(columns).astype(np.uint8)}

        return Blocks.of_rows(df, layout, bin_shard)


def _prepare_training_rows(df: DataFrame, *extra_exprs: str) -> DataFrame:
    key_column = ORIGINAL_KEY_COLUMN if ORIGINAL_KEY_COLUMN in df.columns else "asin"
    columns = (
        "trial",
        "asin",
        "tinyint(label) AS label",
        f"xxhash64({key_column}, 'bootstrap') AS hash",
        *extra_exprs,
    )
    if "weight" not in df.columns:
        return df.selectExpr(*columns)
    with_max_weight_df = join_parameters(
        df,
        df.groupBy("trial").agg(F.max("weight")).collect(),
        "trial int, _largest double",
    )
    return with_max_weight_df.selectExpr(
        *columns, f"int(ceil(weight / _largest * {WEIGHT_UNITS})) AS weight"
    )


def _compute_grid_stats(df: DataFrame) -> DataFrame:
    """Compute the count, minimum and maximum of the values per trial, column and grid cell.

    The grid is logarithmic relative to both zero and the column minimum. It has a bounded number of cells and, unlike
    a quantile sketch, is independent of row order. Even a value that occurs in only one row gets a cell.
    """

    def grid_index_expr(value_expr: str) -> str:
        return f"signum({value_expr}) * coalesce(rint((log2(abs({value_expr})) + 1100) * {GRID_STEPS}), 0)"

    exploded_df = df.selectExpr(
        "trial", "_lows", "posexplode(values) AS (column, value)"
    )
    grouped = exploded_df.groupBy(
        "trial",
        "column",
        expr(
            f"{grid_index_expr('value')} + {grid_index_expr('value - _lows[column]')}"
        ),
    )
    return grouped.agg(
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _compute_quantile_thresholds(grid_stats_df: DataFrame) -> DataFrame:
    """Compute roughly equal-frequency bin thresholds per trial and column, midway between adjacent grid cells.

    Each cell's count is capped at one bin's share, which leaves the remaining bins for less frequent values.
    """
    full_window = "(PARTITION BY trial, column)"
    ordered_window = "(PARTITION BY trial, column ORDER BY low)"
    capped_df = grid_stats_df.selectExpr(
        "*", f"least(size * {DENSE_BINS}, sum(size) OVER {full_window}) AS share"
    )
    quantile = f"floor((sum(share) OVER {ordered_window} - share / 2) / sum(share) OVER {full_window} * {DENSE_BINS})"
    exceeds_max_bins = f"count(*) OVER {full_window} > {DENSE_BINS}"
    binned_df = capped_df.selectExpr(
        "*", f"if({exceeds_max_bins}, {quantile}, rank() OVER {ordered_window}) AS bin"
    )
    midpoint = f"(high + lead(low) OVER {ordered_window}) / 2"
    cuts_df = binned_df.selectExpr(
        "*", f"if(lead(bin) OVER {ordered_window} > bin, {midpoint}, NULL) AS cut"
    )
    return cuts_df.groupBy("trial", "column").agg(sort_array(collect_list("cut")))


@dataclass(frozen=True)
class LogarithmicBins(Binning):
    """Fixed binning for any number of sparse, positive features: 32 bins per power of two, with no fitting pass."""

    widths: dict[int, int]

    is_sparse = True

    def matrix(self, trial: int, arrays: Arrays, config: ForestConfig) -> Matrix:
        return SparseMatrix(arrays, config, self.widths[trial])

    def most_entries(
        self, trial: int, cells: np.ndarray, config: ForestConfig
    ) -> float:
        return cells.sum() / (
            max(self.widths[trial], 1) ** 0.5 if config.subsets else 1
        )

    @classmethod
    def learn(
        cls, df: DataFrame, features: SparseFeatures
    ) -> tuple["LogarithmicBins", TrainingSet]:
        """Bin all rows. Products with an oversized vocabulary are excluded from the blocks and split into parts."""
        df = _prepare_training_rows(df)
        blocks = features.blocks(df, _bin_values)
        layout = features.layout(df)
        get_oversized_parts = (
            None
            if features.giants is None
            else features.giant_parts(df, _bin_values, whole=True)
        )
        widths = {
            trial: features.trial_widths.get(trial, features.width)
            for trial in layout.sizes
        }
        return cls(widths), TrainingSet(
            blocks, layout, features.size, get_oversized_parts
        )

    def scoring_blocks(
        self,
        df: DataFrame,
        get_split_columns: Callable[[], DataFrame],
        features: SparseFeatures,
    ) -> Blocks:
        df = df.select("trial", "asin")
        blocks = features.blocks(df, _bin_values)
        if features.giants is None:
            return blocks
        return blocks.union(
            features.giant_parts(df, _bin_values, whole=False)(get_split_columns())
        )

    def of_trials(self, trial_mapping: Mapping[int, int]) -> "LogarithmicBins":
        return LogarithmicBins(
            {new: self.widths[old] for old, new in trial_mapping.items()}
        )


def _bin_values(arrays: Arrays) -> Arrays:
    """Bin each value by its floating-point exponent and first five mantissa bits."""
    values = arrays.pop("values")
    columns = arrays["columns"]
    if "label" in arrays:
        del arrays["asin"]
        arrays.setdefault("cells", arrays["lengths"] + 1)
    downcast_columns = (
        columns.astype(np.int32) if columns.max(initial=0) < 2**31 else columns
    )
    return arrays | {
        "columns": downcast_columns,
        "bins": (values.view(np.uint32) >> 18).astype(np.int16),
    }
