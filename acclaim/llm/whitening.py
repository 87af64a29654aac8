"""PCA whitening for embeddings: project onto the principal components and scale each to unit variance.

Forming the covariance matrix would square the condition number and lose the small variances. Instead, each task reduces
its centred vectors, block by block, to the triangular factor R of a QR decomposition, and Spark merges these factors in
a tree reduction (TSQR, Demmel et al., 2012). R'R is the scatter matrix of all vectors, so `bidiagonal` computes the
principal components from R.

Factors from different tables can be merged too, so a saved `Scatter` can be updated without rereading the old vectors.

A vector is *valid* if it is not null, contains only finite values and has the model's number of dimensions.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    desc,
    expr,
    forall,
    lit,
    posexplode,
    size,
    spark_partition_id,
    try_sum,
    when,
)

from acclaim.learning.storable import Storable
from acclaim.llm.batches import (
    BatchIterator,
    map_groups,
    map_partitions,
    make_sliced_udf,
)
from acclaim.llm.bidiagonal import EPSILON, compute_singular_vectors
from acclaim.runtime import stage
from acclaim.scratch import scratch_scope
from acclaim.sizes import size_of

# Factor size is quadratic in the number of dimensions, and the final factor is decomposed on the driver.
MAX_DIMENSIONS = 4_096
# Number of factors merged per group at each level of the tree reduction.
FAN_IN = 16
BLOCK_ROWS = 4_096

_FACTORS_SCHEMA = "group long, factor binary"


@dataclass(frozen=True)
class WhiteningModel(Storable):
    """A whitening transform fitted on `count` vectors with the given `mean` and total variance (`trace`).

    `sums` holds the per-dimension sums, exact for integers and None on overflow. Column k of `directions` is the unit
    eigenvector of the population covariance (divisor `count`) for the kth largest eigenvalue, `variances[k]`.
    """

    count: int
    sums: tuple
    mean: np.ndarray
    trace: float
    variances: np.ndarray
    directions: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.trace

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten each row of a matrix."""
        return (vectors - self.mean) @ self.directions / np.sqrt(self.variances)


@dataclass(frozen=True)
class Scatter(Storable):
    """Sufficient statistics for whitening: `count`, `sums` and `mean` as in `WhiteningModel`, and the R `factor`."""

    count: int
    sums: tuple
    mean: np.ndarray
    factor: np.ndarray

    def merged(self, other: "Scatter") -> "Scatter":
        """Return the combined statistics. The dimensions must match unless one side is empty."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"Vectors of {len(self.mean)} and of {len(other.mean)} dimensions cannot be merged."
            )
        count = self.count + other.count
        mean_delta = other.mean - self.mean
        sums = tuple(
            None if None in pair else sum(pair) for pair in zip(self.sums, other.sums)
        )
        # Each factor is centred on its own mean, so an extra row adds the between-group scatter.
        correction = np.sqrt(self.count * other.count / count) * mean_delta
        factor = np.linalg.qr(np.vstack([self.factor, other.factor, correction]), "r")
        return Scatter(
            count, sums, self.mean + mean_delta * (other.count / count), factor
        )

    def whitening(self, max_components: int) -> WhiteningModel:
        """Build a model with up to `max_components` components.

        Zero-variance directions are dropped, and components with equal variance are orthogonal.
        """
        noise_floor = len(self.mean) * EPSILON * np.abs(self.mean).max(initial=0)
        variances, directions = compute_singular_vectors(
            self.factor / np.sqrt(max(self.count, 1)), max_components, noise_floor
        )
        top_variances = variances[: directions.shape[1]]
        return WhiteningModel(
            self.count,
            self.sums,
            self.mean,
            float(variances.sum()),
            top_variances,
            directions,
        )


def fit_whitening(
    df: DataFrame, max_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit up to `max_components` components on the vectors selected by `compute_scatter`.

    Constant or empty input yields no components.
    """
    return compute_scatter(df, column).whitening(max_components)


def compute_scatter(df: DataFrame, column: str = "embedding") -> Scatter:
    """Compute the scatter statistics of all valid vectors in an array column.

    The number of dimensions is the most common non-zero length among the finite vectors; ties go to the largest.
    Duplicate rows are all counted, an empty table has zero dimensions, and other columns are not read.
    """
    length_counts = (
        df.where(_all_finite(df[column]))
        .groupBy(size(df[column]).alias("length"))
        .count()
    )
    dimensions, count = length_counts.where("length > 0").orderBy(
        desc("count"), desc("length")
    ).first() or (0, 0)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSIONS} dimensions, but these have {dimensions}."
        )
    vectors = _select_valid_vectors(df, column, dimensions)
    dimension_stats = (
        vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(try_sum("col"), avg("col"))
    )
    stats_rows = sorted(dimension_stats.collect())
    sums = tuple(row[1] for row in stats_rows)
    mean = np.array([row[2] for row in stats_rows], float)
    return Scatter(
        count,
        sums,
        mean,
        triangular_factor(vectors, dimensions, lambda block: block - mean),
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    result: str = "whitened",
) -> DataFrame:
    """Set column `result` to the whitened vector, or null for invalid vectors. All rows and columns are preserved."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def whiten_batch(batch: pa.RecordBatch) -> list:
        is_valid = batch[0].is_valid().to_numpy(zero_copy_only=False)
        values = (
            batch[0]
            .flatten()
            .to_numpy()
            .reshape(is_valid.sum(), len(broadcast_model.value.mean))
        )
        offsets = np.append(
            0, np.cumsum(is_valid) * len(broadcast_model.value.variances)
        ).astype(np.int32)
        return [
            pa.ListArray.from_arrays(
                offsets,
                broadcast_model.value.apply(values).ravel(),
                mask=pa.array(~is_valid),
            )
        ]

    valid_vector = when(
        is_valid_vector(df[column], len(model.mean)), df[column].cast("array<double>")
    )
    return df.withColumn(
        result,
        make_sliced_udf(df.sparkSession, whiten_batch, "vector array<double>")(
            valid_vector
        )["vector"],
    )


def identity_error(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the covariance of the whitened valid vectors and the identity.

    The error is 0 with no components and 1 with no vectors. On data the model was not fitted on, it measures drift.
    """

    def whiten_with_intercept(block: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(block)), model.apply(block)])

    # A leading column of ones makes QR centre the other columns and leaves sqrt(row count), up to sign, in R[0, 0].
    factor = triangular_factor(
        _select_valid_vectors(df, column, len(model.mean)),
        len(model.variances) + 1,
        whiten_with_intercept,
    )
    centred = factor[1:, 1:] / (factor[0, 0] or 1)
    return float(np.abs(centred.T @ centred - np.eye(len(centred))).max(initial=0))


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that a vector is non-empty and has exactly `dimensions` elements, all finite."""
    return coalesce(
        _all_finite(vector) & (size(vector) == (dimensions or -1)), lit(False)
    )


@scratch_scope()
def triangular_factor(
    vectors: DataFrame, width: int, prepare: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute the R factor of a single-column DataFrame of vectors.

    `prepare` first transforms each block of vectors into a matrix with `width` columns.
    """

    def factorize_partition(batches: BatchIterator) -> Iterator[list]:
        blocks = (
            batch[0][start : start + BLOCK_ROWS]
            for batch in batches
            for start in range(0, len(batch), BLOCK_ROWS)
        )
        factor = _incremental_qr(
            (
                prepare(block.flatten().to_numpy().reshape(len(block), -1))
                for block in blocks
            ),
            width,
        )
        if len(factor):
            yield [[factor.tobytes()]]

    def merge_factors(factors: Iterable[pa.Scalar]) -> np.ndarray:
        return _incremental_qr(
            (np.frombuffer(factor.as_py()).reshape(-1, width) for factor in factors),
            width,
        )

    def merge_groups(batch: pa.RecordBatch, offsets: np.ndarray) -> list:
        factors = [
            merge_factors(batch["factor"][start:end]).tobytes()
            for start, end in pairwise(offsets)
        ]
        return [batch["group"].take(offsets[:-1]), factors]

    factors = stage(
        map_partitions(vectors, factorize_partition, "factor binary").withColumn(
            "group", spark_partition_id()
        )
    )
    while size_of(factors).rows > 1:
        grouped = factors.withColumn("group", expr(f"`group` DIV {FAN_IN}"))
        factors = stage(map_groups(grouped, ["group"], merge_groups, _FACTORS_SCHEMA))
    final_factor = merge_factors(factors.toArrow()["factor"])
    return np.vstack([final_factor, np.zeros((width - len(final_factor), width))])


def _incremental_qr(blocks: Iterable[np.ndarray], width: int) -> np.ndarray:
    return reduce(
        lambda factor, block: np.linalg.qr(np.vstack([factor, block]), "r"),
        blocks,
        np.zeros((0, width)),
    )


def _all_finite(vector: Column) -> Column:
    return forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False))
    )


def _select_valid_vectors(df: DataFrame, column: str, dimensions: int) -> DataFrame:
    return df.where(is_valid_vector(df[column], dimensions)).select(
        df[column].alias("vector")
    )
