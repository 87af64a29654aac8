"""Holdout splits and cross-validation folds that depend only on the keys, never on row order or partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright, when

from acclaim.functions.numbers import seeded_hash
from acclaim.operators.features import with_label
from acclaim.operators.numbering import number_by_bucket
from acclaim.operators.totals import PRODUCT_KEY

SEED = 1
HOLDOUT_FRACTION = 0.3

_HASH_BITS = 32
_BUCKET_BITS = 14


def labelled_products(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return (asin, label) for the training products that have a label and at least one review."""
    reviewed_keys_df = reviews.select(*PRODUCT_KEY).distinct()
    return (
        with_label(products)
        .where("label IS NOT NULL")
        .join(reviewed_keys_df, PRODUCT_KEY)
        .select("asin", "label")
    )


def with_holdout(
    examples_df: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `draw`, a seeded hash of the key, and `subset`: 'holdout' for about `fraction` of the rows, else 'fit'."""
    hashed_df = examples_df.withColumn("draw", seeded_hash("asin", seed))
    return hashed_df.withColumn(
        "subset",
        when(col("draw") / 2**_HASH_BITS < fraction, "holdout").otherwise("fit"),
    )


def sample_by_key_hash(df: DataFrame, sample_size: int, num_products: int) -> DataFrame:
    """Keep the rows of about `sample_size` of `num_products` products. Unlike `sample`, this ignores row order."""
    return df.where(
        f"pmod(xxhash64(asin, 'sample'), {max(num_products, 1)}) < {sample_size}"
    )


def with_folds(
    examples_df: DataFrame,
    num_folds: int,
    fold_col: str = "fold",
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign label-stratified folds round-robin in `draw` order, separately for each `within` group."""
    bucket = shiftright("draw", _HASH_BITS - _BUCKET_BITS)
    numbered_df = number_by_bucket(
        examples_df, fold_col, [*within, "label"], bucket, ["draw", "asin"]
    )
    return numbered_df.withColumn(fold_col, (col(fold_col) % num_folds).cast("int"))


def with_fit_folds(
    examples_df: DataFrame, num_folds: int, fold_col: str = "fold"
) -> DataFrame:
    """Assign folds to the 'fit' subset only; holdout examples get null."""
    folds_df = with_folds(examples_df, num_folds, fold_col, within=["subset"])
    return folds_df.withColumn(fold_col, when(col("subset") == "fit", col(fold_col)))
