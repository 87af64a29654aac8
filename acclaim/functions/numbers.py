"""Column expressions for parsing, scaling and thresholding numeric values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Captures a decimal's sign, integer digits, fractional digits and exponent. Allows surrounding ASCII whitespace.
_DECIMAL_PATTERN = (
    r"\A\s*([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))?\s*\z"
)
_MAX_LONG_DIGITS = 19


def truncate_to_long(column: str) -> Column:
    """Truncate decimal strings towards zero. Nulls, malformed input and values that overflow 64 bits become 0.

    The decimal point is shifted with string operations because a double would lose precision beyond 15 digits.
    """
    value = f"`{column}`"
    sign, integer, fraction, exponent = (
        f"regexp_extract({value}, r'{_DECIMAL_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    digits = f"trim(LEADING '0' FROM {integer} || {fraction})"
    length = f"(length({digits}) - length({fraction}) + if({exponent} = '', 0L, try_cast({exponent} AS int)))"
    truncated = f"{sign} || rpad(nullif({digits}, ''), int(least(greatest({length}, 0), {_MAX_LONG_DIGITS + 1})), '0')"
    is_null_or_digits = rf"{value} IS NULL OR {value} RLIKE r'\A[0-9]+\z'"
    return expr(
        f"coalesce(try_cast(if({is_null_or_digits}, {value}, {truncated}) AS bigint), 0)"
    )


def rescale(value_col: str, min_col: str, max_col: str) -> Column:
    """Min-max scale a column to 0-10 without clipping. An empty range gives 0 and nulls are preserved."""
    return expr(f"""CASE WHEN `{value_col}` IS NULL THEN NULL
                 WHEN `{max_col}` > `{min_col}` THEN 10 * (double(`{value_col}`) - `{min_col}`) / (double(`{max_col}`) - `{min_col}`)
                 ELSE 0D END""")


def seeded_hash(key_col: str, seed: int) -> Column:
    """Return a deterministic, uniform 32-bit hash of the seed and key, reproducible on any system with MD5."""
    return expr(f"bigint(conv(left(md5('{seed:d}:' || `{key_col}`), 8), 16, 10))")


def sigmoid(log_odds: str) -> Column:
    """Convert a SQL expression for log odds to a probability. Extreme values saturate at 0 and 1."""
    return expr(f"1 / (1 + exp(-({log_odds})))")


def binarize(score_col: str, threshold: float) -> Column:
    """Return 1 where the score is strictly above the threshold and 0 otherwise. Nulls are preserved."""
    return expr(f"int(`{score_col}` > {float(threshold)!r}D)")
