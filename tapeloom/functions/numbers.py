"""Exact decimal arithmetic on doubles.

Prices have four decimal places, so a price in *pips* (ten-thousandths) is an integer. Doubles add and multiply
integers below 2**53 exactly, so sums of pips are order-independent and rounding ties are preserved. This holds
for prices up to hundreds of millions; larger values lose precision instead of overflowing and failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, rint, signum, when

PIPS_PER_UNIT = 10_000.0

_ONE_PLUS_EPSILON = 1.0 + 2.0**-52
_MAX_EXACT_INTEGER = 2.0**53
_VELTKAMP_SPLIT_FACTOR = 2.0**27 + 1.0


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def is_positive_number(column: str) -> Column:
    """Check that a value is finite and positive. Spark sorts NaN above infinity, so the upper bound excludes it too."""
    return (col(column) > 0) & (col(column) < float("inf"))


def to_pips(price_column: str) -> Column:
    return rint(col(price_column) * PIPS_PER_UNIT)


def from_pips(pips: Column) -> Column:
    """Convert pips to a price. Adding 0.0 normalizes negative zero."""
    return pips / PIPS_PER_UNIT + 0.0


def round_half_away_from_zero(value: Column) -> Column:
    """Round to the nearest integer, with ties away from zero.

    ``rint`` rounds ties to even, so the value is first scaled away from zero by machine epsilon.
    """
    return rint(value * _ONE_PLUS_EPSILON)


def percent_change(start: str, end: str) -> Column:
    return 100 * (col(end) - col(start)) / col(start)


def log_return(start: Column, end: Column) -> Column:
    return log(end / start)


def round_binary_value(value: Column) -> Column:
    """Round a double's exact binary value to four decimals, with ties to even, matching Python's ``round``.

    Spark's ``bround`` uses the shortest decimal representation instead, so it treats 0.00005 as a tie although the
    stored value is slightly larger. Here, when scaling produces a tie, the multiplication error is recovered exactly
    (Dekker, 1971) and its sign determines the rounding direction. NaN and infinities pass through.
    """
    scaled = value * PIPS_PER_UNIT
    split_product = value * _VELTKAMP_SPLIT_FACTOR
    high_part = split_product - (split_product - value)
    error = (high_part * PIPS_PER_UNIT - scaled) + (value - high_part) * PIPS_PER_UNIT
    correction = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) * 0.5
    ).otherwise(0.0)
    return when(
        F.abs(scaled) < _MAX_EXACT_INTEGER, rint(scaled + correction) / PIPS_PER_UNIT
    ).otherwise(value)
