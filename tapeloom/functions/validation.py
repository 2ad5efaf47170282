"""Tick validation rules. A valid tick has a symbol, a valid timestamp and a finite, positive price."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from tapeloom.functions.numbers import is_positive_number
from tapeloom.functions.times import is_valid_timestamp
from tapeloom.schemas import TICK


def has_symbol() -> Column:
    """Check that the symbol is neither null nor empty. No trimming or case normalization is applied."""
    return col("symbol").isNotNull() & (col("symbol") != "")


def has_price() -> Column:
    return col("price").isNotNull() & is_positive_number("price")


def is_valid_tick() -> Column:
    return has_symbol() & has_price() & is_valid_timestamp()


def is_blank() -> Column:
    """Check whether all nine tick fields are null, as happens when a message fails to decode."""
    return expr(" AND ".join(f"`{name}` IS NULL" for name in TICK.names))


def rejection_reason() -> Column:
    """Return the reason for the first failed validation check, or null if the tick is valid."""
    return (
        when(is_blank(), "undecodable")
        .when(~has_symbol(), "no_symbol")
        .when(~is_valid_timestamp(), "bad_timestamp")
        .when(~has_price(), "bad_price")
    )
