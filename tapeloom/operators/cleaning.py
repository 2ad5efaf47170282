"""Tick validation and deduplication. Invalid rows are dropped first, so they never displace a valid duplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    col,
    negative,
    struct,
    xxhash64,
)

from tapeloom.functions.times import day_of
from tapeloom.functions.validation import is_valid_tick
from tapeloom.schemas import TICK_KEY

# Deduplication keeps the row from the earliest batch; ties are broken by these fields in order, ascending.
TICK_VALUES = (
    "price",
    "prev_close",
    "change",
    "change_pct",
    "volume",
    "market_cap",
    "exchange",
)


def _values_through(last_column: str) -> tuple[str, ...]:
    return TICK_VALUES[: TICK_VALUES.index(last_column) + 1]


def dedup_order(through: str) -> list[Column]:
    """Return the sort order that ranks the duplicate to keep first."""
    return [asc_nulls_last(name) for name in ("batch_id", *_values_through(through))]


def filter_valid_ticks(bronze: DataFrame, through: str = "exchange") -> DataFrame:
    """Return the valid rows of ``bronze``, including duplicates, with ``date`` derived from the timestamp.

    ``through`` is the last of ``TICK_VALUES`` that the caller needs. Later columns only break ties between duplicates
    that match on all earlier ones, so they are pruned.
    """
    unused_columns = TICK_VALUES[len(_values_through(through)) :]
    return (
        bronze.where(is_valid_tick()).withColumn("date", day_of()).drop(*unused_columns)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    n: int = 1,
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark also applies the limit before the shuffle, so huge groups are safe."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")


def deduplicate_ticks(ticks: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row per symbol and timestamp. The leading hash lets the sorts compare numbers, not strings."""
    return top_n_per_key(ticks, [xxhash64(*TICK_KEY), *TICK_KEY], order_by)


def clean_ticks(bronze: DataFrame, through: str = "exchange") -> DataFrame:
    """Return one valid row per symbol and timestamp. This is the input to silver and to most reports."""
    return deduplicate_ticks(filter_valid_ticks(bronze, through), dedup_order(through))


def first_tick() -> Column:
    """Aggregate valid rows to the ``timestamp`` and ``price`` of the earliest clean tick, without deduplicating."""
    return F.min(struct("timestamp", "batch_id", "price")).dropFields("batch_id")


def last_tick() -> Column:
    """Aggregate valid rows to the ``timestamp`` and ``price`` of the latest clean tick, without deduplicating."""
    latest = F.max(
        struct(
            "timestamp",
            bitwise_not("batch_id"),
            negative("price").alias("negated_price"),
        )
    )
    return struct(
        latest["timestamp"].alias("timestamp"),
        negative(latest["negated_price"]).alias("price"),
    )
