"""Price bars and daily closes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, when

from tapeloom.functions.numbers import log_return
from tapeloom.operators.cleaning import last_tick, filter_valid_ticks


def daily_window() -> WindowSpec:
    """Return a per-symbol window ordered by date. Its size is bounded by the number of days, even for a hot symbol."""
    return Window.partitionBy("symbol").orderBy("date")


def daily_return(close_col: str = "close") -> Column:
    """Compute the log return since the symbol's previous observed day; null on its first day."""
    return log_return(lag(close_col).over(daily_window()), col(close_col))


def price_bars(ticks: DataFrame, *periods: str | Column) -> DataFrame:
    """Aggregate clean ``ticks`` into OHLCV bars with a tick count, per symbol and ``periods``.

    The ticks need a numeric ``position`` that orders them within a symbol. A tick's volume is a three-month average, so
    a bar takes the last one reported instead of the sum.
    """
    return ticks.groupBy("symbol", *periods).agg(
        min_by("price", "position").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", "position").alias("close"),
        max_by("volume", when(col("volume").isNotNull(), col("position"))).alias(
            "volume"
        ),
        count("*").alias("ticks"),
    )


def daily_closes(bronze: DataFrame) -> DataFrame:
    """Return each symbol's last clean price per UTC day as ``close``. Each task shuffles only one row per group."""
    return (
        filter_valid_ticks(bronze)
        .groupBy("symbol", "date")
        .agg(last_tick()["price"].alias("close"))
    )


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add the date and close of the symbol's previous observed day, regardless of gaps."""
    return closes.withColumns(
        {
            "previous_date": lag("date").over(daily_window()),
            "previous_close": lag("close").over(daily_window()),
        }
    )
