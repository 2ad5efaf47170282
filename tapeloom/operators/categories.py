"""Market categories of symbols, inferred from the ticker format or looked up in the watchlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

UNKNOWN = "Unknown"


def ticker_category() -> Column:
    symbol = col("symbol")
    return (
        when(symbol.startswith("^"), "Indices")
        .when(symbol.endswith("-USD"), "Crypto")
        .when(symbol.endswith(".NS"), "Indian Stocks")
        .otherwise("US Stocks")
    )


def with_category(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add the watchlist's ``category``, defaulting to ``Unknown``.

    The watchlist grows with the market, so Spark chooses the join strategy by its size. Aggregate ticks to a few rows
    per symbol or per day before calling this, so that a shuffle join has no hot key.
    """
    return df.join(watchlist.select("symbol", "category"), "symbol", "left").fillna(
        {"category": UNKNOWN}
    )
