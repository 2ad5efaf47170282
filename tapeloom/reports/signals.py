"""Trading signal history and backtest reports.

Each report accepts bronze or stored silver as ``ticks``. Passing silver avoids recomputing the indicators.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, try_divide, when

from tapeloom.functions.indicators import BUY, HOLD, SELL, breached_band, band_side
from tapeloom.functions.numbers import percent_change
from tapeloom.functions.times import HOUR
from tapeloom.operators.asof import with_forward_prices
from tapeloom.operators.categories import with_category
from tapeloom.operators.indicators import indicator_timeline
from tapeloom.operators.runs import find_value_changes, find_runs
from tapeloom.operators.timeline import running_count
from tapeloom.schemas import TICK_KEY
from tapeloom.sources.inputs import read_bronze, read_input

HORIZON_HOURS = (1, 24, 168)


def signal_episodes(ticks: DataFrame) -> DataFrame:
    """Group each symbol's consecutive ticks with the same signal into episodes, with start, length and next signal."""
    runs = find_runs(indicator_timeline(ticks, before=1, after=1), "signal")
    return runs.withColumnsRenamed({"run": "episode", "next_value": "next_signal"})


def macd_crossovers(ticks: DataFrame) -> DataFrame:
    """Return the ticks where the MACD line crosses its signal line. Touching it and reversing does not count."""
    histogram = col("macd_histogram")
    with_direction = indicator_timeline(ticks).add(
        direction=when(histogram > 0, "bullish").when(histogram < 0, "bearish")
    )
    output_cols = ("direction", "price", "macd", "macd_signal")
    return (
        find_value_changes(with_direction, *output_cols)
        .result()
        .where(col("value_before").isNotNull())
        .select(*TICK_KEY, *output_cols)
    )


def band_breakouts(ticks: DataFrame) -> DataFrame:
    """Return the ticks where the price leaves its Bollinger bands, flagged ``confirmed`` if the RSI signal agrees."""
    with_side = indicator_timeline(ticks, before=1).add(side=band_side())
    with_prev_side = with_side.add(side_before=with_side.previous("side")).result()
    is_confirmed = col("signal") == when(col("side") == "above", SELL).otherwise(BUY)
    return with_prev_side.where("side != 'inside' AND side != side_before").select(
        *TICK_KEY,
        "side",
        "price",
        breached_band().alias("band"),
        "bb_width",
        "rsi",
        is_confirmed.alias("confirmed"),
    )


def signal_trades(ticks: DataFrame) -> DataFrame:
    """Backtest buying on a BUY and selling on the next SELL, ignoring costs. The last trade may still be open.

    A position is open exactly when the latest non-HOLD signal is a BUY, so no sequential simulation is needed.
    """
    signal = col("signal")
    trade_signals = indicator_timeline(ticks).add(signal=nullif(signal, lit(HOLD)))
    orders = find_value_changes(trade_signals, "signal", "price").where(
        (signal == BUY) | col("value_before").isNotNull()
    )
    leg_aggs = [
        F.max(when(signal == side, col(field))).alias(f"{leg}_{field}")
        for leg, side in (("entry", BUY), ("exit", SELL))
        for field in ("timestamp", "price")
    ]
    trades = (
        orders.running(trade=running_count(signal == BUY))
        .result()
        .groupBy("symbol", "trade")
        .agg(*leg_aggs)
    )
    return trades.withColumn("return_pct", percent_change("entry_price", "exit_price"))


def signal_forward_returns(
    ticks: DataFrame, watchlist: DataFrame, horizon_hours: Sequence[int] = HORIZON_HOURS
) -> DataFrame:
    """Aggregate returns from each tick to the first tick a horizon later, by category, signal and horizon in hours."""
    delays = [hours * HOUR for hours in horizon_hours]
    forward_prices = with_forward_prices(
        indicator_timeline(ticks, after=1), delays, keep=["signal", "price"]
    )
    metrics = {
        "ticks": count("*"),
        "matched": count("later_price"),
        "rises": count_if(col("later_price") > col("price")),
        "falls": count_if(col("later_price") < col("price")),
        "returns": F.sum(percent_change("price", "later_price")),
    }
    per_symbol = forward_prices.groupBy("symbol", "signal", "delay").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    return (
        with_category(per_symbol, watchlist)
        .groupBy(
            "category",
            "signal",
            (col("delay") / HOUR).cast("int").alias("horizon_hours"),
        )
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumn("mean_return_pct", try_divide("returns", "matched"))
        .drop("returns")
    )


def signal_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_episodes(read_bronze(spark, data_dir))


def macd_crossovers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return macd_crossovers(read_bronze(spark, data_dir))


def band_breakouts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_breakouts(read_bronze(spark, data_dir))


def signal_trades_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_trades(read_bronze(spark, data_dir))


def signal_forward_returns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_forward_returns(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )
