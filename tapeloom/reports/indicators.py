"""Variants of the silver indicators using daily closes, alternative periods and standard smoothing methods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    try_divide,
    when,
)

from tapeloom.functions.indicators import (
    BAND_PERIOD,
    FAST_PERIOD,
    RSI_PERIOD,
    SIGNAL_PERIOD,
    SIGNALS,
    SLOW_PERIOD,
    mean_pips,
    rsi,
    trade_signal,
)
from tapeloom.functions.numbers import from_pips, is_finite
from tapeloom.operators.bars import daily_closes
from tapeloom.operators.decay import decayed_sums
from tapeloom.operators.indicators import PRICE_LAGS, with_indicators, with_price_lags
from tapeloom.operators.timeline import unsliced_timeline, tick_timeline
from tapeloom.schemas import INDICATORS, TICK_KEY
from tapeloom.sources.inputs import read_bronze

SWEEP_PERIODS = (RSI_PERIOD // 2, RSI_PERIOD, RSI_PERIOD * 2)
SMALLEST_AVERAGE = 1e-290


def daily_indicators(bronze: DataFrame) -> DataFrame:
    """Compute the silver indicators and signal on daily closes, so periods count observed days instead of ticks."""
    timeline = with_indicators(
        unsliced_timeline(daily_closes(bronze), "date"), price="close"
    )
    return timeline.result().select("symbol", "date", "close", *INDICATORS.names)


def rsi_period_sweep(
    bronze: DataFrame, periods: Sequence[int] = SWEEP_PERIODS
) -> DataFrame:
    """Return tick counts by signal, the number of signal changes and the latest RSI per symbol and RSI period."""
    lookback = max(periods) + 1
    timeline = with_price_lags(tick_timeline(bronze, before=lookback), lookback)
    timeline = timeline.add(
        **{f"rsi_{period}": rsi(PRICE_LAGS, period) for period in periods}
    )
    prev_rsi_cols = {
        f"before_{period}": timeline.previous(f"rsi_{period}") for period in periods
    }
    ticks = timeline.add(**prev_rsi_cols, position=timeline.position()).result()
    stack_args = ", ".join(
        f"{period}, rsi_{period}, before_{period}" for period in periods
    )
    stacked = ticks.selectExpr(
        "symbol",
        "position",
        f"stack({len(periods)}, {stack_args}) AS (period, rsi, before)",
    )
    return stacked.groupBy("symbol", "period").agg(
        *[
            count_if(trade_signal() == signal).alias(f"{signal.lower()}_ticks")
            for signal in SIGNALS
        ],
        count_if(
            col("before").isNotNull() & (trade_signal() != trade_signal("before"))
        ).alias("signal_changes"),
        max_by("rsi", "position").alias("latest_rsi"),
    )


def exponential_macd(bronze: DataFrame) -> DataFrame:
    """Compute the 12- and 26-tick exponential moving averages (EMAs) of the price and the resulting MACD lines.

    An EMA lags the price by a decayed sum of price changes. By partial fractions, smoothing that lag again yields a
    fixed linear combination of two lags, so the signal line needs no second pass over the history.
    """
    periods = {"fast": FAST_PERIOD, "slow": SLOW_PERIOD, "signal": SIGNAL_PERIOD}
    decay_factors = {name: 1 - 2 / (period + 1) for name, period in periods.items()}
    timeline = tick_timeline(bronze, before=1)
    changes = timeline.add(
        move=coalesce(col("price") - timeline.previous("price"), lit(0.0))
    )
    inputs = changes.add(
        **{name: decay * col("move") for name, decay in decay_factors.items()}
    )
    lags = decayed_sums(inputs, decay_factors, keep=[*TICK_KEY, "price"])

    def smooth_lag(name: str) -> Column:
        weight = (
            decay_factors[name]
            * (1 - decay_factors["signal"])
            / (decay_factors[name] - decay_factors["signal"])
        )
        return weight * (col(name) - col("signal"))

    macd = col("slow") - col("fast")
    signal = smooth_lag("slow") - smooth_lag("fast")
    return lags.select(
        *TICK_KEY,
        "price",
        (col("price") - col("fast")).alias("ewm_12"),
        (col("price") - col("slow")).alias("ewm_26"),
        macd.alias("ewm_macd"),
        signal.alias("ewm_signal"),
        (macd - signal).alias("ewm_histogram"),
    )


def wilder_rsi(bronze: DataFrame) -> DataFrame:
    """Compute the RSI with Wilder's smoothing, as used by charting tools, alongside silver's simple-average RSI.

    The averages are seeded with the simple mean of the first 14 price changes and are null until then. After about
    9,000 unchanged ticks they are too close to underflow for a reliable ratio, so both are set to 0 and the RSI is 50.
    """
    timeline = with_price_lags(
        tick_timeline(bronze, before=RSI_PERIOD + 1), RSI_PERIOD + 1
    )
    num_changes = col(PRICE_LAGS.depth) - 1
    decay = 1 - 1 / RSI_PERIOD
    # Pips give the exact price change, but can overflow even when the prices are finite.
    exact_change = from_pips(col(PRICE_LAGS.at(0)) - col(PRICE_LAGS.at(1)))
    change = when(is_finite(exact_change), exact_change).otherwise(
        col("price") - col("price_before")
    )
    # Scale up the initial changes to cancel their decay during warm-up, so the seed is their simple mean.
    weight = F.pow(lit(decay), least(num_changes - RSI_PERIOD, lit(0))) / RSI_PERIOD
    weighted = timeline.add(price_before=timeline.previous("price")).add(
        move=when(num_changes > 0, change * weight)
    )
    inputs = weighted.add(
        gain=greatest("move", lit(0.0)),
        loss=greatest(-col("move"), lit(0.0)),
        started=num_changes >= RSI_PERIOD,
        rsi=rsi(PRICE_LAGS),
    )
    averages = decayed_sums(
        inputs, dict.fromkeys(("gain", "loss"), decay), [*TICK_KEY, "started", "rsi"]
    )
    is_negligible = col("gain") + col("loss") < SMALLEST_AVERAGE
    is_warmed_up = col("started")
    gain, loss = (
        when(is_negligible, 0.0).otherwise(col(name)) for name in ("gain", "loss")
    )
    return averages.select(
        *TICK_KEY,
        when(is_warmed_up, gain).alias("avg_gain"),
        when(is_warmed_up, loss).alias("avg_loss"),
        when(
            is_warmed_up, 100 * coalesce(try_divide(gain, gain + loss), lit(0.5))
        ).alias("wilder_rsi"),
        "rsi",
    )


def indicator_workings(bronze: DataFrame) -> DataFrame:
    """Return the intermediate values that silver drops, to explain each tick's RSI, signal and Bollinger Bands."""
    timeline = with_price_lags(
        tick_timeline(bronze, before=BAND_PERIOD - 1), BAND_PERIOD
    )
    gain = PRICE_LAGS.gains(1)
    loss = PRICE_LAGS.losses(1)
    tick_count = PRICE_LAGS.count(RSI_PERIOD)
    columns = {
        "price_change": when(col(PRICE_LAGS.depth) > 1, from_pips(gain - loss)),
        "gain": from_pips(gain),
        "loss": from_pips(loss),
        "avg_gain": from_pips(PRICE_LAGS.gains(RSI_PERIOD)) / tick_count,
        "avg_loss": from_pips(PRICE_LAGS.losses(RSI_PERIOD)) / tick_count,
        "rsi": rsi(PRICE_LAGS),
        "bb_middle": from_pips(mean_pips(PRICE_LAGS, BAND_PERIOD)),
        "bb_std": from_pips(PRICE_LAGS.deviation(BAND_PERIOD)),
    }
    return (
        timeline.add(**columns)
        .result()
        .select(*TICK_KEY, "price", *columns, trade_signal().alias("signal"))
    )


def daily_indicators_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_indicators(read_bronze(spark, data_dir))


def rsi_period_sweep_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsi_period_sweep(read_bronze(spark, data_dir))


def exponential_macd_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return exponential_macd(read_bronze(spark, data_dir))


def wilder_rsi_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return wilder_rsi(read_bronze(spark, data_dir))


def indicator_workings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_workings(read_bronze(spark, data_dir))
