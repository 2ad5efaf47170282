"""Compute per-tick technical indicators and build the silver table from them."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from tapeloom.functions import indicators as formulas
from tapeloom.functions.indicators import (
    BAND_PERIOD,
    FAST_PERIOD,
    RSI_PERIOD,
    SIGNAL_PERIOD,
    SLOW_PERIOD,
    LagColumns,
)
from tapeloom.functions.numbers import from_pips, to_pips
from tapeloom.operators.cleaning import top_n_per_key
from tapeloom.operators.ends import latest_ticks
from tapeloom.operators.timeline import (
    Timeline,
    clean_timeline,
    unsliced_timeline,
    tick_timeline,
)
from tapeloom.schemas import INDICATORS, SILVER

# The signal line averages nine MACD values of 26 prices each, so a tick's indicators depend on 33 earlier ticks.
LOOKBACK = (SLOW_PERIOD - 1) + (SIGNAL_PERIOD - 1)

PRICE_LAGS = LagColumns("_price_{age}", "_depth")
_MACD_LAGS = LagColumns("_macd_{age}", "_depth")


def with_price_lags(
    timeline: Timeline, window_size: int, price: str = "price"
) -> Timeline:
    """Add the ``PRICE_LAGS`` columns, which hold each row's last ``window_size`` prices."""
    lagged = _with_lags(timeline, PRICE_LAGS, to_pips(price), window_size)
    return lagged.add(**{PRICE_LAGS.depth: row_number().over(timeline.window)})


def _with_lags(
    timeline: Timeline, lag_cols: LagColumns, value: Column, window_size: int
) -> Timeline:
    """Add one ``lag`` column per offset. A sliding frame is re-aggregated for every row, which is several times slower.

    The columns are non-nullable, which halves the generated code and keeps it within the JIT's size limit.
    """
    current_col = lag_cols.at(0)
    lag_exprs = [
        f"lag({current_col}, {i}, 0D) {timeline.over_sql} AS {lag_cols.at(i)}"
        for i in range(1, window_size)
    ]
    df = timeline.rows.withColumn(current_col, coalesce(value, lit(0.0))).selectExpr(
        "*", *lag_exprs
    )
    return replace(timeline, rows=df)


def with_indicators(
    timeline: Timeline,
    price: str = "price",
    rsi_period: int = RSI_PERIOD,
    band_period: int = BAND_PERIOD,
) -> Timeline:
    """Add RSI and its signal, the two moving averages, the MACD lines and the Bollinger bands.

    ``ema_12`` and ``ema_26`` are simple moving averages, named as dashboards expect. Spark prunes unused columns, so
    the timeline only needs enough context rows for those used downstream; ``LOOKBACK`` covers all of them.
    """
    window_size = max(SLOW_PERIOD, rsi_period + 1, band_period)
    lower, middle, upper = formulas.band_pips(PRICE_LAGS, band_period)
    price_indicators = with_price_lags(timeline, window_size, price).add(
        rsi=formulas.rsi(PRICE_LAGS, rsi_period),
        ema_12=formulas.mean_price(PRICE_LAGS, FAST_PERIOD),
        ema_26=formulas.mean_price(PRICE_LAGS, SLOW_PERIOD),
        bb_middle=from_pips(middle),
        _lower=lower,
        _upper=upper,
    )
    macd = col(_MACD_LAGS.at(0))
    signal_line = formulas.mean_pips(_MACD_LAGS, SIGNAL_PERIOD)
    all_indicators = _with_lags(
        price_indicators, _MACD_LAGS, formulas.macd_pips(PRICE_LAGS), SIGNAL_PERIOD
    ).add(
        macd=from_pips(macd),
        macd_signal=from_pips(signal_line),
        macd_histogram=from_pips(macd - signal_line),
        bb_upper=from_pips(col("_upper")),
        bb_lower=from_pips(col("_lower")),
        bb_width=from_pips(col("_upper") - col("_lower")),
        signal=formulas.trade_signal(),
    )
    lag_names = [
        *map(PRICE_LAGS.at, range(window_size)),
        *map(_MACD_LAGS.at, range(SIGNAL_PERIOD)),
    ]
    return all_indicators.drop(*lag_names, PRICE_LAGS.depth, "_lower", "_upper")


def is_silver(ticks: DataFrame) -> bool:
    return set(INDICATORS.names) <= set(ticks.columns)


def indicator_timeline(ticks: DataFrame, before: int = 0, after: int = 0) -> Timeline:
    """Return clean prices with indicators, also valid on ``before`` preceding and ``after`` following context rows.

    Indicators are computed if ``ticks`` is bronze, and read as stored if it is silver.
    """
    if is_silver(ticks):
        return clean_timeline(ticks, before, after)
    return with_indicators(tick_timeline(ticks, LOOKBACK + before, after))


def silver_rows(bronze: DataFrame, busy: dict[str, int] | None = None) -> DataFrame:
    """Build silver rows: clean ticks with all indicators. Pass hot symbol counts as ``busy`` to avoid recounting."""
    return (
        with_indicators(tick_timeline(bronze, LOOKBACK, through="volume", busy=busy))
        .result()
        .select(SILVER.names)
    )


def latest_indicators(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest price and indicators, from silver or from just the bronze lookback window."""
    if is_silver(ticks):
        return top_n_per_key(ticks, ["symbol"], [desc("timestamp")])
    timeline = unsliced_timeline(latest_ticks(ticks, LOOKBACK + 1), "timestamp")
    flagged = timeline.add(_latest=timeline.following("timestamp").isNull())
    return with_indicators(flagged).result().where("_latest").drop("_latest")
