"""Technical indicators over a tick's lookback window: its current and lagged values, in pips."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    sqrt,
    try_divide,
    when,
)

from tapeloom.functions.numbers import PIPS_PER_UNIT, round_half_away_from_zero

# Indicator periods in ticks, Bollinger band offset in standard deviations, and RSI thresholds.
RSI_PERIOD = 14
FAST_PERIOD = 12
SLOW_PERIOD = 26
SIGNAL_PERIOD = 9
BAND_PERIOD = 20
BAND_DEVIATIONS = 2
OVERSOLD = 30
NEUTRAL_RSI = 50.0
OVERBOUGHT = 70

BUY, HOLD, SELL = SIGNALS = ("BUY", "HOLD", "SELL")


@dataclass(frozen=True)
class LagColumns:
    """Rolling aggregates over lag columns. ``place`` is the column name template; lag 0 is the current value.

    ``depth`` names the column holding the number of available values. Early in a series this can be less than the
    period; missing lags are zero-filled, and every formula uses only the available values.
    """

    place: str
    depth: str

    def at(self, lag: int) -> str:
        return self.place.format(age=lag)

    def count(self, period: int) -> Column:
        return expr(f"least({self.depth}, {period})")

    def total(self, period: int) -> Column:
        return _sum_terms(map(self.at, range(period)))

    def gains(self, period: int) -> Column:
        """Sum the gains over the last ``period`` changes."""
        terms = (
            f"if({self.depth} > {lag}, abs({delta}) + {delta}, 0D)"
            for lag, delta in self._moves(period).items()
        )
        return _sum_terms(terms) * 0.5

    def losses(self, period: int) -> Column:
        """Sum the losses over the last ``period`` changes. A change from a zero-filled lag is never a loss."""
        return (
            _sum_terms(
                f"(abs({delta}) - {delta})" for delta in self._moves(period).values()
            )
            * 0.5
        )

    def deviation(self, period: int) -> Column:
        """Return the sample standard deviation (null for one value), shifting by lag 0 to keep the squares small."""
        count = self.count(period)
        shifts = {lag: f"({self.at(lag)} - {self.at(0)})" for lag in range(period)}
        sum_squares = _sum_terms(
            f"if({self.depth} > {lag}, {shift} * {shift}, 0D)"
            for lag, shift in shifts.items()
        )
        total_shift = self.total(period) - count * col(self.at(0))
        return sqrt(
            try_divide(
                count * sum_squares - total_shift * total_shift, count * (count - 1)
            )
        )

    def _moves(self, period: int) -> dict[int, str]:
        """Return SQL expressions for consecutive differences, keyed by the lag of the older value."""
        return {
            lag: f"({self.at(lag - 1)} - {self.at(lag)})"
            for lag in range(1, period + 1)
        }


def _sum_terms(terms: Iterable[str]) -> Column:
    return expr(" + ".join(terms))


def mean_price(prices: LagColumns, period: int) -> Column:
    """Return the simple moving average as an unrounded price."""
    return prices.total(period) / (prices.count(period) * PIPS_PER_UNIT)


def mean_pips(lags: LagColumns, period: int) -> Column:
    """Return the simple moving average, rounded to whole pips."""
    return round_half_away_from_zero(lags.total(period) / lags.count(period))


def rsi(prices: LagColumns, period: int = RSI_PERIOD) -> Column:
    """Return the RSI to two decimals. It is neutral when there are no losses, even if prices only rose."""
    gains = prices.gains(period)
    losses = nullif(prices.losses(period), lit(0.0))
    return coalesce(
        round_half_away_from_zero(10_000 * gains / (gains + losses)) / 100,
        lit(NEUTRAL_RSI),
    )


def macd_pips(prices: LagColumns) -> Column:
    """Return the fast SMA minus the slow SMA in whole pips. Dividing only once keeps rounding ties exact."""
    fast_count = prices.count(FAST_PERIOD)
    slow_count = prices.count(SLOW_PERIOD)
    difference = (
        prices.total(FAST_PERIOD) * slow_count - prices.total(SLOW_PERIOD) * fast_count
    )
    return round_half_away_from_zero(difference / (fast_count * slow_count))


def band_pips(
    prices: LagColumns, period: int = BAND_PERIOD
) -> tuple[Column, Column, Column]:
    """Return the lower, middle and upper Bollinger bands in whole pips, centered on the rounded middle band."""
    middle = mean_pips(prices, period)
    offset = BAND_DEVIATIONS * prices.deviation(period)
    return (
        round_half_away_from_zero(middle - offset),
        middle,
        round_half_away_from_zero(middle + offset),
    )


def is_overbought(rsi_column: str = "rsi") -> Column:
    return col(rsi_column) > OVERBOUGHT


def is_oversold(rsi_column: str = "rsi") -> Column:
    return col(rsi_column) < OVERSOLD


def trade_signal(rsi_column: str = "rsi") -> Column:
    """Return SELL when overbought, BUY when oversold, and HOLD otherwise."""
    return (
        when(is_overbought(rsi_column), SELL)
        .when(is_oversold(rsi_column), BUY)
        .otherwise(HOLD)
    )


def band_side() -> Column:
    """Classify ``price`` against ``bb_upper`` and ``bb_lower``. It is inside if on a band or if the bands are null."""
    price = col("price")
    return (
        when(price > col("bb_upper"), "above")
        .when(price < col("bb_lower"), "below")
        .otherwise("inside")
    )


def breached_band() -> Column:
    """Return the value of the breached band given by ``side``, or null if the price is inside the bands."""
    side = col("side")
    return when(side == "above", col("bb_upper")).when(side == "below", col("bb_lower"))
