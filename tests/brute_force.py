"""Brute-force reference implementations of the calculations, using plain Python and exact decimals."""

import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from itertools import pairwise

import numpy as np


def group_ticks_by_symbol(ticks: list[dict]) -> dict[str, list[dict]]:
    """Return each symbol's ticks, sorted by timestamp."""
    grouped = defaultdict(list)
    for row in sorted(ticks, key=lambda row: row["timestamp"]):
        grouped[row["symbol"]].append(row)
    return grouped


def compute_indicators(
    prices: list[float], rsi_period: int = 14, band_period: int = 20
) -> list[dict]:
    values = [Fraction(repr(price)) for price in prices]
    deltas = [Fraction(0)] + [
        current - previous for previous, current in pairwise(values)
    ]
    rows, macds = [], []
    for count in range(1, len(values) + 1):
        history, recent_deltas = values[:count], deltas[:count][-rsi_period:]
        gain = sum(max(delta, 0) for delta in recent_deltas)
        loss = sum(max(-delta, 0) for delta in recent_deltas)
        rsi = _round_half_up(100 - 100 / (1 + gain / loss), 2) if loss else 50
        fast_avg = statistics.mean(history[-12:])
        slow_avg = statistics.mean(history[-26:])
        macds.append(_round_half_up(fast_avg - slow_avg))
        signal_line = _round_half_up(statistics.mean(macds[-9:]))
        row = {
            "rsi": rsi,
            "macd": macds[-1],
            "macd_signal": signal_line,
            "macd_histogram": macds[-1] - signal_line,
        }
        row |= {
            "ema_12": fast_avg,
            "ema_26": slow_avg,
            **_compute_bollinger_bands(history[-band_period:]),
        }
        row = {
            name: None if value is None else float(value) for name, value in row.items()
        }
        rows.append(
            {**row, "signal": "SELL" if rsi > 70 else "BUY" if rsi < 30 else "HOLD"}
        )
    return rows


def _compute_bollinger_bands(values: list[Fraction]) -> dict:
    if len(values) == 1:
        return dict.fromkeys(("bb_upper", "bb_lower", "bb_width"))
    with localcontext(prec=60):
        stddev = Fraction(_to_decimal(statistics.variance(values)).sqrt())
    middle = _round_half_up(statistics.mean(values))
    upper = _round_half_up(middle + 2 * stddev)
    lower = _round_half_up(middle - 2 * stddev)
    return {"bb_upper": upper, "bb_lower": lower, "bb_width": upper - lower}


def _round_half_up(value: Fraction, places: int = 4) -> Fraction:
    with localcontext(prec=60):
        return Fraction(
            _to_decimal(value).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
        )


def _to_decimal(value: Fraction) -> Decimal:
    return Decimal(value.numerator) / value.denominator


def exponential_average(values: list[float], period: int) -> list[float]:
    averages = values[:1]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (period + 1) * (value - averages[-1]))
    return averages


def wilder_average(deltas: list[float], period: int = 14) -> list[float | None]:
    """Return Wilder's moving average for each tick, given one delta for every tick except the first."""
    averages = [None] * min(period, len(deltas) + 1)
    if len(deltas) >= period:
        averages.append(sum(deltas[:period]) / period)
        for delta in deltas[period:]:
            averages.append((averages[-1] * (period - 1) + delta) / period)
    return averages


def compute_normalized_returns(ticks: list[dict]) -> tuple[list[str], np.ndarray]:
    """Return the sorted symbols with at least 20 daily returns, and their zero-mean, unit-norm return vectors."""
    days = sorted({row["date"] for row in ticks})
    vectors = {}
    for symbol, history in sorted(group_ticks_by_symbol(ticks).items()):
        closes = {row["date"]: row["price"] for row in history}
        returns = {
            day: np.log(closes[day] / closes[prev_day])
            for prev_day, day in pairwise(closes)
        }
        vector = np.array([returns.get(day, 0.0) for day in days])
        if len(returns) >= 20 and vector.std() > 0:
            vectors[symbol] = (vector - vector.mean()) / np.linalg.norm(
                vector - vector.mean()
            )
    return list(vectors), np.array(list(vectors.values()))


def find_connected_components(nodes: list, edges: list[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
