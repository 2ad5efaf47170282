"""Tests for tick cleaning and indicators against hand-computed cases and exact arithmetic."""

import random

import numpy as np
import pytest

from tapeloom.operators.cleaning import clean_ticks
from tapeloom.operators.decay import linear_scan
from tapeloom.operators.indicators import (
    latest_indicators,
    silver_rows,
    with_indicators,
)
from tapeloom.operators.timeline import tick_timeline
from tapeloom.reports.indicators import wilder_rsi
from tapeloom.schemas import INDICATORS, TICK_KEY
from tapeloom.sources.inputs import read_bronze
from tests import brute_force
from tests.market import INFINITY, NAN, random_walk
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    make_df,
    collect_rows,
    make_tick_series,
    make_tick,
)


def compute_silver_rows(spark, prices):
    return sorted(
        collect_rows(silver_rows(make_df(spark, make_tick_series("A", prices)))),
        key=lambda row: row["timestamp"],
    )


def add_tick_keys(ticks, rows):
    return [
        {"symbol": tick["symbol"], "timestamp": tick["timestamp"], **row}
        for tick, row in zip(ticks, rows)
    ]


def test_deduplication_prefers_valid_tick_over_invalid_duplicates(spark):
    duplicates = [
        make_tick("A", at(), price) for price in (None, -1.0, 0.0, NAN, INFINITY)
    ] + [make_tick("A", at(), 5.0, batch_id=9)]
    assert collect_column(clean_ticks(make_df(spark, duplicates)), "price") == [5.0]


def test_deduplication_prefers_earliest_batch_then_smallest_values(spark):
    duplicates = [
        make_tick("A", at(), 1.0, batch_id=2),
        make_tick("A", at(), 9.0, batch_id=1, prev_close=1.0),
    ]
    duplicates += [
        make_tick("A", at(), 8.0, batch_id=1, prev_close=close)
        for close in (None, NAN, 7.0)
    ]
    for transform in (clean_ticks, silver_rows):
        assert [
            (row["price"], row["prev_close"])
            for row in collect_rows(transform(make_df(spark, duplicates)))
        ] == [(8.0, 7.0)]


def test_initial_ticks_use_partial_windows(spark):
    first, second = compute_silver_rows(spark, [10, 11])
    assert (first["rsi"], first["macd"], first["bb_upper"], first["signal"]) == (
        50,
        0,
        None,
        "HOLD",
    )
    assert (second["bb_lower"], second["bb_upper"], second["bb_width"]) == (
        9.0858,
        11.9142,
        2.8284,
    )


@pytest.mark.parametrize(
    ("prices", "rsi", "signal"),
    [
        ([10, 11, 12], 50, "HOLD"),
        ([12, 11, 10], 0, "BUY"),
        ([10, 12, 11], 66.67, "HOLD"),
        ([10, 17, 14], 70, "HOLD"),
        ([10, 13, 6], 30, "HOLD"),
        ([10, 18, 16], 80, "SELL"),
        ([10, 9.9999, 1e20], 100, "SELL"),
    ],
)
def test_rsi_and_signal(spark, prices, rsi, signal):
    last_row = compute_silver_rows(spark, prices)[-1]
    assert (last_row["rsi"], last_row["signal"]) == (rsi, signal)


@pytest.mark.parametrize(("rsi_period", "band_period"), [(14, 20), (5, 30)])
def test_indicators_match_exact_decimal_arithmetic(cramped, rsi_period, band_period):
    rng = random.Random(1)
    walk_params = {
        "TINY": (0.002, 0.0001),
        "PLAIN": (100.0, 0.0001),
        "HUGE": (4_900_200.9481, 12.3457),
    }
    ticks, expected = [], []
    for symbol, (start, step) in walk_params.items():
        prices = random_walk(rng, 250, start, step)
        history = make_tick_series(symbol, prices)
        ticks += history
        expected += add_tick_keys(
            history, brute_force.compute_indicators(prices, rsi_period, band_period)
        )
    timeline = with_indicators(
        tick_timeline(make_df(cramped, ticks), before=33),
        "price",
        rsi_period,
        band_period,
    )
    assert_same_rows(
        timeline.result().select(*TICK_KEY, *INDICATORS.names), expected, tolerance=0
    )


def test_extreme_price_does_not_fail_job_or_affect_later_windows(spark):
    prices = random_walk(random.Random(2), 40)
    last_row = compute_silver_rows(spark, [1.0, 1e308, *prices])[-1]
    assert {
        name: last_row[name] for name in INDICATORS.names
    } == brute_force.compute_indicators(prices)[-1]


def test_latest_indicators_lookback_skips_duplicate_and_invalid_rows(cramped):
    prices = random_walk(random.Random(4), 80)
    history = make_tick_series("A", prices, hours=12)
    dirty_ticks = [history[-1]] * 500 + [
        make_tick("A", at(days=50, seconds=second), -1.0) for second in range(500)
    ]
    latest_df = latest_indicators(make_df(cramped, history + dirty_ticks)).select(
        *INDICATORS.names
    )
    assert collect_rows(latest_df) == brute_force.compute_indicators(prices)[-1:]


@pytest.fixture(params=["spark", "cramped"])
def awkward_bronze(request, awkward_dir):
    return read_bronze(request.getfixturevalue(request.param), awkward_dir)


def test_extreme_price_does_not_affect_wilder_rsi_of_other_symbols(cramped):
    rng = random.Random(17)
    other_ticks = [
        row
        for symbol in range(20)
        for row in make_tick_series(f"S{symbol}", random_walk(rng, 20))
    ]
    actual_df = wilder_rsi(
        make_df(
            cramped,
            other_ticks + make_tick_series("A", [1.0] * 20 + [1e308] + [1.0] * 20),
        )
    )
    assert_same_rows(
        actual_df.where("symbol != 'A'"), wilder_rsi(make_df(cramped, other_ticks))
    )
    assert collect_column(actual_df.where("symbol = 'A'"), "wilder_rsi")[
        20:22
    ] == pytest.approx([100, 100 * 13 / 27])


def test_linear_scan_resets_overflowed_sum_at_symbol_boundary():
    sums = linear_scan(
        np.array([0, 0.5, 0, 0.5]), np.array([1, INFINITY, 4, 1]), start=NAN
    )
    assert sums.tolist() == [1, INFINITY, 4, 3]


def test_constant_price_keeps_wilder_rsi_until_both_averages_underflow(spark):
    values = collect_column(
        wilder_rsi(
            make_df(spark, make_tick_series("A", [10, 13, 11] * 6 + [11] * 12_000))
        ),
        "wilder_rsi",
    )[17:]
    assert values[:8000] == pytest.approx([values[0]] * 8000)
    assert {round(value, 6) for value in values} == {round(values[0], 6), 50}
