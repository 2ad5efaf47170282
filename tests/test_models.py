"""Tests for the ML models: holdout accuracy, absence of look-ahead bias and detection of injected patterns."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate
from statistics import fmean

import pytest
from pyspark.sql.functions import col, median, when

from tapeloom.models.anomalies import tick_anomaly_scores
from tapeloom.models.next_move import next_move_model
from tapeloom.models.regimes import UNKNOWN_REGIME, market_regimes
from tapeloom.models.volatility import volatility_forecast
from tapeloom.sources.inputs import read_bronze
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    make_df,
    collect_rows,
    make_tick_series,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_holdout_start_date(ticks):
    return max(row["date"] for row in ticks) - timedelta(days=13)


def drop_column(rows, column):
    return [{key: value for key, value in row.items() if key != column} for row in rows]


def mean_squared_error(rows, prediction_col):
    return fmean((row[prediction_col] - row["rose"]) ** 2 for row in rows)


def mean_absolute_error(rows, prediction_col):
    return fmean(abs(row[prediction_col] - row["actual"]) for row in rows)


def returns_to_prices(log_returns):
    return [
        round(100 * math.exp(cumulative_return), 4)
        for cumulative_return in accumulate(log_returns)
    ]


def test_next_move_model_learns_multi_step_pattern(spark):
    cyclic_ticks = make_tick_series("A", [10, 11, 12, 11] * 500, hours=1)
    predictions = collect_rows(next_move_model(make_df(spark, cyclic_ticks)))
    assert mean_squared_error(predictions, "p_rise") < 0.1 * mean_squared_error(
        predictions, "p_baseline"
    )


@pytest.mark.parametrize(
    ("model", "time", "estimate"),
    [
        (next_move_model, "timestamp", "p_rise"),
        (volatility_forecast, "date", "forecast"),
    ],
)
def test_predictions_have_no_lookahead_bias(spark, awkward_dir, model, time, estimate):
    bronze_df = read_bronze(spark, awkward_dir)
    cutoff_date = "2024-02-16"
    perturbed_df = bronze_df.withColumn(
        "price", col("price") * when(col("timestamp") >= cutoff_date, 3).otherwise(1)
    )
    cutoff_filter = col(time).cast("string") <= cutoff_date
    columns = ["symbol", time, estimate]
    expected, actual = (
        collect_rows(model(df).where(cutoff_filter).select(columns))
        for df in (bronze_df, perturbed_df)
    )
    assert expected
    assert_same_rows(actual, expected)


def test_regimes_have_no_lookahead_bias(spark, awkward_dir):
    bronze_df = read_bronze(spark, awkward_dir)
    cutoff_date = "2024-02-16"
    perturbed_df = bronze_df.withColumn(
        "price", col("price") * when(col("timestamp") >= cutoff_date, 3).otherwise(1)
    )
    columns = ["symbol", "date", "held_out", "regime"]
    expected_df, actual_df = (
        market_regimes(df).where(col("date") < cutoff_date).select(columns)
        for df in (bronze_df, perturbed_df)
    )
    assert not expected_df.where("held_out").isEmpty()
    assert_same_rows(actual_df, expected_df)


def test_detects_synthetic_regimes(spark):
    rng = random.Random(13)
    regime_params = {
        "calm": (0, 0.004),
        "trending": (0.01, 0.004),
        "turbulent": (0, 0.05),
    }
    ticks = []
    for symbol in "ABCDEF":
        returns = [
            rng.gauss(*params) for params in regime_params.values() for _ in range(40)
        ]
        ticks += make_tick_series(symbol, returns_to_prices(returns), days=1)
    labels = collect_column(
        market_regimes(make_df(spark, ticks)), "regime", order="date"
    )
    for i, regime in enumerate(regime_params):
        steady_state_labels = labels[6 * (40 * i + 15) : 6 * 40 * (i + 1)]
        assert Counter(steady_state_labels)[regime] >= 0.8 * len(steady_state_labels)


def test_regime_labels_match_median_volatility_and_trend(spark, sample_dir):
    regimes_df = market_regimes(read_bronze(spark, sample_dir)).where(
        col("regime") != UNKNOWN_REGIME
    )
    medians = (
        regimes_df.groupBy("regime")
        .agg(median("relative_volatility"), median("trend_strength"))
        .collect()
    )
    flags_by_regime = {
        regime: (volatility > 1.25, trend > 0.5)
        for regime, volatility, trend in medians
    }
    assert flags_by_regime == {
        "calm": (False, False),
        "trending": (False, True),
        "turbulent": (True, False),
    }


def test_flags_injected_anomalies_but_not_stock_splits_or_volatile_symbols(spark):
    rng = random.Random(14)
    ticks_by_symbol = {}
    for symbol, volatility in (("QUIET", 0.0005), ("LIVELY", 0.02)):
        returns = [
            math.log(0.5) if i == 1500 else rng.gauss(0, volatility)
            for i in range(2000)
        ]
        rows = make_tick_series(symbol, returns_to_prices(returns), seconds=10)
        ticks_by_symbol[symbol] = [
            {**row, "volume": 1000 + i, "exchange": "QNA"} for i, row in enumerate(rows)
        ]
    quiet_ticks = ticks_by_symbol["QUIET"]
    quiet_ticks[100]["price"] = round(quiet_ticks[100]["price"] * 1.03, 4)
    quiet_ticks[200]["volume"] *= 100
    quiet_ticks[300]["exchange"] = "QNB"
    quiet_ticks[400]["volume"] = None
    quiet_ticks[500]["timestamp"] = at(seconds=4990.01)
    anomalies_df = tick_anomaly_scores(
        make_df(spark, quiet_ticks + ticks_by_symbol["LIVELY"])
    ).where("is_anomaly")
    assert collect_column(anomalies_df, "reason") == [
        "price",
        "volume",
        "exchange",
        "missing_field",
        "timing",
    ]


def test_flags_price_spikes_stale_prices_and_feed_gaps_but_not_closed_exchange(spark):
    rng = random.Random(19)
    prices = returns_to_prices(
        [math.log(0.5) if i == 1500 else rng.gauss(0, 0.0005) for i in range(2000)]
    )
    for i in (100, 101, 1999):
        prices[i] *= 100
    prices[500:510] = [prices[500]] * 10
    faulty_ticks = make_tick_series("A", prices, seconds=10)
    for i in range(1000, 2000):
        faulty_ticks[i]["timestamp"] = at(seconds=10 * i, hours=3)
    # This symbol's exchange closes at noon.
    early_close_ticks = [
        {**row, "exchange": "QNB"}
        for row in make_tick_series(
            "B", prices[600:960] * 3 + [prices[959]] * 900, seconds=10
        )
    ]
    anomalies_df = tick_anomaly_scores(
        make_df(spark, faulty_ticks + early_close_ticks)
    ).where("is_anomaly")
    assert collect_column(anomalies_df, "reason") == ["price"] * 2 + ["frozen"] * 5 + [
        "silence",
        "price",
    ]
