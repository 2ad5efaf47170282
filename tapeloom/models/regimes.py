"""Cluster every symbol's days into calm, trending and turbulent regimes, and measure signal hit rates in each."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    nullif,
    percentile,
    stddev,
    try_divide,
    when,
)

from tapeloom.functions.geometry import nearest_row_index
from tapeloom.functions.indicators import BUY, NEUTRAL_RSI, SELL
from tapeloom.models.holdout import first_test_day
from tapeloom.operators.bars import daily_window, daily_return
from tapeloom.operators.kmeans import fit_kmeans
from tapeloom.reports.indicators import daily_indicators
from tapeloom.sources.inputs import read_bronze
from tapeloom.sources.scratch import materialize

CALM, TRENDING, TURBULENT = REGIMES = ("calm", "trending", "turbulent")
UNKNOWN_REGIME = "unknown"

RECENT_DAYS = 7
TREND_DAYS = 14
NORM_DAYS = 250
# Turbulence scales from 0 at a symbol's median volatility to 1 at this multiple of it. Without the lower clip, one of
# the three clusters would be wasted on very low-volatility days.
FULL_TURBULENCE = 2.0


def market_regimes(bronze: DataFrame) -> DataFrame:
    """Label each observed day of each symbol as calm, trending or turbulent, to show when signals are reliable.

    ``volatility`` is the standard deviation of the last seven returns, and ``relative_volatility`` is its ratio to the
    symbol's median over the past year. ``trend_strength`` is the 14-day efficiency ratio: net return over the sum of
    absolute returns. Regimes persist whereas noise does not, so turbulence, trend and the daily RSI's deviation from
    neutral are averaged over the last seven days before they are clustered across all symbols.

    The clusters are fitted without the latest two weeks, so a ``held_out`` day's label has no look-ahead bias.
    A day before the symbol's first return is ``unknown``, as is every day if there is no training data. Per regime,
    ``signal_days`` counts the held-out BUY and SELL days that have a next close, and ``signal_hit_rate`` is the
    fraction of them that predicted its direction correctly.
    """
    days = materialize(_build_daily_features(bronze), "days")
    days = days.withColumn("held_out", col("date") >= first_test_day(days))
    model = fit_kmeans(days.where("evidence > 0 AND NOT held_out"), len(REGIMES))
    prediction = get(
        lit(_label_clusters(model.centres)).cast("array<string>"),
        nearest_row_index(model.anchors),
    )
    labelled = days.withColumn(
        "regime", coalesce(when(col("evidence") > 0, prediction), lit(UNKNOWN_REGIME))
    )
    hit = col("signal_right").cast("int")
    hit_rates = (
        labelled.where("held_out")
        .groupBy("regime")
        .agg(count(hit).alias("signal_days"), avg(hit).alias("signal_hit_rate"))
    )
    joined = labelled.join(broadcast(hit_rates), "regime", "left").fillna(
        {"signal_days": 0}
    )
    indicator_columns = [
        "volatility",
        "relative_volatility",
        "trend_strength",
        "rsi",
        "signal",
    ]
    return joined.select(
        "symbol",
        "date",
        "regime",
        "held_out",
        *indicator_columns,
        "signal_days",
        "signal_hit_rate"
    )


def _build_daily_features(bronze: DataFrame) -> DataFrame:
    move = col("move")
    recent_window, trend_window, year_window = (
        daily_window().rowsBetween(1 - days, 0)
        for days in (RECENT_DAYS, TREND_DAYS, NORM_DAYS)
    )
    # Down-weight a symbol's first days: they have few returns, and any single return looks like a perfect trend.
    coverage = count(move).over(recent_window) / RECENT_DAYS
    efficiency_ratio = try_divide(
        F.sum(move).over(trend_window), F.sum(F.abs(move)).over(trend_window)
    )
    next_move = lead(move).over(daily_window())
    signal = col("signal")
    days = (
        daily_indicators(bronze)
        .select("symbol", "date", "rsi", "signal", daily_return().alias("move"))
        .withColumns(
            {
                "evidence": coverage,
                "volatility": stddev(move).over(recent_window),
                "trend": coalesce(
                    efficiency_ratio * count(move).over(trend_window) / TREND_DAYS,
                    lit(0.0),
                ),
                "signal_right": when(signal == BUY, next_move > 0).when(
                    signal == SELL, next_move < 0
                ),
            }
        )
    )
    median_volatility = percentile(nullif(col("volatility"), lit(0.0)), 0.5).over(
        year_window
    )
    normalized = days.withColumn(
        "relative_volatility", coalesce(col("volatility") / median_volatility, lit(1.0))
    )
    clipped = least(greatest("relative_volatility", lit(1.0)), lit(FULL_TURBULENCE))
    turbulence = log(FULL_TURBULENCE, clipped) * col("evidence")
    rsi_deviation = (col("rsi") - NEUTRAL_RSI) / NEUTRAL_RSI * col("evidence")
    features = {
        "turbulence": turbulence,
        "trend_strength": col("trend"),
        "stretch": rsi_deviation,
    }
    # Take absolute values only after averaging, so that random runs up and down cancel out.
    smoothed = normalized.withColumns(
        {name: F.abs(avg(expr).over(recent_window)) for name, expr in features.items()}
    )
    # Squaring compresses small, noisy values, so that the large ones determine the clusters.
    return smoothed.withColumn("vector", array(*(F.pow(name, 2) for name in features)))


def _label_clusters(centroids: np.ndarray) -> list[str]:
    """Label the most volatile cluster turbulent, the remaining one with the stronger trend trending, and one calm."""
    labels = [CALM] * len(centroids)
    unlabelled = list(range(len(centroids)))
    for label, feature_index in ((TURBULENT, 0), (TRENDING, 1)):
        if len(unlabelled) > 1:
            cluster_index = max(unlabelled, key=centroids[:, feature_index].__getitem__)
            labels[cluster_index] = label
            unlabelled.remove(cluster_index)
    return labels


def market_regimes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_regimes(read_bronze(spark, data_dir))
