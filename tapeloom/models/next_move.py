"""Predict the probability that a symbol's next tick rises, from its indicators and recent moves.

The model is a logistic regression on a few low-cardinality categorical features. Examples with identical features are
interchangeable, so one aggregation reduces any number of ticks to a table of at most ``prod(FEATURE_CARDINALITIES)``
counts, and fitting needs no further pass over the data.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, when

from tapeloom.functions.indicators import NEUTRAL_RSI, OVERBOUGHT, OVERSOLD
from tapeloom.models.holdout import first_test_day
from tapeloom.operators.indicators import indicator_timeline
from tapeloom.schemas import TICK_KEY
from tapeloom.sources.inputs import read_bronze
from tapeloom.sources.scratch import frees_scratch, materialize

logger = logging.getLogger(__name__)

RECENT_MOVES = 6
FEATURE_CARDINALITIES = {
    "last_two_moves": 9,
    "flat_moves": RECENT_MOVES + 1,
    "rsi_zone": 4,
    "momentum": 3,
    "band_zone": 4,
}

# Shrinks the weights towards zero, and so the model towards the baseline, where training data is sparse.
L2_PENALTY = 25.0
NEWTON_STEPS = 25


@frees_scratch
def next_move_model(bronze: DataFrame) -> DataFrame:
    """Return each tick of the latest two weeks with whether the next one ``rose`` and the predicted probability.

    ``p_baseline`` is how often prices rose after the same last move; ``p_rise`` adjusts it using the other features.
    Both are trained only on examples whose label was known before those two weeks.
    """
    ticks = materialize(_build_examples(bronze), "examples")
    test_start = first_test_day(ticks)
    train_df = ticks.where(col("next_date") < test_start)
    counts = (
        train_df.groupBy("last_move", *FEATURE_CARDINALITIES)
        .agg(count("*"), count_if("rose"))
        .collect()
    )
    baseline, offsets, weights = _fit(
        np.array(sorted(counts), dtype=np.int64).reshape(
            -1, len(FEATURE_CARDINALITIES) + 3
        )
    )

    logit = sum(
        (
            _lookup_by_level(coefs, name)
            for name, coefs in zip(FEATURE_CARDINALITIES, weights)
        ),
        _lookup_by_level(offsets, "last_move"),
    )
    predictions = ticks.where(
        (col("date") >= test_start) & col("rose").isNotNull()
    ).select(
        *TICK_KEY,
        "rose",
        _lookup_by_level(baseline, "last_move").alias("p_baseline"),
        (1 / (1 + exp(-logit))).alias("p_rise")
    )
    errors = [
        avg((col(name) - col("rose").cast("int")) ** 2)
        for name in ("p_rise", "p_baseline")
    ]
    logger.info(
        "Mean squared test error: model %s, baseline %s.",
        *predictions.agg(*errors).first()
    )
    return predictions


def _build_examples(bronze: DataFrame) -> DataFrame:
    """Build one example per tick, with zero-indexed categorical features and a label from the next tick."""
    timeline = indicator_timeline(bronze, after=1)
    price = col("price")
    prices = [
        price,
        *[timeline.previous("price", lag) for lag in range(1, RECENT_MOVES + 1)],
    ]
    moves = [
        _encode_direction(newer - older) for newer, older in zip(prices, prices[1:])
    ]
    features = {
        "last_move": moves[0],
        "last_two_moves": 3 * moves[0] + moves[1],
        "flat_moves": sum((move == 1).cast("int") for move in moves),
        "rsi_zone": sum(
            (col("rsi") > level).cast("int")
            for level in (OVERSOLD, NEUTRAL_RSI, OVERBOUGHT)
        ),
        "momentum": _encode_direction(col("macd_histogram")),
        "band_zone": when(price > col("bb_upper"), 3)
        .when(price < col("bb_lower"), 2)
        .when(col("bb_width") > 0, 1)
        .otherwise(0),
        "rose": timeline.following("price") > price,
        "next_date": timeline.following("date"),
    }
    return timeline.add(**features).result().select(*TICK_KEY, "date", *features)


def _encode_direction(change: Column) -> Column:
    """Encode a change as 0 for down, 1 for flat or unknown, and 2 for up."""
    return when(change < 0, 0).when(change > 0, 2).otherwise(1)


def _lookup_by_level(values: np.ndarray, level: str) -> Column:
    return lit(values.tolist())[col(level)]


def _fit(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Fit the model with Newton's method and return the baseline, its log-odds and the feature weights.

    Each row of ``cells`` holds the last move, the feature levels, the example count and the rise count.
    """
    last_move = cells[:, 0]
    levels = cells[:, 1:-2]
    trials = cells[:, -2]
    rises = cells[:, -1]
    total_trials, total_rises = (
        np.bincount(last_move, counts, minlength=3) for counts in (trials, rises)
    )
    baseline = np.divide(
        total_rises, total_trials, out=np.full(3, 0.5), where=total_trials > 0
    )
    offsets = np.log((total_rises + 0.5) / (total_trials - total_rises + 0.5))

    design = np.hstack(
        [
            np.eye(size)[column]
            for size, column in zip(FEATURE_CARDINALITIES.values(), levels.T)
        ]
    )
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        p_rise = 1 / (1 + np.exp(-offsets[last_move] - design @ weights))
        gradient = design.T @ (rises - trials * p_rise) - L2_PENALTY * weights
        hessian = design.T @ (
            design * (trials * p_rise * (1 - p_rise))[:, None]
        ) + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return (
        baseline,
        offsets,
        np.split(weights, np.cumsum(list(FEATURE_CARDINALITIES.values()))[:-1]),
    )


def next_move_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_move_model(read_bronze(spark, data_dir))
