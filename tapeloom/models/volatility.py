"""Forecast each symbol's next absolute daily return.

The model is linear in summary statistics of earlier returns and minimises the absolute error, so that a split or a bad
print does not dominate the fit. Each step of iteratively reweighted least squares is one aggregation over the examples.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    reverse,
    size,
    transform,
    try_divide,
)

from tapeloom.models.holdout import first_test_day
from tapeloom.operators.bars import daily_window, daily_closes, daily_return
from tapeloom.sources.inputs import read_bronze
from tapeloom.sources.scratch import materialize

logger = logging.getLogger(__name__)

HISTORY_MOVES = 20
MIN_EARLIER_MOVES = 5
# The robust means cap each absolute return at this multiple of the median.
MOVE_CAP = 4
FEATURES = ("constant", "baseline", "median", "robust_mean", "recent_mean")

MAX_STEPS = 20
CONVERGENCE_TOLERANCE = 0.002
# Residuals below this fraction of the mean absolute error all get the same weight.
ERROR_FLOOR = 0.02


def volatility_forecast(bronze: DataFrame) -> DataFrame:
    """Return the ``actual`` absolute daily return, the mean of the prior 20 and the forecast for the last two weeks."""
    days = materialize(_daily_moves(bronze), "moves")
    is_test = col("date") >= first_test_day(days)
    examples = days.where(col("earlier") >= MIN_EARLIER_MOVES)
    forecast = greatest(_predict(_fit(examples.where(~is_test))), lit(0.0))
    predictions = examples.where(is_test).select(
        "symbol", "date", "actual", "baseline", forecast.alias("forecast")
    )
    errors = [
        avg(F.abs(col(name) - col("actual"))) for name in ("forecast", "baseline")
    ]
    logger.info(
        "Mean absolute test error: model %s, baseline %s.",
        *predictions.agg(*errors).first(),
    )
    return predictions


def _daily_moves(bronze: DataFrame) -> DataFrame:
    """Return every observed day with its absolute return and features computed only from earlier returns."""
    abs_return = F.abs(daily_return())
    days = (
        daily_closes(bronze)
        .withColumn("actual", abs_return)
        .withColumn(
            "history",
            collect_list("actual").over(daily_window().rowsBetween(-HISTORY_MOVES, -1)),
        )
        .withColumn(
            "median", expr("get(sort_array(history), cast(size(history) / 2 AS int))")
        )
        .withColumn(
            "capped", transform("history", lambda x: least(x, MOVE_CAP * col("median")))
        )
    )
    return days.select(
        "symbol",
        "date",
        "actual",
        size("history").alias("earlier"),
        lit(1.0).alias("constant"),
        _array_mean(col("history")).alias("baseline"),
        "median",
        _array_mean(col("capped")).alias("robust_mean"),
        _array_mean(F.slice(reverse("capped"), 1, MIN_EARLIER_MOVES)).alias(
            "recent_mean"
        ),
    )


def _array_mean(values: Column) -> Column:
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def _predict(weights: np.ndarray) -> Column:
    return sum(weight * col(name) for weight, name in zip(weights.tolist(), FEATURES))


def _fit(train_df: DataFrame) -> np.ndarray:
    """Start from the baseline and keep the best weights seen, so the training error never exceeds the baseline's."""
    weights = best_weights = np.array([float(name == "baseline") for name in FEATURES])
    best_error = train_df.agg(avg(F.abs(col("actual") - col("baseline")))).first()[0]
    if not best_error:
        return best_weights
    products = [
        expr(f"sum({a} * {b} / scale)") for a in FEATURES for b in (*FEATURES, "actual")
    ]
    for iteration in range(MAX_STEPS):
        abs_residual = F.abs(col("actual") - _predict(weights))
        weighted = train_df.withColumn(
            "scale", greatest(abs_residual, lit(ERROR_FLOOR * best_error))
        )
        error, *sums = weighted.agg(avg(abs_residual), *products).first()
        improvement = 1 - error / best_error
        if improvement > 0:
            best_weights, best_error = weights, error
        if error == 0 or (iteration and improvement < CONVERGENCE_TOLERANCE):
            break
        normal_equations = np.reshape(sums, (len(FEATURES), -1))
        weights = np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1])[0]
    return best_weights


def volatility_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return volatility_forecast(read_bronze(spark, data_dir))
