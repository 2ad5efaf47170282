"""Exponentially decayed sums, the recurrence behind exponential moving averages and Wilder's smoothing.

No window function expresses ``y[t] = factor * y[t-1] + x[t]``, so numpy evaluates it over Arrow batches. The recurrence
is linear, so each slice can be summed independently and the decayed carry-in from earlier slices added afterwards.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tapeloom.operators.slicing import SLICE_KEY
from tapeloom.operators.timeline import Timeline

# An infinite number of steps decays the previous sum to zero, resetting the recurrence.
_RESET_STEPS = float("inf")


def decayed_sums(
    timeline: Timeline, factors: dict[str, float], keep: Sequence[str]
) -> DataFrame:
    """Replace each non-null column in ``factors`` with its decayed sum over the symbol's full history.

    Returns those columns and the ones in ``keep``.
    """
    trimmed = timeline.trim()
    trimmed = trimmed.add(_row=row_number().over(trimmed.window))
    is_first = col("_row") == 1
    if trimmed.is_cut:
        carry = when(is_first, col("_left"))
        seeded = {
            name: col(name) + rate * coalesce(carry[name], lit(0.0))
            for name, rate in factors.items()
        }
        trimmed = trimmed.join_slices(_compute_slice_carry_in(trimmed, factors)).add(
            **seeded
        )
    # Recomputing the row number forces Spark to deliver whole slices in order, regardless of the join strategy above.
    steps = when(row_number().over(trimmed.window) == 1, _RESET_STEPS).otherwise(1.0)
    return _accumulate(
        trimmed.rows.select(*keep, *factors, steps.alias("_steps")), factors
    )


def _compute_slice_carry_in(timeline: Timeline, factors: dict[str, float]) -> DataFrame:
    """Compute the sums carried into each slice by running the same recurrence over per-slice totals."""
    with_counts = (
        timeline.only_busy()
        .add(_rows=count("*").over(Window.partitionBy(*SLICE_KEY)))
        .rows
    )
    age = col("_rows") - col("_row")
    slice_totals = with_counts.groupBy(*SLICE_KEY).agg(
        count("*").alias("_rows"),
        *[
            F.sum(col(name) * F.pow(lit(rate), age)).alias(name)
            for name, rate in factors.items()
        ],
    )
    slice_window = Window.partitionBy("symbol").orderBy("_slice")
    scan_input = slice_totals.select(
        "symbol",
        lead("_slice").over(slice_window).alias("_next_slice"),
        *factors,
        when(row_number().over(slice_window) == 1, _RESET_STEPS)
        .otherwise(col("_rows"))
        .alias("_steps"),
    )
    sums = _accumulate(scan_input, factors)
    return sums.select(
        "symbol", col("_next_slice").alias("_slice"), struct(*factors).alias("_left")
    )


def _accumulate(df: DataFrame, factors: dict[str, float]) -> DataFrame:
    """Evaluate the recurrence within each partition, relying on the row order from the preceding window.

    ``_steps`` is the number of times the decay factor is applied before the row is added.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = dict.fromkeys(factors, 0.0)
        for batch in batches:
            steps = batch["_steps"].to_numpy()
            for name, rate in factors.items():
                sums = linear_scan(
                    np.power(rate, steps), batch[name].to_numpy(), carry[name]
                )
                carry[name] = sums[-1]
                batch = batch.set_column(
                    batch.schema.get_field_index(name),
                    batch.schema.field(name),
                    pa.array(sums),
                )
            yield batch

    return df.mapInArrow(scan_partition, df.schema).drop("_steps")


def linear_scan(factors: np.ndarray, inputs: np.ndarray, start: float) -> np.ndarray:
    """Compute ``y[t] = factors[t] * y[t-1] + inputs[t]`` with ``y[-1] = start``, in log2(n) vectorised steps."""
    factors, sums = factors.copy(), inputs.copy()
    sums[:1] += _apply_decay(factors[:1], np.array([start]))
    stride = 1
    while stride < len(sums):
        sums[stride:] += _apply_decay(factors[stride:], sums[:-stride])
        factors[stride:] = factors[stride:] * factors[:-stride]
        stride *= 2
    return sums


def _apply_decay(factors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Multiply ``sums`` by ``factors``. A zero factor marks a new symbol and must give 0 even if the sum overflowed."""
    return np.multiply(factors, sums, out=np.zeros(len(sums)), where=factors != 0)
