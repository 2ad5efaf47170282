"""Daily return vectors: one per symbol, normalized so that a dot product is a Pearson correlation."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lag,
    lit,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tapeloom.operators.bars import daily_window, daily_closes, daily_return
from tapeloom.sources.scratch import materialize

MIN_RETURNS = 20


def return_vectors(bronze: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Materialize ``symbol`` and ``vector`` for symbols with at least ``min_returns`` daily log returns, not all zero.

    A vector has one element per day on which any symbol was quoted, with missing returns filled with 0. It is
    mean-centered and scaled to unit norm. Its dimension is bounded by the calendar; the number of symbols is unbounded.
    """
    closes = materialize(daily_closes(bronze), "closes")
    date_window = Window.orderBy("date")
    calendar = (
        closes.select("date")
        .distinct()
        .withColumns(
            {
                "day": row_number().over(date_window),
                "days": count("*").over(Window.partitionBy()).cast("int"),
            }
        )
    )
    log_return = daily_return()
    gap_days = col("day") - lag("day", 1, 0).over(daily_window()) - 1
    segment = array_append(
        array_repeat(lit(0.0), gap_days), coalesce(log_return, lit(0.0))
    )
    symbol_returns = (
        closes.join(broadcast(calendar), "date")
        .withColumns({"move": log_return, "piece": segment})
        .groupBy("symbol", "days")
        .agg(
            flatten(sort_array(collect_list(struct("day", "piece")))["piece"]).alias(
                "moves"
            ),
            count("move").alias("returns"),
            F.sum("move").alias("total"),
            F.sum(col("move") * col("move")).alias("squares"),
        )
        .where((col("returns") >= min_returns) & (col("squares") > 0))
    )
    mean = col("total") / col("days")
    norm = sqrt(col("squares") - col("total") * mean)
    padded = concat("moves", array_repeat(lit(0.0), col("days") - size("moves")))
    vector = transform(padded, lambda x: (x - mean) / norm)
    return materialize(
        symbol_returns.select("symbol", vector.alias("vector")), "vectors"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    if len(vectors) == 0:
        return np.empty((0, 0))
    contiguous = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return contiguous.flatten().to_numpy().reshape(len(contiguous), -1)


def sum_over_batches(
    vectors: DataFrame,
    batch_fn: Callable[[np.ndarray], np.ndarray],
    value_type: str = "double",
) -> np.ndarray:
    """Sum ``batch_fn`` over all vector batches. It must return a fixed-length 1-D array of Spark type ``value_type``.

    Each task sums its own batches and a shuffle combines the partial sums, so only the final array is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_fn(as_matrix(batch["vector"])) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    partials = vectors.select("vector").mapInArrow(
        sum_partition, f"place long, value {value_type}"
    )
    return (
        partials.groupBy("place")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
