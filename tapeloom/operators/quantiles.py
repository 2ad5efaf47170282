"""Exact quantiles of groups that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, when

from tapeloom.sources.scratch import materialize


def exact_quantiles(
    df: DataFrame, key: str, value: str, percentiles: dict[str, int], bin_width: int
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column ``value`` for each ``key``.

    One histogram locates the bin containing each target rank, and a second counts the individual values in that bin.
    No task sorts more than a group's bins or a bin's ``bin_width`` values. ``df`` is read twice; nulls are ignored.
    """
    binned = df.where(col(value).isNotNull()).select(
        key, value, floor(col(value) / bin_width).alias("bin")
    )
    histogram = binned.groupBy(key, "bin").count()
    cumulative = histogram.withColumns(
        {
            "below": _count_below([key], "bin"),
            "total": F.sum("count").over(Window.partitionBy(key)),
        }
    ).withColumn("percent", explode(lit(sorted(set(percentiles.values())))))
    target_bins = (
        cumulative.withColumn("rank", expr("(total * percent + 99) div 100 - below"))
        .where(col("rank").between(1, col("count")))
        .select(key, "bin", "percent", "rank")
    )
    counts = (
        binned.join(materialize(target_bins, "bins"), [key, "bin"])
        .groupBy(key, "percent", "rank", value)
        .count()
    )
    candidates = counts.withColumn(
        "below", _count_below([key, "percent"], value)
    ).where(col("below") < col("rank"))
    return candidates.groupBy(key).agg(
        *[
            F.max(when(col("percent") == percent, col(value))).alias(name)
            for name, percent in percentiles.items()
        ]
    )


def _count_below(keys: list[str], order_by: str) -> Column:
    return F.sum("count").over(Window.partitionBy(*keys).orderBy(order_by)) - col(
        "count"
    )
