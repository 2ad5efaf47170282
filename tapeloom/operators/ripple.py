"""Find the periods of a symbol's history that must be recomputed when new ticks arrive.

A tick affects the indicators of the next ``LOOKBACK`` ticks, and recomputing a tick requires the previous ``LOOKBACK``
ticks. Both ranges are derived from tick counts per symbol and day or hour, so the ticks themselves are not shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, when

from tapeloom.operators.indicators import LOOKBACK

SYMBOL_DAY = ("symbol", "date")


def find_affected_periods(
    existing_counts: DataFrame, new_ticks: DataFrame, period: str = "date"
) -> DataFrame:
    """Return the periods to read to merge ``new_ticks``, given ``existing_counts`` (``symbol``, ``period``, ``count``).

    ``disturbed`` is true where indicators may change, and false for periods needed only as lookback. The counts may
    be lower bounds, at the cost of reading a few extra periods, but every period with ticks must be listed.
    """
    asc_window, desc_window = (
        Window.partitionBy("symbol").orderBy(order(period)) for order in (asc, desc)
    )
    updated_periods = (
        new_ticks.select("symbol", period).distinct().withColumn("has_new", lit(True))
    )
    periods = (
        existing_counts.unionByName(updated_periods, allowMissingColumns=True)
        .repartition("symbol")
        .groupBy("symbol", period)
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("count"),
            F.max("has_new").alias("has_new"),
        )
        .withColumn("through", F.sum("count").over(asc_window))
        .withColumn("before", col("through") - col("count"))
    )
    ticks_since_update = col("before") - F.max(
        when(col("has_new"), col("through"))
    ).over(asc_window)
    flagged = periods.withColumn(
        "disturbed", (ticks_since_update < LOOKBACK).eqNullSafe(True)
    )
    ticks_to_affected = F.min(when(col("disturbed"), col("before"))).over(
        desc_window
    ) - col("through")
    return (
        flagged.withColumn("needed", ticks_to_affected < LOOKBACK)
        .where("needed")
        .select("symbol", period, "disturbed")
    )
