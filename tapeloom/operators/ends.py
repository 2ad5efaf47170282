"""Select the first and last clean ticks without shuffling the full history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tapeloom.operators.cleaning import clean_ticks, top_n_per_key, filter_valid_ticks
from tapeloom.operators.skew import distinct_count_lower_bound, join_by_symbol
from tapeloom.schemas import TICK_KEY
from tapeloom.sources.scratch import materialize


def latest_ticks(bronze: DataFrame, count: int) -> DataFrame:
    """Return the prices of each symbol's latest ``count`` clean ticks, regardless of their age."""
    recent = clean_ticks(_filter_recent_days(bronze, count), through="price")
    return top_n_per_key(recent, ["symbol"], [desc("timestamp")], count)


def _filter_recent_days(bronze: DataFrame, count: int) -> DataFrame:
    """Invalidate bronze rows older than the days needed to cover each symbol's latest ``count`` distinct ticks."""
    days = (
        filter_valid_ticks(bronze)
        .groupBy("symbol", "date")
        .agg(distinct_count_lower_bound("timestamp").alias("ticks"))
    )
    later_ticks = F.sum("ticks").over(
        Window.partitionBy("symbol").orderBy(desc("date"))
    ) - col("ticks")
    required_days = days.withColumn("needed", later_ticks < count).where("needed")
    cutoffs = materialize(
        required_days.groupBy("symbol").agg(
            F.min("date").cast("string").alias("_since")
        ),
        "starts",
    )
    # Null out the timestamp of older rows. A filter is equivalent, but would run only after Spark validated every row.
    recent_timestamp = when(col("timestamp") >= col("_since"), col("timestamp"))
    return (
        join_by_symbol(bronze, cutoffs)
        .withColumn("timestamp", recent_timestamp)
        .drop("_since")
    )


def leading_ticks(bronze: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` clean prices by symbol and time. Only the first ``count`` symbols can contain them."""
    symbols = (
        filter_valid_ticks(bronze)
        .select("symbol")
        .distinct()
        .orderBy("symbol")
        .limit(count)
    )
    candidates = bronze.where(col("symbol") <= symbols.agg(F.max("symbol")).first()[0])
    return clean_ticks(candidates, through="price").orderBy(*TICK_KEY).limit(count)
