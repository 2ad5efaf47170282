"""Streaming feed health metrics: total, rejected and late message counts per hour and topic partition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    timestamp_micros,
    unix_micros,
    when,
)

from tapeloom.functions.times import HOUR, SECOND, epoch_micros, floor_to, utc_day
from tapeloom.functions.validation import is_valid_tick
from tapeloom.operators.messages import decode_messages
from tapeloom.plans.compaction import compact_closed_days
from tapeloom.reports.feed import LATE_SECONDS
from tapeloom.schemas import DAY, DOUBLE, INSTANT, LONG, build_schema
from tapeloom.sources.tables import ParquetTable
from tapeloom.streaming.runner import stream_folder

HEALTH_KEY = ("hour", "partition_id")
COUNTS = build_schema(messages=LONG, rejected=LONG, late=LONG)
PARTIAL_HEALTH = build_schema(
    COUNTS,
    hour=INSTANT,
    partition_id=LONG,
    first_offset=LONG,
    max_delay=DOUBLE,
    date=DAY,
)


@dataclass(frozen=True)
class HealthSink:
    """Appends partial counts for each micro-batch and sums them on read, so late messages are always counted.

    Partial counts are tagged with their first offset. A replayed batch writes identical rows, deduplicated on read.
    """

    spark: SparkSession
    path: str

    @property
    def table(self) -> ParquetTable:
        return ParquetTable(self.spark, self.path, PARTIAL_HEALTH, order=HEALTH_KEY)

    def write(self, messages: DataFrame, may_be_repeat: bool = True) -> None:
        arrival = unix_micros("appended_at")
        decoded = decode_messages(messages).withColumn(
            "delay", when(is_valid_tick(), (arrival - epoch_micros()) / SECOND)
        )
        counts = decoded.groupBy(
            timestamp_micros(floor_to(arrival, HOUR)).alias("hour"), "partition_id"
        ).agg(
            F.min("msg_offset").alias("first_offset"),
            count("*").alias("messages"),
            count_if(isnull("delay")).alias("rejected"),
            count_if(col("delay") > LATE_SECONDS).alias("late"),
            F.max("delay").alias("max_delay"),
        )
        self.table.append(counts.withColumn("date", utc_day("hour")))

    def read(self) -> DataFrame:
        """Return counts per arrival hour and topic partition. ``max_delay`` is in seconds."""
        partial_counts = self.table.read().dropDuplicates([*HEALTH_KEY, "first_offset"])
        totals = (F.sum(name).alias(name) for name in COUNTS.names)
        return partial_counts.groupBy(*HEALTH_KEY).agg(
            *totals, F.max("max_delay").alias("max_delay")
        )

    def compact(self) -> None:
        compact_closed_days(self.table)


def stream_feed_health_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages and return total, rejected and late counts per hour and partition."""
    return stream_folder(spark, data_dir, HealthSink)
