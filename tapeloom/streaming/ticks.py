"""Streaming sinks for clean ticks and the latest quote per symbol.

Duplicates must be detected however late they arrive, so a watermark could never evict streaming state. Instead, each
micro-batch is deduplicated against the stored ticks, scanning only the hours present in the batch.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, struct, xxhash64

from tapeloom.operators.cleaning import top_n_per_key
from tapeloom.operators.messages import deduplicate_by_arrival, decode_valid_ticks
from tapeloom.plans.compaction import compact_closed_days
from tapeloom.schemas import (
    ARRIVAL,
    ARRIVAL_ORDER,
    DATED_TICK,
    DAY,
    LONG,
    MESSAGE_KEY,
    TICK,
    TICK_KEY,
    build_schema,
)
from tapeloom.sources.scratch import materialize
from tapeloom.sources.tables import ParquetTable, Vicinity
from tapeloom.streaming.runner import stream_folder


@dataclass(frozen=True)
class CleanTickSink:
    """Deduplicates valid ticks by symbol and timestamp, keeping the one appended to the topic first.

    Writes are append-only. Topic partitions are consumed at different rates, so the earliest message is occasionally
    read after a duplicate has been stored. That duplicate is recorded in a small tombstone table and excluded on read.
    """

    spark: SparkSession
    path: str

    @property
    def accepted(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.path}/accepted",
            build_schema(DATED_TICK, ARRIVAL),
            order=("timestamp",),
        )

    @property
    def displaced(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.path}/displaced",
            build_schema(ARRIVAL, date=DAY),
            order=MESSAGE_KEY,
        )

    def write(self, messages: DataFrame, may_be_repeat: bool = True) -> None:
        self.admit(messages)

    def admit(self, messages: DataFrame) -> DataFrame:
        """Idempotently append ticks, skipping any whose key is already stored from the same or an earlier message.

        Returns the ticks in ``messages`` that are now accepted, whether written by this call or an earlier one.
        ``is_new`` marks ticks whose key was not previously stored.
        """
        self.accepted.finish_pending()
        keys = list(TICK_KEY)
        arrival = struct(*ARRIVAL_ORDER)
        existing_arrival = col("rival")
        incoming = materialize(deduplicate_by_arrival(messages), "arrivals")
        scan_filter = Vicinity.of_ticks(incoming)
        existing = (
            self.accepted.read(scan_filter.days)
            .where(scan_filter.holds)
            .join(incoming, keys, "left_semi")
        )
        joined = incoming.join(
            existing.groupBy(*keys).agg(F.min(arrival).alias("rival")), keys, "left"
        )
        accepted = materialize(
            joined.where(existing_arrival.isNull() | (arrival <= existing_arrival)),
            "admitted",
        )
        replacements = accepted.where(arrival < existing_arrival)
        if not replacements.isEmpty():
            self.displaced.append(replacements.select("rival.*", "date"))
        self.accepted.append(accepted.where(~arrival.eqNullSafe(existing_arrival)))
        return accepted.withColumn("is_new", existing_arrival.isNull()).drop("rival")

    def ticks(self, days: list | None = None) -> DataFrame:
        """Return the current clean ticks, optionally limited to ``days``."""
        return self.accepted.read(days).join(
            self.displaced.read(days), list(MESSAGE_KEY), "left_anti"
        )

    def read(self) -> DataFrame:
        return self.ticks().select(*DATED_TICK.names, *MESSAGE_KEY)

    def compact(self) -> None:
        compact_closed_days(self.accepted)
        compact_closed_days(self.displaced)


@dataclass(frozen=True)
class LatestQuoteSink:
    """Maintains each symbol's latest quote by event time, in a table hash-partitioned by symbol into ``shards``.

    Selecting the latest quote is order-independent and idempotent, so no tick history is needed. Only shards with an
    updated quote are rewritten. Do not change ``shards`` once the table exists.
    """

    spark: SparkSession
    path: str
    shards: int = 8

    @property
    def table(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            self.path,
            build_schema(TICK, ARRIVAL, shard=LONG),
            "shard",
            ("symbol",),
        )

    def write(self, messages: DataFrame, may_be_repeat: bool = True) -> None:
        self.table.finish_pending()
        incoming = decode_valid_ticks(messages).withColumn(
            "shard", pmod(xxhash64("symbol"), lit(self.shards))
        )
        existing = self.table.read().withColumn("is_new", lit(False))
        quotes = existing.unionByName(
            incoming.drop("date").withColumn("is_new", lit(True))
        )
        latest_quotes = top_n_per_key(
            quotes, ["symbol"], [desc("timestamp"), *ARRIVAL_ORDER, "is_new"]
        )
        self.table.upsert(
            materialize(latest_quotes.where("is_new"), "quotes"), ["symbol"]
        )

    def read(self) -> DataFrame:
        return self.table.read().select(TICK.names)


def stream_clean_ticks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages and return the valid, deduplicated ticks."""
    return stream_folder(spark, data_dir, CleanTickSink)


def stream_latest_quotes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages and return the latest quote for each symbol."""
    return stream_folder(spark, data_dir, LatestQuoteSink)
