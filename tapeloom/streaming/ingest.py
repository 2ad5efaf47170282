"""Exactly-once ingestion of tick messages into the bronze table."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from tapeloom.functions.times import utc_day
from tapeloom.functions.validation import rejection_reason
from tapeloom.operators.messages import decode_messages
from tapeloom.schemas import (
    ARRIVAL_ORDER,
    DATED_TICK,
    DAY,
    MESSAGE,
    MESSAGE_KEY,
    TEXT,
    build_schema,
)
from tapeloom.sources.bronze import STREAMING_UPDATE, BronzeTable
from tapeloom.sources.scratch import cached
from tapeloom.sources.tables import ParquetTable
from tapeloom.streaming.runner import stream_folder

QUARANTINE = build_schema(MESSAGE, symbol=TEXT, reason=TEXT, date=DAY)


@dataclass
class BronzeSink:
    """Writes all decoded messages, including invalid, duplicate and late ones. Commits one version per micro-batch."""

    bronze: BronzeTable
    _version: int | None = field(default=None, init=False)

    def write(self, messages: DataFrame, may_be_repeat: bool = True) -> None:
        self._commit(decode_messages(messages), may_be_repeat)

    def read(self) -> DataFrame:
        return self.bronze.read().select(*MESSAGE_KEY, *DATED_TICK.names)

    def _commit(self, rows: DataFrame, may_be_repeat: bool) -> None:
        self._version = self.bronze.commit(
            rows, STREAMING_UPDATE, after=None if may_be_repeat else self._version
        )


@dataclass
class QuarantineSink(BronzeSink):
    """Writes valid ticks to bronze and quarantines all other messages with their raw bytes and rejection reason."""

    quarantine_path: str

    @property
    def quarantine(self) -> ParquetTable:
        """The quarantine table, partitioned by arrival date because a rejected message may have no event time."""
        return ParquetTable(
            self.bronze.spark, self.quarantine_path, QUARANTINE, order=MESSAGE_KEY
        )

    def write(self, messages: DataFrame, may_be_repeat: bool = True) -> None:
        is_rejected = col("reason").isNotNull()
        raw_columns = [
            when(is_rejected, col(name)).alias(name) for name in ("key", "value")
        ]
        decoded = decode_messages(messages).withColumn("reason", rejection_reason())
        with cached(
            decoded.select(*ARRIVAL_ORDER, *DATED_TICK.names, "reason", *raw_columns)
        ) as rows:
            rejected = rows.where(is_rejected).withColumn(
                "date", utc_day("appended_at")
            )
            self.quarantine.append(
                self.quarantine.missing(rejected, MESSAGE_KEY)
                if may_be_repeat
                else rejected
            )
            self._commit(rows.where(~is_rejected), may_be_repeat)

    def read(self) -> DataFrame:
        value_bytes = octet_length("value").cast("long").alias("value_bytes")
        return self.quarantine.read().select(
            *MESSAGE_KEY, "appended_at", "symbol", "reason", value_bytes
        )


def bronze_ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages into a new bronze table and return its rows."""
    return stream_folder(
        spark, data_dir, lambda session, path: BronzeSink(BronzeTable(session, path))
    )


def bronze_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages into new bronze and quarantine tables and return the quarantined rows."""

    def make_sink(session: SparkSession, path: str) -> QuarantineSink:
        return QuarantineSink(
            BronzeTable(session, f"{path}/bronze"), f"{path}/quarantine"
        )

    return stream_folder(spark, data_dir, make_sink)
