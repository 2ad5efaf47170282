"""Kafka and Parquet-backed message topics. Both return rows with the ``schemas.MESSAGE`` schema."""

import re
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tapeloom.operators.ordering import with_row_number
from tapeloom.schemas import LONG, MESSAGE, build_schema
from tapeloom.sources.files import Location
from tapeloom.sources.inputs import input_path
from tapeloom.sources.scratch import scratch_scope

_PUBLISHED = build_schema(MESSAGE, message_id=LONG)

_KAFKA_SCHEME = "kafka://"

# Messages are keyed by symbol, so a hot symbol skews its Kafka partition. This limit splits the read across tasks.
_KAFKA_RECORDS_PER_TASK = 500_000


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""

    def replay(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def publish(self, messages: DataFrame) -> int:
        """Publish rows with a string ``key`` and ``value``, a ``message_id`` and a ``sent_at`` timestamp.

        Returns the number of messages skipped because they were already in the topic.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by an append-only Parquet directory or a single Parquet file."""

    path: str
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream in micro-batches of up to about one input split per core, unless ``options`` sets a batch size."""
        options = {key.lower(): value for key, value in self.options.items()}
        if "maxfilespertrigger" not in options:
            options.setdefault(
                "maxbytespertrigger",
                str(spark.sparkContext.defaultParallelism * 128 * 2**20),
            )
        # The streaming file source only accepts a directory or glob, so use a glob that matches just the single file.
        path = (
            re.sub(r"(.)$", r"[\1]", self.path)
            if Location(spark, self.path).is_file()
            else self.path
        )
        return spark.readStream.schema(MESSAGE).options(**options).parquet(path)

    def replay(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(self.path)

    def publish(self, messages: DataFrame) -> int:
        """Append at the next offsets of partition 0, skipping messages whose ID, timestamp and value already exist."""
        records = messages.select(
            "message_id",
            col("sent_at").alias("appended_at"),
            col("key").cast("binary"),
            col("value").cast("binary"),
        )
        if not Location(messages.sparkSession, self.path).names():
            self._append(records, next_offset=0)
            return 0
        published = messages.sparkSession.read.schema(_PUBLISHED).parquet(self.path)
        micros = unix_micros("appended_at")
        bounds = (
            timestamp_micros(lit(bound or 0))
            for bound in records.agg(F.min(micros), F.max(micros)).first()
        )
        existing = published.where(col("appended_at").between(*bounds))
        keys = ["message_id", "appended_at", "value"]
        duplicate_count = records.join(existing, keys, "left_semi").count()
        next_offset = (
            published.where("partition_id = 0").agg(F.max("msg_offset") + 1).first()[0]
        )
        self._append(records.join(existing, keys, "left_anti"), next_offset or 0)
        return duplicate_count

    def _append(self, records: DataFrame, next_offset: int) -> None:
        offset_columns = {
            "partition_id": lit(0).cast("long"),
            "msg_offset": col("msg_offset") + next_offset,
        }
        with scratch_scope():
            numbered_df = with_row_number(records, "msg_offset").withColumns(
                offset_columns
            )
            numbered_df.select(_PUBLISHED.names).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; ``options`` are passed through to it."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic. New queries start at the latest offsets, and expired offsets are skipped."""
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.read_options("latest"))
            .load()
        )

    def replay(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options("earliest")).load()
        )

    def publish(self, messages: DataFrame) -> int:
        """Publish every message. Deduplication happens downstream."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        messages.select("key", "value").write.format("kafka").options(**options).save()
        return 0

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(_KAFKA_RECORDS_PER_TASK),
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").cast("long"), "offset", "timestamp", "key", "value"
    ).toDF(*MESSAGE.names)


def open_topic(address: str, options: dict[str, str] | None = None) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port,host:port/name``, or a ``FolderTopic`` for any other address."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address, options or {})
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and name):
        raise ValueError(f"Expected kafka://host:port/topic, got {address}")
    return KafkaTopic(servers, name, options or {})


def input_topic(data_dir: str) -> FolderTopic:
    """Return the ``tick_messages`` table in ``data_dir`` as a topic."""
    return FolderTopic(input_path(data_dir, "tick_messages"))
