"""Run streaming queries that write messages to a sink through ``foreachBatch``."""

import itertools
from collections.abc import Callable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeloom.sources.scratch import create_scratch_folder, scratch_scope
from tapeloom.sources.topics import input_topic

COMMIT_INTERVAL = "30 seconds"


class Sink(Protocol):
    def write(self, batch_df: DataFrame, /, may_be_repeat: bool = True) -> None:
        """Write one micro-batch. The first batch of a run may already have been partly or fully written."""

    def read(self) -> DataFrame:
        """Return the sink's current result."""


def start_stream(
    messages: DataFrame,
    sink: Sink,
    checkpoint_path: str,
    interval: str = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Start a query that writes to the sink every ``interval`` until stopped, resuming from ``checkpoint_path``."""
    return (
        _writer(messages, sink, checkpoint_path)
        .trigger(processingTime=interval)
        .start()
    )


def catch_up(messages: DataFrame, sink: Sink, checkpoint_path: str) -> None:
    """Write all messages that have arrived since the last checkpoint to the sink, then return."""
    _writer(messages, sink, checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def stream_folder(
    spark: SparkSession, data_dir: str, make_sink: Callable[[SparkSession, str], Sink]
) -> DataFrame:
    """Stream all messages in ``data_dir`` into a new sink in a scratch directory and return its result."""
    work_dir = create_scratch_folder(spark, "stream")
    sink = make_sink(spark, f"{work_dir}/tables")
    catch_up(input_topic(data_dir).stream(spark), sink, f"{work_dir}/progress")
    return sink.read()


def _writer(messages: DataFrame, sink: Sink, checkpoint_path: str) -> DataStreamWriter:
    batch_counter = itertools.count()

    def write(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            sink.write(batch_df, may_be_repeat=next(batch_counter) == 0)

    return (
        messages.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
