"""Publish polled quotes as tick messages."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tapeloom.operators.messages import (
    encode_ticks,
    can_compute_change,
    ticks_from_polls,
)
from tapeloom.schemas import TICK
from tapeloom.sources.inputs import read_input
from tapeloom.sources.scratch import create_scratch_folder
from tapeloom.sources.topics import FolderTopic, Topic

logger = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    messages: DataFrame
    skipped_polls: int
    repeated_messages: int


def publish_quotes(polls: DataFrame, topic: Topic) -> PublishResult:
    """Publish one JSON message per poll, keyed by symbol. Skip and count polls with no computable price change."""
    messages = encode_ticks(ticks_from_polls(polls))
    duplicate_count = topic.publish(
        messages.withColumnsRenamed({"poll_id": "message_id", "polled_at": "sent_at"})
    )
    skipped_count = polls.where(~can_compute_change()).count()
    logger.info(
        "Published the quotes; skipped %d failed polls and %d that the topic had already.",
        skipped_count,
        duplicate_count,
    )
    return PublishResult(
        messages.select("poll_id", "key", "value", *TICK.names),
        skipped_count,
        duplicate_count,
    )


def publish_quotes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the polls in ``data_dir`` to a scratch topic; return each message with its tick columns."""
    polls = read_input(spark, data_dir, "quote_polls")
    return publish_quotes(
        polls, FolderTopic(create_scratch_folder(spark, "topic"))
    ).messages
