"""Backfill bronze after an outage by replaying the topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeloom.operators.cleaning import filter_valid_ticks
from tapeloom.operators.messages import deduplicate_by_arrival
from tapeloom.schemas import BRONZE, TICK_KEY
from tapeloom.sources.bronze import WRITE, BronzeTable
from tapeloom.sources.inputs import read_bronze
from tapeloom.sources.scratch import materialize, create_scratch_folder
from tapeloom.sources.topics import input_topic

logger = logging.getLogger(__name__)


def merge_missing_ticks(messages: DataFrame, bronze: BronzeTable) -> DataFrame:
    """Insert valid ticks from ``messages`` that have no valid row in bronze, in one commit; return the inserted rows.

    The merge is insert-only and idempotent: merging the same messages again commits nothing.
    """
    candidates = materialize(deduplicate_by_arrival(messages), "replayed")
    min_ts, max_ts = candidates.agg(F.min("timestamp"), F.max("timestamp")).first()
    existing = bronze.read()
    existing_keys = (
        filter_valid_ticks(existing.where(col("timestamp").between(min_ts, max_ts)))
        .select(*TICK_KEY)
        .distinct()
    )
    missing = materialize(
        candidates.join(existing_keys, list(TICK_KEY), "left_anti"), "missing"
    )
    missing_count = missing.count()
    if missing_count == 0:
        logger.info("Bronze already holds every replayed tick.")
        return existing.select(BRONZE.names).limit(0)
    version = bronze.commit(missing, WRITE)
    logger.info("Merged %d ticks into bronze as version %d.", missing_count, version)
    return bronze.ticks.read().where(col("batch_id") == version).select(BRONZE.names)


def bronze_backfill_merge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the messages in ``data_dir`` into a shallow clone of its bronze table."""
    bronze_clone = BronzeTable(
        spark, create_scratch_folder(spark, "bronze"), base=read_bronze(spark, data_dir)
    )
    return merge_missing_ticks(input_topic(data_dir).replay(spark), bronze_clone)
