"""The weekday batch: refresh silver, then publish gold. A scheduler starts it at 17:00 UTC, Monday to Friday."""

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeloom.plans.gold import STOCK_PRICES, TECHNICAL_SIGNALS, publish_gold
from tapeloom.plans.silver import read_silver, refresh_silver, restore_silver
from tapeloom.sources.inputs import read_bronze, read_input
from tapeloom.sources.scratch import create_scratch_folder
from tapeloom.sources.serving import FolderTarget, ServingTarget

logger = logging.getLogger(__name__)

RUN_HOUR_UTC = 17
RETRY_DELAY = timedelta(minutes=5)

Outcome = TypeVar("Outcome")


def run_daily_batch(
    bronze: DataFrame,
    commits: DataFrame,
    silver_path: str,
    progress_path: str,
    target: ServingTarget,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Run the silver and gold stages, each with one retry, and return a per-symbol report on the resulting tables."""
    spark = bronze.sparkSession
    version = _with_one_retry(
        "silver",
        lambda: refresh_silver(bronze, commits, silver_path, progress_path),
        retry_delay,
    )
    summary = _with_one_retry(
        "gold", lambda: publish_gold(spark, silver_path, target), retry_delay
    )
    row_counts = {
        "silver_rows": read_silver(spark, silver_path).groupBy("symbol").count(),
        "price_rows": target.count_by_symbol(spark, STOCK_PRICES),
        "signal_rows": target.count_by_symbol(spark, TECHNICAL_SIGNALS),
    }
    report = summary.withColumn("last_version", lit(version).cast("long"))
    for name, counts in row_counts.items():
        report = report.join(counts.withColumnRenamed("count", name), "symbol", "left")
    return report.select(
        "symbol", "last_version", *row_counts, "date", "price", "rsi", "signal"
    )


def _with_one_retry(
    name: str, stage_fn: Callable[[], Outcome], delay: timedelta
) -> Outcome:
    try:
        return stage_fn()
    except Exception:
        logger.exception("The %s stage failed; trying once more in %s.", name, delay)
    time.sleep(delay.total_seconds())
    return stage_fn()


def daily_batch_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch from the high-water mark saved in ``data_dir``, writing to scratch tables."""
    bronze = read_bronze(spark, data_dir)
    commits = read_input(spark, data_dir, "bronze_commits")
    silver_path, progress_path = restore_silver(spark, data_dir)
    return run_daily_batch(
        bronze,
        commits,
        silver_path,
        progress_path,
        FolderTarget(create_scratch_folder(spark, "gold")),
    )
