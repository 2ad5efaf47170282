"""The silver jobs: full build, scheduled refresh and incremental update. All three produce the same table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tapeloom.operators.cleaning import clean_ticks
from tapeloom.operators.indicators import silver_rows
from tapeloom.operators.skew import collect_skew_stats
from tapeloom.operators.versions import (
    NO_VERSION,
    added_after,
    as_of,
    get_safe_version,
    get_last_processed_version,
)
from tapeloom.plans.silver_table import SilverTable
from tapeloom.schemas import QUOTE, SILVER, TICK_KEY
from tapeloom.sources.inputs import read_bronze, read_input
from tapeloom.sources.progress import ProgressStore
from tapeloom.sources.scratch import materialize, create_scratch_folder
from tapeloom.sources.tables import Vicinity

logger = logging.getLogger(__name__)


class IncompleteSilverError(RuntimeError):
    """Raised when the silver table is missing or its compaction did not finish."""


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver table. Raise if it is missing or partially compacted, rather than return incomplete data."""
    table = SilverTable(spark, path)
    if not table.exists() or table.rows.has_pending():
        raise IncompleteSilverError(f"{path} is not a finished silver table.")
    return table.read()


def build_silver(bronze: DataFrame, silver_path: str) -> DataFrame:
    """Overwrite silver with the clean ticks and indicators for all of ``bronze``; return the written table."""
    table = SilverTable(bronze.sparkSession, silver_path)
    skew_stats = collect_skew_stats(bronze)
    logger.info(
        "Bronze holds %d rows of %d symbols.", skew_stats.rows, skew_stats.symbols
    )
    table.overwrite(silver_rows(bronze, skew_stats.busy))
    silver = table.read()
    logger.info("Wrote %d silver rows to %s.", silver.count(), silver_path)
    return silver


def refresh_silver(
    bronze: DataFrame, commits: DataFrame, silver_path: str, progress_path: str
) -> int:
    """Rebuild silver from the latest safe bronze version unless it is up to date; return the high-water mark.

    The high-water mark is saved only after the table is written, so a run that fails in between is safe to retry. If
    a high-water mark exists but the table is missing, silver is rebuilt even when there is no new data.
    """
    spark = bronze.sparkSession
    table = SilverTable(spark, silver_path)
    progress = ProgressStore(spark, progress_path)
    last_version = progress.mark()
    target_version = max(last_version, get_safe_version(commits))
    if target_version == last_version and (
        table.exists() or last_version == NO_VERSION
    ):
        table.rows.finish_pending()
        logger.info(
            "Silver stands at version %d and no newer one is safe to read.",
            last_version,
        )
        return last_version
    build_silver(as_of(bronze, target_version), silver_path)
    progress.save(target_version)
    return target_version


def update_silver(
    bronze: DataFrame, commits: DataFrame, silver_path: str, progress_path: str
) -> DataFrame:
    """Incrementally update silver to the latest safe bronze version; return the inserted ticks.

    Existing ticks take precedence over incoming duplicates because they came from an earlier batch.
    """
    spark = bronze.sparkSession
    table = SilverTable(spark, silver_path)
    progress = ProgressStore(spark, progress_path)
    last_version = progress.mark()
    safe_version = get_safe_version(commits)
    incoming = clean_ticks(
        added_after(as_of(bronze, safe_version), last_version), through="volume"
    ).select(QUOTE.names)
    if safe_version <= last_version:
        return incoming.limit(0)
    if last_version != NO_VERSION and not table.exists():
        raise IncompleteSilverError(
            f"{silver_path} does not hold version {last_version}; it needs a full refresh."
        )
    table.rows.finish_pending()
    incoming = materialize(incoming, "arrived")
    bounds = Vicinity.of_ticks(incoming)
    existing = table.rows.read(
        bounds.days,
        lambda df: df.where(bounds.holds).join(incoming, list(TICK_KEY), "left_semi"),
    )
    flagged = incoming.join(
        existing.select(*TICK_KEY, lit(False).alias("is_new")), list(TICK_KEY), "left"
    )
    ticks = materialize(flagged.fillna({"is_new": True}), "judged")
    table.upsert(ticks, displace=False)
    progress.save(safe_version)
    logger.info("Silver moved from version %d to %d.", last_version, safe_version)
    return ticks.where("is_new").select(QUOTE.names)


def silver_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scratch silver table from the bronze data in ``data_dir``."""
    return build_silver(
        read_bronze(spark, data_dir), f"{create_scratch_folder(spark, 'lake')}/silver"
    )


def silver_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refresh from the saved high-water mark; return silver with the resulting ``last_version``."""
    bronze = read_bronze(spark, data_dir)
    commits = read_input(spark, data_dir, "bronze_commits")
    silver_path, progress_path = restore_silver(spark, data_dir)
    last_version = refresh_silver(bronze, commits, silver_path, progress_path)
    return (
        SilverTable(spark, silver_path)
        .read()
        .withColumn("last_version", lit(last_version).cast("long"))
    )


def silver_incremental_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental update from the saved high-water mark; return silver with inserts flagged as ``is_new``."""
    bronze = read_bronze(spark, data_dir)
    commits = read_input(spark, data_dir, "bronze_commits")
    silver_path, progress_path = restore_silver(spark, data_dir)
    inserted = update_silver(bronze, commits, silver_path, progress_path).select(
        *TICK_KEY, lit(True).alias("is_new")
    )
    flagged = (
        SilverTable(spark, silver_path).read().join(inserted, list(TICK_KEY), "left")
    )
    return flagged.select(*SILVER.names, col("is_new").isNotNull().alias("is_new"))


def restore_silver(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Recreate silver and its progress store in scratch space as of the saved high-water mark; return both paths."""
    lake = create_scratch_folder(spark, "lake")
    silver_path = f"{lake}/silver"
    progress_path = f"{lake}/silver_progress"
    last_version = get_last_processed_version(
        read_input(spark, data_dir, "silver_progress")
    )
    SilverTable(spark, silver_path).overwrite(
        silver_rows(as_of(read_bronze(spark, data_dir), last_version))
    )
    ProgressStore(spark, progress_path).save(last_version)
    return silver_path, progress_path
