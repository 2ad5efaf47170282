"""The gold job: publish silver as price history, indicator history and a latest snapshot per symbol."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tapeloom import schemas
from tapeloom.operators.cleaning import clean_ticks, top_n_per_key
from tapeloom.operators.indicators import indicator_timeline, silver_rows
from tapeloom.plans.silver import read_silver
from tapeloom.plans.silver_table import SilverTable
from tapeloom.sources.inputs import read_bronze
from tapeloom.sources.scratch import create_scratch_folder
from tapeloom.sources.serving import FolderTarget, ServingTarget

logger = logging.getLogger(__name__)

STOCK_PRICES = "gold.stock_prices"
TECHNICAL_SIGNALS = "gold.technical_signals"
STOCK_SUMMARY = "gold.stock_summary"


def stock_prices(silver: DataFrame) -> DataFrame:
    """Select the original quote columns of every tick."""
    return silver.select(schemas.STOCK_PRICES.names)


def technical_signals(silver: DataFrame) -> DataFrame:
    """Select every tick's indicators. The table has no timestamp, so identical rows are distinct ticks and are kept."""
    return silver.select(schemas.TECHNICAL_SIGNALS.names)


def stock_summary(silver: DataFrame) -> DataFrame:
    """Return each symbol's latest tick by event time, regardless of its age."""
    return top_n_per_key(silver, ["symbol"], [desc("timestamp")]).select(
        schemas.STOCK_SUMMARY.names
    )


GOLD_TABLES = {
    STOCK_PRICES: stock_prices,
    TECHNICAL_SIGNALS: technical_signals,
    STOCK_SUMMARY: stock_summary,
}


def publish_gold(
    spark: SparkSession, silver_path: str, target: ServingTarget
) -> DataFrame:
    """Overwrite the three serving tables from the silver table; return the published summary.

    Silver's files are listed once, so all three tables reflect the same snapshot, even if a rebuild finishes
    concurrently. Each table reads only the columns it needs, which is cheaper than caching them all.
    """
    silver = read_silver(spark, silver_path)
    logger.info("Publishing %d silver rows.", silver.count())
    _publish_tables(silver, target, GOLD_TABLES)
    return target.read(spark, STOCK_SUMMARY)


def _publish_tables(
    silver: DataFrame, target: ServingTarget, table_names: Iterable[str]
) -> None:
    for name in table_names:
        target.replace(name, GOLD_TABLES[name](silver))
        logger.info("Replaced %s.", name)


def gold_publish_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the bronze data in ``data_dir`` and publish it to a scratch target."""
    lake = create_scratch_folder(spark, "lake")
    SilverTable(spark, f"{lake}/silver").overwrite(
        silver_rows(read_bronze(spark, data_dir))
    )
    return publish_gold(spark, f"{lake}/silver", FolderTarget(f"{lake}/gold"))


def gold_stock_prices_query(
    spark: SparkSession, data_dir: str, target: ServingTarget | None = None
) -> DataFrame:
    """Publish only the price history. It needs no indicators, so it is built directly from the clean ticks."""
    return _publish_and_read_table(
        clean_ticks(read_bronze(spark, data_dir), through="volume"),
        target,
        STOCK_PRICES,
    )


def gold_technical_signals_query(
    spark: SparkSession, data_dir: str, target: ServingTarget | None = None
) -> DataFrame:
    """Publish only the indicator history."""
    return _publish_and_read_table(
        indicator_timeline(read_bronze(spark, data_dir)).result(),
        target,
        TECHNICAL_SIGNALS,
    )


def _publish_and_read_table(
    ticks: DataFrame, target: ServingTarget | None, name: str
) -> DataFrame:
    target = target or FolderTarget(create_scratch_folder(ticks.sparkSession, "gold"))
    _publish_tables(ticks, target, [name])
    return target.read(ticks.sparkSession, name)
