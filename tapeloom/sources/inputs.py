"""Schemas and readers for the input tables, each a ``<table>.parquet`` file or folder in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from tapeloom import schemas
from tapeloom.schemas import DAY, DOUBLE, INSTANT, LONG, TEXT, build_schema

INPUT_SCHEMAS = {
    "bronze_ticks": schemas.BRONZE,
    "bronze_commits": schemas.COMMIT,
    "silver_progress": schemas.PROGRESS,
    "tick_messages": schemas.MESSAGE,
    "quote_polls": build_schema(
        poll_id=LONG,
        symbol=TEXT,
        polled_at=INSTANT,
        last_price=DOUBLE,
        previous_close=DOUBLE,
        three_month_average_volume=LONG,
        market_cap=LONG,
        exchange=TEXT,
    ),
    "watchlist": build_schema(symbol=TEXT, category=TEXT),
    "symbol_lookups": build_schema(
        lookup_id=LONG,
        page=TEXT,
        symbol=TEXT,
        asked_at=INSTANT,
        from_date=DAY,
        until_date=DAY,
    ),
}


def input_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the declared schema of ``table``."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, input_path(data_dir, table), table)


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_ticks")
