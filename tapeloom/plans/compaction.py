"""Compact the small files written by streaming commits into a few files per closed date partition."""

import logging
import math
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from tapeloom.schemas import FLAG, LONG, TEXT, build_schema
from tapeloom.settings import FILE_BYTES
from tapeloom.sources.tables import ParquetTable

logger = logging.getLogger(__name__)

_NO_DATE = "none"
_FILE_COUNTS = build_schema(day=TEXT, closed=FLAG, files_before=LONG, files_after=LONG)


class RowMismatchError(RuntimeError):
    """Raised when a partition's rewritten rows differ from the original rows."""


class DayFileStats(NamedTuple):
    """File statistics for one date partition of a table."""

    date: date | None
    closed: bool
    files: int
    size: int


def compact_closed_days(table: ParquetTable) -> list[DayFileStats]:
    """Rewrite each closed partition that has more files than its size requires; return the pre-compaction stats.

    The latest partition and the null-date partition still receive writes, so neither is closed. Staged rows are
    validated against the originals before any file is replaced. Pause the table's stream while this runs.
    """
    if not table.exists():
        return []
    table.finish_pending()
    day_stats = _collect_day_file_stats(table.read())
    target_file_bytes = FILE_BYTES.get(table.spark)
    target_counts = {
        day: math.ceil(day.size / target_file_bytes) for day in day_stats if day.closed
    }
    file_counts = {
        day.date: target_count
        for day, target_count in target_counts.items()
        if target_count < day.files
    }
    if file_counts:
        original = table.read(file_counts)
        table.replace_partitions(
            original,
            check=lambda staged: _require_same_rows(original, staged),
            spread=lambda staged: _deal_out(staged, file_counts),
        )
    logger.info(
        "Compacted %d of the %d days of %s.",
        len(file_counts),
        len(day_stats),
        table.path,
    )
    return day_stats


def compaction_report(table: ParquetTable, before: list[DayFileStats]) -> DataFrame:
    """Report each bronze date partition's current row statistics and its file counts before and after compaction."""
    compacted = table.read()
    files_after = {day.date: day.files for day in _collect_day_file_stats(compacted)}
    counts = {
        "day": [str(day.date or _NO_DATE) for day in before],
        "closed": [day.closed for day in before],
        "files_before": [day.files for day in before],
        "files_after": [files_after[day.date] for day in before],
    }
    file_stats = table.spark.createDataFrame(pa.table(counts), _FILE_COUNTS)
    row_stats = compacted.groupBy(
        coalesce(col("date").cast("string"), lit(_NO_DATE)).alias("day")
    ).agg(
        F.count("*").alias("row_count"),
        count_distinct("symbol").alias("symbols"),
        count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
    )
    return row_stats.join(file_stats, "day").select(
        "day", "closed", *row_stats.columns[1:], "files_before", "files_after"
    )


def _collect_day_file_stats(df: DataFrame) -> list[DayFileStats]:
    files = df.select("date", "_metadata.file_name", "_metadata.file_size").distinct()
    day_totals = files.groupBy("date").agg(F.count("*"), F.sum("file_size")).collect()
    latest_day = max((day for day, _, _ in day_totals if day), default=None)
    return [
        DayFileStats(day, day is not None and day < latest_day, count, size)
        for day, count, size in day_totals
    ]


def _deal_out(rows: DataFrame, file_counts: dict[date, int]) -> DataFrame:
    """Repartition each date into at most its target file count. Hashing on row position spreads duplicates too."""
    spark = rows.sparkSession
    # One row per date, so this is small enough to broadcast.
    targets = spark.createDataFrame(
        pa.table({"date": list(file_counts), "_files": list(file_counts.values())})
    )
    hashed = rows.withColumn(
        "_position", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    bucketed = hashed.join(broadcast(targets), "date").select(
        *rows.columns, pmod("_position", "_files").alias("_file")
    )
    num_partitions = max(
        sum(file_counts.values()) - len(file_counts),
        spark.sparkContext.defaultParallelism,
    )
    return bucketed.repartition(num_partitions, "date", "_file").drop("_file")


def _require_same_rows(original: DataFrame, staged: DataFrame) -> None:
    """Raise ``RowMismatchError`` unless the row counts and row hash sums match for every date."""
    signed = original.withColumn("_sign", lit(1)).unionByName(
        staged.withColumn("_sign", lit(-1))
    )
    diffs = signed.groupBy("date").agg(
        F.sum("_sign").alias("rows"),
        F.sum(_row_hash(original.columns) * col("_sign")).alias("hashes"),
    )
    mismatch = diffs.where("rows != 0 OR hashes != 0").first()
    if mismatch:
        raise RowMismatchError(
            f"The rows of {mismatch.date} changed during compaction; no file was replaced."
        )


def _row_hash(columns: list[str]) -> Column:
    """Hash the columns together with their null flags, because Spark's hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")
