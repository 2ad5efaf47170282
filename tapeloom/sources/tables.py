"""Partitioned Parquet tables with overwrite, append and upsert support. Only one writer per table at a time."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tapeloom.functions.times import hour_of
from tapeloom.schemas import TICK_KEY
from tapeloom.sources.files import Location

logger = logging.getLogger(__name__)

_STAGING = "_staging"
_READY = "_READY"
_APPLIED = "_APPLIED"
_COMPLETE = "_SUCCESS"

# The placeholder Spark uses in directory names for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum number of range predicates pushed down to a scan. Adjacent hours are merged to stay within the limit.
_MAX_RANGES = 32


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return _read_folders(
        spark, [path] if Location(spark, path).exists() else [], schema
    )


def _read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: str
) -> DataFrame:
    if not paths:
        return (
            spark.range(0)
            .select(
                [lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
            .limit(0)
        )
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(schema.names)
    )


@dataclass(frozen=True)
class Vicinity:
    """Scan filters for a tick lookup: ``days`` for partition pruning and ``holds`` for Parquet page skipping."""

    days: list[str]
    holds: Column

    @classmethod
    def of_ticks(cls, ticks: DataFrame) -> "Vicinity":
        return cls.of_hours(ticks.withColumn("hour", hour_of()))

    @classmethod
    def of_hours(cls, df: DataFrame) -> "Vicinity":
        """Build filters covering every ``symbol`` and ``hour`` in ``df``. Collects only one row per distinct hour."""
        hourly_bounds = sorted(
            df.groupBy("hour").agg(F.min("symbol"), F.max("symbol")).collect()
        )
        step = len(hourly_bounds) // _MAX_RANGES + 1
        ranges = []
        for start in range(0, len(hourly_bounds), step):
            hours, min_symbols, max_symbols = zip(*hourly_bounds[start : start + step])
            in_time_range = col("timestamp").between(hours[0], f"{hours[-1]}:60")
            ranges.append(
                in_time_range
                & col("symbol").between(min(min_symbols), max(max_symbols))
            )
        return cls(
            sorted({hour.partition("T")[0] for hour, _, _ in hourly_bounds}),
            reduce(or_, ranges, lit(False)),
        )


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table partitioned by ``partition``, with each file sorted by ``order``.

    Date filters prune partitions, and symbol filters skip row groups using their statistics. Partitioning by symbol
    would create millions of small files, and type inference would turn a symbol like ``0042`` into a number.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "date"
    order: tuple[str, ...] = TICK_KEY

    @property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    def exists(self) -> bool:
        return self._folder.exists()

    def is_empty(self) -> bool:
        return not self.partitions()

    def partitions(self) -> list[str]:
        """Return the sorted partition values as they appear in the directory names."""
        prefix = f"{self.partition}="
        return sorted(
            name.removeprefix(prefix)
            for name in self._folder.names()
            if name.startswith(prefix)
        )

    def is_complete(self) -> bool:
        """Return False before the first write, or after an interrupted overwrite or partition replacement."""
        return (self._folder / _COMPLETE).exists() and not self.has_pending()

    def has_pending(self) -> bool:
        """Return whether a partition replacement has been staged but not fully applied."""
        return bool(self._pending_stages())

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing other files. A missing table reads as empty."""
        if partitions is None:
            return read_or_empty(self.spark, self.path, self.schema)
        partition_dirs = {
            f"{self.partition}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        paths = [
            f"{self.path}/{name}"
            for name in self._folder.names()
            if name in partition_dirs
        ]
        return _read_folders(self.spark, paths, self.schema, basePath=self.path)

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in ``df``. The result is bounded by the table's partition count."""
        return [value for (value,) in df.select(self.partition).distinct().collect()]

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self._save(
            self._writer(self._balance(df))
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )

    def append(self, df: DataFrame) -> None:
        self.finish_pending()
        self._save(self._writer(self._balance(df)).mode("append"))

    def missing(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose ``keys`` are not yet in their partition. Appending only these is idempotent."""
        if not self.exists():
            return df
        self.finish_pending()
        return df.join(self.read(self.partitions_of(df)), list(keys), "left_anti")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing all rows with matching ``keys`` and rewriting only the affected partitions."""
        if not self.exists():
            self.append(df)
            return
        self.finish_pending()
        affected_partitions = self.partitions_of(df)
        if affected_partitions:
            unchanged_df = self.read(affected_partitions).join(
                df, list(keys), "left_anti"
            )
            self.replace_partitions(
                unchanged_df.unionByName(df.select(self.schema.names))
            )

    def replace_partitions(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        spread: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, which may itself be derived from this table.

        Spark replaces partition directories one at a time, so all rows are staged first. If the overwrite is
        interrupted, the next write completes it from staging. ``check`` validates the staged rows and may raise to
        leave the table unchanged. ``spread`` controls how rows are distributed across output files.
        """
        stage_dir = (self._folder / _STAGING).new_folder("write")
        rows_dir = stage_dir.new_folder("rows")
        try:
            df.select(self.schema.names).write.mode("append").parquet(rows_dir.path)
            if check:
                check(self._staged_rows(stage_dir))
        except Exception:
            stage_dir.remove()
            raise
        (stage_dir / _READY).touch()
        self._swap_in(stage_dir, spread or self._balance)
        # Delete the data before the markers so that a partial cleanup is never mistaken for a pending write.
        rows_dir.remove()
        stage_dir.remove()

    def finish_pending(self) -> None:
        """Complete any interrupted partition replacement. Call this before reading data that a write depends on."""
        for stage_dir in self._pending_stages():
            self._swap_in(stage_dir, self._balance)
            logger.warning(
                "Completed a stopped write from %s; that folder is no longer needed.",
                stage_dir.path,
            )

    def _pending_stages(self) -> list[Location]:
        staging_root = self._folder / _STAGING
        stages = [staging_root / name for name in staging_root.names()]
        return [
            stage
            for stage in stages
            if (stage / _READY).exists() and not (stage / _APPLIED).exists()
        ]

    def _staged_rows(self, stage_dir: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            stage_dir.path, recursiveFileLookup=True
        )

    def _swap_in(
        self, stage_dir: Location, spread: Callable[[DataFrame], DataFrame]
    ) -> None:
        df = spread(self._staged_rows(stage_dir))
        self._save(
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        (stage_dir / _APPLIED).touch()

    def _balance(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each small partition is written as one file and large ones are split across tasks."""
        return df.select(self.schema.names).hint("rebalance", self.partition)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.sortWithinPartitions(self.partition, *self.order).write.partitionBy(
            self.partition
        )

    def _save(self, writer: DataFrameWriter) -> None:
        writer.parquet(self.path)
        (self._folder / _COMPLETE).touch()
