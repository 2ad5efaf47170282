"""The silver table: overwritten by full builds and updated with tick-level upserts in between."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from tapeloom.functions.times import hour_of
from tapeloom.operators.indicators import LOOKBACK, silver_rows, with_indicators
from tapeloom.operators.ripple import find_affected_periods
from tapeloom.operators.skew import join_by_symbol
from tapeloom.operators.timeline import tick_timeline
from tapeloom.schemas import (
    DAY,
    INDICATORS,
    LONG,
    QUOTE,
    SILVER,
    TEXT,
    TICK_KEY,
    build_schema,
)
from tapeloom.sources.amended import MergeOnReadTable
from tapeloom.sources.scratch import materialize, scratch_scope
from tapeloom.sources.snapshots import SnapshotStore
from tapeloom.sources.tables import ParquetTable, Vicinity

SYMBOL_HOUR = ("symbol", "hour")


@dataclass(frozen=True)
class SilverTable:
    spark: SparkSession
    path: str

    @property
    def rows(self) -> MergeOnReadTable:
        return self._rows_at(self._snapshots.current())

    def exists(self) -> bool:
        """Return whether a build has completed."""
        return self._snapshots.exists()

    def read(self) -> DataFrame:
        return self.rows.read()

    def overwrite(self, silver: DataFrame) -> None:
        """Overwrite the table. Readers see the previous snapshot until the new one is complete."""
        self._snapshots.replace(lambda path: self._rows_at(path).base.overwrite(silver))

    def upsert(self, ticks: DataFrame, displace: bool) -> None:
        """Idempotently upsert clean, materialized ``ticks`` and recompute the indicators of subsequent rows.

        ``is_new`` may be true only for ticks not yet in the table. Existing ticks are replaced if ``displace`` is true
        and kept otherwise. Only potentially affected symbol-hours are recomputed, and only changed rows are written.
        """
        incoming = ticks.select(
            *QUOTE.names, lit(0 if displace else 2).alias("batch_id")
        )
        if not self.exists():
            self.overwrite(silver_rows(incoming))
            self._counts.overwrite(_count_by_hour(ticks, count("*")))
            return
        data_table, counts_table = self.rows, self._counts
        data_table.finish_pending()
        if not counts_table.is_complete():
            counts_table.overwrite(_count_by_hour(data_table.read(), count("*")))
        with scratch_scope():
            existing_counts = (
                counts_table.read()
                .groupBy(*SYMBOL_HOUR)
                .agg(F.sum("count").alias("count"))
            )
            new_counts = materialize(
                _count_by_hour(ticks, count_if("is_new")), "arrived"
            )
            hours = materialize(
                find_affected_periods(
                    existing_counts.join(new_counts, "symbol", "left_semi"),
                    new_counts,
                    "hour",
                ),
                "ripple",
            )
            data_table.amend(
                materialize(self._changed_rows(incoming, hours), "changed")
            )
            counts_table.append(new_counts)

    def compact(self) -> None:
        """Merge the delta files into their date partitions and roll up tick counts to one row per symbol and hour."""
        self.rows.fold()
        counts_table = self._counts
        if counts_table.is_complete():
            with scratch_scope():
                totals = (
                    counts_table.read()
                    .groupBy(*SYMBOL_HOUR, "date")
                    .agg(F.sum("count").alias("count"))
                )
                counts_table.overwrite(materialize(totals, "counts"))

    @property
    def _snapshots(self) -> SnapshotStore:
        return SnapshotStore(self.spark, self.path)

    @property
    def _counts(self) -> ParquetTable:
        """Tick counts per symbol and hour. They are written after the ticks, so a failure can only undercount."""
        schema = build_schema(symbol=TEXT, hour=TEXT, date=DAY, count=LONG)
        return ParquetTable(
            self.spark,
            f"{self._snapshots.current()}/_side/counts",
            schema,
            order=SYMBOL_HOUR,
        )

    def _rows_at(self, path: str) -> MergeOnReadTable:
        return MergeOnReadTable(self.spark, path, SILVER, TICK_KEY)

    def _changed_rows(self, incoming: DataFrame, hours: DataFrame) -> DataFrame:
        def join_hours(ticks: DataFrame, how: str) -> DataFrame:
            return join_by_symbol(
                ticks.withColumn("hour", hour_of()), hours, how, SYMBOL_HOUR
            ).drop("hour")

        bounds = Vicinity.of_hours(hours)
        existing = self.rows.read(
            bounds.days,
            lambda ticks: join_hours(ticks.where(bounds.holds), "left_semi"),
        )
        baseline = existing.select(
            *QUOTE.names,
            lit(1).alias("batch_id"),
            struct(*INDICATORS.names).alias("was"),
        )
        candidates = join_hours(
            baseline.unionByName(incoming, allowMissingColumns=True), "inner"
        )
        timeline = tick_timeline(
            materialize(candidates, "candidates"), LOOKBACK, through="volume"
        )
        has_changed = ~struct(*INDICATORS.names).eqNullSafe(col("was"))
        return (
            with_indicators(timeline)
            .result()
            .where(col("disturbed") & has_changed)
            .select(SILVER.names)
        )


def _count_by_hour(ticks: DataFrame, count_expr: Column) -> DataFrame:
    return ticks.groupBy("symbol", hour_of().alias("hour"), "date").agg(
        count_expr.alias("count")
    )
