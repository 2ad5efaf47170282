"""Materialized views of the clean tick stream: bars, band alerts, feed sessions, category activity and silver."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    nanvl,
    timestamp_micros,
    when,
)
from pyspark.sql.types import StructType

from tapeloom.functions.indicators import breached_band, band_side
from tapeloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    epoch_micros,
    floor_to,
    seconds_between,
    timestamp_sort_key,
)
from tapeloom.operators.categories import with_category
from tapeloom.operators.cleaning import top_n_per_key
from tapeloom.operators.ripple import SYMBOL_DAY
from tapeloom.operators.skew import join_by_symbol
from tapeloom.plans.silver_table import SilverTable
from tapeloom.reports.indicators import daily_indicators
from tapeloom.schemas import DAY, DOUBLE, LONG, TEXT, build_schema
from tapeloom.sources.amended import MergeOnReadTable
from tapeloom.sources.inputs import read_bronze, read_input
from tapeloom.sources.scratch import materialize
from tapeloom.sources.tables import ParquetTable
from tapeloom.streaming.runner import stream_folder
from tapeloom.streaming.ticks import CleanTickSink

SESSION_GAP_SECONDS = 300
ACTIVITY_WINDOW = HOUR
ACTIVITY_SLIDE = 15 * MINUTE


@dataclass(frozen=True)
class DaySummarySink(ABC):
    """Incrementally maintains aggregates per symbol and date.

    Each micro-batch stores its ticks and appends their partial aggregates, which are merged on read and during
    compaction. A symbol's day is recomputed from the stored ticks only when a tick supersedes a stored one or a message
    is replayed. This keeps results correct for out-of-order duplicates and replayed batches.
    """

    spark: SparkSession
    path: str

    columns: ClassVar[StructType]

    @abstractmethod
    def as_parts(self, ticks: DataFrame) -> DataFrame:
        """Convert each tick into a single-tick partial aggregate with the fields in ``columns``."""

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates of disjoint sets of ticks, returning at least one row per symbol and date."""

    @property
    def store(self) -> CleanTickSink:
        return CleanTickSink(self.spark, self.path)

    @property
    def summaries(self) -> MergeOnReadTable:
        schema = build_schema(build_schema(symbol=TEXT, date=DAY), self.columns)
        return MergeOnReadTable(
            self.spark, f"{self.path}/summaries", schema, SYMBOL_DAY
        )

    def write(self, messages: DataFrame, may_be_repeat: bool = True) -> None:
        ticks = self.store.admit(messages)
        stale_keys = materialize(
            ticks.where("NOT is_new").select(*SYMBOL_DAY).distinct(), "stale"
        )
        if days := self.store.accepted.partitions_of(stale_keys):
            stored_ticks = join_by_symbol(
                self.store.ticks(days), stale_keys, "left_semi", SYMBOL_DAY
            )
            ticks = (
                join_by_symbol(ticks, stale_keys, "left_anti", SYMBOL_DAY)
                .drop("is_new")
                .unionByName(stored_ticks)
            )
        partials = self.merge(self.as_parts(ticks)).join(
            stale_keys.withColumn("whole", lit(True)), list(SYMBOL_DAY), "left"
        )
        self.summaries.amend(
            materialize(partials, "summaries"), replaces=isnotnull("whole")
        )

    def read(self) -> DataFrame:
        return self.merge(self.summaries.read()).select(self.summaries.schema.names)

    def compact(self) -> None:
        self.store.compact()
        self.summaries.fold(self.merge)


class DailyBarSink(DaySummarySink):
    """Maintains daily OHLCV bars, including the day still in progress."""

    _POSITIONS = build_schema(open_at=LONG, close_at=LONG, volume_at=LONG)
    columns = build_schema(
        _POSITIONS,
        open=DOUBLE,
        high=DOUBLE,
        low=DOUBLE,
        close=DOUBLE,
        volume=LONG,
        ticks=LONG,
    )

    def as_parts(self, ticks: DataFrame) -> DataFrame:
        prices = dict.fromkeys(("open", "high", "low", "close"), col("price"))
        sort_keys = {
            "close_at": col("open_at"),
            "volume_at": when(isnotnull("volume"), col("open_at")),
        }
        return ticks.withColumn("open_at", timestamp_sort_key()).withColumns(
            {**prices, **sort_keys, "ticks": lit(1)}
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*SYMBOL_DAY).agg(
            min_by("open", "open_at").alias("open"),
            max_by("close", "close_at").alias("close"),
            max_by("volume", "volume_at").alias("volume"),
            *(F.min(name).alias(name) for name in ("open_at", "low")),
            *(F.max(name).alias(name) for name in ("close_at", "volume_at", "high")),
            F.sum("ticks").alias("ticks"),
        )

    def read(self) -> DataFrame:
        return super().read().drop(*self._POSITIONS.names)


class BandAlertSink(DaySummarySink):
    """Maintains one alert per symbol, day and side when live prices breach the symbol's 20-day Bollinger bands."""

    columns = build_schema(
        side=TEXT,
        timestamp=TEXT,
        price=DOUBLE,
        band=DOUBLE,
        band_date=DAY,
        breaches=LONG,
    )

    @classmethod
    def from_history(
        cls, spark: SparkSession, path: str, bronze: DataFrame
    ) -> "BandAlertSink":
        """Create a sink with bands from each symbol's latest day in ``bronze``, unless bands are already stored."""
        sink = cls(spark, path)
        if not sink.bands.is_complete():
            latest_indicators = top_n_per_key(
                daily_indicators(bronze), ["symbol"], [desc("date")]
            )
            sink.bands.overwrite(
                latest_indicators.withColumnRenamed("date", "band_date")
            )
        return sink

    @property
    def bands(self) -> ParquetTable:
        schema = build_schema(
            symbol=TEXT, bb_upper=DOUBLE, bb_lower=DOUBLE, band_date=DAY
        )
        return ParquetTable(
            self.spark, f"{self.path}/bands", schema, "band_date", ("symbol",)
        )

    def as_parts(self, ticks: DataFrame) -> DataFrame:
        """Label ticks by band side. In-band ticks are kept so an alert is retracted if its only tick is superseded."""
        side = when(col("date") > col("band_date"), band_side()).otherwise("inside")
        labeled_ticks = join_by_symbol(ticks, self.bands.read(), "left").withColumn(
            "side", side
        )
        return labeled_ticks.withColumns({"band": breached_band(), "breaches": lit(1)})

    def merge(self, partials: DataFrame) -> DataFrame:
        return partials.groupBy(*SYMBOL_DAY, "side", "band", "band_date").agg(
            F.min("timestamp").alias("timestamp"),
            min_by("price", "timestamp").alias("price"),
            F.sum("breaches").alias("breaches"),
        )

    def read(self) -> DataFrame:
        return super().read().where(col("side") != "inside")


class FeedSessionSink(DaySummarySink):
    """Sessionizes each symbol's ticks, starting a new session after a gap of more than five minutes.

    Sessions are stored split at midnight and merged on read, since a late tick on either day may bridge the gap.
    """

    columns = build_schema(
        start_timestamp=TEXT, end_timestamp=TEXT, ticks=LONG, low=DOUBLE, high=DOUBLE
    )

    def as_parts(self, ticks: DataFrame) -> DataFrame:
        values = ("timestamp", "timestamp", lit(1), "price", "price")
        return ticks.select(*SYMBOL_DAY, *values).toDF(*SYMBOL_DAY, *self.columns.names)

    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge session fragments, pre-aggregating to at most 288 rows per symbol and day before sorting.

        This is safe because fragments that start in the same gap-sized time bucket always share a session.
        """
        bucket = floor_to(epoch_micros("start_timestamp"), SESSION_GAP_SECONDS * SECOND)
        return _merge_session_fragments(
            _aggregate_sessions(partials.groupBy(*SYMBOL_DAY, bucket.alias("slot"))),
            *SYMBOL_DAY,
        )

    def read(self) -> DataFrame:
        return _merge_session_fragments(super().read(), "symbol")


def _merge_session_fragments(fragments: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start_timestamp")
    prev_max_end = F.max("end_timestamp").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = seconds_between("reached", "start_timestamp") > SESSION_GAP_SECONDS
    sessionized = fragments.withColumn("reached", prev_max_end).withColumn(
        "session", count_if(exceeds_gap).over(window)
    )
    return _aggregate_sessions(sessionized.groupBy(*keys, "session")).drop("session")


def _aggregate_sessions(grouped_fragments: GroupedData) -> DataFrame:
    return grouped_fragments.agg(
        F.min("start_timestamp").alias("start_timestamp"),
        F.max("end_timestamp").alias("end_timestamp"),
        F.sum("ticks").alias("ticks"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


@dataclass(frozen=True)
class CategoryActivitySink(DaySummarySink):
    """Counts ticks, active symbols and rising and falling quotes per category over a sliding one-hour window.

    The window slides every 15 minutes. Counts are stored per symbol and 15-minute bucket and rolled up on read, which
    keeps distinct symbol counts exact. The watchlist is only used on read, so it can change without a table rewrite.
    """

    watchlist: DataFrame | None = None

    columns = build_schema(quarter=LONG, ticks=LONG, rising=LONG, falling=LONG)

    def as_parts(self, ticks: DataFrame) -> DataFrame:
        change = coalesce(nanvl("change", lit(0.0)), lit(0.0))
        bucket = floor_to(epoch_micros(), ACTIVITY_SLIDE)
        values = (bucket, lit(1), (change > 0).cast("int"), (change < 0).cast("int"))
        return ticks.select(*SYMBOL_DAY, *values).toDF(*SYMBOL_DAY, *self.columns.names)

    def merge(self, partials: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("ticks", "rising", "falling"))
        return partials.groupBy(*SYMBOL_DAY, "quarter").agg(*totals)

    def read(self) -> DataFrame:
        starts = [
            timestamp_micros(col("quarter") - offset)
            for offset in range(0, ACTIVITY_WINDOW, ACTIVITY_SLIDE)
        ]
        bucket_counts = with_category(self.summaries.read(), self.watchlist)
        return (
            bucket_counts.withColumn("window_start", explode(array(*starts)))
            .groupBy("category", "window_start")
            .agg(
                F.sum("ticks").alias("ticks"),
                count_distinct("symbol").alias("symbols"),
                F.sum("rising").alias("rising"),
                F.sum("falling").alias("falling"),
            )
        )


@dataclass(frozen=True)
class SilverSink:
    """Incrementally updates the silver table, inserting new ticks and recomputing the rows that follow late ones."""

    spark: SparkSession
    path: str

    @property
    def store(self) -> CleanTickSink:
        return CleanTickSink(self.spark, self.path)

    @property
    def silver(self) -> SilverTable:
        return SilverTable(self.spark, f"{self.path}/silver")

    def write(self, messages: DataFrame, may_be_repeat: bool = True) -> None:
        self.silver.upsert(self.store.admit(messages), displace=True)

    def read(self) -> DataFrame:
        return self.silver.read()

    def compact(self) -> None:
        self.store.compact()
        self.silver.compact()


def stream_daily_ohlcv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages into daily OHLCV bars."""
    return stream_folder(spark, data_dir, DailyBarSink)


def stream_band_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages and return breaches of the 20-day Bollinger bands computed from bronze."""
    return stream_folder(
        spark,
        data_dir,
        partial(BandAlertSink.from_history, bronze=read_bronze(spark, data_dir)),
    )


def stream_feed_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages and return each symbol's uninterrupted polling sessions."""
    return stream_folder(spark, data_dir, FeedSessionSink)


def stream_category_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages and return each category's activity over a sliding one-hour window."""
    watchlist = read_input(spark, data_dir, "watchlist")
    return stream_folder(
        spark, data_dir, partial(CategoryActivitySink, watchlist=watchlist)
    )


def stream_silver_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input messages into an initially empty silver table."""
    return stream_folder(spark, data_dir, SilverSink)
