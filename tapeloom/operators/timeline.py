"""Skew-resistant window operations over each symbol's time-ordered history.

A plain ``Window.partitionBy("symbol")`` is only as fast as its largest symbol. A timeline splits each hot symbol
into consecutive time slices of similar size and partitions by symbol and slice instead. Two mechanisms keep the
result identical to that of the plain window:

* Overlap rows. Each slice also receives copies of the rows just before and after it, so ``lag`` and ``lead`` work
  across slice boundaries. ``trim`` drops the copies once they are no longer needed.
* Prefix aggregates. ``running`` aggregates each slice independently, then merges in the result of all earlier slices.

All other symbols form a single slice each. The rows are shuffled once, regardless of how many windows follow.
"""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    lead,
    row_number,
    shiftleft,
    struct,
)

from tapeloom.functions.validation import is_valid_tick
from tapeloom.operators.cleaning import clean_ticks, dedup_order, filter_valid_ticks
from tapeloom.operators.slicing import SLICE_KEY, SlicePlan, plan_slices
from tapeloom.schemas import TICK_KEY
from tapeloom.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate: ``fold`` aggregates values in order, ``merge`` combines two consecutive partial results."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_count(condition: Column) -> RunningAggregate:
    return RunningAggregate(
        condition.cast("long"), F.sum, lambda acc, x: coalesce(acc + x, x, acc)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


@dataclass(frozen=True)
class Timeline:
    """Rows split into time slices. ``_slice`` numbers a symbol's slices in order; ``_own`` is false on overlap rows."""

    rows: DataFrame
    order: str
    slicing: SlicePlan = field(default_factory=SlicePlan)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*SLICE_KEY).orderBy(self.order)

    @property
    def so_far(self) -> WindowSpec:
        """The window frame from the start of the slice through the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def over_sql(self) -> str:
        """``window`` as a SQL ``OVER`` clause."""
        return f"OVER (PARTITION BY {', '.join(SLICE_KEY)} ORDER BY {self.order})"

    @property
    def is_cut(self) -> bool:
        return bool(self.slicing.busy)

    def previous(self, column: str | Column, offset: int = 1) -> Column:
        return lag(column, offset).over(self.window)

    def following(self, column: str | Column, offset: int = 1) -> Column:
        return lead(column, offset).over(self.window)

    def position(self) -> Column:
        """Return an increasing, non-consecutive index per symbol. Aggregates order by it faster than by a string."""
        return shiftleft(col("_slice").cast("long"), 32) + row_number().over(
            self.window
        )

    def add(self, **columns: Column) -> "Timeline":
        return replace(self, rows=self.rows.withColumns(columns))

    def drop(self, *columns: str) -> "Timeline":
        return replace(self, rows=self.rows.drop(*columns))

    def where(self, condition: Column) -> "Timeline":
        return replace(self, rows=self.rows.where(condition))

    def trim(self) -> "Timeline":
        """Drop the overlap rows. After this, ``previous`` and ``following`` no longer cross slice boundaries."""
        return self.where(col("_own"))

    def result(self) -> DataFrame:
        return self.trim().rows.drop("_slice", "_own")

    def recut(self, *columns: str, before: int = 0, after: int = 0) -> "Timeline":
        """Re-slice a filtered timeline, keeping ``columns`` and rebuilding the overlap from the remaining ticks.

        A sliced timeline is materialized first, so downstream steps do not recompute it.
        """
        if not self.is_cut:
            return replace(
                self, rows=self.rows.select(*TICK_KEY, *columns, "_slice", "_own")
            )
        return clean_timeline(
            materialize(self.result().select(*TICK_KEY, *columns), "recut"),
            before,
            after,
        )

    def running(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add cumulative aggregates over each symbol's history through the current row, and drop the overlap rows.

        Rows of hot symbols are evaluated twice, so call ``recut`` first if they are few and expensive to compute.
        """

        def aggregate_over(frame: WindowSpec) -> dict[str, Column]:
            return {
                name: aggregate.fold(col(name)).over(frame)
                for name, aggregate in aggregates.items()
            }

        values = self.add(
            **{name: aggregate.value for name, aggregate in aggregates.items()}
        ).trim()
        partials = values.add(**aggregate_over(self.so_far))
        if not self.is_cut:
            return partials

        prefix_window = (
            Window.partitionBy("symbol")
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_totals = (
            partials.only_busy()
            .add(_last=self.following("_own").isNull())
            .rows.where("_last")
        )
        prefix_totals = slice_totals.withColumns(aggregate_over(prefix_window))
        carryover = prefix_totals.select(
            *SLICE_KEY, struct(*aggregates).alias("_carried")
        )
        merged = {
            name: aggregate.merge(col("_carried")[name], col(name))
            for name, aggregate in aggregates.items()
        }
        return partials.join_slices(carryover).add(**merged).drop("_carried")

    def only_busy(self) -> "Timeline":
        return self.where(col("symbol").isin(*self.slicing.busy))

    def only_whole(self) -> "Timeline":
        """Exclude the hot symbols, leaving only those that form a single slice."""
        return Timeline(
            self.rows.where(~col("symbol").isin(*self.slicing.busy)), self.order
        )

    def join_slices(self, per_slice: DataFrame) -> "Timeline":
        """Left-join a table with one row per slice. The timeline is already partitioned by slice and is not reshuffled."""
        return replace(self, rows=self.rows.join(per_slice, SLICE_KEY, "left"))


def unsliced_timeline(df: DataFrame, order_column: str) -> Timeline:
    """Build a timeline without slicing, for data with inherently few rows per symbol, such as one per day."""
    return Timeline(SlicePlan().place_ticks(df), order_column)


def clean_timeline(ticks: DataFrame, before: int = 0, after: int = 0) -> Timeline:
    """Build a timeline from materialized ticks that are already clean, such as silver."""
    slice_plan = plan_slices(ticks, before, after)
    return Timeline(slice_plan.place_ticks(ticks), "timestamp", slice_plan)


def tick_timeline(
    bronze: DataFrame,
    before: int = 0,
    after: int = 0,
    through: str = "price",
    busy: dict[str, int] | None = None,
) -> Timeline:
    """Build a timeline of clean ``bronze`` ticks with ``before`` ticks of lookback and ``after`` ticks of lookahead.

    Duplicates sort next to each other, so deduplication shares its sort with the windows. Only duplicate-heavy
    symbols get a separate shuffle, which reduces their duplicates map-side.
    """
    slice_plan = plan_slices(bronze, before, after, counted=is_valid_tick(), busy=busy)
    if slice_plan.crowded:
        is_duplicate_heavy = col("symbol").isin(*slice_plan.crowded)
        deduplicated = clean_ticks(bronze.where(is_duplicate_heavy), through)
        ticks = filter_valid_ticks(
            bronze.where(~is_duplicate_heavy), through
        ).unionByName(deduplicated)
    else:
        ticks = filter_valid_ticks(bronze, through)
    dedup_window = Window.partitionBy(*SLICE_KEY).orderBy(
        "timestamp", *dedup_order(through)
    )
    is_duplicate = lag("timestamp").over(dedup_window).eqNullSafe(col("timestamp"))
    timeline = Timeline(slice_plan.place_ticks(ticks), "timestamp", slice_plan)
    return timeline.add(_repeat=is_duplicate).where(~col("_repeat")).drop("_repeat")


def ordered_ticks(bronze: DataFrame, through: str = "price") -> DataFrame:
    """Return clean ticks with their ``position``, partitioned so that aggregates by symbol and time reduce map-side."""
    timeline = tick_timeline(bronze, through=through)
    return timeline.add(position=timeline.position()).result()
