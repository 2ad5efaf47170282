"""Find maximal runs of consecutive ticks with the same value (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from tapeloom.operators.timeline import Timeline, running_count


def find_runs(timeline: Timeline, column: str, min_ticks: int = 1) -> DataFrame:
    """Return one row per run of at least ``min_ticks`` ticks with the same non-null ``column``.

    ``run`` increases over a symbol's history, consecutively from 1 if no run is filtered out, and ``next_value`` is the
    value of the following run. The timeline needs one context row on each side. Only ticks at run and slice boundaries
    are reshuffled, each weighted to include the ticks skipped before it, so long runs do not cause skew.
    """
    value = col(column)
    flagged = timeline.add(
        _starts=~value.eqNullSafe(timeline.previous(column)),
        _next=timeline.following(column),
        _ends_slice=~timeline.following("_own").eqNullSafe(True),
        _row=count_if("_own").over(timeline.so_far),
    )
    is_start = col("_starts")
    is_end = ~value.eqNullSafe(col("_next"))
    boundaries = flagged.trim().where(
        col("_ends_slice")
        | ((is_start | is_end) if min_ticks == 1 else (is_start != is_end))
    )
    ticks_since_boundary = col("_row") - coalesce(boundaries.previous("_row"), lit(0))
    weighted = boundaries.add(
        _ticks=when(is_start, 1).otherwise(ticks_since_boundary), _value=value
    )
    numbered = weighted.recut("price", "_value", "_starts", "_next", "_ticks").running(
        run=running_count(is_start)
    )
    runs = numbered.rows.groupBy("symbol", "run", col("_value").alias(column)).agg(
        F.min("timestamp").alias("start_timestamp"),
        F.max("timestamp").alias("end_timestamp"),
        min_by("price", "timestamp").alias("start_price"),
        max_by("price", "timestamp").alias("end_price"),
        F.sum("_ticks").alias("ticks"),
        max_by("_next", "timestamp").alias("next_value"),
    )
    return runs.where(col("ticks") >= min_ticks)


def find_value_changes(timeline: Timeline, column: str, *keep_cols: str) -> Timeline:
    """Return the ticks where ``column`` changes, ignoring nulls, with the previous value as ``value_before``.

    A symbol's first value counts as a change from null. Only ``column`` and ``keep_cols`` are retained.
    """
    value = col(column)

    def filter_changes(ticks: Timeline) -> Timeline:
        preceding_window = ticks.window.rowsBetween(Window.unboundedPreceding, -1)
        with_previous = ticks.add(
            value_before=last(value, ignorenulls=True).over(preceding_window)
        )
        return with_previous.where(
            value.isNotNull() & ~value.eqNullSafe(col("value_before"))
        )

    slice_changes = filter_changes(timeline.trim())
    if not timeline.is_cut:
        return slice_changes.recut(column, *keep_cols, "value_before")
    # The first pass treats each slice's first value as a change, so recheck it against the last preceding value.
    return filter_changes(slice_changes.recut(column, *keep_cols, before=1)).trim()
