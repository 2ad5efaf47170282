"""As-of joins: match a timestamp to its symbol's nearest tick in time, without a range join."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    last,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
)

from tapeloom.functions.times import epoch_micros
from tapeloom.operators.slicing import MAX_SLICES, SLICE_KEY
from tapeloom.operators.timeline import Timeline
from tapeloom.sources.scratch import materialize

# Maximum requests per row of slice capacity, above which the slice is replicated.
REQUESTS_PER_SLICE_ROW = 4


def as_of_join(
    requests: DataFrame,
    time_col: str,
    ticks: Timeline,
    value: Column,
    forward: bool = False,
) -> DataFrame:
    """Add ``match``: the ``value`` of the symbol's last tick at or before ``time_col`` (epoch microseconds), or null.

    With ``forward`` it is the first tick at or after that time. Each request is assigned to the slice that covers its
    time, and values are forward-filled within the slice. ``ticks`` needs one context row on the side that is searched.
    """
    # A slice boundary may fall between two string formats of one instant; a forward join needs the earlier slice.
    assigned = ticks.slicing.place_moments(
        requests, col(time_col) - 1 if forward else col(time_col)
    )
    hot_slices = broadcast(
        _find_hot_slices(assigned, REQUESTS_PER_SLICE_ROW * ticks.slicing.slice_rows)
    )
    direction = -1 if forward else 1
    num_salts = coalesce("_parts", lit(1))
    request_events = assigned.join(hot_slices, SLICE_KEY, "left").withColumns(
        {
            "_part": pmod(F.hash(time_col), num_salts),
            "_time": direction * col(time_col),
            "_is_request": lit(True),
        }
    )
    tick_events = ticks.rows.join(hot_slices, SLICE_KEY, "left").select(
        *SLICE_KEY,
        explode(sequence(lit(0), num_salts - 1)).alias("_part"),
        (direction * epoch_micros()).alias("_time"),
        lit(False).alias("_is_request"),
        (direction * octet_length("timestamp")).alias("_spelling"),
        value.alias("match"),
    )
    window = Window.partitionBy(*SLICE_KEY, "_part").orderBy(
        "_time", "_is_request", "_spelling"
    )
    latest = last("match", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    events = request_events.unionByName(tick_events, allowMissingColumns=True)
    return (
        events.withColumn("match", latest)
        .where("_is_request")
        .select(*requests.columns, "match")
    )


def _find_hot_slices(requests: DataFrame, requests_per_task: int) -> DataFrame:
    """Find the slices whose requests need salting into several ``_parts``, each with a replica of the slice's ticks.

    A slice outside the top ``MAX_SLICES`` has too small a share of the requests to need salting.
    """
    counts = requests.groupBy(*SLICE_KEY).agg(
        ceil(count("*") / requests_per_task).cast("int").alias("_parts")
    )
    return (
        counts.where(col("_parts") > 1)
        .orderBy(desc("_parts"), *SLICE_KEY)
        .limit(MAX_SLICES)
    )


def with_forward_prices(
    ticks: Timeline, delays: Sequence[int], keep: Sequence[str]
) -> DataFrame:
    """Return one row per tick and ``delay`` in microseconds, with the first price that much later as ``later_price``.

    The result also has ``symbol`` and the ``keep`` columns. ``ticks`` needs one following context row.
    """
    if not ticks.is_cut:
        return _forward_prices_within_slice(ticks, delays, keep)
    unsliced_prices = _forward_prices_within_slice(ticks.only_whole(), delays, keep)
    return unsliced_prices.unionByName(
        _forward_prices_across_slices(ticks.only_busy(), delays, keep)
    )


def _forward_prices_within_slice(
    ticks: Timeline, delays: Sequence[int], keep: Sequence[str]
) -> DataFrame:
    """Look up forward prices in descending time order, so the window frame only grows and each delay takes one pass."""
    desc_window = Window.partitionBy(*SLICE_KEY).orderBy(desc("_time"))

    def lookup_price(delay: int) -> Column:
        price = min_by("price", "_position").over(
            desc_window.rangeBetween(Window.unboundedPreceding, -delay)
        )
        return struct(
            lit(delay).cast("long").alias("delay"), price.alias("later_price")
        )

    timeline = ticks.add(_position=ticks.position()).add(_time=epoch_micros())
    return timeline.add(_later=array(*map(lookup_price, delays))).rows.select(
        "symbol", *keep, inline("_later")
    )


def _forward_prices_across_slices(
    ticks: Timeline, delays: Sequence[int], keep: Sequence[str]
) -> DataFrame:
    columns = dict.fromkeys([*SLICE_KEY, "_own", "timestamp", "price", *keep])
    materialized = replace(ticks, rows=materialize(ticks.rows.select(*columns), "busy"))
    delay = explode(array(*[lit(micros).cast("long") for micros in delays]))
    exploded = (
        materialized.result()
        .withColumn("_time", epoch_micros())
        .withColumn("delay", delay)
    )
    requests = exploded.select(
        "symbol", *keep, "delay", (col("_time") + col("delay")).alias("_due")
    )
    joined = as_of_join(requests, "_due", materialized, col("price"), forward=True)
    return joined.drop("_due").withColumnRenamed("match", "later_price")
