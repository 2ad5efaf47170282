"""Test that a sliced timeline matches a window partitioned by symbol while keeping task sizes bounded."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lead,
    lit,
    nullif,
    signum,
    spark_partition_id,
)

from tapeloom.functions.times import MINUTE, epoch_micros
from tapeloom.operators import slicing
from tapeloom.operators.asof import as_of_join, with_forward_prices
from tapeloom.operators.cleaning import clean_ticks
from tapeloom.operators.runs import find_value_changes, find_runs
from tapeloom.operators.skew import join_by_symbol
from tapeloom.operators.timeline import running_count, running_max, tick_timeline
from tapeloom.reports.risk import max_drawdown
from tapeloom.schemas import TEXT, TICK_KEY, build_schema
from tapeloom.settings import BROADCAST_BYTES, SLICE_ROWS
from tests.market import random_walk
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    configured,
    make_df,
    collect_rows,
    make_tick_series,
    make_tick,
)


def make_skewed_ticks():
    """Build ticks skewed to one symbol, with a long constant-price run and an invalid-price run longer than a slice."""
    rng = random.Random(5)
    prices = random_walk(rng, 300) + [-1] * 120 + [100] * 150 + random_walk(rng, 300)
    ticks = (
        make_tick_series("HOT", prices, seconds=10)
        + make_tick_series("WARM", random_walk(rng, 70))
        + make_tick_series("COLD", [1, 2, 1])
    )
    rng.shuffle(ticks)
    return ticks


@pytest.fixture(params=[1000, 10], ids=["every row sampled", "a quarter sampled"])
def sample_size(request, monkeypatch):
    monkeypatch.setattr(slicing, "SAMPLE_ROWS_PER_SLICE", request.param)


def get_slice_sizes(timeline):
    return [
        row["count"]
        for row in timeline.rows.groupBy(*slicing.SLICE_KEY).count().collect()
    ]


def test_slice_size_is_bounded_by_target_rows_plus_overlap(cramped):
    timeline = tick_timeline(make_df(cramped, make_skewed_ticks()), before=3, after=2)
    assert (sorted(timeline.slicing.busy), timeline.slicing.crowded) == (
        ["HOT", "WARM"],
        (),
    )
    assert max(get_slice_sizes(timeline)) == SLICE_ROWS.get(cramped) + 3 + 2


def test_slice_count_is_capped_at_max_slices(cramped, monkeypatch):
    monkeypatch.setattr(slicing, "MAX_SLICES", 8)
    assert (
        1
        < len(
            get_slice_sizes(
                tick_timeline(make_df(cramped, make_skewed_ticks())).only_busy()
            )
        )
        <= 8
    )


def test_hot_key_is_deduplicated_even_without_slice_boundaries(cramped):
    duplicates = [make_tick("HOT", at(), 900.0 - i) for i in range(600)]
    timeline = tick_timeline(
        make_df(cramped, duplicates + make_tick_series("COLD", [1]))
    )
    assert timeline.slicing.crowded == ("HOT",)
    assert collect_column(timeline.result(), "price", order="symbol") == [1.0, 301.0]


def test_null_symbols_do_not_trigger_slicing(cramped):
    timeline = tick_timeline(
        make_df(
            cramped,
            make_tick_series(None, range(1, 500)) + make_tick_series("COLD", [1, 2]),
        )
    )
    assert not timeline.is_cut
    assert collect_column(timeline.result(), "price") == [1.0, 2.0]


def test_lag_lead_and_running_aggregates_span_slice_boundaries(cramped, sample_size):
    bronze = make_df(cramped, make_skewed_ticks())
    timeline = tick_timeline(bronze, before=55, after=2)
    with_lag_lead = timeline.add(
        before=timeline.previous("price", 55), after=timeline.following("price", 2)
    )
    actual_df = with_lag_lead.running(
        high=running_max(col("price")), dear=running_count(col("price") > 100)
    ).result()
    symbol_window = Window.partitionBy("symbol").orderBy("timestamp")
    expected_df = clean_ticks(bronze).select(
        *TICK_KEY,
        lag("price", 55).over(symbol_window).alias("before"),
        lead("price", 2).over(symbol_window).alias("after"),
        F.max("price").over(symbol_window).alias("high"),
        count_if(col("price") > 100).over(symbol_window).alias("dear"),
    )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def all_runs(bronze):
    return find_runs(tick_timeline(bronze, before=1, after=1), "price")


def long_runs(bronze):
    return find_runs(
        tick_timeline(bronze, before=1, after=1), "price", min_ticks=3
    ).drop("run")


def side_changes(bronze):
    timeline = tick_timeline(bronze).add(
        side=nullif(signum(col("price") - 100), lit(0.0))
    )
    return find_value_changes(timeline, "side").result()


def later_prices(bronze):
    return with_forward_prices(
        tick_timeline(bronze, after=1), [MINUTE, 45 * MINUTE], keep=["timestamp"]
    )


@pytest.mark.parametrize(
    "operator", [all_runs, long_runs, side_changes, later_prices, max_drawdown]
)
def test_sliced_and_unsliced_results_match(spark, cramped, sample_size, operator):
    assert_same_rows(
        operator(make_df(cramped, make_skewed_ticks())),
        operator(make_df(spark, make_skewed_ticks())),
    )


@pytest.mark.parametrize("slice_rows", [1, 1000])
@pytest.mark.parametrize(
    ("forward", "prices"), [(False, [None, 3, 3, 6, 6]), (True, [1, 1, 4, 4, None])]
)
def test_as_of_join_handles_equivalent_timestamp_formats(
    spark, slice_rows, forward, prices
):
    timestamps = [
        at(seconds=second) + suffix
        for second in (1, 3)
        for suffix in ("", ".0", ".000")
    ]
    bronze = make_df(
        spark,
        [
            make_tick("A", timestamp, float(price))
            for price, timestamp in enumerate(timestamps, 1)
        ],
    )
    left_df = make_df(
        spark,
        [make_tick("A", at(seconds=second), None) for second in range(5)]
        + [make_tick(None, at(days=1), None)],
    )
    with configured(spark, {SLICE_ROWS.key: slice_rows}):
        timeline = tick_timeline(bronze, before=1, after=1)
    joined_df = as_of_join(
        left_df.select("symbol", epoch_micros().alias("time")),
        "time",
        timeline,
        col("price"),
        forward,
    )
    assert collect_column(joined_df, "match", order="time") == [*prices, None]


def test_as_of_join_distributes_skewed_slice_across_tasks(cramped):
    timeline = tick_timeline(make_df(cramped, make_tick_series("A", [1, 2])), before=1)
    left_df = make_df(cramped, make_tick_series("A", range(3000))).select(
        "symbol", epoch_micros().alias("time")
    )
    joined_df = as_of_join(left_df, "time", timeline, col("price")).withColumn(
        "task", spark_partition_id()
    )
    with configured(cramped, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rows = sorted(collect_rows(joined_df), key=lambda row: row["time"])
    assert [row["match"] for row in rows] == [1.0] + [2.0] * 2999
    assert max(Counter(row["task"] for row in rows).values()) < 1000


def test_as_of_join_can_be_planned_at_max_search_depth(cramped):
    timeline = tick_timeline(
        make_df(cramped, make_tick_series("A", range(1, 300))), before=1
    )
    max_depth_timeline = replace(
        timeline, slicing=replace(timeline.slicing, most_cuts=slicing.MAX_SLICES)
    )
    left_df = make_df(cramped, [make_tick("A", at(minutes=200.5), None)]).select(
        "symbol", epoch_micros().alias("time")
    )
    assert collect_column(
        as_of_join(left_df, "time", max_depth_timeline, col("price")),
        "match",
        order="time",
    ) == [201.0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("broadcast_bytes", [0, 40, 10**6])
def test_join_by_symbol_matches_plain_join_at_any_broadcast_threshold(
    cramped, how, broadcast_bytes
):
    ticks_df = make_df(cramped, make_skewed_ticks() + make_tick_series(None, [1, 2]))
    labels = [
        {"symbol": symbol, "label": symbol.lower()}
        for symbol in ("HOT", "COLD", "NEVER")
    ]
    lookup_df = make_df(cramped, labels, build_schema(symbol=TEXT, label=TEXT))
    with configured(cramped, {BROADCAST_BYTES.key: broadcast_bytes}):
        assert_same_rows(
            join_by_symbol(ticks_df, lookup_df, how),
            ticks_df.join(lookup_df, "symbol", how),
        )
