"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql.functions import col

from tapeloom.catalog import discover_queries
from tapeloom.operators.cleaning import clean_ticks
from tapeloom.operators.indicators import silver_rows
from tapeloom.plans.gold import stock_summary
from tapeloom.plans.silver import build_silver
from tapeloom.reports.dashboard import symbol_history
from tapeloom.reports.replay import summary_replay
from tapeloom.sources.inputs import INPUT_SCHEMAS, read_bronze
from tests.support import (
    START_TIME,
    configured,
    make_df,
    make_tick_series,
    write_data_folder,
)

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_silver_uses_one_shuffle_and_no_python_udfs_with_or_without_skew(
    request, tmp_path, plan_of, session
):
    data_dir = write_data_folder(
        tmp_path, bronze_ticks=make_tick_series("A", range(1, 400))
    )
    plan = plan_of(silver_rows(read_bronze(request.getfixturevalue(session), data_dir)))
    assert count_shuffles(plan) == 1
    assert ("BroadcastHashJoin" in plan) == (session == "cramped")
    assert "GreaterThan(price,0.0)" in plan
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)
    assert not get_scanned_columns(plan) & {"exchange", "market_cap"}


@pytest.mark.parametrize(
    "name",
    [
        "band_breakouts",
        "macd_crossovers",
        "signal_trades",
        "price_spikes",
        "max_drawdown",
    ],
)
def test_price_reports_read_four_columns_and_shuffle_once(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert get_scanned_columns(plan) == {"symbol", "timestamp", "price", "batch_id"}
    assert count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "name",
    [
        "indicator_workings",
        "price_spikes",
        "signal_trades",
        "slicer_totals",
        "summary_replay",
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, name):
    """The JVM does not JIT-compile methods over 8000 bytes, which filter pushdown can produce by inlining expressions."""
    with configured(spark, {"spark.sql.adaptive.enabled": False}):
        QUERIES[name](spark, sample_dir).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_version_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["bronze_as_of"](spark, sample_dir))
    assert "LessThanOrEqual(batch_id," in plan
    assert count_shuffles(plan) == 0


def test_ticks_are_partially_deduplicated_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(clean_ticks(read_bronze(spark, sample_dir))),
    )


def test_stored_silver_uses_partition_pruning_filter_pushdown_and_partial_window_limit(
    spark, tmp_path, plan_of
):
    silver_df = build_silver(
        make_df(spark, make_tick_series("A", [1, 2, 3], days=1)), str(tmp_path)
    )
    plan = plan_of(
        silver_df.where((col("date") == START_TIME.date()) & (col("symbol") == "A"))
    )
    assert re.search(r"PartitionFilters: .*date#\d+ = 2024-01-29", plan)
    assert "EqualTo(symbol,A)" in plan
    assert re.search(r"row_number\(\), 1, Partial", plan_of(stock_summary(silver_df)))


def test_symbol_history_prunes_silver_partitions_and_does_not_shuffle(
    spark, tmp_path, plan_of
):
    silver_df = build_silver(
        make_df(spark, make_tick_series("A", [1, 2, 3], days=1)), str(tmp_path)
    )
    lookup = {
        "page": "detail",
        "symbol": "A",
        "from_date": START_TIME.date(),
        "until_date": START_TIME.date(),
    }
    plan = plan_of(
        symbol_history(
            silver_df, make_df(spark, [lookup], INPUT_SCHEMAS["symbol_lookups"])
        )
    )
    assert re.search(r"PartitionFilters: .*date#\d+\) <= 19751", plan)
    assert count_shuffles(plan) == 0


def test_replay_plan_does_not_grow_with_run_count(spark, plan_of):
    bronze_df = make_df(spark, make_tick_series("A", [1, 2, 3]))
    normalized_plans = []
    for days in (70, 2100):
        commits_df = spark.range(days).selectExpr(
            "id AS version",
            "timestamp_seconds(id * 86400 + 61200) AS committed_at",
            "true AS checkpointed",
        )
        replay_df = summary_replay(bronze_df, commits_df)
        normalized_plans.append(re.sub(r"[0-9a-f]{32}|\d+", "", plan_of(replay_df)))
        assert replay_df.count() == days * 5 // 7
    assert normalized_plans[0] == normalized_plans[1]
