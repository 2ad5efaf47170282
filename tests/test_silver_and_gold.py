"""Tests for the silver, gold and daily jobs: output, idempotency and failure recovery."""

import logging
import random
from datetime import UTC, timedelta
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tapeloom.operators.indicators import silver_rows
from tapeloom.operators.versions import as_of
from tapeloom.plans import daily, end_to_end
from tapeloom.plans.daily import run_daily_batch
from tapeloom.plans.gold import GOLD_TABLES, STOCK_PRICES, publish_gold
from tapeloom.plans.silver import (
    IncompleteSilverError,
    build_silver,
    read_silver,
    refresh_silver,
    update_silver,
)
from tapeloom.plans.silver_table import SilverTable
from tapeloom.schemas import COMMIT
from tapeloom.sources.amended import MergeOnReadTable
from tapeloom.sources.bronze import BronzeTable
from tapeloom.sources.inputs import INPUT_SCHEMAS, read_input
from tapeloom.sources.progress import ProgressStore
from tapeloom.sources.serving import DatabaseTarget, FolderTarget, open_target
from tapeloom.sources.tables import ParquetTable
from tests.market import random_walk
from tests.support import (
    START_TIME,
    Stopped,
    assert_same_rows,
    at,
    collect_column,
    list_data_files,
    make_df,
    collect_rows,
    make_tick_series,
    run_reference_sql,
    stopping_at,
    make_tick,
)


@pytest.fixture
def bronze(spark):
    """Version 0 is a week of hourly ticks, 1 adds a late tick and a conflicting tick, 2 adds a new day and symbol."""
    hourly_ticks = make_tick_series("A", random_walk(random.Random(6), 7 * 24), hours=1)
    late_ticks = [
        make_tick("A", at(days=2, minutes=30), 150.0, batch_id=1),
        make_tick("A", at(), 1.0, batch_id=1),
    ]
    return make_df(
        spark,
        hourly_ticks
        + late_ticks
        + [make_tick(symbol, at(days=9), 99.0, batch_id=2) for symbol in "AB"],
    )


@pytest.fixture
def silver_path(tmp_path):
    return str(tmp_path / "silver")


@pytest.fixture
def progress(spark, tmp_path):
    return ProgressStore(spark, str(tmp_path / "progress"))


@pytest.fixture
def target(tmp_path):
    return FolderTarget(str(tmp_path / "gold"))


def make_commits_df(spark, last_checkpointed):
    commit_ts = START_TIME.replace(tzinfo=UTC)
    rows = [
        {
            "version": version,
            "committed_at": commit_ts,
            "checkpointed": version <= last_checkpointed,
        }
        for version in range(3)
    ]
    return make_df(spark, rows, COMMIT)


def test_build_overwrites_table_preserves_string_symbols_and_logs_counts(
    spark, bronze, silver_path, caplog
):
    build_silver(bronze, silver_path)
    symbols = ["0042", "A&B.NS", "A/B=%20", "^X"]
    with caplog.at_level(logging.INFO, "tapeloom"):
        silver_df = build_silver(
            make_df(spark, [make_tick(symbol, at(), 1.0) for symbol in symbols * 2]),
            silver_path,
        )
    assert collect_column(silver_df, "symbol", order="symbol") == symbols
    assert "8 rows of 4 symbols" in caplog.text and "Wrote 4 silver rows" in caplog.text


def test_refresh_reads_only_checkpointed_versions_and_is_idempotent(
    spark, bronze, silver_path, progress, tmp_path
):
    assert (
        refresh_silver(bronze, make_commits_df(spark, 0), silver_path, progress.path)
        == 0
    )
    assert_same_rows(read_silver(spark, silver_path), silver_rows(as_of(bronze, 0)))
    files_before = list_data_files(tmp_path)
    assert (
        refresh_silver(bronze, make_commits_df(spark, 0), silver_path, progress.path)
        == 0
    )
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    ("job", "owner", "step"),
    [
        (refresh_silver, ParquetTable, "overwrite"),
        (refresh_silver, ProgressStore, "save"),
        (update_silver, MergeOnReadTable, "amend"),
        (update_silver, ProgressStore, "save"),
    ],
)
def test_failed_job_keeps_high_water_mark_and_recovers_on_rerun(
    spark, bronze, silver_path, progress, job, owner, step
):
    refresh_silver(bronze, make_commits_df(spark, 0), silver_path, progress.path)
    with stopping_at(owner, step), pytest.raises(Stopped):
        job(bronze, make_commits_df(spark, 2), silver_path, progress.path)
    assert progress.mark() == 0
    job(bronze, make_commits_df(spark, 2), silver_path, progress.path)
    assert progress.mark() == 2
    assert_same_rows(read_silver(spark, silver_path), silver_rows(bronze), tolerance=0)


def test_incremental_updates_match_rebuild_and_write_only_affected_partitions(
    spark, bronze, silver_path, progress
):
    table = SilverTable(spark, silver_path)
    amended_dates = []
    for version in (0, 1, 2, 2):
        files_before = list_data_files(silver_path)
        update_silver(
            bronze, make_commits_df(spark, version), silver_path, progress.path
        )
        assert files_before <= list_data_files(silver_path)
        new_files = list_data_files(silver_path) - files_before
        amended_dates.append(
            sorted(
                {
                    Path(path).parent.name[-5:]
                    for path in new_files
                    if "counts" not in path
                }
            )
        )
        assert_same_rows(
            read_silver(spark, silver_path),
            silver_rows(as_of(bronze, version)),
            tolerance=0,
        )
    assert amended_dates[1:] == [["01-31", "02-01"], ["02-07"], []]
    table.compact()
    assert table.rows.amendments.is_empty()
    assert_same_rows(read_silver(spark, silver_path), silver_rows(bronze), tolerance=0)


def test_refresh_rebuilds_incomplete_table_without_new_versions(
    spark, bronze, silver_path, progress
):
    progress.save(2)
    Path(silver_path).mkdir()
    assert (
        refresh_silver(bronze, make_commits_df(spark, 1), silver_path, progress.path)
        == 2
    )
    assert_same_rows(read_silver(spark, silver_path), silver_rows(bronze))


def test_update_raises_when_high_water_mark_exists_without_table(
    spark, bronze, silver_path, progress
):
    progress.save(0)
    with pytest.raises(IncompleteSilverError):
        update_silver(bronze, make_commits_df(spark, 2), silver_path, progress.path)


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_publish_fully_overwrites_gold_tables(
    spark, bronze, silver_path, tmp_path, kind
):
    """The database case uses Derby embedded in the Spark process."""
    jdbc_url = f"jdbc:derby:memory:gold{uuid4().hex};create=true"
    target = open_target(jdbc_url if kind == "database" else str(tmp_path / "gold"))
    for version in (2, 0):
        silver_df = build_silver(as_of(bronze, version), silver_path)
        publish_gold(spark, silver_path, target)
    for table_name, transform in GOLD_TABLES.items():
        assert_same_rows(
            target.read(spark, table_name), transform(silver_df), tolerance=0
        )
        assert_same_rows(
            target.count_by_symbol(spark, table_name),
            transform(silver_df).groupBy("symbol").count(),
        )
    assert (
        target.read(spark, STOCK_PRICES).select(spark_partition_id()).distinct().count()
        > 1
    )


def test_failed_overwrite_leaves_existing_tables_readable(
    spark, bronze, silver_path, target
):
    for version in (2, 0):
        existing_rows = collect_rows(build_silver(as_of(bronze, version), silver_path))
        publish_gold(spark, silver_path, target)
    failing_df = silver_rows(bronze).withColumn(
        "rsi", expr("IF(symbol = 'B', raise_error('lost'), rsi)")
    )
    with pytest.raises(Exception, match="lost"):
        SilverTable(spark, silver_path).overwrite(failing_df)
    with pytest.raises(Exception, match="lost"):
        target.replace(STOCK_PRICES, failing_df)
    assert_same_rows(read_silver(spark, silver_path), existing_rows)
    assert target.read(spark, STOCK_PRICES).count() == len(existing_rows)


def test_publish_leaves_gold_untouched_when_silver_is_missing(
    spark, silver_path, target
):
    with pytest.raises(IncompleteSilverError):
        publish_gold(spark, silver_path, target)
    assert not Path(target.path).exists()


def test_database_target_repr_omits_options():
    # Dummy password, not a real credential.
    assert "sesame" not in repr(
        DatabaseTarget("jdbc:postgresql://db.example/market", {"password": "sesame"})
    )


def test_daily_batch_retries_each_stage_once_after_five_minutes(
    spark, bronze, silver_path, progress, target
):
    with (
        stopping_at(ProgressStore, "save"),
        stopping_at(FolderTarget, "replace", call=2),
        mock.patch.object(daily, "time") as mock_time,
    ):
        report_df = run_daily_batch(
            bronze, make_commits_df(spark, 1), silver_path, progress.path, target
        )
    assert mock_time.sleep.mock_calls == [mock.call(300)] * 2
    (row,) = collect_rows(report_df)
    assert [
        row[name]
        for name in ("last_version", "silver_rows", "price_rows", "signal_rows")
    ] == [1, 169, 169, 169]


def test_gold_does_not_start_when_silver_fails_twice(
    spark, bronze, silver_path, progress, target
):
    with (
        mock.patch.object(daily, "refresh_silver", side_effect=Stopped) as mock_refresh,
        pytest.raises(Stopped),
    ):
        run_daily_batch(
            bronze,
            make_commits_df(spark, 1),
            silver_path,
            progress.path,
            target,
            timedelta(0),
        )
    assert mock_refresh.call_count == 2 and not Path(target.path).exists()


def test_end_to_end_run_recovers_from_failure_at_each_stage(
    spark, awkward_dir, tmp_path
):
    polls_df = read_input(spark, awkward_dir, "quote_polls")
    lake_path = str(tmp_path)
    failure_points = [
        (end_to_end, "catch_up"),
        (BronzeTable, "_record"),
        (ParquetTable, "overwrite"),
        (FolderTarget, "replace"),
    ]
    for owner, step in failure_points:
        with stopping_at(owner, step), pytest.raises(Exception, match=step):
            end_to_end.quotes_to_summary(polls_df, lake_path)
    assert_same_rows(
        end_to_end.quotes_to_summary(polls_df, lake_path),
        run_reference_sql("quotes_to_summary", awkward_dir),
    )
    assert BronzeTable(spark, f"{lake_path}/bronze").read().count() == len(
        run_reference_sql("polled_ticks", awkward_dir)
    )


def test_conflicting_polls_resolve_to_lower_price_regardless_of_ingestion_order(
    spark, tmp_path
):
    base_poll = {
        "symbol": "A",
        "polled_at": START_TIME.replace(tzinfo=UTC),
        "previous_close": 1.0,
    }
    for poll_id, price in enumerate([9.0, 5.0]):
        polls_df = make_df(
            spark,
            [{**base_poll, "poll_id": poll_id, "last_price": price}],
            INPUT_SCHEMAS["quote_polls"],
        )
        summary_df = end_to_end.quotes_to_summary(polls_df, str(tmp_path))
    assert collect_column(summary_df, "price", order="symbol") == [5.0]
