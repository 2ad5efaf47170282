"""End-to-end CLI tests, from polled quotes to serving tables."""

import re
import shlex

import pytest

from tapeloom.catalog import discover_queries
from tapeloom.cli import parse_arguments
from tapeloom.plans.gold import STOCK_SUMMARY
from tapeloom.sources.serving import FolderTarget
from tests.support import assert_same_rows, collect_rows, run_reference_sql


@pytest.fixture
def run(spark):
    def run_command(command):
        args = parse_arguments(shlex.split(command))
        args.run(spark, args)

    return run_command


def test_jobs_run_end_to_end_from_polls_to_gold(spark, run, awkward_dir, tmp_path):
    topic, bronze, silver = (
        f"--{name} {tmp_path}/{name}" for name in ("topic", "bronze", "silver")
    )
    run(f"publish --polls {awkward_dir}/quote_polls.parquet {topic}")
    run(
        f"ingest {topic} {bronze} --quarantine {tmp_path}/rejects --progress {tmp_path}/offsets --once"
    )
    run(f"backfill {topic} {bronze}")
    run(f"compact {bronze}")
    run(f"silver-update {bronze} {silver} --progress {tmp_path}/mark")
    run(f"compact-silver {silver}")
    run(f"daily {bronze} {silver} --progress {tmp_path}/mark --target {tmp_path}/gold")
    run(f"sql 'SELECT * FROM stock_summary' {silver} --output {tmp_path}/summary")
    gold = FolderTarget(f"{tmp_path}/gold")
    for summary_df in (
        gold.read(spark, STOCK_SUMMARY),
        spark.read.parquet(f"{tmp_path}/summary"),
    ):
        assert_same_rows(
            summary_df, run_reference_sql("quotes_to_summary", awkward_dir)
        )


def test_scheduled_jobs_process_imported_history(spark, run, tmp_path):
    (tmp_path / "old.json").write_text(
        '{"symbol": "0042", "price": 2.5, "timestamp": "2024-02-01T10:00:00"}'
    )
    run(
        f"import-history --source {tmp_path}/old.json --format json --bronze {tmp_path}/bronze"
    )
    run(
        f"silver-refresh --bronze {tmp_path}/bronze --silver {tmp_path}/silver --progress {tmp_path}/mark"
    )
    run(f"gold --silver {tmp_path}/silver --target {tmp_path}/gold")
    (row,) = collect_rows(FolderTarget(f"{tmp_path}/gold").read(spark, STOCK_SUMMARY))
    assert (row["symbol"], row["price"], row["signal"]) == ("0042", 2.5, "HOLD")


def test_live_table_catches_up_and_is_exported(spark, run, awkward_dir, tmp_path):
    path_args = f"--topic {awkward_dir}/tick_messages.parquet --table {tmp_path}/table --progress {tmp_path}/offsets"
    run(f"live feed-sessions {path_args} --once")
    run(f"compact-live feed-sessions --table {tmp_path}/table")
    run(f"live feed-sessions {path_args} --once --export {tmp_path}/sessions")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sessions"),
        run_reference_sql("stream_feed_sessions", awkward_dir),
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        re.search(rf"^{name} +[A-Z].*\.$", help_text, re.MULTILINE)
        for name in discover_queries()
    )


def test_query_command_prints_results(run, awkward_dir, capsys):
    run(f"query layer_stats --data {awkward_dir}")
    assert "technical_signals" in capsys.readouterr().out


def test_defaults_to_30_second_trigger_interval_and_5_minute_retry_delay():
    assert (
        parse_arguments("ingest --topic t --bronze b --progress p".split()).interval
        == "30 seconds"
    )
    assert (
        parse_arguments(
            "daily --bronze b --silver s --progress p --target g".split()
        ).retry_seconds
        == 300
    )
