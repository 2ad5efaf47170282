"""Tests that a cluster accepts a plain scratch directory path only if it is on shared storage."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tapeloom.catalog import discover_queries
from tapeloom.sources import scratch
from tapeloom.sources.scratch import materialize, create_scratch_folder
from tests.support import assert_same_rows, collect_column, collect_rows

QUERIES_WITHOUT_SQL = [
    "approx_similar_symbols",
    "next_move_model",
    "market_factors",
    "market_regimes",
    "publish_quotes",
]

QUERIES_WITH_SQL = [
    "bronze_backfill_merge",
    "bronze_ingest",
    "bronze_quarantine",
    "correlated_pairs",
    "comovement_groups",
    "daily_batch_run",
    "filled_daily_closes",
    "gold_publish",
    "gold_stock_prices",
    "ingest_delay",
    "latest_values",
    "positive_macd_count",
    "rsi_extreme_counts",
    "quotes_to_summary",
    "rsi_status",
    "gold_technical_signals",
    "signals_by_category",
    "silver_build",
]


@pytest.fixture
def untried(monkeypatch):
    monkeypatch.setattr(scratch, "_known_shared", set())


def test_scratch_tables_are_written_to_shared_mount(cluster):
    materialized_df = materialize(cluster.range(3), "numbers")
    assert collect_column(materialized_df, "id", order="id") == [0, 1, 2]
    assert all(
        cluster.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_mount_probe_runs_once_and_cleans_up(cluster, untried):
    shared_dir = Path(cluster.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as mock_parquet:
        scratch_dirs = {Path(create_scratch_folder(cluster, "work")) for _ in range(2)}
    assert mock_parquet.call_count == 1
    assert set(shared_dir.iterdir()) - paths_before == scratch_dirs


def test_mount_with_missing_task_output_is_rejected_on_every_attempt(cluster, untried):
    shared_dir = Path(cluster.conf.get("spark.checkpoint.dir"))
    write_parquet = DataFrameWriter.parquet
    paths_before = set(shared_dir.iterdir())

    def write_and_delete_part_file(writer, path):
        write_parquet(writer, path)
        next(Path(path).glob("*.parquet")).unlink()

    with mock.patch.object(DataFrameWriter, "parquet", write_and_delete_part_file):
        for _ in range(2):
            with pytest.raises(ValueError, match="local to each machine"):
                create_scratch_folder(cluster, "work")
    assert set(shared_dir.iterdir()) == paths_before


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_results_on_shared_mount_match_local_mode(cluster, awkward_dir, name):
    query = discover_queries()[name]
    cluster_rows = collect_rows(query(cluster, awkward_dir))
    assert cluster_rows
    with mock.patch.object(cluster.sparkContext, "master", "local[*]"):
        assert_same_rows(cluster_rows, query(cluster, awkward_dir))
