"""Test that scratch tables fall back to the warehouse when a cluster has no usable checkpoint directory."""

from pathlib import Path

import pytest

from tapeloom.catalog import discover_queries
from tapeloom.sources import scratch
from tapeloom.sources.scratch import materialize, scratch_scope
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
def set_checkpoint_folder(cluster, monkeypatch):
    """Return a setter that patches `conf.get`, since the checkpoint directory config is immutable after startup."""
    original_get = cluster.conf.get
    monkeypatch.setattr(scratch, "_known_shared", set())
    monkeypatch.setattr(cluster.sparkContext, "getCheckpointDir", lambda: None)

    def patch_checkpoint_dir(checkpoint_dir):
        def patched_get(key, *default):
            return (
                checkpoint_dir
                if key == "spark.checkpoint.dir"
                else original_get(key, *default)
            )

        monkeypatch.setattr(cluster.conf, "get", patched_get)

    return patch_checkpoint_dir


def assert_scratch_dir_in_warehouse(spark):
    warehouse_dir = Path(
        spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    )
    with scratch_scope():
        materialized_df = materialize(spark.range(3), "numbers")
        assert collect_column(materialized_df, "id", order="id") == [0, 1, 2]
        (table_dir,) = {
            Path(path.removeprefix("file:")).parent
            for path in materialized_df.inputFiles()
        }
    assert table_dir.parent == warehouse_dir / "tapeloom-scratch"
    assert table_dir.parent.exists() and not table_dir.exists()


def test_falls_back_to_warehouse_when_checkpoint_dir_is_unset(
    cluster, set_checkpoint_folder
):
    set_checkpoint_folder(None)
    assert_scratch_dir_in_warehouse(cluster)


def test_falls_back_to_warehouse_when_checkpoint_dir_is_not_writable(
    cluster, set_checkpoint_folder, tmp_path
):
    (tmp_path / "file").touch()
    set_checkpoint_folder(str(tmp_path / "file" / "checkpoints"))
    assert_scratch_dir_in_warehouse(cluster)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_falls_back_to_warehouse_when_checkpoint_dir_is_not_shared(
    warehouse_cluster, set_checkpoint_folder, scheme
):
    set_checkpoint_folder(scheme + warehouse_cluster.conf.get("spark.checkpoint.dir"))
    assert_scratch_dir_in_warehouse(warehouse_cluster)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_results_with_warehouse_scratch_match_local_mode(
    request, spark, awkward_dir, name
):
    query = discover_queries()[name]
    expected_rows = collect_rows(query(spark, awkward_dir))
    assert expected_rows
    assert_same_rows(
        query(request.getfixturevalue("warehouse_cluster"), awkward_dir), expected_rows
    )
