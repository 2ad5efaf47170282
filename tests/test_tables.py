"""Test tables, scratch storage and bronze maintenance jobs, including recovery from interrupted writes."""

import time
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from tapeloom.plans import compaction
from tapeloom.plans.backfill import merge_missing_ticks
from tapeloom.plans.compaction import (
    RowMismatchError,
    compact_closed_days,
    compaction_report,
)
from tapeloom.schemas import BRONZE, MESSAGE, TICK_KEY
from tapeloom.settings import FILE_BYTES
from tapeloom.sources.bronze import BronzeTable, IncompleteWriteError
from tapeloom.sources.scratch import (
    frees_scratch,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tapeloom.sources.tables import ParquetTable
from tapeloom.streaming.ingest import BronzeSink
from tests.market import make_message
from tests.support import (
    START_TIME,
    Stopped,
    assert_same_rows,
    at,
    collect_column,
    configured,
    list_data_files,
    make_df,
    collect_rows,
    make_tick_series,
    stopping_at,
    make_tick,
)


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"), BRONZE)


@pytest.fixture
def bronze(spark, tmp_path):
    return BronzeTable(spark, str(tmp_path / "bronze"))


def make_messages_df(spark, ticks, first_offset=0):
    return make_df(
        spark,
        [make_message(offset, row) for offset, row in enumerate(ticks, first_offset)],
        MESSAGE,
    )


def append_three_times(table):
    """Write three files to each of three date partitions and the null-date partition, storing every row twice."""
    all_rows = []
    for batch_index in range(3):
        rows = [
            *make_tick_series("0042", [1, 2, 3], batch_index, days=1),
            make_tick(None, None, None, batch_index),
        ] * 2
        table.append(make_df(table.spark, rows))
        all_rows += rows
    return make_df(table.spark, all_rows)


def test_scratch_tables_use_configured_dir_and_are_deleted_on_scope_exit(spark):
    scratch_root = spark.conf.get("spark.checkpoint.dir")
    unscoped_dir = create_scratch_folder(spark, "lasting")
    paths_before = set(Path(scratch_root).iterdir())
    with scratch_scope():
        materialized_df = materialize(spark.range(3), "numbers")
        assert materialized_df.count() == 3 and all(
            scratch_root in path for path in materialized_df.inputFiles()
        )
    assert Path(unscoped_dir) in paths_before == set(Path(scratch_root).iterdir())


def test_materialize_cleans_up_shuffle_files(spark):
    local_dir = Path(spark.conf.get("spark.local.dir"))
    files_before = set(local_dir.rglob("shuffle_*"))
    materialized_df = materialize(spark.range(1000).repartition(5), "numbers")
    # Poll because Spark deletes shuffle files in a background thread.
    deadline = time.monotonic() + 10
    while set(local_dir.rglob("shuffle_*")) - files_before:
        assert time.monotonic() < deadline
        time.sleep(0.05)
    assert materialized_df.count() == 1000


def test_frees_scratch_keeps_only_result_table(spark):
    @frees_scratch
    def total(df):
        return materialize(df, "large").groupBy().sum()

    scratch_root = Path(create_scratch_folder(spark, "first")).parent
    paths_before = set(scratch_root.iterdir())
    assert total(spark.range(4)).first()[0] == 6
    assert [
        path.name.partition("-")[0]
        for path in set(scratch_root.iterdir()) - paths_before
    ] == ["total"]


def test_cluster_requires_shared_scratch_dir():
    cluster = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster, "work")
    cluster.conf.get.return_value = "/var/scratch"
    cluster._jsc.hadoopConfiguration().get.return_value = "file:///"
    with pytest.raises(ValueError, match="local to each machine"):
        create_scratch_folder(cluster, "work")


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.append(
        make_df(
            spark,
            make_tick_series("A", [1, 2, 3], days=1)
            + make_tick_series("B", [4, 5, 6], days=1),
        )
    )
    files_before = list_data_files(table.path)
    table.upsert(make_df(spark, [make_tick("A", at(days=1), 20.0)]), TICK_KEY)
    assert sorted(collect_column(table.read(), "price")) == [1, 3, 4, 5, 6, 20]
    assert {
        Path(name).parent.name for name in files_before ^ list_data_files(table.path)
    } == {"date=2024-01-30"}


def test_interrupted_swap_restores_deleted_partition_from_staged_rows(spark, table):
    table.append(
        make_df(
            spark,
            make_tick_series("A", [1, 2], days=1)
            + make_tick_series("B", [4, 5], days=1),
        )
    )
    with stopping_at(ParquetTable, "_swap_in"), pytest.raises(Stopped):
        table.upsert(make_df(spark, [make_tick("A", at(days=1), 20.0)]), TICK_KEY)
    for path in Path(table.path).glob("date=2024-01-30/*.parquet"):
        path.unlink()
    assert not table.is_complete()
    table.finish_pending()
    assert table.is_complete() and sorted(collect_column(table.read(), "price")) == [
        1,
        4,
        5,
        20,
    ]


def test_compaction_merges_files_of_closed_days_and_preserves_rows(table):
    expected_df = append_three_times(table)
    report = sorted(
        collect_rows(compaction_report(table, compact_closed_days(table))),
        key=lambda row: row["day"],
    )
    assert [
        (row["day"], row["closed"], row["files_before"], row["files_after"])
        for row in report
    ] == [
        ("2024-01-29", True, 3, 1),
        ("2024-01-30", True, 3, 1),
        ("2024-01-31", False, 3, 3),
        ("none", False, 3, 3),
    ]
    assert_same_rows(table.read(), expected_df)
    compacted_files = list_data_files(table.path)
    compact_closed_days(table)
    assert list_data_files(table.path) == compacted_files


def test_compaction_splits_large_partition_of_duplicates_across_files(spark, table):
    for _ in range(6):
        table.append(
            make_df(
                spark,
                [make_tick("A", at(), 1.0)] * 50 + [make_tick("A", at(days=1), 1.0)],
            )
        )
    partition_bytes = sum(
        path.stat().st_size
        for path in Path(table.path).glob("date=2024-01-29/*.parquet")
    )
    with configured(spark, {FILE_BYTES.key: partition_bytes // 4 + 1}):
        compact_closed_days(table)
    assert 1 < len(list_data_files(f"{table.path}/date=2024-01-29")) <= 4
    assert table.read().count() == 306


def test_compaction_handles_pre_gregorian_dates(spark, table):
    rows = [
        make_tick("A", timestamp, 1.0)
        for timestamp in ("0001-01-01T00:00:00", "1582-10-10T00:00:00", at())
    ]
    for _ in range(2):
        table.append(make_df(spark, rows))
    compact_closed_days(table)
    assert len(list_data_files(table.path)) == 1 + 1 + 2
    assert_same_rows(table.read(), make_df(spark, rows * 2))


def test_compaction_keeps_original_files_on_staged_row_mismatch(table):
    append_three_times(table)
    files_before = list_data_files(table.path)
    original_staged_rows = ParquetTable._staged_rows
    with mock.patch.object(
        ParquetTable,
        "_staged_rows",
        lambda *args: original_staged_rows(*args).distinct(),
    ):
        with pytest.raises(RowMismatchError):
            compact_closed_days(table)
    assert list_data_files(table.path) == files_before


def test_interrupted_compaction_blocks_bronze_reads_and_recovers_on_rerun(bronze):
    history = make_tick_series("A", [1, 2, 3], days=1)
    for offset in (0, 10):
        BronzeSink(bronze).write(make_messages_df(bronze.spark, history, offset))
    expected_rows = collect_rows(bronze.read())
    with stopping_at(compaction, "_deal_out"), pytest.raises(Stopped):
        compact_closed_days(bronze.ticks)
    with pytest.raises(IncompleteWriteError):
        bronze.read()
    compact_closed_days(bronze.ticks)
    assert_same_rows(bronze.read(), expected_rows)


def test_backfill_inserts_only_missing_ticks_and_is_idempotent(spark, bronze):
    bronze.start_from(
        make_df(spark, [make_tick("A", at(), 1.0), make_tick("A", at(minutes=1), -1.0)])
    )
    replayed_df = make_messages_df(
        spark, make_tick_series("A", [7, 8, 9]) + make_tick_series("A", [17, 18, 19])
    )
    inserted_df = merge_missing_ticks(replayed_df, bronze)
    assert (
        collect_column(inserted_df, "price"),
        collect_column(inserted_df, "batch_id"),
    ) == ([8.0, 9.0], [1, 1])
    assert merge_missing_ticks(replayed_df, bronze).isEmpty()
    assert (bronze.version(), bronze.read().count()) == (1, 4)


def test_interrupted_backfill_hides_uncommitted_rows_blocks_writers_and_can_be_rerun(
    spark, bronze
):
    bronze.start_from(make_df(spark, make_tick_series("A", [1])))
    replayed_df = make_messages_df(spark, make_tick_series("A", [7, 8, 9], days=1))
    with stopping_at(BronzeTable, "_record"), pytest.raises(Stopped):
        merge_missing_ticks(replayed_df, bronze)
    assert collect_column(bronze.read(), "price") == [1.0]
    with pytest.raises(IncompleteWriteError):
        BronzeSink(bronze).write(
            make_messages_df(spark, make_tick_series("B", [5]), first_offset=10)
        )
    assert collect_column(merge_missing_ticks(replayed_df, bronze), "price") == [
        8.0,
        9.0,
    ]
    assert collect_column(bronze.read(), "price") == [1.0, 8.0, 9.0]


def test_initial_load_derives_dates_and_rejects_existing_table(spark, bronze):
    history_df = make_df(
        spark, [make_tick("A", at(days=1), 1.0), make_tick("A", "nope", 2.0)]
    ).drop("date", "batch_id")
    bronze.start_from(history_df)
    assert collect_column(bronze.read(), "date") == [
        START_TIME.date() + timedelta(days=1),
        None,
    ]
    with pytest.raises(ValueError):
        bronze.start_from(history_df)


def test_running_stream_commits_without_reads_and_restart_reads_only_affected_partitions(
    spark, bronze
):
    sink = BronzeSink(bronze)
    read_calls = []
    original_read = ParquetTable.read
    sink.write(make_messages_df(spark, make_tick_series("A", [1, 2, 3], days=1)))
    with mock.patch.object(
        ParquetTable,
        "read",
        lambda table, days=None: read_calls.append(days) or original_read(table, days),
    ):
        sink.write(
            make_messages_df(spark, make_tick_series("B", [1]), 10), may_be_repeat=False
        )
        assert read_calls == []
        BronzeSink(bronze).write(
            make_messages_df(spark, make_tick_series("C", [1]), 20)
        )
        assert [len(days) for days in read_calls] == [1, 1]
    assert collect_column(bronze.read(), "batch_id", order="msg_offset") == [
        0,
        0,
        0,
        1,
        2,
    ]
