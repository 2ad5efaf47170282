"""Test that streaming table contents are independent of batch boundaries, arrival order, failures and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tapeloom.cli import COMPACTED_TABLES
from tapeloom.operators.indicators import silver_rows
from tapeloom.schemas import MESSAGE
from tapeloom.sources.bronze import BronzeTable
from tapeloom.sources.inputs import read_bronze, read_input
from tapeloom.sources.tables import ParquetTable
from tapeloom.sources.topics import FolderTopic
from tapeloom.streaming.health import HealthSink
from tapeloom.streaming.ingest import BronzeSink, QuarantineSink
from tapeloom.streaming.runner import catch_up, start_stream
from tapeloom.streaming.ticks import CleanTickSink, LatestQuoteSink
from tapeloom.streaming.views import (
    BandAlertSink,
    CategoryActivitySink,
    DailyBarSink,
    FeedSessionSink,
    SilverSink,
)
from tests.market import make_edge_case_messages, make_message
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    at,
    collect_column,
    list_data_files,
    make_df,
    collect_rows,
    get_selected_test_params,
    make_tick_series,
    stopping_at,
    make_tick,
)

SINKS = {
    "bronze_ingest": lambda spark, path, _: BronzeSink(BronzeTable(spark, path)),
    "bronze_quarantine": lambda spark, path, _: QuarantineSink(
        BronzeTable(spark, f"{path}/bronze"), f"{path}/rejects"
    ),
    "stream_clean_ticks": lambda spark, path, _: CleanTickSink(spark, path),
    "stream_latest_quotes": lambda spark, path, _: LatestQuoteSink(spark, path),
    "stream_silver": lambda spark, path, _: SilverSink(spark, path),
    "stream_daily_ohlcv": lambda spark, path, _: DailyBarSink(spark, path),
    "stream_feed_sessions": lambda spark, path, _: FeedSessionSink(spark, path),
    "stream_feed_health": lambda spark, path, _: HealthSink(spark, path),
    "stream_band_alerts": lambda spark, path, data_dir: BandAlertSink.from_history(
        spark, path, read_bronze(spark, data_dir)
    ),
    "stream_category_activity": lambda spark, path, data_dir: CategoryActivitySink(
        spark, path, read_input(spark, data_dir, "watchlist")
    ),
}


class FailingSink:
    """Sink wrapper that writes two micro-batches, then fails before Spark commits the second to the checkpoint."""

    def __init__(self, sink):
        self.sink, self.batches = sink, 0

    def write(self, batch_df, may_be_repeat):
        self.sink.write(batch_df, may_be_repeat)
        self.batches += 1
        if self.batches == 2:
            raise Stopped


def publish_messages(topic_dir: Path, messages: list[dict]) -> FolderTopic:
    """Write the messages to the topic as one file, which is delivered as a separate micro-batch."""
    topic_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(messages, MESSAGE),
        topic_dir / f"{len(list(topic_dir.iterdir()))}.parquet",
    )
    return FolderTopic(str(topic_dir), {"maxFilesPerTrigger": "1"})


def make_micro_batch(spark, ticks, first_offset=0):
    return make_df(
        spark,
        [make_message(offset, row) for offset, row in enumerate(ticks, first_offset)],
        MESSAGE,
    )


@pytest.fixture(scope="module")
def restarted(request, spark, awkward_dir, tmp_path_factory):
    """Return a future of each sink's rows after three shuffled micro-batches with a failure and a restart.

    Sinks run concurrently, and those that support compaction are compacted before the restart.
    """

    def run_with_restart(name, work_dir):
        messages = make_edge_case_messages()
        random.Random(8).shuffle(messages)
        for batch_index in range(3):
            topic = publish_messages(work_dir / "topic", messages[batch_index::3])
        sink = SINKS[name](spark, str(work_dir / "table"), awkward_dir)
        checkpoint_dir = str(work_dir / "progress")
        stream_df = topic.stream(spark)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            catch_up(stream_df, FailingSink(sink), checkpoint_dir)
        if isinstance(sink, tuple(COMPACTED_TABLES.values())):
            sink.compact()
        catch_up(stream_df, sink, checkpoint_dir)
        return collect_rows(sink.read())

    sink_names = [case["name"] for case in get_selected_test_params(request)]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in sink_names
        }


def test_stream_commits_one_version_per_batch(spark, tmp_path):
    bronze = BronzeTable(spark, str(tmp_path / "bronze"))
    topic = publish_messages(
        tmp_path / "topic", [make_message(0, make_tick("A", at(), 1.0))]
    )
    query = start_stream(
        topic.stream(spark),
        BronzeSink(bronze),
        str(tmp_path / "progress"),
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        publish_messages(
            tmp_path / "topic", [make_message(5, make_tick("A", at(minutes=1), 2.0))]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        collect_column(bronze.read(), "batch_id")
        == collect_column(bronze.commits.read(), "version", order="version")
        == [0, 1]
    )


def test_stream_cleans_up_scratch_tables(spark, tmp_path):
    scratch_root = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_root.iterdir())
    topic = publish_messages(
        tmp_path / "topic", [make_message(0, make_tick("A", at(), 1.0))]
    )
    catch_up(
        topic.stream(spark),
        LatestQuoteSink(spark, str(tmp_path / "quotes")),
        str(tmp_path / "progress"),
    )
    assert set(scratch_root.iterdir()) == paths_before


def test_failure_between_quarantine_and_bronze_causes_no_loss_or_duplicates(
    spark, tmp_path
):
    sink = SINKS["bronze_quarantine"](spark, str(tmp_path), None)
    # The second message is a synthetic corrupt payload.
    batch_df = make_micro_batch(
        spark, [make_tick("A", at(), 1.0), b"\xff\x00", make_tick("A", at(), 0.0)]
    )
    with stopping_at(BronzeTable, "commit"), pytest.raises(Stopped):
        sink.write(batch_df)
    sink.write(batch_df)
    assert collect_column(sink.bronze.read(), "msg_offset") == [0]
    assert collect_column(sink.read(), "reason", order="msg_offset") == [
        "undecodable",
        "bad_price",
    ]
    assert (
        collect_column(sink.quarantine.read(), "value", order="msg_offset")[0]
        == b"\xff\x00"
    )


@pytest.mark.parametrize(
    ("step", "call"), [("append", 1), ("append", 2), ("append", 3)]
)
def test_earlier_message_replaces_stored_duplicate_after_failed_write(
    spark, tmp_path, step, call
):
    sink = DailyBarSink(spark, str(tmp_path))
    sink.write(
        make_micro_batch(spark, make_tick_series("A", [5, 900]), first_offset=10)
    )
    earlier_df = make_micro_batch(spark, [make_tick("A", at(minutes=1), 6.0)])
    with stopping_at(ParquetTable, step, call), pytest.raises(Stopped):
        sink.write(earlier_df)
    sink.write(earlier_df)
    assert [
        (bar["high"], bar["close"], bar["ticks"]) for bar in collect_rows(sink.read())
    ] == [(6.0, 6.0, 2)]


def test_alert_is_retracted_when_its_only_tick_is_replaced(spark, tmp_path):
    sink = BandAlertSink.from_history(
        spark, str(tmp_path), make_df(spark, make_tick_series("A", [10, 10], days=-1))
    )
    sink.write(
        make_micro_batch(spark, [make_tick("A", at(days=1), 11.0)], first_offset=10)
    )
    assert collect_column(sink.read(), "side") == ["above"]
    sink.write(make_micro_batch(spark, [make_tick("A", at(days=1), 10.0)]))
    assert sink.read().isEmpty()


def test_restart_reuses_stored_bands_when_history_has_grown(spark, tmp_path):
    for closes in ([10, 10], [10, 10, 50]):
        sink = BandAlertSink.from_history(
            spark, str(tmp_path), make_df(spark, make_tick_series("A", closes, days=1))
        )
    assert collect_column(sink.bands.read(), "bb_upper", order="symbol") == [10.0]


def test_late_tick_merges_two_sessions_across_midnight(spark, tmp_path):
    sink = FeedSessionSink(spark, str(tmp_path))
    first_tick, middle_tick, last_tick = (
        make_tick("A", at(hours=15, minutes=minutes), 1.0) for minutes in (-6, -1, 4)
    )
    sink.write(make_micro_batch(spark, [first_tick, last_tick]))
    assert collect_column(sink.read(), "ticks", order="start_timestamp") == [1, 1]
    sink.write(make_micro_batch(spark, [middle_tick], first_offset=10))
    assert collect_column(sink.read(), "ticks", order="start_timestamp") == [3]


def test_all_messages_are_counted_despite_time_skew_between_partitions(spark, tmp_path):
    future_message = make_message(0, make_tick("A", at(), 1.0))
    future_message.update(
        partition_id=0, appended_at=future_message["appended_at"] + timedelta(days=40)
    )
    topic = publish_messages(tmp_path / "topic", [future_message])
    for start in (0, 10, 20):
        messages = [
            {**make_message(offset, make_tick("A", at(), 1.0)), "partition_id": 1}
            for offset in range(start, start + 10)
        ]
        publish_messages(tmp_path / "topic", messages)
    sink = HealthSink(spark, str(tmp_path / "health"))
    checkpoint_dir = str(tmp_path / "progress")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        catch_up(topic.stream(spark), FailingSink(sink), checkpoint_dir)
    catch_up(topic.stream(spark), sink, checkpoint_dir)
    assert sum(collect_column(sink.read(), "messages", order="hour")) == 31


@pytest.mark.parametrize(
    ("make_sink", "rows_written"), [(DailyBarSink, 1 + 1), (SilverSink, 1 + 34 + 1)]
)
def test_late_tick_does_not_rewrite_other_symbols_on_same_day(
    spark, tmp_path, make_sink, rows_written
):
    """Expect the tick plus either one partial bar, or its silver row, the next 33 silver rows and one count row."""
    sink = make_sink(spark, str(tmp_path))
    prices = range(1, 101)
    sink.write(
        make_micro_batch(
            spark,
            [
                row
                for symbol in range(30)
                for row in make_tick_series(f"S{symbol}", prices)
            ],
        )
    )
    files_before = list_data_files(tmp_path)
    sink.write(
        make_micro_batch(
            spark, [make_tick("S7", at(seconds=90), 500.0)], first_offset=5000
        )
    )
    assert files_before <= list_data_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(tmp_path / name).num_rows
            for name in list_data_files(tmp_path) - files_before
        )
        == rows_written
    )


def test_streaming_silver_matches_batch_after_failure_between_row_and_count_writes(
    spark, tmp_path
):
    sink = SilverSink(spark, str(tmp_path))
    ticks = make_tick_series("A", [(7 * n) % 11 + 1 for n in range(60)], minutes=20)
    sink.write(make_micro_batch(spark, ticks[:40]))
    with stopping_at(ParquetTable, "append", call=3), pytest.raises(Stopped):
        sink.write(make_micro_batch(spark, ticks[40:50], 40))
    sink.write(make_micro_batch(spark, ticks[40:50], 40))
    sink.write(make_micro_batch(spark, ticks[50:], 50))
    assert_same_rows(sink.read(), silver_rows(make_df(spark, ticks)), tolerance=0)


@pytest.mark.parametrize(
    ("step", "call"), [("_swap_in", 1), ("upsert", 1), ("overwrite", 1)]
)
def test_interrupted_compaction_does_not_double_count_ticks(
    spark, tmp_path, step, call
):
    sink = DailyBarSink(spark, str(tmp_path))
    ticks = make_tick_series("A", [5, 9, 7])
    sink.write(make_micro_batch(spark, ticks[:2]))
    with stopping_at(ParquetTable, step, call), pytest.raises(Stopped):
        sink.compact()
    sink.write(make_micro_batch(spark, ticks[2:], first_offset=2))
    assert [
        (bar["high"], bar["close"], bar["ticks"]) for bar in collect_rows(sink.read())
    ] == [(9.0, 7.0, 3)]
