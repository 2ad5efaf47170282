"""Tests for message publishing and decoding. The corrupt messages and broker addresses are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lower

from tapeloom.functions.validation import rejection_reason
from tapeloom.operators.messages import decode_messages
from tapeloom.plans.quotes import publish_quotes
from tapeloom.reports.feed import lost_offsets, message_fields
from tapeloom.schemas import MESSAGE, TICK
from tapeloom.sources.inputs import read_input
from tapeloom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.market import CORRUPT_VALUES, INFINITY, NAN, make_message
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    make_df,
    collect_rows,
    run_reference_sql,
    make_tick,
)

NON_OBJECT_PAYLOADS = [
    *CORRUPT_VALUES,
    b"null",
    b"7",
    b'"A"',
    b'[{"symbol": "A"}]',
    b"{'symbol': 'A'}",
]
MALFORMED_PAYLOADS = [
    b'{"symbol": "A"} more',
    b'{"symbol": "A"}}',
    b'{"symbol": "A",',
    b'{"symbol": "\xff"}',
]
# JSON injection payloads that try to break out of an enclosing JSON document.
_INJECTION_SUFFIXES = (
    b',"x":1',
    b',"_whole":true} junk',
    b",{}",
    b",null",
    b",{}]} junk",
    b'],"x":[{"symbol": "B"}',
)
INJECTION_PAYLOADS = [
    b'null,"_content":{"symbol": "A"}',
    *(b'{"symbol": "A"}' + suffix for suffix in _INJECTION_SUFFIXES),
]
EXPECTED_DECODED = {
    **{
        payload: {}
        for payload in NON_OBJECT_PAYLOADS + MALFORMED_PAYLOADS + INJECTION_PAYLOADS
    },
    b' {"price": 2, "symbol": " a"}\n': {"symbol": " a", "price": 2.0},
    b'{"symbol": "A", "price": "3.5", "volume": "7"}': {"symbol": "A"},
    b'{"volume": 123.0, "market_cap": 1.5e12, "price": 1e2}': {"price": 100.0},
    b'{"volume": 99999999999999999999, "market_cap": 9007199254740993}': {
        "market_cap": 2**53 + 1
    },
    b'{"price": NaN, "change": "-Infinity"}': {"price": NAN, "change": -INFINITY},
    b'{"price": {"symbol": "X"}, "volume": [1], "exchange": "E"}': {"exchange": "E"},
    b'{"symbol": 42, "exchange": true}': {"symbol": "42", "exchange": "true"},
    b'{"Symbol": "A", "extra": {"price": 1}, "change": 0.5}': {"change": 0.5},
    b'{"timestamp": "nope"}': {"timestamp": "nope"},
    b'{"timestamp": "2024-02-29T23:59:59.5"}': {
        "timestamp": "2024-02-29T23:59:59.5",
        "date": date(2024, 2, 29),
    },
}


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE,
    )


def test_decoding_keeps_valid_fields_and_tolerates_malformed_payloads(spark):
    columns = [*TICK.names, "date"]
    expected = [
        {"msg_offset": offset, **dict.fromkeys(columns), **row}
        for offset, row in enumerate(EXPECTED_DECODED.values())
    ]
    assert_same_rows(
        decode_messages(make_messages_df(spark, EXPECTED_DECODED)).select(
            "msg_offset", *columns
        ),
        expected,
    )


def test_rejection_reason_reports_first_failed_check(spark):
    payloads = [
        b"ping",
        make_tick("", "nope", 0.0),
        make_tick(" ", "nope", 0.0),
        make_tick(" ", at(), NAN),
        make_tick(" ", at(), 1.0),
    ]
    validated_df = decode_messages(make_messages_df(spark, payloads)).withColumn(
        "reason", rejection_reason()
    )
    assert collect_column(validated_df, "reason", "msg_offset") == [
        "undecodable",
        "no_symbol",
        "bad_timestamp",
        "bad_price",
        None,
    ]


def test_field_report_distinguishes_missing_null_and_lost_values(spark):
    payloads = [
        b'{"volume": 1}',
        b'{"volume": 1.0}',
        b'{"volume": null}',
        b'{"Volume": 1}',
        b"ping",
    ]
    report_df = (
        message_fields(make_messages_df(spark, payloads))
        .where(lower("field") == "volume")
        .drop("date")
    )
    expected = [
        {
            "field": "volume",
            "declared": True,
            "sent": 3,
            "missing": 1,
            "nulls": 1,
            "lost": 1,
        },
        {
            "field": "Volume",
            "declared": False,
            "sent": 1,
            "missing": 0,
            "nulls": 0,
            "lost": 1,
        },
    ]
    assert_same_rows(report_df, expected)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_published_messages_decode_to_polled_ticks(spark, tmp_path, request, data):
    data_dir = request.getfixturevalue(data)
    polls_df = read_input(spark, data_dir, "quote_polls")
    topic = FolderTopic(str(tmp_path / "topic"))
    published = publish_quotes(polls_df, topic)
    expected = run_reference_sql("polled_ticks", data_dir)
    assert published.skipped_polls == polls_df.count() - len(expected) > 0
    assert_same_rows(published.messages.drop("key", "value"), expected, tolerance=0)
    for row in collect_rows(published.messages):
        assert (row["key"], list(json.loads(row["value"]))) == (
            row["symbol"],
            TICK.names,
        )

    assert publish_quotes(polls_df, topic).repeated_messages == len(expected)
    received_df = decode_messages(topic.replay(spark)).where(
        col("key").cast("string") == col("symbol")
    )
    ticks = [{name: row[name] for name in TICK.names} for row in expected]
    assert_same_rows(received_df.select(TICK.names), ticks, tolerance=0)


def test_new_polls_with_reused_ids_are_all_published(spark, awkward_dir, tmp_path):
    polls_df = read_input(spark, awkward_dir, "quote_polls")
    topic = FolderTopic(str(tmp_path / "topic"))
    message_count = publish_quotes(polls_df, topic).messages.count()
    later_polls_df = polls_df.withColumn(
        "polled_at", expr("polled_at + INTERVAL 48 HOURS")
    )
    assert publish_quotes(later_polls_df, topic).repeated_messages == 0
    assert collect_column(
        topic.replay(spark), "msg_offset", order="msg_offset"
    ) == list(range(2 * message_count))


@pytest.mark.parametrize("block", [1, 2, 7])
def test_lost_offsets_are_found_within_and_across_blocks(spark, awkward_dir, block):
    actual_df = lost_offsets(read_input(spark, awkward_dir, "tick_messages"), block)
    assert_same_rows(actual_df, run_reference_sql("lost_offsets", awkward_dir))


def test_kafka_addresses_and_options():
    topic = open_topic(
        "kafka://one.example:9092,two.example:9092/ticks",
        {"startingOffsets": "earliest"},
    )
    assert isinstance(topic, KafkaTopic)
    options = topic.read_options("latest")
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert (
        options.items()
        >= {
            "subscribe": "ticks",
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }.items()
    )
    with pytest.raises(ValueError):
        open_topic("kafka://one.example:9092")


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    assert from_kafka_records(spark.createDataFrame([], kafka_schema)).schema == MESSAGE
