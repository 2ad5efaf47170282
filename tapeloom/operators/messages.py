"""Convert quotes to ticks, and serialize ticks to and from JSON messages."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    is_valid_utf8,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tapeloom.functions.numbers import round_binary_value
from tapeloom.functions.times import try_parse_date, format_timestamp
from tapeloom.functions.validation import is_valid_tick
from tapeloom.operators.cleaning import deduplicate_ticks
from tapeloom.schemas import ARRIVAL_ORDER, DATED_TICK, TEXT, TICK, build_schema

_END_SENTINEL = f"end_{uuid4().hex}"


def can_compute_change() -> Column:
    """Check that a poll has a last price and a non-zero previous close."""
    return (
        col("last_price").isNotNull()
        & col("previous_close").isNotNull()
        & (col("previous_close") != 0)
    )


def ticks_from_polls(polls: DataFrame) -> DataFrame:
    """Convert polls with a computable change to ticks. Changes are computed from unrounded prices, then rounded."""
    price = col("last_price")
    previous_close = col("previous_close")
    change = price - previous_close
    ticks = polls.where(can_compute_change()).withColumns(
        {
            "price": round_binary_value(price),
            "prev_close": round_binary_value(previous_close),
            "change": round_binary_value(change),
            "change_pct": round_binary_value(change / previous_close * 100),
            "volume": col("three_month_average_volume"),
            "timestamp": format_timestamp("polled_at"),
        }
    )
    return ticks.select("poll_id", "polled_at", *TICK.names)


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``key`` (the symbol) and ``value`` (the nine tick fields as a JSON object with explicit nulls)."""
    value = to_json(struct(*TICK.names), {"ignoreNullFields": "false"})
    return ticks.withColumns({"key": col("symbol"), "value": value})


def with_parsed_value(
    messages: DataFrame, output_col: str, schema: StructType | MapType
) -> DataFrame:
    """Parse ``value`` with ``schema`` into ``output_col``, giving null unless it is exactly one UTF-8 JSON object.

    Spark's parser ignores anything after the first object, so the value is wrapped in an array and followed by an
    unguessable sentinel. The sentinel is the second element only if the input is a single complete value. ``inline``
    prevents each downstream filter from re-parsing the value.
    """
    text = col("value").cast("string")
    wrapped = when(
        is_valid_utf8(text),
        concat(
            lit(f'{{"{_END_SENTINEL}":['), text, lit(f',{{"{_END_SENTINEL}":""}}]}}')
        ),
    )
    is_struct = isinstance(schema, StructType)
    dtype = build_schema(schema, **{_END_SENTINEL: TEXT}) if is_struct else schema
    envelope = from_json(
        wrapped,
        build_schema(**{_END_SENTINEL: ArrayType(dtype)}),
        {"allowSingleQuotes": "false"},
    )
    payload = get(_END_SENTINEL, 0)
    sentinel = get(_END_SENTINEL, 1)[_END_SENTINEL]
    parsed = when(
        sentinel.isNotNull(),
        payload.dropFields(_END_SENTINEL) if is_struct else payload,
    )
    return messages.select("*", inline(array(envelope))).select(
        *messages.columns, parsed.alias(output_col)
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the nine tick fields decoded from ``value``, plus ``date``. Supports streaming and never fails on bad input.

    A field of the wrong type becomes null. All nine are null if the value is not a JSON object.
    """
    ticks = with_parsed_value(messages, "tick", TICK).select(
        *messages.columns, "tick.*"
    )
    return ticks.withColumn("date", try_parse_date())


def decode_valid_ticks(messages: DataFrame) -> DataFrame:
    """Return the valid ticks in ``messages``, including duplicates, with their arrival metadata."""
    return (
        decode_messages(messages)
        .where(is_valid_tick())
        .select(*DATED_TICK.names, *ARRIVAL_ORDER)
    )


def deduplicate_by_arrival(messages: DataFrame) -> DataFrame:
    """Deduplicate valid ticks by symbol and timestamp, keeping the first to arrive in the topic."""
    return deduplicate_ticks(decode_valid_ticks(messages), ARRIVAL_ORDER)
