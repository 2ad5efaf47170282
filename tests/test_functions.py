"""Tests for rounding and timestamp column expressions."""

import math
import random
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tapeloom.functions.numbers import round_half_away_from_zero, round_binary_value
from tapeloom.functions.times import (
    epoch_micros,
    is_valid_timestamp,
    timestamp_sort_key,
    format_timestamp,
    utc_day,
)
from tapeloom.schemas import DOUBLE, INSTANT, TEXT, build_schema
from tests.market import INVALID_TIMESTAMPS
from tests.support import configured, make_df, collect_rows

EPOCH = datetime(1970, 1, 1)
# Includes a nonexistent and an ambiguous New York time (DST transitions), and a pre-epoch timestamp.
SAMPLE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30, 0, 500_000),
    datetime(2024, 11, 3, 1, 30),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]


def evaluate(spark, expression, data_type, values, column="timestamp"):
    df = make_df(
        spark,
        [{column: value} for value in values],
        build_schema(**{column: data_type}),
    )
    return [
        row["result"] for row in collect_rows(df.select(expression.alias("result")))
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats(), min_size=50, max_size=100))
def test_binary_rounding_matches_python_for_any_double(spark, values):
    rounded = evaluate(spark, round_binary_value(col("x")), DOUBLE, values, "x")
    assert rounded == pytest.approx(
        [round(value, 4) for value in values], rel=0, abs=0, nan_ok=True
    )


def test_binary_rounding_matches_python_at_and_near_ties(spark):
    rng = random.Random(3)
    ties = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 10_000
        for digits in range(1, 16)
        for _ in range(100)
    ]
    ties += [step / 32 for step in range(-64, 64)]
    values = [
        value
        for tie in ties
        for value in (
            math.nextafter(tie, -math.inf),
            tie,
            math.nextafter(tie, math.inf),
        )
    ]
    assert evaluate(spark, round_binary_value(col("x")), DOUBLE, values, "x") == [
        round(x, 4) for x in values
    ]


def test_halves_round_away_from_zero(spark):
    values = [0.5, 1.5, 2.5, -0.5, -2.5, 2.4999999, 7.0, 1e12 + 0.5]
    assert evaluate(
        spark, round_half_away_from_zero(col("x")), DOUBLE, values, "x"
    ) == [1, 2, 3, -1, -3, 2, 7, 1e12 + 1]


def test_timestamp_validation_accepts_only_valid_times_in_expected_format(spark):
    invalid_timestamps = [
        *INVALID_TIMESTAMPS,
        "2023-02-29T10:00:00",
        " 2024-02-01T10:00:00",
        "2024-02-01T1０:00:00",
    ]
    assert evaluate(spark, is_valid_timestamp(), TEXT, invalid_timestamps) == [
        False
    ] * len(invalid_timestamps)
    assert all(
        evaluate(
            spark,
            is_valid_timestamp(),
            TEXT,
            [ts.isoformat() for ts in SAMPLE_TIMESTAMPS],
        )
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_tick_timestamps_are_utc_in_any_session_time_zone(spark, zone):
    iso_strings = [ts.isoformat() for ts in SAMPLE_TIMESTAMPS]
    instants = [ts.replace(tzinfo=UTC) for ts in SAMPLE_TIMESTAMPS]
    micros = [(ts - EPOCH) // timedelta(microseconds=1) for ts in SAMPLE_TIMESTAMPS]
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, epoch_micros(), TEXT, iso_strings) == micros
        assert (
            evaluate(spark, format_timestamp("timestamp"), INSTANT, instants)
            == iso_strings
        )
        assert evaluate(spark, utc_day("timestamp"), INSTANT, instants) == [
            ts.date() for ts in SAMPLE_TIMESTAMPS
        ]


def test_timestamp_sort_key_preserves_lexicographic_order(spark):
    fractions = [
        "",
        ".0",
        ".000000",
        ".000001",
        ".09",
        ".1",
        ".10",
        ".100001",
        ".999999",
    ]
    iso_strings = sorted(
        f"2024-02-01T10:00:0{second}{fraction}"
        for second in (0, 1)
        for fraction in fractions
    )
    sort_keys = evaluate(spark, timestamp_sort_key(), TEXT, iso_strings)
    assert sort_keys == sorted(set(sort_keys))
