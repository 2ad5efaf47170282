"""Tests for reports against hand-computed results on small datasets, covering ties, boundary values and nulls."""

import math
from datetime import UTC, timedelta
from statistics import stdev

import pytest

from tapeloom.reports.feed import ingest_delay
from tapeloom.reports.layers import bronze_history, silver_restatements
from tapeloom.reports.prices import market_breadth, top_movers
from tapeloom.reports.replay import summary_replay
from tapeloom.reports.risk import daily_volatility, index_beta, price_trend
from tapeloom.reports.signals import signal_forward_returns
from tapeloom.schemas import COMMIT
from tapeloom.sources.inputs import INPUT_SCHEMAS
from tests.support import (
    START_TIME,
    at,
    make_df,
    collect_rows,
    make_tick_series,
    make_tick,
)

LN2 = math.log(2)


def table(report_df, columns: str) -> list[tuple]:
    """Collect the space-separated ``columns`` as a sorted list of tuples."""
    return sorted(
        tuple(row[name] for name in columns.split()) for row in collect_rows(report_df)
    )


def approx_rows(*rows: tuple) -> list:
    return [pytest.approx(row, abs=1e-9) for row in rows]


def date_at_offset(offset: int):
    return START_TIME.date() + timedelta(days=offset)


def watchlist(spark, **categories):
    rows = [
        {"symbol": symbol, "category": category}
        for symbol, category in categories.items()
    ]
    return make_df(spark, rows, INPUT_SCHEMAS["watchlist"])


def commits(spark, hours_by_version: dict[int, float], unsafe=()):
    """Build a commit log from hour offsets relative to ``START_TIME`` (a Monday, 09:00 UTC)."""
    commit_times = {
        version: START_TIME.replace(tzinfo=UTC) + timedelta(hours=hours)
        for version, hours in hours_by_version.items()
    }
    rows = [
        dict(
            version=version,
            committed_at=commit_times[version],
            checkpointed=version not in unsafe,
        )
        for version in commit_times
    ]
    return make_df(spark, rows, COMMIT)


def test_index_beta(spark):
    closes = {
        "^A": [1, 2] * 11,
        "^B": [2, 1] * 11,
        "SQUARED": ([1, 4] * 11)[:21],
        "FLAT": [5] * 22,
        "SHORT": [1, 2] * 10,
    }
    bronze_df = make_df(
        spark,
        [
            row
            for symbol, prices in closes.items()
            for row in make_tick_series(symbol, prices, days=1)
        ],
    )
    assert table(
        index_beta(bronze_df), "symbol benchmark pairs beta correlation"
    ) == approx_rows(
        ("FLAT", "^A", 21, 0, None),
        ("SQUARED", "^A", 20, 2, 1),
        ("^B", "^A", 21, -1, -1),
    )
    assert index_beta(bronze_df.where("symbol NOT LIKE '^%'")).isEmpty()


def test_price_trend(spark):
    simultaneous_ticks = [
        make_tick("ONCE", at(), 1.0),
        make_tick("ONCE", f"{at()}.0", 2.0),
    ]
    bronze_df = make_df(
        spark,
        make_tick_series("BENT", [1, 3, 2], hours=12)
        + make_tick_series("FLAT", [7, 7])
        + simultaneous_ticks,
    )
    assert table(
        price_trend(bronze_df), "symbol ticks slope_per_day start_level r_squared"
    ) == approx_rows(
        ("BENT", 3, 1, 1.5, 0.25),
        ("FLAT", 2, 0, 7, None),
        ("ONCE", 2, None, None, None),
    )


def test_daily_volatility(spark):
    first_day_ticks = make_tick_series("A", [1, 2, 1])
    later_ticks = make_tick_series("A", [1, 8, *[4] * 20], days=1)[1:]
    actual = table(
        daily_volatility(make_df(spark, first_day_ticks + later_ticks)),
        "date ticks realized_vol daily_return vol_20",
    )
    assert [actual[i][1:] for i in (0, 1, 2, 20, 21)] == approx_rows(
        (3, math.sqrt(2) * LN2, None, None),
        (1, None, 3 * LN2, None),
        (1, None, -LN2, math.sqrt(8) * LN2),
        (1, None, 0, stdev([3, -1, *[0] * 18]) * LN2),
        (1, None, 0, LN2 / math.sqrt(20)),
    )


def test_ingest_delay(spark):
    delayed_ticks = [
        make_tick("A", at(hours=3, seconds=-delay), 1.0)
        for delay in (-0.5, 0, 7200, 7200.25)
    ]
    unmatched_ticks = [
        {**delayed_ticks[0], "batch_id": 9},
        make_tick("B", at(), 1.0, 9),
        make_tick("B", at(days=1), 1.0, 9),
    ]
    report_df = ingest_delay(
        make_df(spark, delayed_ticks + unmatched_ticks), commits(spark, {0: 3})
    )
    assert table(
        report_df, "date ticks unlisted late ahead median_delay p99_delay max_delay"
    ) == [
        (date_at_offset(0), 5, 1, 1, 1, 0, 7200.25, 7200.25),
        (date_at_offset(1), 1, 1, 0, 0, None, None, None),
    ]


def test_market_breadth(spark):
    """A's RSI is 50, 50, exactly 70, then 80; B skips a day, and its RSI falls from 50 to 0."""
    ticks = (
        make_tick_series("A", [10, 17, 14, 19], days=1)
        + make_tick_series("B", [5, 4], days=2)
        + make_tick_series("C", [3, 3], days=1)
    )
    report_df = market_breadth(
        make_df(spark, ticks), watchlist(spark, A="Stocks", B="Stocks", C=None)
    )
    assert table(
        report_df,
        "category date symbols advancers decliners unchanged ad_line overbought oversold",
    ) == [
        ("Stocks", date_at_offset(0), 2, 0, 0, 0, 0, 0, 0),
        ("Stocks", date_at_offset(1), 1, 1, 0, 0, 1, 0, 0),
        ("Stocks", date_at_offset(2), 2, 0, 2, 0, -1, 0, 1),
        ("Stocks", date_at_offset(3), 1, 1, 0, 0, 0, 1, 0),
        ("Unknown", date_at_offset(0), 1, 0, 0, 0, 0, 0, 0),
        ("Unknown", date_at_offset(1), 1, 0, 0, 1, 0, 0, 0),
    ]


def test_top_movers(spark):
    closes = {
        "a": 110,
        "B": 110,
        "C": 130,
        "D": 105,
        "E": 101,
        "F": 101,
        "STILL": 100,
        "DOWN": 90,
        "WORST": 50,
    }
    ticks = [
        row
        for symbol, close in closes.items()
        for row in make_tick_series(symbol, [100, close], days=1)
    ]
    report_df = top_movers(
        make_df(spark, ticks + [make_tick("NEW", at(days=1), 1.0)]), watchlist(spark)
    )
    gainers = [("C", 30), ("B", 10), ("a", 10), ("D", 5), ("E", 1)]
    assert table(report_df, "side position symbol change_pct") == [
        *(("gainer", position, *mover) for position, mover in enumerate(gainers, 1)),
        ("loser", 1, "WORST", -50),
        ("loser", 2, "DOWN", -10),
    ]


def test_signal_forward_returns(spark):
    """The RSI is 50, 0 and 33.33. The gaps between ticks are exactly one hour and just under one day."""
    ticks = [
        make_tick("A", at(), 100.0),
        make_tick("A", at(hours=1), 80.0),
        make_tick("A", at(hours=25, seconds=-1), 90.0),
    ]
    report_df = signal_forward_returns(make_df(spark, ticks), watchlist(spark))
    assert table(
        report_df, "signal horizon_hours ticks matched rises falls mean_return_pct"
    ) == approx_rows(
        ("BUY", 1, 1, 1, 1, 0, 12.5),
        ("BUY", 24, 1, 0, 0, 0, None),
        ("BUY", 168, 1, 0, 0, 0, None),
        ("HOLD", 1, 2, 1, 0, 1, -20),
        ("HOLD", 24, 2, 1, 0, 1, -10),
        ("HOLD", 168, 2, 0, 0, 0, None),
    )


def test_silver_restatements(spark):
    """The late price of 9 changes the deltas from +2, -1 to -1, +3, -1. The duplicate and the latest tick restate nothing."""
    late_ticks = [
        make_tick("A", at(seconds=30), 9.0, 1),
        make_tick("A", at(), 1.0, 1),
        make_tick("A", at(hours=1), 5.0, 1),
    ]
    bronze_df = make_df(
        spark,
        make_tick_series("A", [10, 12, 11])
        + late_ticks
        + [make_tick("A", at(seconds=10), 99.0, 2)],
    )
    assert table(
        silver_restatements(bronze_df, 0, 1),
        "timestamp old_rsi new_rsi new_signal signal_changed",
    ) == [
        (at(minutes=1), 50, 75, "SELL", True),
        (at(minutes=2), 66.67, 60, "HOLD", False),
    ]
    assert silver_restatements(bronze_df, 1, 1).isEmpty()


def test_summary_replay(spark):
    """Version 0 commits at Monday's run time and 1 just after; 2 is never checkpointed; 3 commits on the tenth Saturday."""
    late_ticks = [
        make_tick("A", at(seconds=30), 9.0, 1),
        make_tick("A", at(days=1), 11.0, 2),
    ]
    commits_df = commits(
        spark, {0: 8, 1: 8.001, 2: 30, 3: 24 * 68, 4: 24 * 70 + 9}, unsafe=[2]
    )
    report_df = summary_replay(
        make_df(spark, make_tick_series("A", [10, 12]) + late_ticks), commits_df
    )
    unchanged_rows = [
        (date_at_offset(offset), 1, 12, 75, "SELL")
        for offset in range(1, 68)
        if offset % 7 < 5
    ]
    assert table(report_df, "run_date version price rsi signal") == [
        (date_at_offset(0), 0, 12, 50, "HOLD"),
        *unchanged_rows,
        (date_at_offset(70), 3, 11, 60, "HOLD"),
    ]


def test_bronze_history(spark):
    first_batch = [make_tick("A", at(hours=1), 1.0)] * 2 + [
        make_tick(None, at(), -1.0),
        make_tick("A", "nope", 1.0),
    ]
    bronze_df = make_df(
        spark,
        first_batch
        + [
            make_tick("A", at(), 1.0, 1),
            make_tick("A", None, 1.0, 3),
            make_tick("A", at(), 1.0, 4),
        ],
    )
    report_df = bronze_history(bronze_df, commits(spark, {0: 1, 2: 2, 3: 3}))
    assert table(
        report_df,
        "version recency rows_added total_rows first_timestamp last_timestamp",
    ) == [
        (0, 3, 4, 4, at(), at(hours=1)),
        (2, 2, 0, 5, None, None),
        (3, 1, 1, 6, None, None),
    ]
