"""A small market dataset covering edge cases. All data, including the corrupt messages, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from tapeloom.schemas import TICK
from tests.support import START_TIME, at, make_tick_series, make_tick

NUM_DAYS = 24
NAN, INFINITY = float("nan"), float("inf")
HOT_SYMBOL = "BUSY-USD"
DAILY_SYMBOLS = [
    "AAA",
    "AAA ",
    "aaa",
    "0042",
    "A&B.NS",
    "ÄÖ",
    "Ａ",
    "\U0001d538",
    "^IDX",
    "^JDX",
    "HUGE",
    "TINY",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "nope",
    "2024-02-30T10:00:00",
    "2024-02-01 10:00:00",
    "2024-02-01T24:00:00",
    "2024-02-01T10:00:60",
    "2024-02-01T10:00:00.",
    "2024-02-01T10:00:00.1234567",
    "2024-02-01T10:00:00Z",
    "2024-02-01T10:00:00\n",
    "2024-02-01",
]
CORRUPT_VALUES = [
    None,
    b"",
    b"ping",
    b"{}",
    b"[1, 2]",
    b'{"symbol": "AAA", "price": 1',
    b"\xff\xfetick",
    b"<html>",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    ticks = _simulate_ingestion(_make_regular_ticks(rng) + _make_edge_case_ticks(), rng)
    return {
        "bronze_ticks": ticks,
        "bronze_commits": _make_commits(),
        "silver_progress": [{"last_version": 10}, {"last_version": 4 * NUM_DAYS - 24}],
        "tick_messages": make_edge_case_messages(),
        "quote_polls": _make_polls(rng),
        "watchlist": [
            {"symbol": symbol, "category": category}
            for symbol, category in zip(
                [
                    HOT_SYMBOL,
                    "AAA",
                    "0042",
                    "A&B.NS",
                    "^IDX",
                    "HUGE",
                    "EARLY",
                    "NEVER",
                    "TINY",
                ],
                [
                    "Crypto",
                    "US Stocks",
                    None,
                    "Indian Stocks",
                    "Indices",
                    "Crypto",
                    "US Stocks",
                    "Crypto",
                    "All",
                ],
            )
        ],
        "symbol_lookups": _make_lookups(rng),
    }


def random_walk(
    rng: random.Random, length: int, start: float = 100.0, step: float = 0.01
) -> list[float]:
    """Generate four-decimal prices with frequent unchanged values and rounding ties."""
    prices = [start]
    while len(prices) < length:
        prices.append(
            max(
                round(prices[-1] + step * rng.choice([-3, -1, -1, 0, 0, 1, 1, 3]), 4),
                0.0001,
            )
        )
    return prices


def make_message(
    offset: int,
    value: dict | bytes | None,
    partition: int = 0,
    appended_second: float | None = None,
) -> dict:
    if isinstance(value, dict):
        value = json.dumps({name: value.get(name) for name in TICK.names}).encode()
    appended_at = _as_utc(
        START_TIME
        + timedelta(
            days=NUM_DAYS,
            seconds=offset if appended_second is None else appended_second,
        )
    )
    return {
        "partition_id": partition,
        "msg_offset": offset,
        "appended_at": appended_at,
        "key": None,
        "value": value,
    }


def make_edge_case_messages() -> list[dict]:
    """Build out-of-order messages around two day boundaries, with duplicates, conflicts, invalid ticks and offset gaps."""
    rng = random.Random(11)
    ticks = []
    for symbol, count in ((HOT_SYMBOL, 260), ("AAA", 90), ("0042", 40), ("NEW", 1)):
        elapsed_seconds = (NUM_DAYS - 1) * 86400 + 13 * 3600
        for price in random_walk(rng, count, step=1.0):
            elapsed_seconds += rng.choice([10, 10, 10, 299, 300, 300.000001, 2400])
            ticks.append(_make_quote(rng, symbol, at(seconds=elapsed_seconds), price))
    ticks += [
        {**row, "price": row["price"] + rng.choice([0, 500])}
        for row in rng.sample(ticks, 80)
    ]
    values = ticks + _make_edge_case_ticks()[:40] + CORRUPT_VALUES
    rng.shuffle(values)
    offsets = sorted(rng.sample(range(len(values) * 4 // 3), len(values)))
    return [
        make_message(offset, value, offset // 300, rng.randrange(200))
        for offset, value in zip(offsets, values)
    ]


def _as_utc(timestamp: datetime) -> datetime:
    return timestamp.replace(tzinfo=UTC)


def _make_quote(rng: random.Random, symbol: str, timestamp: str, price: float) -> dict:
    prev_close = rng.choice(
        [round(price * rng.choice([0.5, 0.9, 1, 1, 1, 1.1]), 4)] * 5 + [None, 0.0, NAN]
    )
    return make_tick(
        symbol,
        timestamp,
        price,
        prev_close=prev_close,
        change=rng.choice([-0.5, 0.0, 0.25, None, NAN]),
        change_pct=rng.choice([round(rng.gauss(0, 1), 4)] * 5 + [None, NAN, INFINITY]),
        volume=rng.choice([None, 0, 1234, 2**62]),
        market_cap=rng.choice([None, 10**12]),
        exchange=rng.choice(["QNA", "QNA", "", None, "架空"]),
    )


def _make_regular_ticks(rng: random.Random) -> list[dict]:
    ticks = []
    market_returns = [rng.gauss(0, 0.02) for _ in range(NUM_DAYS)]
    for i, symbol in enumerate(DAILY_SYMBOLS):
        base_price = {"HUGE": 4_900_200.9481, "TINY": 0.0007}.get(symbol, 100.0)
        for day in range(NUM_DAYS):
            base_price *= math.exp(
                market_returns[day] * (i % 3 - 1) + rng.gauss(0, 0.008)
            )
            for _ in range(rng.randint(1, 3) if (day, symbol) != (5, "^IDX") else 0):
                price = max(round(base_price * rng.uniform(0.999, 1.001), 4), 0.0001)
                ticks.append(
                    _make_quote(
                        rng, symbol, at(days=day, seconds=rng.randrange(50_000)), price
                    )
                )

    walk = random_walk(rng, 700)
    prices = walk[:300] + [walk[300]] * 200 + walk[300:]
    elapsed_seconds = 0.0
    for i, price in enumerate(prices):
        elapsed_seconds += (
            0.001
            if 600 < i < 700
            else rng.choice([1, 10, 10, 10, 10, 10, 3600, 3600.000001, 12_000])
        )
        ticks.append(
            _make_quote(
                rng,
                HOT_SYMBOL,
                at(seconds=elapsed_seconds),
                round(price * (100 if i % 271 == 1 else 1), 4),
            )
        )
    return ticks


def _make_edge_case_ticks() -> list[dict]:
    equivalent_timestamps = [
        "2024-02-01T10:00:00",
        "2024-02-01T10:00:00.0",
        "2024-02-01T10:00:00.000000",
    ]
    return [
        *[make_tick("AAA", timestamp, 1.0) for timestamp in INVALID_TIMESTAMPS],
        *[
            make_tick("AAA", at(days=2), price)
            for price in (None, 0.0, -1.0, NAN, INFINITY, -INFINITY, 100.0)
        ],
        *[make_tick(symbol, at(), 1.0) for symbol in (None, "", "ONCE")],
        *[
            make_tick(symbol, timestamp, 99.0 + i)
            for symbol in (HOT_SYMBOL, "SAME")
            for i, timestamp in enumerate(equivalent_timestamps)
        ],
        make_tick(None, None, None),
        {**make_tick("AAA", at(days=3), 101.0), "date": None},
        *make_tick_series("EARLY", [10, 8, 10, 8, 9, 10, 12, 9.6, 11], hours=5),
        *make_tick_series("RISING", range(1, 20)),
        *make_tick_series("FLAT", [5] * NUM_DAYS, days=1),
        *make_tick_series("TIE", [0.0003] * 15 + [0.0004, 0.0003]),
    ]


def _simulate_ingestion(ticks: list[dict], rng: random.Random) -> list[dict]:
    """Add duplicates, conflicting rows and a hot key, then assign about four batches a day, with some rows weeks late."""
    price_conflicts = [
        {**row, "price": 77.7, "volume": 5} for row in rng.sample(ticks, 60)
    ]
    same_price_conflicts = [
        {**row, "prev_close": 1.5, "exchange": "A"} for row in rng.sample(ticks, 60)
    ]
    hot_key_ticks = [
        make_tick(HOT_SYMBOL, at(days=9), 100.0 + i % 3) for i in range(150)
    ]
    rows = []
    for row in (
        ticks
        + rng.sample(ticks, 60)
        + price_conflicts
        + same_price_conflicts
        + hot_key_ticks
    ):
        base_batch_id = 4 * (row["date"] - START_TIME.date()).days if row["date"] else 0
        rows.append(
            {**row, "batch_id": base_batch_id + rng.choice([0, 1, 1, 2] * 6 + [9, 40])}
        )
    rng.shuffle(rows)
    return rows


def _make_commits() -> list[dict]:
    """Build a commit log with some commits exactly at the 17:00 run time, missing versions and a multi-day outage."""
    return [
        {
            "version": version,
            "committed_at": _as_utc(START_TIME + timedelta(hours=2 + 6 * version)),
            "operation": "STREAMING UPDATE",
            "checkpointed": version % 5 == 3,
        }
        for version in range(4 * NUM_DAYS)
        if not 30 < version < 45
    ]


def _make_polls(rng: random.Random) -> list[dict]:
    responses = [(100 + rng.randrange(64) / 32 + 0.00005, 99.99995) for _ in range(200)]
    responses += [
        (None, None),
        (1.0, None),
        (None, 1.0),
        (1.0, 0.0),
        (0.0, 1.0),
        (-1.0, 1.0),
        (NAN, 1.0),
        (1.0, NAN),
    ]
    return [
        {
            "poll_id": 1000 - i,
            "symbol": rng.choice([HOT_SYMBOL, HOT_SYMBOL, "0042", 'Q"\\Ä']),
            "polled_at": _as_utc(
                START_TIME
                + timedelta(
                    hours=14, minutes=rng.randrange(150), microseconds=i % 2 * 500
                )
            ),
            "last_price": price,
            "previous_close": prev_close,
            "three_month_average_volume": rng.choice([None, 2**40]),
            "exchange": rng.choice([None, "架空"]),
        }
        for i, (price, prev_close) in enumerate(responses)
    ]


def _make_lookups(rng: random.Random) -> list[dict]:
    lookup_times = [
        START_TIME + timedelta(hours=rng.randrange(-24, 24 * NUM_DAYS))
        for _ in range(60)
    ]
    lookup_times += [datetime(2024, 2, 1, 10)] * 25

    def sample_date_bound() -> object:
        return (
            None
            if rng.random() < 0.1
            else START_TIME.date() + timedelta(days=rng.randrange(NUM_DAYS))
        )

    return [
        {
            "lookup_id": i,
            "page": rng.choice(["tooltip"] * 4 + ["detail", "detail", "Detail"]),
            "symbol": rng.choice(
                [HOT_SYMBOL, HOT_SYMBOL, "SAME", "AAA", "0042", "NEVER", None]
            ),
            "asked_at": _as_utc(lookup_time),
            "from_date": sample_date_bound(),
            "until_date": sample_date_bound(),
        }
        for i, lookup_time in enumerate(lookup_times)
    ]
