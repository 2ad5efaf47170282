"""Sketches stay within their error bounds, and the distributed quantiles are exact."""

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tapeloom.operators.quantiles import exact_quantiles
from tapeloom.reports.layers import approx_layer_counts_query
from tapeloom.reports.quality import approx_change_quantiles_query
from tapeloom.schemas import LONG, TEXT, build_schema
from tests.support import assert_same_rows, make_df, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    ticks_by_date = defaultdict(list)
    for row in read_table_rows(data_dir, "bronze_ticks"):
        if None not in (row["symbol"], row["timestamp"], row["date"]):
            ticks_by_date[row["date"]].append((row["symbol"], row["timestamp"]))
    estimates = sorted(
        collect_rows(approx_layer_counts_query(spark, data_dir)),
        key=lambda row: row["date"],
    )
    assert [row["date"] for row in estimates] == sorted(ticks_by_date)
    cumulative_ticks = set()
    for row in estimates:
        daily_ticks = set(ticks_by_date[row["date"]])
        cumulative_ticks |= daily_ticks
        assert row["row_count"] == len(ticks_by_date[row["date"]])
        for suffix, ticks in (("", daily_ticks), ("_to_date", cumulative_ticks)):
            assert row[f"ticks{suffix}"] == pytest.approx(len(ticks), rel=0.05, abs=2)
            assert row[f"symbols{suffix}"] == pytest.approx(
                len({symbol for symbol, _ in ticks}), rel=0.05, abs=2
            )


@pytest.mark.parametrize("bin_width", [1, 7, 10_000])
def test_exact_quantiles_are_independent_of_bin_width(spark, bin_width):
    rng = random.Random(12)
    groups = {
        "one": [5],
        "two": [-1, 1],
        "equal": [3] * 100,
        "many": [rng.randint(-99, 99) for _ in range(301)],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in [*values, None]
    ]
    percentiles = {"low": 1, "median": 50, "high": 99}
    expected = [
        {
            "key": key,
            **{
                name: sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for name, p in percentiles.items()
            },
        }
        for key, values in groups.items()
    ]
    actual_df = exact_quantiles(
        make_df(spark, rows, build_schema(key=TEXT, value=LONG)),
        "key",
        "value",
        percentiles,
        bin_width,
    )
    assert_same_rows(actual_df, expected)
