"""Shared test helpers for building small tables and comparing results."""

import itertools
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeloom.schemas import BRONZE
from tapeloom.sources.inputs import INPUT_SCHEMAS
from tapeloom.statements import statement

START_TIME = datetime(2024, 1, 29, 9)


def at(**offset: float) -> str:
    """Return the ISO timestamp string at the given offset from ``START_TIME``."""
    return (START_TIME + timedelta(**offset)).isoformat()


def make_tick(
    symbol: str | None,
    timestamp: str | None,
    price: float | None,
    batch_id: int = 0,
    **fields,
) -> dict:
    try:
        tick_date = date.fromisoformat(timestamp[:10])
    except (TypeError, ValueError):
        tick_date = None
    return {
        "symbol": symbol,
        "timestamp": timestamp,
        "price": price,
        "batch_id": batch_id,
        "date": tick_date,
        **fields,
    }


def make_tick_series(
    symbol: str, prices: Iterable[float], batch_id: int = 0, **interval: float
) -> list[dict]:
    """Build one tick per price, spaced by ``interval`` (one minute by default)."""
    seconds = timedelta(**(interval or {"minutes": 1})).total_seconds()
    return [
        make_tick(symbol, at(seconds=n * seconds), float(price), batch_id)
        for n, price in enumerate(prices)
    ]


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = BRONZE
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column: str, order: str = "timestamp") -> list:
    return [row[column] for row in sorted(collect_rows(df), key=lambda row: row[order])]


def run_reference_sql(name: str, data_dir: str) -> list[dict]:
    """Run the SQL statement ``name`` in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement(name)).to_arrow_table().to_pylist()


def list_data_files(directory: Path | str) -> set[str]:
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("*.parquet")
    }


def get_selected_test_params(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the selected tests that use the requesting fixture, so it can precompute their results."""
    return [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Make the ``call``-th call of ``owner.method`` raise ``Stopped`` instead of running."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped(method)
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call):
        yield


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-11,
) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles may differ by ``tolerance`` (relative or absolute)."""
    actual_rows, expected_rows = (
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert list(left) == list(
            right
        ), f"columns {list(left)} instead of {list(right)}"
        mismatched_columns = [
            name
            for name in left
            if not _is_close(
                _normalize_value(left[name]), _normalize_value(right[name]), tolerance
            )
        ]
        assert not mismatched_columns, f"{mismatched_columns} differ:\n{left}\n{right}"


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _sort_key(row: dict) -> tuple:
    values = [_normalize_value(value) for value in row.values()]
    doubles = [float(f"{value:.10g}") for value in values if isinstance(value, float)]
    return [repr(value) for value in values if not isinstance(value, float)], doubles


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
