"""Query discovery and registration of the silver and gold views for ``spark.sql``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapeloom.models import anomalies, next_move, regimes, structure, volatility
from tapeloom.plans import backfill, daily, end_to_end, gold, quotes, silver
from tapeloom.reports import (
    comovement,
    dashboard,
    feed,
    indicators,
    layers,
    prices,
    quality,
    replay,
    risk,
    signals,
)
from tapeloom.streaming import health, ingest, ticks, views

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(quotes, backfill, silver, gold, daily, end_to_end),
    *(ingest, ticks, views, health),
    *(
        comovement,
        dashboard,
        feed,
        indicators,
        layers,
        prices,
        quality,
        replay,
        risk,
        signals,
    ),
    *(anomalies, next_move, regimes, structure, volatility),
)
_SUFFIX = "_query"


def discover_queries() -> dict[str, Query]:
    """Return all query functions keyed by name. Each takes a session and a data directory."""
    members = (member for module in _MODULES for member in vars(module).items())
    return {
        name.removesuffix(_SUFFIX): function
        for name, function in members
        if name.endswith(_SUFFIX)
    }


def get_query_descriptions() -> dict[str, str]:
    """Return the first docstring line of each query, falling back to that of the report it wraps."""
    doc_sources = {
        name: query if query.__doc__ else getattr(inspect.getmodule(query), name)
        for name, query in discover_queries().items()
    }
    return {
        name: (function.__doc__ or "").split("\n")[0].replace("``", "`")
        for name, function in doc_sources.items()
    }


def register_views(silver_df: DataFrame) -> None:
    """Register ``silver``, ``stock_prices``, ``technical_signals`` and ``stock_summary`` as temporary views."""
    silver_df.createOrReplaceTempView("silver")
    for table, transform in gold.GOLD_TABLES.items():
        transform(silver_df).createOrReplaceTempView(table.removeprefix("gold."))
