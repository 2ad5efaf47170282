"""Time-range slicing of hot symbols into slices of similar size.

Slice boundaries are chosen from a sample, as in a sample sort. The sample only affects how the work is partitioned:
every row is assigned to a slice, and results do not depend on where the boundaries fall.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    get,
    lag,
    lead,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from tapeloom.functions.times import epoch_micros
from tapeloom.operators.skew import find_hot_symbols
from tapeloom.schemas import TICK_KEY
from tapeloom.settings import SLICE_ROWS

SLICE_KEY = ["symbol", "_slice"]

# Approximate cap on the slice count; slices grow beyond the configured size to stay within it. With three timestamps
# per boundary, this keeps the broadcast boundary table under 32 MB for any amount of data.
MAX_SLICES = 200_000
SAMPLE_ROWS_PER_SLICE = 1000

# Planning requires an extra scan, which is only worthwhile once the largest symbol fills this many slices.
MIN_SLICES_TO_SPLIT = 4

# A symbol is duplicate-heavy (``crowded``) if the duplicates of a single tick exceed this fraction of a slice.
HOT_SHARE_THRESHOLD = 0.05

_BEFORE_ANY_TIMESTAMP = ""
_AFTER_ANY_TIMESTAMP = "~"


@dataclass(frozen=True)
class SlicePlan:
    """The slice boundaries for a DataFrame. The default plan keeps each symbol in a single slice.

    ``table`` has one row per hot symbol (``busy``) with three sorted arrays: the boundaries (``_cuts``) and, for each
    boundary, the start of the next slice's overlap (``_lead_ins``) and the end of the previous one's (``_lead_outs``).
    """

    slice_rows: int = SLICE_ROWS.default
    table: DataFrame | None = None
    busy: tuple[str, ...] = ()
    crowded: tuple[str, ...] = ()
    most_cuts: int = 0

    def place_ticks(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice`` and ``_own``. Overlap rows are replicated to the slices that need them, with ``_own`` false."""
        if not self.busy:
            return rows.withColumns({"_slice": lit(0), "_own": lit(True)})
        search_columns = {
            "_first": "_lead_outs",
            "_home": "_cuts",
            "_last": "_lead_ins",
        }
        indexed = self._count_passed(rows, self.table, col("timestamp"), search_columns)
        replicated = indexed.select(
            *rows.columns, "_home", explode(sequence("_first", "_last")).alias("_slice")
        )
        return replicated.withColumn("_own", col("_slice") == col("_home")).drop(
            "_home"
        )

    def place_moments(self, rows: DataFrame, micros: Column) -> DataFrame:
        """Add ``_slice`` to non-tick rows, using the symbol's last slice that starts at or before ``micros``."""
        if not self.busy:
            return rows.withColumn("_slice", lit(0))
        boundaries = self.table.select(
            "symbol", transform("_cuts", lambda ts: epoch_micros(ts)).alias("_cuts")
        )
        indexed = self._count_passed(rows, boundaries, micros, {"_home": "_cuts"})
        return indexed.select(*rows.columns, explode(F.array("_home")).alias("_slice"))

    def _count_passed(
        self,
        rows: DataFrame,
        table: DataFrame,
        time: Column,
        search_columns: dict[str, str],
    ) -> DataFrame:
        """Count the array elements at or before ``time``. ``search_columns`` maps output columns to sorted arrays.

        The binary search is unrolled into one projection per step to stay within codegen. Pass the result through
        ``explode``: otherwise Spark traces the join key back through these projections at exponential cost.
        """
        indexed = rows.join(broadcast(table), "symbol", "left").withColumns(
            dict.fromkeys(search_columns, lit(0))
        )
        for power in reversed(range(self.most_cuts.bit_length())):
            updates = {}
            for name, array in search_columns.items():
                candidate = col(name) + 2**power
                updates[name] = when(
                    get(array, candidate - 1) <= time, candidate
                ).otherwise(col(name))
            indexed = indexed.withColumns(updates)
        return indexed


def plan_slices(
    rows: DataFrame,
    before: int = 0,
    after: int = 0,
    counted: Column | None = None,
    busy: dict[str, int] | None = None,
) -> SlicePlan:
    """Plan slices that overlap by at least ``before`` preceding and ``after`` following distinct ticks.

    Only rows matching ``counted`` count as ticks. Overlap is measured in sampled ticks, so a slice may get more than
    it needs but never less. If there are no hot symbols, only the symbol column is read. Pass the result of
    ``find_hot_symbols`` as ``busy`` to skip that scan too.
    """
    spark = rows.sparkSession
    row_counts = find_hot_symbols(rows) if busy is None else busy
    slice_rows = max(SLICE_ROWS.get(spark), _min_slice_rows(row_counts.values()))
    if max(row_counts.values(), default=0) <= MIN_SLICES_TO_SPLIT * slice_rows:
        return SlicePlan(slice_rows)

    sample_rows = min(SAMPLE_ROWS_PER_SLICE, slice_rows)
    symbols_to_split = [
        symbol for symbol, count in row_counts.items() if count > slice_rows
    ]
    sample = rows.sample(sample_rows / slice_rows, seed=0).where(
        col("symbol").isin(symbols_to_split)
    )
    plan = _find_slice_boundaries(
        sample if counted is None else sample.where(counted), sample_rows, before, after
    ).toArrow()
    return SlicePlan(
        slice_rows,
        table=spark.createDataFrame(plan.drop_columns("crowded")),
        busy=tuple(plan["symbol"].to_pylist()),
        crowded=tuple(plan["symbol"].filter(plan["crowded"]).to_pylist()),
        most_cuts=max(map(len, plan["_cuts"]), default=0),
    )


def _min_slice_rows(row_counts: Collection[int]) -> int:
    """Return a slice size that caps the slice count and keeps a huge symbol's sample, sorted by one task, to a slice."""
    max_rows = max(row_counts, default=0)
    max_slices_per_symbol = max(math.isqrt(max_rows // SAMPLE_ROWS_PER_SLICE), 100)
    return max(sum(row_counts) // MAX_SLICES, max_rows // max_slices_per_symbol)


def _find_slice_boundaries(
    sample: DataFrame, sample_rows: int, before: int, after: int
) -> DataFrame:
    """For each symbol larger than one slice, place a boundary at the first tick after every ``sample_rows`` rows."""
    symbol_window = Window.partitionBy("symbol").orderBy("timestamp")
    ticks = (
        sample.repartition("symbol")
        .groupBy(*TICK_KEY)
        .agg(F.count("*").alias("copies"))
    )
    bucketed = ticks.withColumn(
        "full_slices",
        floor((F.sum("copies").over(symbol_window) - col("copies")) / sample_rows),
    )
    is_boundary = col("full_slices") > lag("full_slices").over(symbol_window)
    boundary_columns = {
        "_cuts": col("timestamp"),
        "_lead_ins": lag("timestamp", before, _BEFORE_ANY_TIMESTAMP).over(
            symbol_window
        ),
        "_lead_outs": lead("timestamp", after, _AFTER_ANY_TIMESTAMP).over(
            symbol_window
        ),
    }
    boundaries = (
        bucketed.withColumns(
            {
                name: when(is_boundary, column)
                for name, column in boundary_columns.items()
            }
        )
        .groupBy("symbol")
        .agg(
            *[sort_array(collect_list(name)).alias(name) for name in boundary_columns],
            (F.max("copies") > HOT_SHARE_THRESHOLD * sample_rows).alias("crowded"),
            F.sum("copies").alias("rows"),
        )
    )
    return boundaries.where(col("rows") > sample_rows).drop("rows")
