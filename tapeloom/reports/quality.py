"""Data quality reports on stored ticks: validation failures and anomalies that pass validation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnan,
    max_by,
    percentile_approx,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tapeloom.functions.indicators import RSI_PERIOD
from tapeloom.functions.numbers import from_pips, is_finite, is_positive_number, to_pips
from tapeloom.functions.times import is_valid_timestamp, seconds_between
from tapeloom.functions.validation import is_blank, is_valid_tick
from tapeloom.operators.bars import with_previous_close
from tapeloom.operators.categories import UNKNOWN
from tapeloom.operators.cleaning import TICK_VALUES, clean_ticks, filter_valid_ticks
from tapeloom.operators.runs import find_runs
from tapeloom.operators.skew import join_by_symbol
from tapeloom.operators.slicing import plan_slices
from tapeloom.operators.timeline import ordered_ticks, tick_timeline
from tapeloom.schemas import DATED_TICK, DOUBLE, TICK, TICK_KEY
from tapeloom.sources.inputs import read_bronze, read_input

# After this many ticks at the same price, the RSI window contains no price changes.
STALE_TICKS = RSI_PERIOD + 1

SPIKE_NEIGHBOURS = 5
SPIKE_MIN_TICKS = 5
SPIKE_PERCENT = 20
BREAK_PERCENT = 10

CHANGE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def quality_counts(bronze: DataFrame) -> DataFrame:
    """Count the bronze rows that fail each check. ``unusable``, ``repeated`` and ``clean`` sum to ``total``."""
    price = col("price")
    checks = {
        **{f"null_{name}": col(name).isNull() for name in DATED_TICK.names},
        **{
            f"nan_{field.name}": isnan(field.name)
            for field in TICK
            if field.dataType == DOUBLE
        },
        "malformed": is_blank(),
        "empty_symbol": col("symbol") == "",
        "unreadable_timestamp": col("timestamp").isNotNull() & ~is_valid_timestamp(),
        "nonpositive_price": price <= 0,
        "infinite_price": F.abs(price) == float("inf"),
        "unusable": ~is_valid_tick(),
    }
    count_exprs = [count_if(check).alias(name) for name, check in checks.items()]
    failure_counts = bronze.agg(count("*").alias("total"), *count_exprs)
    clean_count = filter_valid_ticks(bronze).agg(count_distinct(*TICK_KEY)).scalar()
    counts = failure_counts.withColumn("clean", clean_count).withColumn(
        "repeated", expr("total - unusable - clean")
    )
    rows = counts.withColumn("all_rows", col("total")).unpivot(
        "all_rows", counts.columns, "check_name", "row_count"
    )
    return rows.select(
        "check_name", "row_count", try_divide("row_count", "all_rows").alias("share")
    )


def duplicate_conflicts(bronze: DataFrame) -> DataFrame:
    """Find duplicate ticks. ``variants`` is 1 for exact redeliveries and higher if the duplicates conflict."""
    variants = (
        _find_duplicate_candidates(bronze)
        .groupBy(*TICK_KEY, *TICK_VALUES)
        .agg(
            count("*").alias("copies"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
    )
    ticks = variants.groupBy(*TICK_KEY).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(struct("first_batch", "price"))["price"].alias("kept_price"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
    return ticks.where("copies > 1")


def _find_duplicate_candidates(bronze: DataFrame) -> DataFrame:
    """Return valid rows that may be duplicates. Symbols with hot keys skip the window for map-side aggregation."""
    is_skewed = col("symbol").isin(
        *plan_slices(bronze, counted=is_valid_tick()).crowded
    )
    key_count = count("*").over(Window.partitionBy(xxhash64(*TICK_KEY)))
    candidates = (
        filter_valid_ticks(bronze.where(~is_skewed))
        .withColumn("_copies", key_count)
        .where("_copies > 1")
    )
    return candidates.drop("_copies").unionByName(
        filter_valid_ticks(bronze.where(is_skewed))
    )


def stale_prices(bronze: DataFrame) -> DataFrame:
    """Find runs of unchanged prices long enough to force the RSI to 50, such as when a closed market is polled."""
    runs = find_runs(tick_timeline(bronze, before=1, after=1), "price", STALE_TICKS)
    duration = seconds_between("start_timestamp", "end_timestamp").alias("seconds")
    return runs.select(
        "symbol", "start_timestamp", "end_timestamp", "price", "ticks", duration
    )


def price_spikes(bronze: DataFrame) -> DataFrame:
    """Find outlier prices more than 20 percent from the rolling median of the tick and five ticks on either side."""
    timeline = tick_timeline(
        bronze, before=SPIKE_NEIGHBOURS, after=SPIKE_NEIGHBOURS
    ).add(pips=to_pips("price"))
    offsets = range(-SPIKE_NEIGHBOURS, SPIKE_NEIGHBOURS + 1)
    ticks = timeline.add(
        around=array(*[timeline.following("pips", offset) for offset in offsets])
    ).result()
    pips, median = col("pips"), col("median")
    # A price within tolerance of the min and max is within tolerance of the median, so most ticks skip the sort.
    low = array_min("around")
    high = array_max("around")
    candidates = ticks.where(
        _exceeds_tolerance(pips, low, SPIKE_PERCENT)
        | _exceeds_tolerance(pips, high, SPIKE_PERCENT)
    )
    ranked = candidates.withColumn("around", sort_array(array_compact("around")))
    median_expr = expr(
        "(around[(size(around) - 1) div 2] + around[size(around) div 2]) / 2"
    )
    # ``explode`` blocks predicate pushdown, which would merge the two filters and inline the sort four times.
    with_median = ranked.withColumn(
        "median", explode(when(size("around") >= SPIKE_MIN_TICKS, array(median_expr)))
    )
    spikes = with_median.where(_exceeds_tolerance(pips, median, SPIKE_PERCENT))
    ratio = try_divide(pips, median)
    return spikes.select(
        *TICK_KEY,
        "price",
        from_pips(median).alias("median_price"),
        ratio.alias("ratio"),
    )


def prev_close_breaks(bronze: DataFrame) -> DataFrame:
    """Find reported previous closes over 10 percent from the stored close, indicating splits or missing sessions."""
    reported_at = when(is_positive_number("prev_close"), col("position"))
    closes = (
        ordered_ticks(bronze, through="prev_close")
        .groupBy("symbol", "date")
        .agg(
            max_by("price", "position").alias("close"),
            max_by("prev_close", reported_at).alias("reported_close"),
        )
    )
    comparison = with_previous_close(closes).withColumnRenamed(
        "previous_close", "observed_close"
    )
    breaks = comparison.where(
        _exceeds_tolerance(
            to_pips("reported_close"), to_pips("observed_close"), BREAK_PERCENT
        )
    )
    ratio = (col("reported_close") / col("observed_close")).alias("ratio")
    return breaks.select(
        "symbol", "date", "previous_date", "reported_close", "observed_close", ratio
    )


def approx_change_quantiles(bronze: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Estimate quantiles of quoted percent changes per category and day, using fixed-size mergeable sketches."""
    ticks = clean_ticks(
        join_by_symbol(bronze, watchlist, "left"), through="change_pct"
    ).where(is_finite("change_pct"))
    quantiles = percentile_approx(
        "change_pct", list(CHANGE_QUANTILES.values()), SKETCH_ACCURACY
    )
    estimates = [
        quantiles[index].alias(name) for index, name in enumerate(CHANGE_QUANTILES)
    ]
    return (
        ticks.fillna({"category": UNKNOWN})
        .groupBy("category", "date")
        .agg(count("*").alias("ticks"), *estimates)
    )


def _exceeds_tolerance(
    pips: Column, expected_pips: Column, tolerance_pct: int
) -> Column:
    return F.abs(pips - expected_pips) * 100 > expected_pips * tolerance_pct


def quality_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_counts(read_bronze(spark, data_dir))


def duplicate_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_conflicts(read_bronze(spark, data_dir))


def stale_prices_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_prices(read_bronze(spark, data_dir))


def price_spikes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_spikes(read_bronze(spark, data_dir))


def prev_close_breaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prev_close_breaks(read_bronze(spark, data_dir))


def approx_change_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_change_quantiles(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )
