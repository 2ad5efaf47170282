"""Dashboard queries for overview cards, slicers, drill-through and tooltips.

``latest`` must have one row per symbol with its latest indicators: the result of ``latest_indicators`` or, if the
function needs no timestamp, the serving summary table. ``ticks`` can be bronze or persisted silver.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    grouping_id,
    lit,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from tapeloom.functions.indicators import SIGNALS, is_overbought, is_oversold
from tapeloom.functions.times import SECOND, epoch_micros
from tapeloom.operators.asof import as_of_join
from tapeloom.operators.categories import ticker_category, with_category
from tapeloom.operators.cleaning import filter_valid_ticks
from tapeloom.operators.indicators import (
    indicator_timeline,
    is_silver,
    latest_indicators,
)
from tapeloom.operators.skew import join_by_symbol
from tapeloom.operators.timeline import tick_timeline
from tapeloom.schemas import TICK_KEY
from tapeloom.sources.inputs import read_bronze, read_input
from tapeloom.sources.scratch import materialize


def latest_values(latest: DataFrame) -> DataFrame:
    """Return the latest price, RSI, MACD and signal for each symbol, with their timestamp."""
    value_cols = [
        col(name).alias(f"latest_{name}") for name in ("price", "rsi", "macd", "signal")
    ]
    return latest.select("symbol", "timestamp", *value_cols)


def rsi_status(latest: DataFrame) -> DataFrame:
    """Label each symbol as overbought, oversold or neutral, using the trade signal's thresholds."""
    status = (
        when(is_overbought(), "Overbought")
        .when(is_oversold(), "Oversold")
        .otherwise("Neutral")
    )
    return latest.select("symbol", "date", "rsi", status.alias("rsi_status"))


def signal_counts(latest: DataFrame) -> DataFrame:
    """Count symbols with a buy, hold or sell signal. Always returns three rows."""
    counts = [count_if(col("signal") == signal).alias(signal) for signal in SIGNALS]
    unpivoted = latest.agg(count("*").alias("total"), *counts).unpivot(
        "total", list(SIGNALS), "signal", "symbols"
    )
    return unpivoted.select(
        "signal", "symbols", try_divide("symbols", "total").alias("share")
    )


def rsi_extreme_counts(latest: DataFrame) -> DataFrame:
    """Return a single row with the counts of overbought, oversold and neutral symbols."""
    counts = latest.agg(
        count("*").alias("symbols"),
        count_if(is_overbought()).alias("overbought"),
        count_if(is_oversold()).alias("oversold"),
    )
    return counts.withColumn(
        "neutral", col("symbols") - col("overbought") - col("oversold")
    )


def positive_macd_count(latest: DataFrame) -> DataFrame:
    """Return a single row with the count and share of symbols with a positive MACD."""
    counts = latest.agg(
        count("*").alias("symbols"), count_if(col("macd") > 0).alias("positive_macd")
    )
    return counts.withColumn("share", try_divide("positive_macd", "symbols"))


def signals_by_category(latest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count buy, hold and sell signals per category, with one column per signal."""
    counts = [
        count_if(col("signal") == signal).alias(f"{signal.lower()}_count")
        for signal in SIGNALS
    ]
    return (
        with_category(latest, watchlist)
        .groupBy("category")
        .agg(*counts, count("*").alias("symbols"))
    )


def slicer_totals(latest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute overview metrics for every combination of category and signal slicers. ``All`` means unfiltered."""
    level = lit(["category_signal", "category", "signal", "total"])[
        grouping_id().cast("int")
    ]
    metrics = {
        "symbols": count("*"),
        "overbought": count_if(is_overbought()),
        "oversold": count_if(is_oversold()),
        "positive_macd": count_if(col("macd") > 0),
        "mean_rsi": avg("rsi"),
    }
    cube = with_category(latest, watchlist).cube("category", "signal")
    totals = cube.agg(
        level.alias("level"), *[metric.alias(name) for name, metric in metrics.items()]
    )
    return totals.select("level", "category", "signal", *metrics).fillna(
        "All", ["category", "signal"]
    )


def symbol_categories(bronze: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compare each quoted symbol's ticker-derived category with its watchlist category."""
    symbols = (
        filter_valid_ticks(bronze)
        .select("symbol")
        .distinct()
        .withColumn("ticker_category", ticker_category())
    )
    return with_category(symbols, watchlist).withColumn(
        "agrees", col("ticker_category") == col("category")
    )


def volume_by_category(bronze: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute each symbol's total volume and share of its category. Sums use decimals to avoid 64-bit overflow."""
    volume = F.sum(col("volume").cast("decimal(28,0)")).alias("total_volume")
    totals = (
        tick_timeline(bronze, through="volume").result().groupBy("symbol").agg(volume)
    )
    symbol_volumes = materialize(with_category(totals, watchlist), "volumes")
    category_volumes = symbol_volumes.groupBy("category").agg(
        F.sum("total_volume").alias("category_volume")
    )
    share = try_divide(
        col("total_volume").cast("double"), col("category_volume").cast("double")
    )
    joined = symbol_volumes.join(category_volumes, "category")
    return joined.select(
        "symbol", "category", "total_volume", "category_volume", share.alias("share")
    )


def symbol_history(ticks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return deduplicated price, RSI and MACD history for the symbols and date ranges selected on the detail page.

    For persisted silver, only the relevant dates are read. For bronze, indicators are computed over the full history
    of the selected symbols, because their lookback extends before the start of a range.
    """
    ranges = materialize(
        _merge_selected_ranges(lookups.where(col("page") == "detail")), "ranges"
    )
    if is_silver(ticks):
        start, end = ranges.agg(
            F.min(array_min("ranges.first")), F.max(array_max("ranges.last"))
        ).first()
        history = ticks.where(unix_date("date").between(start, end))
    else:
        history = indicator_timeline(
            join_by_symbol(ticks, ranges.select("symbol"), "left_semi")
        ).result()
    is_in_range = exists(
        "ranges",
        lambda bounds: unix_date("date").between(bounds["first"], bounds["last"]),
    )
    filtered = join_by_symbol(history, ranges).where(is_in_range)
    return filtered.select(
        *TICK_KEY,
        "date",
        "price",
        "rsi",
        "macd",
        "macd_signal",
        "macd_histogram",
        "signal",
    )


def _merge_selected_ranges(selections: DataFrame) -> DataFrame:
    """Merge each symbol's selections into disjoint epoch-day ``ranges``. The number of days bounds the array size."""
    start = coalesce(unix_date("from_date"), lit(-(2**31)))
    end = coalesce(unix_date("until_date"), lit(2**31 - 1))
    intervals = (
        selections.where(start <= end)
        .groupBy("symbol", start.alias("first"))
        .agg(F.max(end).alias("last"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("first")
    max_prev_end = F.max("last").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("detached", col("first") > max_prev_end)
        .withColumn("range", count_if("detached").over(symbol_window))
        .groupBy("symbol", "range")
        .agg(
            struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
                "days"
            )
        )
        .groupBy("symbol")
        .agg(collect_list("days").alias("ranges"))
    )


def tooltip_as_of(ticks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Look up the symbol's price, RSI and signal as of each tooltip request, with their age in seconds."""
    fields = ["timestamp", "price", "rsi", "signal"]
    requests = lookups.where(col("page") == "tooltip").withColumn(
        "asked", unix_micros("asked_at")
    )
    lookup_keys = requests.select("symbol", "asked").dropna().distinct()
    symbol_ticks = join_by_symbol(
        ticks,
        materialize(lookup_keys.select("symbol").distinct(), "symbols"),
        "left_semi",
    )
    matches = as_of_join(
        lookup_keys,
        "asked",
        indicator_timeline(symbol_ticks, before=1),
        struct(*fields),
    )
    joined = requests.join(matches, ["symbol", "asked"], "left").select("*", "match.*")
    age = (col("asked") - epoch_micros()) / SECOND
    return joined.select(
        "lookup_id", "symbol", "asked_at", *fields, age.alias("age_seconds")
    )


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_indicators(read_bronze(spark, data_dir))


def latest_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_values(_latest(spark, data_dir))


def rsi_status_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsi_status(_latest(spark, data_dir))


def signal_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return signal_counts(_latest(spark, data_dir))


def rsi_extreme_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rsi_extreme_counts(_latest(spark, data_dir))


def positive_macd_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return positive_macd_count(_latest(spark, data_dir))


def signals_by_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals_by_category(
        _latest(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )


def slicer_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return slicer_totals(
        _latest(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )


def symbol_categories_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_categories(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )


def volume_by_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_by_category(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )


def symbol_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_history(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "symbol_lookups")
    )


def tooltip_as_of_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tooltip_as_of(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "symbol_lookups")
    )
