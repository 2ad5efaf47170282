"""Risk and trend metrics per symbol: volatility, drawdown, trend line and beta."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    covar_samp,
    desc,
    lit,
    max_by,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_pop,
    var_samp,
    when,
)

from tapeloom.functions.numbers import log_return, to_pips
from tapeloom.functions.times import DAY, epoch_micros
from tapeloom.operators.bars import daily_window, daily_closes, daily_return
from tapeloom.operators.cleaning import filter_valid_ticks
from tapeloom.operators.timeline import (
    Timeline,
    ordered_ticks,
    running_max,
    tick_timeline,
)
from tapeloom.sources.inputs import read_bronze

VOLATILITY_DAYS = 20
MIN_BETA_PAIRS = 20


def daily_volatility(bronze: DataFrame) -> DataFrame:
    """Compute intraday realized volatility and the rolling volatility of daily returns over 20 observed days."""
    timeline = tick_timeline(bronze, before=1)
    is_same_day = timeline.previous("date") == col("date")
    tick_return = when(
        is_same_day, log_return(timeline.previous("price"), col("price"))
    )
    ticks = timeline.add(step=tick_return, position=timeline.position()).result()
    daily_stats = ticks.groupBy("symbol", "date").agg(
        count("*").alias("ticks"),
        sqrt(F.sum(col("step") * col("step"))).alias("realized_vol"),
        max_by("price", "position").alias("close"),
    )
    return (
        daily_stats.withColumn("daily_return", daily_return())
        .withColumn(
            "vol_20",
            stddev_samp("daily_return").over(
                daily_window().rowsBetween(1 - VOLATILITY_DAYS, 0)
            ),
        )
        .drop("close")
    )


def max_drawdown(bronze: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown and its recovery timestamp. Ties go to the earliest drawdown.

    A drawdown period (``spell``) runs from a tick at the running peak to the next such tick, which marks its recovery.
    Each period is aggregated to its trough and recovery, and the one with the largest drawdown is kept.
    """
    timeline = _turning_points(tick_timeline(bronze))
    timeline = timeline.add(
        before=timeline.previous(struct("price", "timestamp")),
        order=timeline.position(),
    )
    prev_price = col("before.price")
    ticks = timeline.running(
        first_at_peak=running_max(
            struct(prev_price, -col("order"), col("before.timestamp"))
        ),
        last_at_peak=running_max(struct(prev_price, "order")),
    ).result()

    price = col("price")
    peak = col("first_at_peak.price")
    periods = (
        ticks.where(col("before").isNull() | (price < peak) | (prev_price < peak))
        .groupBy(
            "symbol",
            col("last_at_peak.order").alias("spell"),
            peak.alias("peak_price"),
            col("first_at_peak.timestamp").alias("peak_timestamp"),
        )
        .agg(
            F.min(when(price < peak, struct("price", "timestamp"))).alias("trough"),
            F.min(when(price >= peak, col("timestamp"))).alias("recovery_timestamp"),
        )
    )
    drawdown = try_divide(
        to_pips("peak_price") - to_pips("trough.price"), to_pips("peak_price")
    )
    drawdown_struct = struct(
        coalesce(100 * drawdown, lit(0.0)).alias("drawdown_pct"),
        "peak_timestamp",
        "peak_price",
        col("trough.timestamp").alias("trough_timestamp"),
        col("trough.price").alias("trough_price"),
        "recovery_timestamp",
    )
    largest_drawdown = max_by(drawdown_struct, struct(drawdown, -col("spell"))).alias(
        "fall"
    )
    return periods.groupBy("symbol").agg(largest_drawdown).select("symbol", "fall.*")


def _turning_points(timeline: Timeline) -> Timeline:
    """Filter to candidate peaks, troughs and recoveries: each slice's running highs and the new lows after each."""
    price = col("price")
    highs = timeline.add(
        high=F.max(price).over(timeline.so_far),
        moved=~price.eqNullSafe(timeline.previous(price)),
    )
    # Track the low since the high was first reached: a later, smaller drawdown from that peak cannot be the maximum.
    lows = highs.where(col("moved")).add(
        low=-F.max(struct("high", (-price).alias("p"))).over(timeline.so_far)["p"]
    )
    return lows.where((price == col("high")) | (price == col("low"))).recut(
        "price", before=1
    )


def price_trend(bronze: DataFrame) -> DataFrame:
    """Fit a least-squares line to each symbol's prices against time, measured in days since its first tick.

    Moments are computed per day using the time of day, then pooled. Using raw epoch times would lose the precision
    needed to distinguish the ticks of a symbol quoted for only a few seconds.
    """
    ticks = ordered_ticks(bronze).withColumn("clock", pmod(epoch_micros(), lit(DAY)))
    daily_moments = ticks.groupBy(
        "symbol", (unix_date("date").cast("long") * DAY).alias("midnight")
    ).agg(
        count("*").alias("n"),
        F.min("clock").alias("first_clock"),
        avg("clock").alias("mean_clock"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
        avg("price").alias("level"),
        var_pop("clock").alias("time_variance"),
        var_pop("price").alias("price_variance"),
        covar_pop("clock", "price").alias("covariance"),
    )
    symbol_window = Window.partitionBy("symbol")
    n = col("n")
    first_tick_time = F.min(col("midnight") + col("first_clock")).over(symbol_window)
    with_elapsed_time = daily_moments.withColumn(
        "time", (col("midnight") - first_tick_time) + col("mean_clock")
    )
    with_means = with_elapsed_time.withColumns(
        {
            f"mean_{name}": F.sum(n * col(name)).over(symbol_window)
            / F.sum(n).over(symbol_window)
            for name in ("time", "level")
        }
    )
    time_offset = col("time") - col("mean_time")
    price_offset = col("level") - col("mean_level")
    pooled_moments = with_means.groupBy("symbol", "mean_time", "mean_level").agg(
        F.sum(n).alias("ticks"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum(n * (col("time_variance") + time_offset * time_offset)).alias("tt"),
        F.sum(n * (col("covariance") + time_offset * price_offset)).alias("tp"),
        F.sum(n * (col("price_variance") + price_offset * price_offset)).alias("pp"),
    )
    return pooled_moments.selectExpr(
        "symbol",
        "ticks",
        "CASE WHEN tt = 0 THEN NULL WHEN low = high THEN 0D ELSE tp / tt * 86400e6 END AS slope_per_day",
        "CASE WHEN tt = 0 THEN NULL WHEN low = high THEN low ELSE mean_level - tp / tt * mean_time END AS start_level",
        "CASE WHEN low < high THEN try_divide(tp * tp, tt * pp) END AS r_squared",
    )


def index_beta(bronze: DataFrame) -> DataFrame:
    """Compute beta and correlation of each symbol's daily returns against the most quoted index, on common dates."""
    benchmark = lit(_most_quoted_index(bronze)).cast("string")
    index_closes = daily_closes(bronze.where(col("symbol") == benchmark)).selectExpr(
        "date", "close AS index"
    )
    # The index has one row per day, so it is small enough to broadcast.
    paired_closes = daily_closes(bronze.where(col("symbol") != benchmark)).join(
        broadcast(index_closes), "date"
    )
    returns = paired_closes.select(
        "symbol",
        daily_return().alias("own"),
        daily_return("index").alias("market"),
    )

    def variance_or_null(col_name: str) -> Column:
        return when(F.min(col_name) < F.max(col_name), var_samp(col_name))

    covariance = covar_samp("own", "market")
    betas = returns.groupBy("symbol").agg(
        benchmark.alias("benchmark"),
        count("own").alias("pairs"),
        try_divide(covariance, variance_or_null("market")).alias("beta"),
        try_divide(
            covariance, sqrt(variance_or_null("market") * variance_or_null("own"))
        ).alias("correlation"),
    )
    return betas.where(col("pairs") >= MIN_BETA_PAIRS)


def _most_quoted_index(bronze: DataFrame) -> str | None:
    index_ticks = filter_valid_ticks(bronze.where(col("symbol").startswith("^")))
    tick_counts = index_ticks.groupBy("symbol").agg(
        count_distinct("timestamp").alias("ticks")
    )
    top_row = tick_counts.orderBy(desc("ticks"), "symbol").first()
    return top_row.symbol if top_row else None


def daily_volatility_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_volatility(read_bronze(spark, data_dir))


def max_drawdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_drawdown(read_bronze(spark, data_dir))


def price_trend_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_trend(read_bronze(spark, data_dir))


def index_beta_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_beta(read_bronze(spark, data_dir))
