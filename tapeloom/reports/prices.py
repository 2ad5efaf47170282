"""Price history for charts: bars, daily changes, movers and market breadth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    timestamp_micros,
    try_divide,
    when,
)

from tapeloom.functions.indicators import is_overbought, is_oversold
from tapeloom.functions.numbers import (
    PIPS_PER_UNIT,
    from_pips,
    round_half_away_from_zero,
    to_pips,
)
from tapeloom.functions.times import DAY, MINUTE, epoch_micros, floor_to
from tapeloom.operators.bars import (
    daily_window,
    daily_closes,
    price_bars,
    with_previous_close,
)
from tapeloom.operators.categories import with_category
from tapeloom.operators.indicators import indicator_timeline
from tapeloom.operators.timeline import ordered_ticks
from tapeloom.sources.inputs import read_bronze, read_input
from tapeloom.sources.scratch import materialize

BAR_MINUTES = (1, 5, 60)
TOP_MOVERS = 5


def daily_ohlcv(bronze: DataFrame) -> DataFrame:
    """Aggregate ticks into OHLCV bars per symbol and UTC day. Late-arriving ticks are assigned by event date."""
    return price_bars(ordered_ticks(bronze, through="volume"), "date")


def intraday_bars(bronze: DataFrame, minutes: Sequence[int] = BAR_MINUTES) -> DataFrame:
    """Build price bars for each interval in ``minutes``, aligned to midnight UTC."""
    ticks = ordered_ticks(bronze).withColumns(
        {"time": epoch_micros(), "volume": lit(None).cast("long")}
    )
    midnight = floor_to(col("time"), DAY)
    start = midnight + floor_to(
        col("time") - midnight, col("bar_minutes").cast("long") * MINUTE
    )
    exploded = ticks.withColumn("bar_minutes", explode(lit(list(minutes))))
    return price_bars(
        exploded, "bar_minutes", timestamp_micros(start).alias("bar_start")
    ).drop("volume")


def daily_change(bronze: DataFrame) -> DataFrame:
    """Compute the percent change in close from each symbol's previous observed day, to four decimal places."""
    close = to_pips("close")
    previous = to_pips("previous_close")
    change = from_pips(
        round_half_away_from_zero(
            try_divide(100 * PIPS_PER_UNIT * (close - previous), previous)
        )
    )
    return with_previous_close(daily_closes(bronze)).withColumn("change_pct", change)


def filled_daily_closes(bronze: DataFrame) -> DataFrame:
    """Forward-fill closes for every calendar day from a symbol's first date to the latest date across all symbols."""
    closes = materialize(daily_closes(bronze), "closes")
    max_date = closes.agg(F.max("date")).scalar()
    end_date = coalesce(date_sub(lead("date").over(daily_window()), 1), max_date)
    intervals = closes.withColumn("until", end_date).withColumnRenamed(
        "date", "observed_date"
    )
    calendar_date = explode(sequence("observed_date", "until"))
    filled = intervals.select(
        "symbol", calendar_date.alias("date"), "close", "observed_date"
    )
    return filled.withColumn("days_stale", datediff("date", "observed_date"))


def top_movers(
    bronze: DataFrame, watchlist: DataFrame, count: int = TOP_MOVERS
) -> DataFrame:
    """Return the top ``count`` gainers and losers per day and category, breaking ties by ascending symbol."""
    movers = with_category(daily_change(bronze).where("change_pct != 0"), watchlist)
    labelled = movers.withColumn(
        "side", when(col("change_pct") > 0, "gainer").otherwise("loser")
    )
    rank_window = Window.partitionBy("date", "category", "side").orderBy(
        F.abs("change_pct").desc(), "symbol"
    )
    ranked = labelled.withColumn("position", row_number().over(rank_window)).where(
        col("position") <= count
    )
    return ranked.select(
        "date", "category", "side", "position", "symbol", "close", "change_pct"
    )


def market_breadth(ticks: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count advancers, decliners and indicator extremes per category and day, and compute the advance-decline line.

    ``ticks`` can be bronze or persisted silver.
    """
    timeline = indicator_timeline(ticks, after=1)
    closing_ticks = (
        timeline.add(closes=~timeline.following("date").eqNullSafe(col("date")))
        .result()
        .where("closes")
    )
    daily_changes = closing_ticks.withColumn(
        "move", col("price") - lag("price").over(daily_window())
    )
    counts = (
        with_category(daily_changes, watchlist)
        .groupBy("category", "date")
        .agg(
            F.count("*").alias("symbols"),
            count_if(col("move") > 0).alias("advancers"),
            count_if(col("move") < 0).alias("decliners"),
            count_if(col("move") == 0).alias("unchanged"),
            count_if(is_overbought()).alias("overbought"),
            count_if(is_oversold()).alias("oversold"),
            count_if(col("macd") > 0).alias("positive_macd"),
        )
    )
    ad_line = F.sum(col("advancers") - col("decliners")).over(
        Window.partitionBy("category").orderBy("date")
    )
    breadth_cols = ["symbols", "advancers", "decliners", "unchanged"]
    indicator_cols = ["overbought", "oversold", "positive_macd"]
    return counts.select(
        "category", "date", *breadth_cols, ad_line.alias("ad_line"), *indicator_cols
    )


def daily_ohlcv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ohlcv(read_bronze(spark, data_dir))


def intraday_bars_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return intraday_bars(read_bronze(spark, data_dir))


def daily_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_change(read_bronze(spark, data_dir))


def filled_daily_closes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return filled_daily_closes(read_bronze(spark, data_dir))


def top_movers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_movers(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )


def market_breadth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_breadth(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )
