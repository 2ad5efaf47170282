"""Feed health reports: gaps, ingestion latency, missing and malformed messages, and watchlist coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    lit,
    map_filter,
    map_keys,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import MapType

from tapeloom.functions.numbers import percent_change
from tapeloom.functions.times import (
    SECOND,
    day_of,
    epoch_micros,
    hour_of,
    seconds_between,
    utc_day,
)
from tapeloom.operators.cleaning import first_tick, last_tick, filter_valid_ticks
from tapeloom.operators.messages import decode_messages, with_parsed_value
from tapeloom.operators.quantiles import exact_quantiles
from tapeloom.operators.skew import join_lookup
from tapeloom.schemas import TEXT, TICK, TICK_KEY
from tapeloom.sources.inputs import read_bronze, read_input
from tapeloom.sources.scratch import frees_scratch, materialize

GAP_SECONDS = 3600
LATE_SECONDS = 7200
# Longer than a weekend.
INACTIVE_DAYS = 3
OFFSET_BLOCK = 2**18


def feed_gaps(bronze: DataFrame) -> DataFrame:
    """Find gaps longer than an hour in each symbol's feed, which tick-based indicators silently span.

    Such a gap always crosses an hour boundary, so only the first and last tick of each hour need to be sorted.
    """
    hourly_bounds = (
        filter_valid_ticks(bronze)
        .groupBy("symbol", hour_of().alias("hour"))
        .agg(first_tick().alias("opening"), last_tick().alias("closing"))
    )
    lagged = hourly_bounds.withColumn(
        "before", lag("closing").over(Window.partitionBy("symbol").orderBy("hour"))
    )
    gaps = lagged.select(
        "symbol",
        col("before.timestamp").alias("from_timestamp"),
        col("opening.timestamp").alias("until_timestamp"),
        seconds_between("before.timestamp", "opening.timestamp").alias("gap_seconds"),
        (day_of("before.timestamp") == day_of("opening.timestamp")).alias("same_day"),
        percent_change("before.price", "opening.price").alias("jump_pct"),
    )
    return gaps.where(col("gap_seconds") > GAP_SECONDS)


@frees_scratch
def ingest_delay(bronze: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute exact daily quantiles of tick latency to first arrival in bronze, and count late and early ticks."""
    arrivals = (
        filter_valid_ticks(bronze)
        .groupBy(*TICK_KEY)
        .agg(F.min("batch_id").alias("version"))
    )
    joined = join_lookup(
        arrivals,
        commits.select("version", "committed_at"),
        "version",
        "timestamp",
        "left",
    )
    delay = (unix_micros("committed_at") - epoch_micros()).alias("delay")
    delays = materialize(joined.select(day_of().alias("date"), delay), "delays")
    counts = delays.groupBy("date").agg(
        count("*").alias("ticks"),
        count_if(col("delay").isNull()).alias("unlisted"),
        count_if(col("delay") > LATE_SECONDS * SECOND).alias("late"),
        count_if(col("delay") < 0).alias("ahead"),
        F.max("delay").alias("max_delay"),
    )
    quantiles = exact_quantiles(
        delays, "date", "delay", {"median_delay": 50, "p99_delay": 99}, bin_width=SECOND
    )
    delay_seconds = [
        (col(name) / SECOND).alias(name)
        for name in ("median_delay", "p99_delay", "max_delay")
    ]
    return counts.join(quantiles, "date", "left").select(
        "date", "ticks", "unlisted", "late", "ahead", *delay_seconds
    )


def lost_offsets(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Find missing offset ranges between the messages of each topic partition, which ingestion silently skips.

    Offsets are sorted in blocks of bounded size. Only messages at a block boundary or after a gap reach the second
    window, which compares boundary rows across blocks and keeps the other rows partitioned by block.
    """
    offset = col("msg_offset")
    block_window = Window.partitionBy("partition_id", "block").orderBy(offset)
    bucketed = (
        messages.select(
            "partition_id", offset, "appended_at", floor(offset / block).alias("block")
        )
        .withColumn("below", lag(struct(offset, "appended_at")).over(block_window))
        .withColumn("is_last", lead(offset).over(block_window).isNull())
    )
    is_boundary = col("below").isNull() | col("is_last")
    gap_size = offset - col("below.msg_offset") - 1
    boundary_window = Window.partitionBy(
        "partition_id", when(~is_boundary, col("block"))
    ).orderBy(offset)
    candidates = bucketed.where(is_boundary | (gap_size > 0)).withColumn(
        "below",
        coalesce("below", lag(struct(offset, "appended_at")).over(boundary_window)),
    )
    return candidates.where(gap_size > 0).select(
        "partition_id",
        (offset - gap_size).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        gap_size.alias("missing"),
        col("below.appended_at").alias("before_at"),
        col("appended_at").alias("after_at"),
    )


def message_fields(messages: DataFrame) -> DataFrame:
    """Count how often each JSON field was present, missing, null or lost in decoding, per arrival date.

    Decoding silently converts mistyped values to null and drops fields that are not ``declared`` in the schema.
    ``lost`` counts those values, so upstream schema drift is visible here before it affects a chart.
    """
    parsed = with_parsed_value(
        decode_messages(messages), "as_sent", MapType(TEXT, TEXT)
    ).dropna(subset="as_sent")
    decoded_fields = array_compact(
        array(*[when(isnotnull(name), name) for name in TICK.names])
    )
    # Nearly all messages have the same fields, so aggregate by field set before exploding.
    field_sets = parsed.groupBy(
        utc_day("appended_at").alias("date"),
        map_keys("as_sent").alias("named"),
        map_keys(map_filter("as_sent", lambda _, value: value.isNotNull())).alias(
            "filled"
        ),
        decoded_fields.alias("decoded"),
    ).count()
    field = col("field")
    is_present, has_value, is_decoded = (
        array_contains(column, field) for column in ("named", "filled", "decoded")
    )
    checks = {
        "sent": is_present,
        "missing": ~is_present,
        "nulls": is_present & ~has_value,
        "lost": has_value & ~is_decoded,
    }
    return (
        field_sets.withColumn("field", explode(array_union("named", lit(TICK.names))))
        .groupBy("date", "field", field.isin(TICK.names).alias("declared"))
        .agg(
            *[
                F.sum(col("count") * condition.cast("int")).alias(name)
                for name, condition in checks.items()
            ]
        )
    )


def watchlist_coverage(bronze: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Reconcile the feed with the watchlist, classifying symbols as unlisted, never quoted, inactive or current."""
    daily = (
        filter_valid_ticks(bronze)
        .select(*TICK_KEY)
        .distinct()
        .groupBy("symbol", day_of().alias("date"))
        .count()
    )
    quoted = daily.groupBy("symbol").agg(
        F.sum("count").alias("ticks"),
        count("*").alias("days"),
        F.max("date").alias("last_date"),
    )
    quoted = materialize(quoted, "quoted")
    symbols = quoted.join(
        watchlist.select("symbol", lit(True).alias("listed")), "symbol", "full"
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("last_date").isNull(), "never_quoted")
        .when(col("days_behind") > INACTIVE_DAYS, "quiet")
        .otherwise("current")
    )
    return (
        symbols.withColumn(
            "days_behind",
            datediff(quoted.agg(F.max("last_date")).scalar(), "last_date"),
        )
        .select(
            "symbol",
            status.alias("status"),
            "ticks",
            "days",
            "last_date",
            "days_behind",
        )
        .fillna(0, ["ticks", "days"])
    )


def feed_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_gaps(read_bronze(spark, data_dir))


def ingest_delay_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_delay(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "bronze_commits")
    )


def lost_offsets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_offsets(read_input(spark, data_dir, "tick_messages"))


def message_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_fields(read_input(spark, data_dir, "tick_messages"))


def watchlist_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist_coverage(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )
