"""Reports on the pipeline layers: row counts, commit history and snapshots at earlier versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    when,
    xxhash64,
)

from tapeloom.functions.times import is_valid_timestamp
from tapeloom.operators.cleaning import clean_ticks, filter_valid_ticks
from tapeloom.operators.ends import leading_ticks
from tapeloom.operators.indicators import indicator_timeline, with_indicators
from tapeloom.operators.ripple import SYMBOL_DAY, find_affected_periods
from tapeloom.operators.skew import distinct_count_lower_bound, join_by_symbol
from tapeloom.operators.timeline import unsliced_timeline
from tapeloom.operators.versions import (
    added_after,
    as_of,
    get_safe_version,
    get_last_processed_version,
)
from tapeloom.schemas import TICK_KEY
from tapeloom.sources.inputs import read_bronze, read_input
from tapeloom.sources.scratch import frees_scratch, materialize

PREVIEW_ROWS = 10
# 2**14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14


def layer_stats(bronze: DataFrame) -> DataFrame:
    """Return each layer's expected row and symbol counts for reconciliation. In bronze, null counts as a symbol."""

    def count_rows_and_symbols(df: DataFrame) -> DataFrame:
        per_symbol = df.groupBy("symbol").count()
        return per_symbol.agg(
            coalesce(F.sum("count"), lit(0)).alias("rows"),
            count("*").alias("symbol_count"),
        )

    bronze_stats = count_rows_and_symbols(bronze).selectExpr(
        "'bronze' AS layer", "rows AS row_count", "symbol_count"
    )
    derived_stats = count_rows_and_symbols(
        filter_valid_ticks(bronze).select(*TICK_KEY).distinct()
    ).selectExpr(
        "stack(4, 'silver', rows, 'stock_prices', rows, 'technical_signals', rows, 'stock_summary', symbol_count)"
        " AS (layer, row_count)",
        "symbol_count",
    )
    return bronze_stats.unionByName(derived_stats)


def approx_layer_counts(bronze: DataFrame) -> DataFrame:
    """Estimate distinct symbols and ticks per stored date and cumulatively. Only small HLL sketches are shuffled."""
    daily_sketches = (
        bronze.dropna(subset=[*TICK_KEY, "date"])
        .groupBy("date")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("symbol"), SKETCH_BITS).alias("symbols"),
            hll_sketch_agg(xxhash64(*TICK_KEY), SKETCH_BITS).alias("ticks"),
        )
    )
    # The unpartitioned window is safe because there is only one row per day.
    window = Window.orderBy("date")
    sketch_cols = ("symbols", "ticks")
    return daily_sketches.select(
        "date",
        "row_count",
        *[hll_sketch_estimate(name).alias(name) for name in sketch_cols],
        *[
            hll_sketch_estimate(hll_union_agg(name).over(window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ],
    )


def silver_preview(bronze: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return silver's first ``rows`` by symbol and time. Indicators only look back, so no later ticks are needed."""
    numbered = leading_ticks(bronze, rows).withColumn(
        "position", row_number().over(Window.orderBy(*TICK_KEY))
    )
    preview = with_indicators(unsliced_timeline(numbered, "timestamp")).result()
    return preview.select("position", *TICK_KEY, "price", "rsi", "macd", "signal")


def bronze_history(bronze: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the bronze commit history, with the rows added and the cumulative row count for each commit."""
    valid_ts = when(is_valid_timestamp(), col("timestamp"))
    batches = (
        bronze.select(col("batch_id").alias("version"), valid_ts.alias("timestamp"))
        .groupBy("version")
        .agg(
            count("*").alias("rows_added"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
    # With one row per version, these unpartitioned windows scale with commit count rather than data volume.
    versions = batches.join(commits, "version", "full").fillna({"rows_added": 0})
    return (
        versions.withColumn(
            "total_rows", F.sum("rows_added").over(Window.orderBy("version"))
        )
        .where(col("committed_at").isNotNull())
        .withColumn(
            "recency", row_number().over(Window.orderBy(desc("version"))).cast("long")
        )
        .select(
            "version",
            "committed_at",
            "operation",
            "recency",
            "rows_added",
            "total_rows",
            *batches.columns[2:],
        )
    )


@frees_scratch
def silver_restatements(
    bronze: DataFrame, old_version: int, new_version: int
) -> DataFrame:
    """Find published ticks whose RSI or MACD changes between two bronze versions due to late-arriving ticks.

    Both silver snapshots are computed only for the days around the ticks added between the two versions.
    """
    old = as_of(bronze, old_version)
    new = as_of(bronze, new_version)
    old_counts = (
        filter_valid_ticks(old)
        .groupBy(*SYMBOL_DAY)
        .agg(distinct_count_lower_bound("timestamp").alias("count"))
    )
    days = materialize(
        find_affected_periods(
            old_counts, filter_valid_ticks(added_after(new, old_version))
        ),
        "ripple",
    )
    context_ticks = materialize(
        join_by_symbol(filter_valid_ticks(new, through="price"), days, on=SYMBOL_DAY),
        "nearby",
    )
    compare_cols = ("rsi", "macd", "signal")

    def build_snapshot(version: int, prefix: str) -> DataFrame:
        ticks = (
            indicator_timeline(as_of(context_ticks, version))
            .result()
            .where("disturbed")
        )
        return ticks.select(
            *TICK_KEY, *[col(name).alias(f"{prefix}_{name}") for name in compare_cols]
        )

    joined = build_snapshot(old_version, "old").join(
        build_snapshot(new_version, "new"), list(TICK_KEY)
    )
    return joined.where("old_rsi != new_rsi OR old_macd != new_macd").select(
        *TICK_KEY,
        *[f"{prefix}_{name}" for name in compare_cols for prefix in ("old", "new")],
        (col("old_signal") != col("new_signal")).alias("signal_changed"),
    )


def clean_ticks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid bronze rows deduplicated by symbol and timestamp, the input to silver and most reports."""
    return clean_ticks(read_bronze(spark, data_dir))


def bronze_as_of_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze snapshot at the version that silver last processed."""
    return as_of(
        read_bronze(spark, data_dir),
        get_last_processed_version(read_input(spark, data_dir, "silver_progress")),
    )


def layer_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_stats(read_bronze(spark, data_dir))


def approx_layer_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_layer_counts(read_bronze(spark, data_dir))


def silver_preview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_preview(read_bronze(spark, data_dir))


def bronze_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_history(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "bronze_commits")
    )


def silver_restatements_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next refresh's restatements, from the last processed version to the latest safe version."""
    last_processed_version = get_last_processed_version(
        read_input(spark, data_dir, "silver_progress")
    )
    safe_version = get_safe_version(read_input(spark, data_dir, "bronze_commits"))
    return silver_restatements(
        read_bronze(spark, data_dir), last_processed_version, safe_version
    )
