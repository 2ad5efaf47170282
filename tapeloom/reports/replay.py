"""Point-in-time replay of the summary for each past weekday run, using only the data available to that run."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_from_unix_date,
    desc,
    explode,
    flatten,
    floor,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    weekday,
    when,
)

from tapeloom.functions.indicators import (
    SLOW_PERIOD,
    LagColumns,
    macd_pips,
    rsi,
    trade_signal,
)
from tapeloom.functions.numbers import from_pips, to_pips
from tapeloom.functions.times import DAY, HOUR
from tapeloom.operators.cleaning import top_n_per_key
from tapeloom.operators.ordering import with_exclusive_prefix_sum
from tapeloom.operators.skew import join_lookup
from tapeloom.operators.timeline import ordered_ticks
from tapeloom.operators.versions import NO_VERSION, as_of
from tapeloom.plans.daily import RUN_HOUR_UTC
from tapeloom.sources.inputs import read_bronze, read_input
from tapeloom.sources.scratch import materialize

RUNS_PER_BLOCK = 32

_VISIBLE_PRICE_LAGS = LagColumns("pips_{age}", "depth")


def weekday_runs(commits: DataFrame) -> DataFrame:
    """Return each scheduled run date in the commit history, with the latest checkpointed version at its start.

    Commits are first aggregated to one row per day, so the unpartitioned window is bounded by the number of days.
    """
    fractional_run_day = (unix_micros("committed_at") - RUN_HOUR_UTC * HOUR) / DAY
    daily_versions = commits.groupBy(ceil(fractional_run_day).alias("next_run")).agg(
        F.max(when(col("checkpointed"), col("version"))).alias("version"),
        F.max(floor(fractional_run_day)).alias("previous_run"),
    )
    run_window = Window.orderBy("next_run")
    run_ranges = daily_versions.select(
        "next_run",
        coalesce(lead("next_run").over(run_window) - 1, col("previous_run")).alias(
            "last_run"
        ),
        F.max("version").over(run_window).alias("version"),
    ).where("version IS NOT NULL AND next_run <= last_run")
    runs = run_ranges.select(
        explode(sequence("next_run", "last_run")).alias("day"), "version"
    )
    dated_runs = runs.select(
        date_from_unix_date(col("day").cast("int")).alias("run_date"), "version"
    )
    return dated_runs.where(weekday("run_date") < 5)


def summary_replay(bronze: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the latest silver tick for each past run and symbol, with its RSI, MACD and signal.

    Rebuilding silver for every run would scan the history once per run. Deduplication keeps the earliest copy of a
    tick, so one pass covers all versions, and the output depends only on a symbol's latest 26 ticks. Each run
    therefore merges just the latest of its newly arrived ticks into the previous run's state.
    """
    # There is one row per weekday of history, which bounds the unpartitioned window and the broadcast.
    run_index = row_number().over(Window.orderBy("run_date")) - 1
    runs = materialize(weekday_runs(commits).withColumn("run", run_index), "runs")
    run_count, max_version = runs.agg(
        count("*"), coalesce(F.max("version"), lit(NO_VERSION))
    ).first()

    snapshot = as_of(bronze, max_version)
    ticks = join_lookup(
        ordered_ticks(snapshot),
        _map_batches_to_first_run(snapshot, runs),
        "batch_id",
        spread="position",
    )
    states = _visible_ticks(ticks, run_count)
    lag_exprs = [
        f"coalesce(get(visible.pips, {lag}), 0D) AS {_VISIBLE_PRICE_LAGS.at(lag)}"
        for lag in range(SLOW_PERIOD)
    ]
    indicators = states.selectExpr(
        "*", f"size(visible) AS {_VISIBLE_PRICE_LAGS.depth}", *lag_exprs
    ).select(
        "symbol",
        "runs",
        col("visible")[0].alias("latest"),
        rsi(_VISIBLE_PRICE_LAGS).alias("rsi"),
        from_pips(macd_pips(_VISIBLE_PRICE_LAGS)).alias("macd"),
    )
    summaries = indicators.withColumn("run", explode("runs")).join(
        broadcast(runs), "run"
    )
    output_cols = (
        "symbol",
        "latest.timestamp",
        "latest.price",
        "rsi",
        "macd",
        trade_signal().alias("signal"),
    )
    return summaries.select("run_date", "version", *output_cols)


def _visible_ticks(ticks: DataFrame, run_count: int) -> DataFrame:
    """Return each symbol's latest ``visible`` ticks, newest first, for each range of ``runs`` between its arrivals.

    Runs are aggregated in blocks, each seeded with the latest ticks of the preceding blocks. A row therefore holds at
    most 26 ticks per run in one block, regardless of the symbol's tick count or the length of the history.
    """
    tick_struct = struct(
        "position", "timestamp", "price", to_pips("price").alias("pips")
    )
    block_window = Window.partitionBy("symbol").orderBy("block")
    prior_ticks = collect_list("newest").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        top_n_per_key(ticks, ["symbol", "run"], [desc("position")], SLOW_PERIOD)
        .groupBy("symbol", "run")
        .agg(collect_list(tick_struct).alias("visible"))
        .groupBy("symbol", floor(col("run") / RUNS_PER_BLOCK).alias("block"))
        .agg(
            sort_array(collect_list(struct("run", "visible"))).alias("arrivals"),
            F.min("run").alias("start"),
        )
        .withColumn("newest", _take_latest_ticks(flatten("arrivals.visible")))
        .withColumns(
            {
                "carried": _take_latest_ticks(flatten(prior_ticks)),
                "end": lead("start", 1, run_count).over(block_window),
            }
        )
    )
    states = blocks.withColumn(
        "states", aggregate("arrivals", F.slice("arrivals", 1, 0), _merge_arrivals)
    )
    range_ends = array_append(F.slice("states.run", 2, RUNS_PER_BLOCK), col("end"))
    run_ranges = states.select(
        "symbol",
        inline(arrays_zip(col("states").alias("state"), range_ends.alias("until"))),
    )
    return run_ranges.select(
        "symbol", sequence("state.run", col("until") - 1).alias("runs"), "state.visible"
    )


def _map_batches_to_first_run(bronze: DataFrame, runs: DataFrame) -> DataFrame:
    """Map each ``batch_id`` to the first ``run`` that includes it, by counting the runs with an older version."""
    batches = bronze.select("batch_id").distinct().withColumn("is_run", lit(0))
    events = batches.union(runs.select("version", lit(1)))
    return (
        with_exclusive_prefix_sum(events, ["batch_id", "is_run"], "is_run", "run")
        .where("is_run = 0")
        .drop("is_run")
    )


def _merge_arrivals(states: Column, arrival: Column) -> Column:
    """Append the next run's state: the latest of the previously visible and newly arrived ticks."""
    prev_ticks = coalesce(try_element_at(states, lit(-1))["visible"], "carried")
    return concat(
        states,
        array(
            arrival.withField(
                "visible", _take_latest_ticks(concat(prev_ticks, arrival["visible"]))
            )
        ),
    )


def _take_latest_ticks(ticks: Column) -> Column:
    return F.slice(sort_array(ticks, asc=False), 1, SLOW_PERIOD)


def summary_replay_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_replay(
        read_bronze(spark, data_dir), read_input(spark, data_dir, "bronze_commits")
    )
