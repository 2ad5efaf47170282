"""Anomaly scores for feed errors that rule-based validation misses, relative to each symbol's own profile.

Every score is a surprisal in bits: 10 bits corresponds to about one in a thousand of the symbol's ticks.

* A *value* is an outlier if it deviates in the same direction from the medians of both the preceding and the following
  ticks, by many times the symbol's typical step. This detects up to three consecutive bad prints, while a real move or
  a split matches one side and scores zero. At either end of a history, only the available side is used.
* *Timing* is anomalous if a tick follows the previous one much sooner than the symbol's typical polling interval, and a
  *silence* if the tick ends a gap much longer than the symbol's recurring gaps.
* A price is *frozen* if it repeats more often than is likely for the symbol, while prices on its exchange move.
* An *event*, such as a missing field or an isolated change of exchange, is scored by how rare it is for the symbol.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    exp,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log2,
    nanvl,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapeloom.functions.numbers import is_finite, is_positive_number, to_pips
from tapeloom.functions.times import MINUTE, SECOND, epoch_micros, floor_to
from tapeloom.operators.cleaning import top_n_per_key
from tapeloom.operators.skew import join_by_symbol, join_lookup
from tapeloom.operators.timeline import Timeline, tick_timeline
from tapeloom.schemas import TICK_KEY
from tapeloom.sources.inputs import read_bronze
from tapeloom.sources.scratch import frees_scratch, materialize

ANOMALY_THRESHOLD_BITS = 10.0
# A longer interval is a pause between polling bursts, over which values move further.
BURST_SECONDS = 60
# Symbols with little history are shrunk towards a market-wide prior, weighted as this many observations.
PRIOR_WEIGHT = 5
EVENT_PRIOR_WEIGHT = 500
# Window size on each side of a value, and the minimum number of ticks for a median that is robust to a bad print.
NUM_NEIGHBOURS = 5
MIN_NEIGHBOURS = 3
# Cap on the count of consecutive price repeats, and floor on the probability of each repeat.
MAX_REPEATS = 12
MIN_REPEAT_RATE = 0.2
# A gap counts as recurring (e.g. weekends) once the symbol has had this many that long.
LONG_WAITS = 3
# An exchange is trading in a 15-minute bucket if its symbols' prices change on at least this fraction of their ticks.
TRADING_SHARE = 0.25

VALUE_COLUMNS = ("price", "prev_close", "volume", "market_cap")
EVENT_TYPES = ("missing_field", "exchange", "change_mismatch")
INTERVAL_TYPES = ("burst", "pause")


@frees_scratch
def tick_anomaly_scores(bronze: DataFrame) -> DataFrame:
    """Score every clean tick for feed errors. ``score`` is its maximum score, and ``reason`` is the anomaly type."""
    ticks = _with_trading_flag(
        materialize(_extract_tick_features(bronze), "observations")
    )
    profiled = join_by_symbol(ticks, _build_symbol_profiles(ticks))
    scores = {name: _surprisal_bits(_outlier_ratio(name)) for name in VALUE_COLUMNS}
    scores["frozen"] = when(
        col("trading"), col("repeats") * log2(1 / col("repeat_rate"))
    ).otherwise(0.0)
    scores["timing"] = _surprisal_bits(
        greatest(col("usual_wait") / col("wait") - 1, lit(0.0))
    )
    scores["silence"] = _gap_score()
    scores |= {
        name: when(col(name), -log2(f"{name}_rate")).otherwise(0.0)
        for name in EVENT_TYPES
    }
    scored = profiled.select(
        *TICK_KEY, "price", array(*scores.values()).alias("scores")
    )

    bits = {name: col("scores")[index] for index, name in enumerate(scores)}
    score = array_max("scores")
    reason = element_at(lit(list(scores)), array_position("scores", score).cast("int"))
    return scored.select(
        *TICK_KEY,
        "price",
        greatest(bits.pop("price"), bits.pop("frozen")).alias("move_score"),
        greatest(bits.pop("timing"), bits.pop("silence")).alias("timing_score"),
        greatest(*bits.values()).alias("field_score"),
        score.alias("score"),
        (score >= ANOMALY_THRESHOLD_BITS).alias("is_anomaly"),
        when(score >= ANOMALY_THRESHOLD_BITS, reason).alias("reason"),
    )


def _extract_tick_features(bronze: DataFrame) -> DataFrame:
    """Compute each tick's interval, log differences, deviations from neighbouring medians, repeats and event flags."""
    present = [
        is_finite("prev_close"),
        *[isnotnull(name) for name in ("volume", "market_cap", "exchange")],
    ]
    timeline = tick_timeline(
        bronze, before=MAX_REPEATS, after=NUM_NEIGHBOURS, through="exchange"
    ).add(
        time=epoch_micros(),
        venue=xxhash64("exchange"),
        filled=sum(field.eqNullSafe(True).cast("int") for field in present),
        **{
            f"log_{name}": when(is_positive_number(name), log(name))
            for name in VALUE_COLUMNS
        },
    )
    gap = (
        greatest(
            _backward_difference(timeline, "time"),
            when(timeline.previous("time").isNotNull(), 1),
        )
        / SECOND
    )
    features = {
        "wait": gap,
        **{
            f"{name}_in": _backward_difference(timeline, f"log_{name}")
            for name in VALUE_COLUMNS
        },
    }
    prev_venue = timeline.previous("venue")
    next_venue = timeline.following("venue")
    flags = {
        "missing_field": (_backward_difference(timeline, "filled") < 0)
        & (_forward_difference(timeline, "filled") > 0),
        "exchange": isnotnull("exchange")
        & (col("venue") != prev_venue)
        & (prev_venue == next_venue),
        # The three fields are rounded separately, so they may disagree by a pip.
        "change_mismatch": nanvl(
            F.abs(to_pips("price") - to_pips("prev_close") - to_pips("change")),
            lit(0.0),
        )
        > 1,
    }
    for side, bounds in (
        ("before", (-NUM_NEIGHBOURS, -1)),
        ("after", (1, NUM_NEIGHBOURS)),
    ):
        window = timeline.window.rowsBetween(*bounds)
        neighbour_values = {
            f"{name}_{side}": collect_list(f"log_{name}").over(window)
            for name in VALUE_COLUMNS
        }
        timeline = timeline.add(**neighbour_values)
        features |= {
            f"{name}_{side}": col(f"log_{name}") - _median(f"{name}_{side}")
            for name in VALUE_COLUMNS
        }
        time_span = greatest(
            col("time") - F.min("time").over(window),
            F.max("time").over(window) - col("time"),
        )
        flags[f"pause_{side}"] = time_span > NUM_NEIGHBOURS * BURST_SECONDS * SECOND
        flags[f"end_{side}"] = F.count("*").over(window) < MIN_NEIGHBOURS

    row_number = F.row_number().over(timeline.window)
    timeline = timeline.add(
        **features,
        **{f"is_{name}": flag for name, flag in flags.items()},
        row=row_number,
    )
    is_repeat = ((col("price_in") == 0) & (col("wait") <= BURST_SECONDS)).eqNullSafe(
        True
    )
    run_start = F.max(when(~is_repeat, col("row"))).over(timeline.so_far)
    return (
        timeline.add(repeats=least(col("row") - run_start, lit(MAX_REPEATS)))
        .result()
        .select(
            *TICK_KEY,
            "price",
            "repeats",
            xxhash64("venue", floor_to(col("time"), 15 * MINUTE)).alias(
                "venue_quarter"
            ),
            *[col(name).cast("float") for name in features],
            *[col(f"is_{name}").eqNullSafe(True).alias(name) for name in flags],
        )
    )


def _backward_difference(timeline: Timeline, column: str) -> Column:
    return col(column) - timeline.previous(column)


def _forward_difference(timeline: Timeline, column: str) -> Column:
    return timeline.following(column) - col(column)


def _median(values: str) -> Column:
    """Return the upper median of an array column, or null if it has too few values to be robust to an outlier."""
    return when(
        size(values) >= MIN_NEIGHBOURS,
        get(sort_array(values), shiftright(size(values), 1)),
    )


def _with_trading_flag(ticks: DataFrame) -> DataFrame:
    """Flag whether the tick's exchange was ``trading``. Polling continues at an unchanged price while it is closed."""
    grouped = ticks.where(col("wait") <= BURST_SECONDS).groupBy(
        "venue_quarter", "symbol"
    )
    change_rates = grouped.agg(avg((col("repeats") == 0).cast("int")).alias("moving"))
    trading_flags = change_rates.groupBy("venue_quarter").agg(
        (avg("moving") >= TRADING_SHARE).alias("trading")
    )
    return join_lookup(
        ticks,
        materialize(trading_flags, "quarters"),
        "venue_quarter",
        "timestamp",
        "left",
    )


def _build_symbol_profiles(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's event rates, and its typical interval and steps as outlier-resistant geometric means."""
    in_burst = col("wait") <= BURST_SECONDS
    magnitudes = {"usual_wait": when(in_burst, col("wait"))}
    for name in VALUE_COLUMNS:
        for interval_type, condition in zip(INTERVAL_TYPES, (in_burst, ~in_burst)):
            magnitudes[f"usual_{name}_{interval_type}"] = when(
                condition, F.abs(f"{name}_in")
            )
    metrics = {name: log(magnitude) for name, magnitude in magnitudes.items()}
    metrics |= {f"{name}_rate": col(name).cast("int") for name in EVENT_TYPES}
    # Count only the first repeat of a price, so that a long freeze does not inflate its own baseline.
    metrics["repeat_rate"] = when(
        in_burst & col("trading") & (col("repeats") <= 1), col("repeats")
    )

    def pack_stats(total: Column, count: Column) -> Column:
        return struct(
            coalesce(total, lit(0.0)).alias("sum"),
            coalesce(count, lit(0)).alias("count"),
        )

    symbol_aggs = [
        pack_stats(F.sum(value), F.count(value)).alias(name)
        for name, value in metrics.items()
    ]
    longest_gaps = top_n_per_key(
        ticks.select("symbol", "wait"), ["symbol"], [desc("wait")], LONG_WAITS
    )
    gap_thresholds = longest_gaps.groupBy("symbol").agg(
        F.min("wait").alias("long_wait")
    )
    totals = ticks.groupBy("symbol").agg(*symbol_aggs, F.count("wait").alias("waits"))
    symbol_stats = materialize(totals.join(gap_thresholds, "symbol"), "profiles")
    market_aggs = [
        pack_stats(F.sum(f"{name}.sum"), F.sum(f"{name}.count")).alias(name)
        for name in metrics
    ]
    market_stats = symbol_stats.agg(*market_aggs).first()

    def smoothed_mean(name: str, prior_weight: int) -> Column:
        prior_mean = market_stats[name]["sum"] / max(market_stats[name]["count"], 1)
        return (col(f"{name}.sum") + prior_weight * prior_mean) / (
            col(f"{name}.count") + prior_weight
        )

    return symbol_stats.select(
        "symbol",
        *[exp(smoothed_mean(name, PRIOR_WEIGHT)).alias(name) for name in magnitudes],
        *[
            smoothed_mean(f"{name}_rate", EVENT_PRIOR_WEIGHT).alias(f"{name}_rate")
            for name in EVENT_TYPES
        ],
        greatest(
            smoothed_mean("repeat_rate", PRIOR_WEIGHT), lit(MIN_REPEAT_RATE)
        ).alias("repeat_rate"),
        "waits",
        "long_wait",
    )


def _gap_score() -> Column:
    """Score a gap assuming an exponential tail: each ``long_wait`` beyond the first adds the same surprisal."""
    surprisal = log2(greatest(col("waits") / LONG_WAITS, lit(1.0)))
    return surprisal * greatest(
        col("wait") / greatest("long_wait", lit(BURST_SECONDS)) - 1, lit(0.0)
    )


def _outlier_ratio(name: str) -> Column:
    """Return a value's deviation from its neighbours in typical steps; 0 unless all available sides agree in sign."""

    def scaled_deviation(side: str) -> Column:
        burst, pause = (
            col(f"usual_{name}_{interval_type}") for interval_type in INTERVAL_TYPES
        )
        return F.abs(f"{name}_{side}") / when(
            col(f"pause_{side}"), greatest(burst, pause)
        ).otherwise(burst)

    same_sign = col(f"{name}_before") * col(f"{name}_after") > 0
    deviation = least(scaled_deviation("before"), scaled_deviation("after"))
    return coalesce(
        when(same_sign | col("end_before") | col("end_after"), deviation), lit(0.0)
    )


def _surprisal_bits(ratio: Column) -> Column:
    """Return the surprisal in bits of ``ratio`` times the typical magnitude, assuming a heavy inverse-square tail."""
    return log2(1 + ratio * ratio)


def tick_anomaly_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tick_anomaly_scores(read_bronze(spark, data_dir))
