"""Hot key detection and skew-aware joins."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tapeloom.operators.ordering import row_index_in_partition
from tapeloom.settings import BROADCAST_BYTES, SLICE_ROWS
from tapeloom.sources.scratch import materialize

# Any symbol ranked below this limit holds less than 1/100,000 of the rows and needs no skew handling.
MAX_HOT_SYMBOLS = 100_000

# Hot keys are detected in a 1-in-N sample and get one salt for every few sampled rows.
SAMPLE_ONE_IN = 64
SAMPLE_ROWS_PER_SALT = 2
HOT_KEYS_PER_TASK = 1000
MAX_HOT_KEYS = 100_000
MAX_SALTS = 16_384


class SkewStats(NamedTuple):
    rows: int
    symbols: int
    busy: dict[str, int]


def find_hot_symbols(df: DataFrame) -> dict[str, int]:
    """Return the row counts of symbols with more than ``SLICE_ROWS`` rows. Reads only the symbol column."""
    hot_symbols = df.groupBy("symbol").count().where(_is_hot_symbol(df))
    return dict(
        hot_symbols.orderBy(desc("count"), "symbol").limit(MAX_HOT_SYMBOLS).collect()
    )


def collect_skew_stats(df: DataFrame) -> SkewStats:
    """Collect the total row and symbol counts and the ``find_hot_symbols`` result in a single pass."""
    # Every symbol is also counted under the empty string, which is never a hot symbol, to get the grand totals.
    group_keys = array_compact(array(lit(""), when(_is_hot_symbol(df), col("symbol"))))
    counts = df.groupBy("symbol").count().withColumn("symbol", explode(group_keys))
    totals = counts.groupBy("symbol").agg(F.sum("count").alias("rows"), F.count("*"))
    grand_total, *hot = totals.orderBy(desc("rows"), "symbol").limit(
        MAX_HOT_SYMBOLS + 1
    ).collect() or [("", 0, 0)]
    return SkewStats(*grand_total[1:], {symbol: count for symbol, count, _ in hot})


def _is_hot_symbol(df: DataFrame) -> Column:
    return (col("symbol") != "") & (col("count") > SLICE_ROWS.get(df.sparkSession))


def distinct_count_lower_bound(*columns: str | Column) -> Column:
    """Return an aggregate that gives a guaranteed lower bound on the distinct count, capped at 64.

    Each value sets one bit chosen by its hash, so duplicates never add to the count and no distinct shuffle is needed.
    """
    return bit_count(
        bit_or(call_function("shiftleft", lit(1).cast("long"), F.hash(*columns)))
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast threshold, using its JSON size as a conservative memory estimate."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES.get(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, else leave it to a shuffle join. Materialize ``df`` first."""
    return broadcast(df) if fits_broadcast(df) else df


def in_skew_sample(spread: str) -> Column:
    """Return a predicate that selects a small, deterministic sample by hashing the ``spread`` column."""
    return pmod(xxhash64(spread, lit("sample")), SAMPLE_ONE_IN) == 0


def find_hot_keys(sample: DataFrame, key: str) -> DataFrame | None:
    """Return the hot values of ``key`` in ``sample`` with their salt counts (``_salts``), or None if there are none.

    The result has a broadcast hint: it is capped at ``MAX_HOT_KEYS``, and any other key holds a tiny share of the rows.
    """
    num_salts = least(floor(F.count("*") / SAMPLE_ROWS_PER_SALT), lit(MAX_SALTS))
    hot_keys = sample.groupBy(key).agg(num_salts.alias("_salts")).where("_salts > 1")
    top_per_task = hot_keys.sortWithinPartitions(desc("_salts")).where(
        row_index_in_partition() < HOT_KEYS_PER_TASK
    )
    top_keys = top_per_task.orderBy(desc("_salts")).limit(MAX_HOT_KEYS).toArrow()
    return (
        broadcast(sample.sparkSession.createDataFrame(top_keys, hot_keys.schema))
        if len(top_keys)
        else None
    )


def with_salt(
    df: DataFrame, hot_keys: DataFrame | None, key: str, spread: str
) -> DataFrame:
    """Add the salt count ``_salts`` and a ``_salt``, which is hashed from ``spread`` for hot keys and 0 otherwise."""
    if hot_keys is None:
        return df.withColumns({"_salts": lit(1), "_salt": lit(0)})
    salted = df.join(hot_keys, key, "left").withColumn(
        "_salts", coalesce("_salts", lit(1))
    )
    return salted.withColumn("_salt", pmod(xxhash64(spread), col("_salts")))


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``key``, salting hot keys to avoid skew.

    Rows with a hot key are salted by their ``spread`` column, and the matching lookup row is replicated for each salt.
    Sampling affects only the partitioning, not the result. ``df`` is read twice, so materialize it first.
    """
    return join_with_salts(
        df,
        lookup_df,
        find_hot_keys(df.where(in_skew_sample(spread)), key),
        key,
        spread,
        how,
    )


def join_with_salts(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: DataFrame | None,
    key: str,
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join as in ``join_salted``, using ``hot_keys`` precomputed by ``find_hot_keys``."""
    if hot_keys is None:
        return df.join(lookup_df, key, how)
    all_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    replicated = (
        lookup_df.join(hot_keys, key, "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return (
        with_salt(df, hot_keys, key, spread)
        .join(replicated, [key, "_salt"], how)
        .drop("_salts", "_salt")
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: str, how: str = "inner"
) -> DataFrame:
    """Join to a materialized table with one row per ``key``, using a broadcast join if it fits, else a salted join."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    return join_salted(materialize(df, "rows"), lookup_df, key, spread, how)


def join_by_symbol(
    ticks: DataFrame,
    lookup_df: DataFrame,
    how: str = "inner",
    on: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """Join tick-level rows to a lookup table with one row per symbol, or per symbol and day.

    The lookup table is broadcast if it is small enough. Otherwise only its hot symbols' rows are broadcast, and the
    remaining, unskewed symbols use a shuffle join. ``lookup_df`` is read more than once, so materialize it first.
    """
    join_keys = list(on)
    if fits_broadcast(lookup_df):
        return ticks.join(broadcast(lookup_df), join_keys, how)
    is_hot = col("symbol").isin(list(find_hot_symbols(ticks))).eqNullSafe(True)
    hot_joined = ticks.where(is_hot).join(
        broadcast_if_small(lookup_df.where(is_hot)), join_keys, how
    )
    return hot_joined.unionByName(ticks.where(~is_hot).join(lookup_df, join_keys, how))
