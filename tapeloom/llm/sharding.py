"""Sharding along a Hilbert curve, with built-in functions only.

Each metadata dimension is quantised by rank, rows are sorted by the curve's index through those cells, and the order
is cut into runs of equal length. A run covers a compact region, so a filter on any dimension skips most shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    expr,
    floor,
    lit,
    size,
    struct,
    transform,
    when,
)

from tapeloom.operators.ordering import with_rank, with_exclusive_prefix_sum


def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    ties: Sequence[str | Column] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """All rows with their ``curve_index``, their ``shard`` from 0 and their gapless ``slot`` from 0 within it.

    Shards differ by at most one row, however many rows share a cell; with fewer rows than shards some stay empty.
    Rows of one cell are ordered by ``ties``, and repeated rows take consecutive slots. A null is a dimension's
    smallest value. Input columns named like the three new ones are replaced. An empty table gives no rows.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Needs at least one shard, and between 1 and 63 bits over all dimensions."
        )
    cells = [_quantile_bucket(rows, dimension, bits) for dimension in dimensions]
    placed = rows.select(
        struct("*").dropFields("curve_index", "shard", "slot").alias("row"),
        hilbert_index(cells, bits).alias("curve_index"),
        struct(*ties).alias("ties"),
    )
    ranked = with_rank(placed, ["curve_index", "ties"], "rank")
    total = max(ranked.count(), 1)
    return ranked.withColumn("shard", expr(f"rank * {shards} div {total}")).select(
        "row.*",
        "curve_index",
        col("shard").cast("int"),
        expr(f"rank - (shard * {total} + {shards - 1}) div {shards}").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder: a subfolder per shard, and files in curve order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def compute_shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per shard, ``n_rows`` and each dimension's ``min`` and ``max``: the manifest by which readers skip shards."""
    ranges = (
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *ranges)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """The place of a point with coordinates below ``2 ** bits`` on the Hilbert curve (Skilling, 2004).

    From the highest bit down, each bit reflects the lower bits of the first axis or swaps them with its own axis's.
    The interleaved bits are then the index in Gray code.
    """
    masks = (2**bit for bit in reversed(range(bits)))
    steps = array(
        *(
            expr(f"struct({mask}L AS mask, {n} AS axis)")
            for mask in masks
            for n in range(len(cells))
        )
    )

    def is_set(point: Column, step: Column) -> Column:
        return point[step["axis"]].bitwiseAND(step["mask"]) != 0

    def turn(point: Column, step: Column) -> Column:
        lower = step["mask"] - 1
        swap = point[0].bitwiseXOR(point[step["axis"]]).bitwiseAND(lower)

        def moved(value: Column, axis: Column) -> Column:
            reflected = when(axis == 0, lower).otherwise(0)
            swapped = when((axis == 0) | (axis == step["axis"]), swap).otherwise(0)
            return value.bitwiseXOR(
                when(is_set(point, step), reflected).otherwise(swapped)
            )

        return transform(point, moved)

    def decode(point: Column) -> Column:
        zero = lit(0).cast("long")
        return aggregate(
            steps,
            zero,
            lambda index, step: 2 * index
            + (index + is_set(point, step).cast("long")) % 2,
        )

    return aggregate(steps, array(*cells).cast("array<long>"), turn, decode)


def _quantile_bucket(rows: DataFrame, dimension: str, bits: int) -> Column:
    """Order-preserving cells of about equal row counts, cut at exact ranks and stretched over the whole axis."""
    side = 2**bits
    counts = rows.select(col(dimension).alias("value")).groupBy("value").count()
    values = with_exclusive_prefix_sum(counts, ["value"], "count", "before")
    total = values.agg(F.sum("count")).first()[0] or 1
    firsts = values.groupBy(expr(f"before * {side} div {total}").alias("cell")).agg(
        F.min("value").alias("value")
    )
    cuts = [row["value"] for row in firsts.where("cell > 0").collect()]
    if not cuts:
        return lit(0)
    typed_cuts = array(
        *(lit(cut).cast(counts.schema["value"].dataType) for cut in cuts)
    )
    passed = size(F.filter(typed_cuts, lambda cut: cut <= col(dimension)))
    return floor(passed.cast("long") * side / (len(cuts) + 1))
