"""Global ranks and running totals that avoid moving the table to a single partition.

The table is range-partitioned, numbered within each partition and materialized, so that losing an executor cannot
change the partition boundaries. Only one total per partition is gathered and broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tapeloom.sources.scratch import materialize


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id() % 2**33


def with_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row number in the existing row order, without shuffling the rows."""
    numbered = df.withColumns(
        {"_range": spark_partition_id(), output_col: row_index_in_partition()}
    )
    return _add_partition_offsets(numbered, count("*"), output_col)


def with_rank(df: DataFrame, order_by: list[str], output_col: str) -> DataFrame:
    """Add a zero-based row number sorted by ``order_by``, nulls first. Tied rows get consecutive numbers."""
    return with_row_number(
        _range_partition(df, order_by).sortWithinPartitions(*order_by), output_col
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: list[str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``weight_col``, which must not be null, over all preceding rows sorted by ``order_by``."""
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = _range_partition(df, order_by).withColumn(
        "_range", spark_partition_id()
    )
    local_sums = partitioned.withColumn(
        output_col, F.sum(weight_col).over(running_window) - col(weight_col)
    )
    return _add_partition_offsets(local_sums, F.sum(weight_col), output_col)


def _range_partition(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Range-partition by ``order_by``, breaking ties by input partition ID so that hot keys span many partitions."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )


def _add_partition_offsets(df: DataFrame, total: Column, col_name: str) -> DataFrame:
    materialized = materialize(df, "ranges")
    offset = F.sum("_total").over(Window.orderBy("_range")) - col("_total")
    offsets = (
        materialized.groupBy("_range")
        .agg(total.alias("_total"))
        .select("_range", offset.alias("_earlier"))
    )
    result = materialized.join(broadcast(offsets), "_range").withColumn(
        col_name, col(col_name) + col("_earlier")
    )
    return result.drop("_range", "_earlier")
