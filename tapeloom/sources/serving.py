"""Serving targets that publish the gold tables for dashboards."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapeloom.sources.snapshots import SnapshotStore

# Rows per round trip, maximum connections per read or write, and a symbol column type that supports GROUP BY.
_JDBC_DEFAULTS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "numPartitions": "16",
    "createTableColumnTypes": "symbol VARCHAR(4000)",
}


class ServingTarget(Protocol):
    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the stored table."""

    def count_by_symbol(self, spark: SparkSession, table: str) -> DataFrame:
        """Return the row ``count`` for each ``symbol`` in the stored table."""


@dataclass(frozen=True)
class FolderTarget:
    """A Parquet target with one ``SnapshotStore`` per table, so a table stays readable while it is overwritten."""

    path: str

    def replace(self, table: str, rows: DataFrame) -> None:
        SnapshotStore(rows.sparkSession, f"{self.path}/{table}").replace(
            rows.write.mode("overwrite").parquet
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(
            SnapshotStore(spark, f"{self.path}/{table}").current()
        )

    def count_by_symbol(self, spark: SparkSession, table: str) -> DataFrame:
        return self.read(spark, table).groupBy("symbol").count()


@dataclass(frozen=True)
class DatabaseTarget:
    """A JDBC target. ``options`` holds Spark JDBC options, e.g. ``user`` and ``password``, and is omitted from repr."""

    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table, repartitioning to the connection count last to preserve upstream parallelism."""
        repartitioned = rows.repartition(int(self._properties["numPartitions"]))
        repartitioned.write.jdbc(
            self.url, table, mode="overwrite", properties=self._properties
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table in parallel, with one date range per connection."""
        date_col = self._quoted(spark, "date")
        min_date, max_date = self._select(
            spark,
            f"MIN({date_col}) AS first_day, MAX({date_col}) AS last_day FROM {table}",
        ).first()
        partition_options = (
            {
                "partitionColumn": "date",
                "lowerBound": str(min_date),
                "upperBound": str(max_date),
            }
            if min_date
            else {}
        )
        return spark.read.jdbc(
            self.url, table, properties=self._properties | partition_options
        )

    def count_by_symbol(self, spark: SparkSession, table: str) -> DataFrame:
        """Count rows per symbol, pushing the aggregation down to the database to avoid transferring ticks."""
        symbol_col = self._quoted(spark, "symbol")
        counts = self._select(
            spark,
            f"{symbol_col}, COUNT(*) AS row_count FROM {table} GROUP BY {symbol_col}",
        )
        return counts.toDF("symbol", "count").withColumn(
            "count", col("count").cast("long")
        )

    @property
    def _properties(self) -> dict[str, str]:
        return _JDBC_DEFAULTS | self.options

    def _select(self, spark: SparkSession, query_body: str) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"(SELECT {query_body}) selected", properties=self._properties
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)


def open_target(uri: str, options: dict[str, str] | None = None) -> ServingTarget:
    """Return a ``DatabaseTarget`` if ``uri`` is a ``jdbc:`` URL, otherwise a ``FolderTarget``."""
    return (
        DatabaseTarget(uri, options or {})
        if uri.startswith("jdbc:")
        else FolderTarget(uri)
    )
