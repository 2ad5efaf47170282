"""The bronze table: append-only raw ticks and their commit log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, greatest, lit

from tapeloom.functions.times import try_parse_date, utc_day
from tapeloom.operators.versions import NO_VERSION, as_of, get_max_version
from tapeloom.schemas import (
    BRONZE,
    COMMIT,
    DAY,
    MESSAGE_KEY,
    POSITION,
    TICK,
    build_schema,
)
from tapeloom.sources.files import Location
from tapeloom.sources.tables import ParquetTable

STREAMING_UPDATE = "STREAMING UPDATE"
WRITE = "WRITE"


class IncompleteWriteError(RuntimeError):
    """Raised when another job was interrupted mid-write and must be rerun first."""


@dataclass(frozen=True)
class BronzeTable:
    """A versioned table with its data in ``<path>/ticks`` and one row per version in ``<path>/commits``.

    A version's commit row is written after its ticks, and readers only read up to the last commit, so they never see a
    partial version. ``base`` is an existing read-only history that the table extends without copying.
    """

    spark: SparkSession
    path: str
    base: DataFrame | None = None

    @property
    def ticks(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.path}/ticks", build_schema(POSITION, BRONZE)
        )

    @property
    def commits(self) -> ParquetTable:
        """The commit log, partitioned by commit date so that it can be compacted like the ticks."""
        return ParquetTable(
            self.spark,
            f"{self.path}/commits",
            build_schema(COMMIT, date=DAY),
            order=("version",),
        )

    def version(self) -> int:
        """Return the latest committed version, reading only the last non-empty partition of the commit log."""
        for partition in reversed(self.commits.partitions()):
            if (
                max_version := get_max_version(
                    self.commits.read([partition]), "version"
                )
            ) != NO_VERSION:
                return max_version
        return (
            NO_VERSION if self.base is None else get_max_version(self.base, "batch_id")
        )

    def read(self) -> DataFrame:
        """Return all committed rows, with the partition and offset of each row's source message."""
        if self.ticks.has_pending():
            raise IncompleteWriteError(
                f"A compaction of {self.path} has not finished; wait for it, or run it again."
            )
        # Pin the version before listing files, so the listing covers all of it even while a stream is appending.
        version = self.version()
        rows = as_of(self.ticks.read(), version)
        return (
            rows
            if self.base is None
            else rows.unionByName(self.base, allowMissingColumns=True)
        )

    def commit(self, rows: DataFrame, operation: str, after: int | None = None) -> int:
        """Append decoded messages as a new version and return the version number.

        A writer that knows its own previous version can pass it as ``after`` to skip all reads. Otherwise the commit
        may be a retry of an interrupted write, so messages already in the target date partitions are filtered out.
        """
        marker_dir = Location(self.spark, self.path) / "begun"
        version = (self.version() if after is None else after) + 1
        label = f"{version}-{operation.replace(' ', '_')}"
        if after is None:
            # Committing on top of another job's uncommitted rows would publish part of its version.
            if any(
                name.startswith(f"{version}-") and not name.startswith(label)
                for name in marker_dir.names()
            ):
                raise IncompleteWriteError(
                    f"{marker_dir.path} lists another job's unfinished write; run that job again first."
                )
            rows = self.ticks.missing(rows, MESSAGE_KEY)
        marker = marker_dir.new_folder(label)
        self.ticks.append(rows.withColumn("batch_id", lit(version).cast("long")))
        self._record(version, operation)
        marker.remove()
        return version

    def start_from(self, history: DataFrame) -> None:
        """Bootstrap a new table's first version from externally collected ticks with the nine message fields."""
        if self.version() != NO_VERSION:
            raise ValueError(
                f"{self.path} already has versions; a history can only start a new table."
            )
        ticks = history.to(TICK).withColumns(
            {"date": try_parse_date(), "batch_id": lit(0).cast("long")}
        )
        self.ticks.overwrite(
            ticks.withColumns(dict.fromkeys(MESSAGE_KEY, lit(None).cast("long")))
        )
        self._record(0, WRITE)

    def _record(self, version: int, operation: str) -> None:
        version_df = self.spark.range(version, version + 1, numPartitions=1)
        commit_df = version_df.select(
            "id", current_timestamp(), lit(operation), lit(True)
        ).toDF(*COMMIT.names)
        # The latest version must be written to the last partition, even if the clock moves backwards.
        last_partition = lit(max(self.commits.partitions(), default=None)).cast("date")
        self.commits.append(
            commit_df.withColumn(
                "date", greatest(utc_day("committed_at"), last_partition)
            )
        )


def read_bronze_at(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``BronzeTable``, or plain Parquet with the bronze schema. Fails if the path does not exist."""
    if (Location(spark, path) / "ticks").exists():
        return BronzeTable(spark, path).read().select(BRONZE.names)
    return spark.read.schema(BRONZE).parquet(path)
