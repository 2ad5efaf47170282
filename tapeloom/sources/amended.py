"""Merge-on-read tables, where updates are appended so that only the changed rows are written."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tapeloom.operators.versions import get_max_version
from tapeloom.schemas import FLAG, LONG, build_schema
from tapeloom.sources.tables import ParquetTable

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class MergeOnReadTable:
    """A date-partitioned base table plus a log of amendments since the last compaction. Later revisions win on read.

    The ``keys`` of a row must determine its date.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]

    @property
    def base(self) -> ParquetTable:
        return ParquetTable(self.spark, self.path, self.schema, order=self.keys)

    @property
    def amendments(self) -> ParquetTable:
        schema = build_schema(self.schema, revision=LONG, replaces=FLAG)
        return ParquetTable(
            self.spark, f"{self.path}/_side/amendments", schema, order=self.keys
        )

    def amend(self, rows: DataFrame, replaces: Column | bool = True) -> None:
        """Append materialized ``rows``. Where ``replaces`` is true, they supersede all earlier rows for their key."""
        self.finish_pending()
        if dates := self.base.partitions_of(rows):
            revision = lit(
                get_max_version(self.amendments.read(dates), "revision") + 1
            ).cast("long")
            self.amendments.append(
                rows.withColumns({"revision": revision, "replaces": lit(replaces)})
            )

    def read(
        self, dates: Collection | None = None, key_filter: Transform = _identity
    ) -> DataFrame:
        """Read current rows for ``dates`` (default: all). ``key_filter`` may drop entire keys before the merge."""
        base = key_filter(self.base.read(dates))
        if self.amendments.is_empty():
            return base
        amendments = key_filter(self.amendments.read(dates))
        cutoff_revision = F.max(when(col("replaces"), col("revision"))).over(
            Window.partitionBy(*self.keys)
        )
        active_amendments = amendments.withColumn("since", cutoff_revision).where(
            "since IS NULL OR revision >= since"
        )
        unchanged_rows = base.join(
            amendments.where("replaces"), list(self.keys), "left_anti"
        )
        return unchanged_rows.select(self.schema.names).unionByName(
            active_amendments.select(self.schema.names)
        )

    def fold(self, merge_fn: Transform = _identity) -> None:
        """Compact the amendments into their base partitions, applying ``merge_fn`` to the rows of each key.

        The amendments are first rewritten as the final rows, so any left by an interrupted run do not affect reads.
        """
        self.finish_pending()
        if self.amendments.is_empty():
            return
        amendments = self.amendments.read()
        affected_rows = self.read(self.base.partitions_of(amendments)).join(
            amendments, list(self.keys), "left_semi"
        )
        merged_rows = merge_fn(affected_rows).withColumns(
            {"revision": lit(0).cast("long"), "replaces": lit(True)}
        )
        self.amendments.replace_partitions(
            merged_rows, spread=lambda rows: rows.repartition(*self.keys)
        )
        self.base.upsert(self.amendments.read(), self.keys)
        self.amendments.overwrite(self.amendments.read([]))

    def has_pending(self) -> bool:
        return self.base.has_pending() or self.amendments.has_pending()

    def finish_pending(self) -> None:
        self.amendments.finish_pending()
        self.base.finish_pending()
