"""The silver job's high-water mark: the last bronze version it processed."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tapeloom.operators.versions import get_last_processed_version
from tapeloom.schemas import PROGRESS
from tapeloom.sources.tables import read_or_empty


@dataclass(frozen=True)
class ProgressStore:
    """Append-only high-water mark store. Reads take the maximum, so an interrupted save cannot lose the last mark."""

    spark: SparkSession
    path: str

    def mark(self) -> int:
        return get_last_processed_version(
            read_or_empty(self.spark, self.path, PROGRESS)
        )

    def save(self, version: int) -> None:
        version_df = self.spark.range(version, version + 1, numPartitions=1).toDF(
            *PROGRESS.names
        )
        version_df.write.mode("append").parquet(self.path)
