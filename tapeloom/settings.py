"""Performance tuning settings, read from the Spark session configuration. They do not affect exact results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Symbols with more rows than this are treated as skewed and split into time slices of about this size.
SLICE_ROWS = Setting("spark.tapeloom.sliceRows", 100_000)

# Maximum size in bytes for broadcasting a per-symbol table.
BROADCAST_BYTES = Setting("spark.tapeloom.broadcastBytes", 64 * 2**20)

# Approximate number of symbols per tile dimension when comparing return vectors.
TILE_ROWS = Setting("spark.tapeloom.tileRows", 2048)

# Target data file size for compaction.
FILE_BYTES = Setting("spark.tapeloom.fileBytes", 256 * 2**20)
