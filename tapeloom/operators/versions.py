"""Bronze versioning: each row's ``batch_id`` identifies the commit that added it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

NO_VERSION = -1


def get_max_version(df: DataFrame, column: str) -> int:
    max_version = df.agg(F.max(column)).first()[0]
    return NO_VERSION if max_version is None else max_version


def get_safe_version(commits: DataFrame) -> int:
    """Return the latest checkpointed version, which is the latest that silver can safely read."""
    return get_max_version(commits.where("checkpointed"), "version")


def get_last_processed_version(progress: DataFrame) -> int:
    """Return the last bronze version processed into silver."""
    return get_max_version(progress, "last_version")


def as_of(bronze: DataFrame, version: int) -> DataFrame:
    """Return the bronze snapshot at ``version``. Later commits never change it, even with late-arriving ticks."""
    return bronze.where(col("batch_id") <= version)


def added_after(bronze: DataFrame, version: int) -> DataFrame:
    return bronze.where(col("batch_id") > version)
