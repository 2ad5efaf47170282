"""Helpers for reading corpus tables and joining per-document results back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from tapeloom.operators.skew import (
    SAMPLE_ONE_IN,
    fits_broadcast,
    find_hot_keys,
    join_with_salts,
)
from tapeloom.sources.inputs import input_path
from tapeloom.sources.scratch import materialize

# Documents use a composite key of id and text hash, so null and reused ids are handled safely.
DOC_KEY_COLUMNS = ["doc_key", "text_key"]
DOC_KEY_DDL = "doc_key long, text_key long"

# The ``doc_key`` for rows with a null id. It sorts after all real ids.
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, table))


def select_with_key(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the non-null ``DOC_KEY_COLUMNS`` and ``columns``. Other columns are dropped to avoid name collisions."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return docs.select(
        doc_key.alias("doc_key"), xxhash64("text").alias("text_key"), *columns
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select the document key and a ``row`` struct of all columns. ``select("row.*")`` restores any column name."""
    return select_with_key(docs, struct("*").alias("row"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, how: str, keys: Sequence[str] = DOC_KEY_COLUMNS
) -> DataFrame:
    """Join ``df`` to a lookup table that is unique on ``keys``, salting hot keys to handle skew.

    No column distinguishes duplicate rows, so the salt comes from the partition id, which is stable across task
    retries. Ids are checked for skew first to avoid scanning the text column when none of them is hot.
    """
    sample_df = df.sample(1 / SAMPLE_ONE_IN, seed=0)
    join_key = struct(*keys).alias("_key")
    if find_hot_keys(sample_df, "doc_key") is None:
        return df.join(lookup_df, list(keys), how)
    hot_keys = find_hot_keys(sample_df.select(join_key), "_key")
    keyed_df = df.select("*", join_key, spark_partition_id().alias("_origin"))
    joined_df = join_with_salts(
        keyed_df,
        lookup_df.select("*", join_key).drop(*keys),
        hot_keys,
        "_key",
        "_origin",
        how,
    )
    return joined_df.drop("_key", "_origin")


def join_doc_results(df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join ``df`` to at most one result per document key. Small results are broadcast to avoid shuffling the text."""
    lookup_df = materialize(results_df, "findings")
    return (
        df.join(broadcast(lookup_df), DOC_KEY_COLUMNS, how)
        if fits_broadcast(lookup_df)
        else salted_join(df, lookup_df, how)
    )


def filter_and_deduplicate(df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one row per document key flagged ``keep``, given one flag per input row.

    Dropped and duplicate keys are broadcast if small enough, to avoid shuffling the text. Otherwise each task
    deduplicates map-side, and a single shuffle serves both the final deduplication and the join with the flags.
    """
    counts_df = flags_df.groupBy(*DOC_KEY_COLUMNS, "keep").count()
    exceptions_df = materialize(
        counts_df.where(~col("keep") | (col("count") > 1)), "exceptions"
    )
    if not fits_broadcast(exceptions_df.select(*DOC_KEY_COLUMNS)):
        return (
            df.dropDuplicates(DOC_KEY_COLUMNS)
            .join(exceptions_df, DOC_KEY_COLUMNS, "left")
            .where("keep IS NOT FALSE")
            .select(*df.columns)
        )
    unique_df = df.join(
        broadcast(exceptions_df.select(*DOC_KEY_COLUMNS)), DOC_KEY_COLUMNS, "anti"
    )
    duplicate_keys_df = exceptions_df.where("keep").select(*DOC_KEY_COLUMNS)
    if duplicate_keys_df.isEmpty():
        return unique_df
    return unique_df.unionByName(
        df.join(broadcast(duplicate_keys_df), DOC_KEY_COLUMNS, "semi").dropDuplicates(
            DOC_KEY_COLUMNS
        )
    )


def hash_sample(
    df: DataFrame, row_count: int, max_rows: int, *columns: str | Column
) -> DataFrame:
    """Sample roughly ``max_rows`` rows, never more, ordered by a hash of ``columns``.

    All rows are returned if ``row_count`` is within the limit. Filtering is map-side, so only the sample is shuffled.
    """
    hash_fraction = shiftrightunsigned(xxhash64(*columns), 11) / 2**53
    return (
        df.where(hash_fraction < max_rows / max(row_count, 1))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
