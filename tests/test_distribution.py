"""Salted joins, ranks and prefix sums are exact and distribute a hot key that holds a third of the rows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tapeloom.operators.ordering import with_rank, with_exclusive_prefix_sum
from tapeloom.operators.skew import join_salted
from tests.support import assert_same_rows, configured, collect_rows

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_salted_join_matches_regular_join_and_distributes_hot_key(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 7, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(0, 30_000, 7).selectExpr("id AS key", "-id AS value")
    with configured(spark, STATIC_PLAN_CONF):
        joined_df = join_salted(skewed_df, lookup_df, "key", spread="id", how="left")
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 6000
        )


def test_ranks_and_prefix_sums_continue_across_range_partitions_and_ties(spark):
    df = spark.range(500, numPartitions=5).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id, 1)) AS key", "2 AS weight"
    )
    with configured(spark, STATIC_PLAN_CONF):
        ranked = sorted(
            collect_rows(with_rank(df, ["key"], "rank")), key=lambda row: row["rank"]
        )
        summed = sorted(
            collect_rows(with_exclusive_prefix_sum(df, ["key"], "weight", "total")),
            key=lambda row: row["total"],
        )
    assert (
        [row["rank"] for row in ranked]
        == [row["total"] // 2 for row in summed]
        == list(range(500))
    )
    keys = [row["key"] for row in ranked]
    assert keys == [row["key"] for row in summed] == [None, *sorted(keys[1:])]
