"""Tests for joining results back to their rows without a broadcast when a third of the rows are identical."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from tapeloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    salted_join,
    filter_and_deduplicate,
    select_with_key,
    pack_rows,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, configured

STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def make_skewed_documents(spark):
    ids_df = spark.range(30_000, numPartitions=60).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id"
    )
    return with_conflicting_columns(
        ids_df.selectExpr("doc_id", "concat('text ', ifnull(doc_id, 0)) AS text")
    )


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salted_join_spreads_skewed_key_across_partitions(spark, how):
    docs_df = make_skewed_documents(spark)
    packed_df = pack_rows(docs_df)
    lookup_df = select_with_key(
        docs_df.where("ifnull(doc_id, 0) % 7 = 0"), "text"
    ).distinct()
    with configured(spark, STATIC_PLAN_CONF):
        joined_df = salted_join(packed_df, lookup_df, how)
        assert_same_rows(
            joined_df.drop("row"),
            packed_df.join(lookup_df, DOC_KEY_COLUMNS, how).drop("row"),
        )
        assert (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 7000
        )


@pytest.mark.parametrize("session", ["spark", "cramped"])
@pytest.mark.parametrize(
    "keep", ["ifnull(doc_id, 0) % 7 = 0", "ifnull(doc_id, 0) % 7 = 1"]
)
def test_duplicate_rows_are_deduplicated_or_filtered_out(request, session, keep):
    docs_df = make_skewed_documents(request.getfixturevalue(session))
    filtered_df = filter_and_deduplicate(
        pack_rows(docs_df), select_with_key(docs_df, expr(keep).alias("keep"))
    )
    assert_same_rows(filtered_df.select("row.*"), docs_df.where(keep).distinct())


def test_texts_are_shuffled_once_without_broadcast(cramped):
    docs_df = make_skewed_documents(cramped)
    with configured(cramped, STATIC_PLAN_CONF):
        filtered_df = filter_and_deduplicate(
            pack_rows(docs_df), select_with_key(docs_df, lit(True).alias("keep"))
        )
        plan = cramped.sql("EXPLAIN SELECT * FROM {kept}", kept=filtered_df).first()[0]
    # One exchange shuffles the texts; the other shuffles the keep flags.
    assert plan.count("Exchange hashpartitioning") == 2
