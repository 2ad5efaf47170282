"""The Hilbert curve is continuous, and its index ranges form balanced shards that support data skipping."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import array, crc32, lit, shiftright

from tapeloom.llm.queries import hilbert_shards_query
from tapeloom.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_ranges,
    write_shards,
)
from tests.llm.support import documents, make_document_rows, make_edge_case_rows
from tests.support import assert_same_rows, collect_rows

DIMENSIONS = ("source", "lang", "n_chars")


def assert_balanced_and_gapless(rows: list[dict], num_shards: int) -> None:
    counts = Counter(row["shard"] for row in rows)
    assert set(counts) <= set(range(num_shards))
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    sorted_rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert [row["slot"] for row in sorted_rows] == [
        slot for shard in range(num_shards) for slot in range(counts[shard])
    ]
    assert all(
        prev["curve_index"] <= curr["curve_index"]
        for prev, curr in pairwise(sorted_rows)
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    coordinates = [shiftright("id", axis * bits) % 2**bits for axis in range(axes)]
    path = sorted(
        spark.range(2 ** (axes * bits))
        .select(hilbert_index(coordinates, bits), array(*coordinates))
        .collect()
    )
    assert [index for index, _ in path] == list(range(len(path)))
    assert {
        sum(abs(a - b) for a, b in zip(prev, curr))
        for (_, prev), (_, curr) in pairwise(path)
    } == {1}


def test_shards_balance_and_round_trip_with_hot_keys_nulls_and_duplicates(
    spark, tmp_path
):
    rng = random.Random(9)
    rows = [
        dict(row, source=f"s{row['doc_id'] % 5}", n_chars=rng.randrange(99))
        for row in make_document_rows("t" * 90)
    ]
    docs = documents(spark, rows + rows[:1] * 60 + make_edge_case_rows()).withColumn(
        "shard", lit("old")
    )
    sharded_df = assign_shards(docs, DIMENSIONS, 7, ties=("doc_id", crc32("text")))
    assert_balanced_and_gapless(collect_rows(sharded_df), 7)
    assert_same_rows(
        sharded_df,
        assign_shards(
            docs.repartition(5), DIMENSIONS, 7, ties=("doc_id", crc32("text"))
        ),
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 7
    expected_df = docs.drop("shard")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(expected_df.columns),
        expected_df,
    )


def test_filter_on_either_dimension_skips_most_shards(spark):
    df = spark.range(64 * 64).selectExpr(
        "id AS doc_id", "pow(2, id % 64) AS skewed", "lpad(id div 64, 2, 0) AS name"
    )
    ranges_df = compute_shard_ranges(
        assign_shards(df, ("skewed", "name"), 64), ("skewed", "name")
    )
    assert ranges_df.where("1024 BETWEEN skewed.min AND skewed.max").count() == 8
    assert ranges_df.where("'42' BETWEEN name.min AND name.max").count() == 8


def test_small_input_leaves_shards_empty(spark):
    assert_balanced_and_gapless(
        collect_rows(
            assign_shards(documents(spark, make_document_rows("abc")), ["text"], 40)
        ),
        40,
    )
    assert assign_shards(documents(spark, []), ["text"], 40).isEmpty()


def test_sample_data_fills_forty_shards(spark, sample_dir):
    rows = collect_rows(hilbert_shards_query(spark, sample_dir))
    assert_balanced_and_gapless(rows, 40)
    assert (
        len({row["doc_id"] for row in rows})
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
