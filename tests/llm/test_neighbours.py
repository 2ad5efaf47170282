"""Tests comparing vector search with brute force: recall, exact scores, tie-breaking and exclusion of invalid rows."""

import math

import numpy as np
import pytest
from pyspark.sql.types import ArrayType, FloatType

from tapeloom.llm import neighbours
from tapeloom.llm.corpus import read_corpus_table
from tapeloom.llm.dimension_scan import TopKScanner, Vectors
from tapeloom.llm.neighbours import build_index
from tapeloom.llm.queries import nearest_neighbours_query
from tapeloom.schemas import LONG, build_schema
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_rows

EMBEDDING_SCHEMA = build_schema(vec_id=LONG, embedding=ArrayType(FloatType()))


def table(spark, pairs):
    return with_conflicting_columns(
        make_df(
            spark,
            [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs],
            EMBEDDING_SCHEMA,
        )
    )


def brute_force_knn(vectors: dict[int, list], query_ids, k: int) -> list[dict]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            {
                "query_id": query_id,
                "rank": rank,
                "vec_id": int(ids[i]),
                "score": float(scores[i]),
            }
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def compute_recall(results: list[dict], ground_truth: list[dict]) -> float:
    pairs = [
        {(row["query_id"], row["vec_id"]) for row in rows}
        for rows in (results, ground_truth)
    ]
    return len(pairs[0] & pairs[1]) / len(ground_truth)


def test_search_handles_random_vectors_with_varied_norms_and_many_duplicates(cramped):
    rng = np.random.default_rng(11)
    matrix = rng.normal(size=(3000, 40)) * rng.lognormal(0, 0.3, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(cramped, vectors.items())
    ground_truth = brute_force_knn(vectors, range(0, 3000, 25), 10)
    index = build_index(vectors_df, k=10, sample_rows=2000)
    queries_df = vectors_df.where("vec_id % 25 = 0")
    assert index.list_sizes.sum() == 3000 and index.probes < len(index.centres)
    assert (
        compute_recall(
            collect_rows(index.search(queries_df, 10, segment_values=40 * 300)),
            ground_truth,
        )
        >= 0.93
    )
    assert index.recall(queries_df, 10) == compute_recall(
        collect_rows(index.search(queries_df, 10)), ground_truth
    )
    assert_same_rows(
        index.search(
            queries_df, 10, len(index.centres), math.inf, segment_values=40 * 300
        ),
        ground_truth,
    )


@pytest.fixture
def traffic(spark, monkeypatch):
    """Return accumulators counting the index rows that search tasks receive and the matches they return."""
    original_search = neighbours._search_segment
    rows_received = spark.sparkContext.accumulator(0)
    matches_returned = spark.sparkContext.accumulator(0)

    def search_with_metrics(query_block, segment, *args):
        matches = original_search(query_block, segment, *args)
        rows_received.add(len(segment))
        matches_returned.add(len(matches))
        return matches

    monkeypatch.setattr(neighbours, "_search_segment", search_with_metrics)
    return rows_received, matches_returned


def test_index_replication_and_match_count_stay_bounded_with_many_queries(
    spark, traffic
):
    vectors = dict(
        enumerate(np.random.default_rng(13).normal(size=(4000, 24)).tolist())
    )
    vectors_df, (rows_received, matches_returned) = (
        table(spark, vectors.items()),
        traffic,
    )
    index = build_index(vectors_df, k=5)
    results = collect_rows(
        index.search(
            vectors_df, 5, len(index.centres), math.inf, segment_values=24 * 400
        )
    )
    assert rows_received.value <= 2 * 4000
    assert len(results) == 4000 * 5 and matches_returned.value < 5 * len(results)
    ground_truth = brute_force_knn(vectors, range(0, 4000, 40), 5)
    assert_same_rows(
        [row for row in results if row["query_id"] % 40 == 0], ground_truth
    )


def test_search_preserves_double_precision(spark):
    vectors_df = spark.range(30).selectExpr(
        "id AS vec_id", "array(1D + id * 1e-12, 0D) AS embedding"
    )
    results = collect_rows(
        build_index(vectors_df, k=3).search(
            vectors_df.where("vec_id = 0"), 3, segment_values=20
        )
    )
    assert sorted((row["rank"], row["vec_id"]) for row in results) == [
        (1, 29),
        (2, 28),
        (3, 27),
    ]


def test_early_termination_skips_most_dimensions_with_high_recall():
    rng = np.random.default_rng(12)
    matrix = rng.normal(size=(100, 128))[
        rng.integers(100, size=5000)
    ] + 0.7 * rng.normal(size=(5000, 128))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    candidates, queries = (
        Vectors.of(np.arange(count), matrix[:count], unit_vectors[:count])
        for count in (5000, 50)
    )
    scanner = TopKScanner(queries, candidates, k=10, confidence=3)
    scanner.scan_list(np.arange(50), np.arange(5000))
    results = [
        {"query_id": query_id, "vec_id": vec_id}
        for query_id, ids in enumerate(scanner.ids)
        for vec_id in ids
    ]
    assert (
        compute_recall(
            results, brute_force_knn(dict(enumerate(matrix.tolist())), range(50), 10)
        )
        >= 0.98
    )
    assert scanner.blocks_read < 0.4 * 50 * 5000 * 8


def test_excludes_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {0: [1, 0], 1: [2, 0], 2: [2, 0], 3: [-3e38, 3e38], -4: [0, 1e-40]}
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 2, 3],
    ]
    vectors_df = table(
        spark,
        [
            *valid_vectors.items(),
            (1, [2, 0]),
            (2, [1, 5]),
            (None, [9, 9]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    assert_same_rows(
        build_index(vectors_df).search(vectors_df, 20),
        brute_force_knn(valid_vectors, valid_vectors, 20),
    )


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    empty_df = table(spark, [])
    single_vector_df = table(spark, [(0, [1.0])])
    assert build_index(empty_df).search(single_vector_df, 5).isEmpty()
    index = build_index(single_vector_df)
    assert (
        index.search(single_vector_df, 5).isEmpty()
        and index.search(empty_df, 5).isEmpty()
    )


def test_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in collect_rows(read_corpus_table(spark, sample_dir, "embeddings"))
    }
    ground_truth = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    results = collect_rows(nearest_neighbours_query(spark, sample_dir))
    assert (
        len(results) == len(ground_truth)
        and compute_recall(results, ground_truth) >= 0.9
    )
