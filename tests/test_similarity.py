"""Tests for similarity search, grouping, factors and clustering against an all-pairs NumPy reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tapeloom.operators.components import connected_components
from tapeloom.operators.kmeans import fit_kmeans
from tapeloom.operators.peers import nearest_peers
from tapeloom.operators.similarity import similar_links, similar_pairs
from tapeloom.sources.inputs import read_bronze
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_reference_sql


def generate_unit_vectors(count, days=30, sectors=6, noise=0.5):
    """Return symbols and unit vectors clustered by sector, including exact duplicates and random outliers."""
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(sectors, days))[rng.integers(sectors, size=count)]
    vectors += noise * rng.normal(size=vectors.shape)
    vectors[: count // 10] = vectors[0]
    vectors[count - count // 10 :] = rng.normal(size=(count // 10, days))
    return [f"S{i:04}" for i in range(count)], vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )


def make_vectors_df(spark, symbols, vectors):
    return spark.createDataFrame(
        pa.table({"symbol": symbols, "vector": vectors.tolist()})
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def market(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return read_bronze(spark, data_dir), *brute_force.compute_normalized_returns(
        run_reference_sql("clean_ticks", data_dir)
    )


def assert_good_peers(rows, symbols, vectors):
    scores = vectors @ vectors.T
    index_by_symbol = {symbol: i for i, symbol in enumerate(symbols)}
    np.fill_diagonal(scores, -np.inf)
    k, hits = min(5, len(symbols) - 1), 0
    assert len(rows) == k * len(symbols)
    for symbol, symbol_scores in zip(symbols, scores):
        peers = sorted(
            (-row["correlation"], row["peer"], row["position"])
            for row in rows
            if row["symbol"] == symbol
        )
        expected_scores = [symbol_scores[index_by_symbol[peer]] for _, peer, _ in peers]
        assert [position for _, _, position in peers] == list(range(1, k + 1))
        assert len({peer for _, peer, _ in peers}) == k
        assert [-score for score, _, _ in peers] == pytest.approx(
            expected_scores, abs=1e-9
        )
        hits += sum(
            score >= np.sort(symbol_scores)[-k] - 1e-6 for score in expected_scores
        )
    assert hits >= 0.9 * len(rows)


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_every_similar_pair_is_found_exactly_once(cramped, threshold):
    symbols, vectors = generate_unit_vectors(200)
    scores = vectors @ vectors.T
    expected = [
        {
            "symbol_a": symbols[i],
            "symbol_b": symbols[j],
            "correlation": float(scores[i, j]),
        }
        for i, j in zip(*np.nonzero(np.triu(scores >= threshold, k=1)))
    ]
    assert_same_rows(
        similar_pairs(make_vectors_df(cramped, symbols, vectors), threshold), expected
    )


def test_pairs_are_scored_at_most_once_and_distant_pairs_are_pruned(spark):
    symbols, vectors = generate_unit_vectors(1000)
    accumulators = {
        threshold: spark.sparkContext.accumulator(0) for threshold in (-1.0, 0.8)
    }
    for threshold, comparisons in accumulators.items():
        pair_count = similar_pairs(
            make_vectors_df(spark, symbols, vectors), threshold, comparisons
        ).count()
        assert pair_count == np.triu(vectors @ vectors.T >= threshold, k=1).sum()
    assert accumulators[-1.0].value == 1000 * 999 // 2 > 3 * accumulators[0.8].value


def test_nearest_peers_comparisons_scale_subquadratically(spark):
    comparison_counts = []
    for count in (10_000, 20_000):
        (symbols, vectors), comparisons = generate_unit_vectors(
            count, sectors=count // 100
        ), spark.sparkContext.accumulator(0)
        symbols = symbols[count // 10 : -count // 10]
        vectors = vectors[count // 10 : -count // 10]
        peers_pdf = (
            nearest_peers(make_vectors_df(spark, symbols, vectors), 5, comparisons)
            .toPandas()
            .set_index("symbol")
        )
        fifth_best_scores = np.sort(vectors[::40] @ vectors.T)[:, -6]
        assert (
            peers_pdf.loc[symbols[::40], "correlation"].to_numpy()
            >= fifth_best_scores.repeat(5) - 1e-6
        ).mean() >= 0.9
        comparison_counts.append(comparisons.value)
    assert comparison_counts[1] < min(
        3.3 * comparison_counts[0], 0.05 * len(symbols) ** 2
    )


def test_identical_vectors_are_linked_without_enumerating_pairs(spark):
    symbols, vectors = generate_unit_vectors(300)
    links = collect_rows(
        similar_links(make_vectors_df(spark, symbols, vectors[[0] * 300]), 0.8)
    )
    assert_same_rows(
        links,
        [{"symbol": symbol, "root": symbols[0], "links": 299} for symbol in symbols],
    )


@pytest.mark.parametrize("count", [1, 4, 200])
def test_nearest_peers_across_input_sizes(cramped, count):
    symbols, vectors = generate_unit_vectors(count)
    assert_good_peers(
        collect_rows(nearest_peers(make_vectors_df(cramped, symbols, vectors), 5)),
        symbols,
        vectors,
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(10)
    edges = [(node, node + 1) for node in range(150)] + [
        (200, leaf) for leaf in range(201, 260)
    ]
    edges += [tuple(rng.sample(range(300, 400), 2)) for _ in range(60)] + [(500, 500)]
    nodes_by_component = {}
    for row in collect_rows(
        connected_components(spark.createDataFrame(edges, "one long, other long"))
    ):
        nodes_by_component.setdefault(row["component"], []).append(row["node"])
    expected = brute_force.find_connected_components(
        [node for edge in edges for node in edge], edges
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("rounding_noise", [0, 1e-15])
def test_kmeans_fits_one_centroid_per_distinct_vector_when_fewer_than_k(
    spark, rounding_noise
):
    symbols, vectors = generate_unit_vectors(9)
    model = fit_kmeans(
        make_vectors_df(
            spark, symbols, vectors[[0, 1, 2] * 3] + rounding_noise * vectors
        ),
        clusters=8,
    )
    assert np.array(sorted(model.centres.tolist())) == pytest.approx(
        np.array(sorted(vectors[:3].tolist())), abs=1e-8
    )


def test_kmeans_assigns_small_outlier_group_to_separate_cluster(spark):
    points = np.random.default_rng(18).normal(size=(30_000, 2))
    points[:2] += 1000
    model = fit_kmeans(make_vectors_df(spark, [""] * len(points), points), clusters=2)
    assert model.centres.max(axis=0) == pytest.approx(points[:2].mean(axis=0))
