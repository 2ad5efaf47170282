"""Tests that the parity-sketch similarity join finds exactly the same links as an all-pairs comparison."""

import random
from fractions import Fraction
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.llm import jaccard
from tapeloom.llm.jaccard import drop_near_duplicates, jaccard_join
from tapeloom.llm.parity_sketch import count_bits, build_shingle_sets
from tapeloom.llm.queries import jaccard_components_query
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_words,
    spaced_words,
    run_reference_sql,
    sliding_windows,
)
from tests.support import assert_same_rows


def brute_force_jaccard_components(
    rows: list[dict], shingle_words: int, threshold: float
) -> list[dict]:
    tokenized_texts = [spaced_words(row["text"]) for row in rows]
    shingle_sets = [
        set(sliding_windows(words, min(shingle_words, len(words)))) if words else set()
        for words in tokenized_texts
    ]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= Fraction(str(threshold)) * (
            len(left) + len(right) - overlap
        )

    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if j != i and is_similar(left, right)
        ]
        for i, left in enumerate(shingle_sets)
    ]

    def find_component_id(start: int) -> int | None:
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - visited
        return min({rows[node]["doc_id"] for node in visited} - {None}, default=None)

    return [
        dict(
            doc_id=row["doc_id"],
            n_shingles=len(shingle_sets[i]),
            component_id=find_component_id(i),
            n_links=len(adjacency[i]),
        )
        for i, row in enumerate(rows)
    ]


def generate_near_duplicates(rng: random.Random) -> list[list[str]]:
    """Generate chains of lightly edited texts of varying lengths, with many pairs near the similarity threshold."""
    texts = []
    for size, n_variants in [
        (2, 3),
        (7, 8),
        (12, 12),
        (25, 15),
        (60, 90),
        (130, 20),
        (400, 10),
    ]:
        cluster = [generate_words(rng, size)]
        for _ in range(n_variants):
            text = list(rng.choice(cluster))
            pos = rng.choice([0, rng.randrange(size), size])
            text[pos : pos + rng.randrange(size // 12 + 2)] = generate_words(
                rng, rng.randrange(size // 12 + 2)
            )
            cluster.append(text)
        texts += cluster
    boilerplate = generate_words(rng, 40)
    return texts + [
        boilerplate + generate_words(rng, rng.randrange(20)) for _ in range(60)
    ]


@pytest.mark.parametrize(("shingle_words", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_links_and_components_match_brute_force(cramped, shingle_words, threshold):
    rng = random.Random(shingle_words)
    texts = generate_near_duplicates(rng)
    rng.shuffle(texts)
    rows = (
        make_document_rows(texts)
        + make_edge_case_rows()
        + [{"doc_id": None, "text": "\n".join(texts[0]).upper()}]
    )
    result_df = jaccard_join(
        documents(cramped, rows), shingle_words, threshold, block_sets=16
    )
    assert_same_rows(
        result_df, brute_force_jaccard_components(rows, shingle_words, threshold)
    )


def test_components_match_brute_force_without_link_counts(cramped):
    rows = (
        make_document_rows(generate_near_duplicates(random.Random(20)))
        + make_edge_case_rows()
    )
    result_df = jaccard_join(documents(cramped, rows), count_links=False, block_sets=4)
    assert_same_rows(
        result_df,
        [
            {name: row[name] for name in result_df.columns}
            for row in brute_force_jaccard_components(rows, 5, 0.8)
        ],
    )


def test_large_near_duplicate_cluster_is_grouped_at_linear_cost(spark):
    """Comparing all pairs of blocks would replicate each document in the cluster across 60 tiles."""
    words = generate_words(random.Random(21), 100)
    cluster_df = documents(
        spark, make_document_rows([*words, f"own{i}"] for i in range(3000))
    )
    with mock.patch.object(jaccard, "_tiles", wraps=jaccard._tiles) as tiles_spy:
        components_df = jaccard_join(cluster_df, count_links=False, block_sets=50)
    assert components_df.where("component_id = 0").count() == 3000
    n_input_rows = tiles_spy.call_args_list[0].args[0].count()
    assert (
        sum(jaccard._tiles(*call.args).count() for call in tiles_spy.call_args_list)
        < 4 * n_input_rows
    )


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 150), min_size=1), st.sets(st.integers(0, 150), min_size=1)
)
def test_hamming_distance_never_exceeds_symmetric_difference(left, right):
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(map(str, words)) for words in (left, right)]), 1
    )
    sketches = shingle_sets.folded_sketches()
    bitmaps = shingle_sets.bitmaps()
    assert count_bits(sketches[:1] ^ sketches[1:])[0] <= len(left ^ right)
    assert count_bits(bitmaps[:1] & bitmaps[1:])[0] == len(left & right)


def test_deduplication_keeps_lowest_id_and_threshold_is_inclusive(spark):
    words = generate_words(random.Random(6), 104, 10**6)
    # The truncated texts share 80 and 79 of the first text's 100 shingles.
    rows = (
        make_document_rows([words, words[:84], words[21:], words])
        + make_edge_case_rows()
    )
    expected = {
        (row["doc_id"], row["text"]): row for row in rows if row["doc_id"] not in (1, 3)
    }
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)),
        documents(spark, list(expected.values())),
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        jaccard_components_query(spark, sample_dir),
        run_reference_sql("jaccard_components", sample_dir),
    )
