"""Tests for the corpus jobs on a cluster whose shared directory is configured as a plain filesystem path."""

import random
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tapeloom.llm import queries
from tests.llm.support import make_document_rows, generate_words
from tests.support import collect_rows

CLEAN = range(30)
INSULTS = range(30, 40)
COPY = 40
LEAK = 41
LICENSED = 42


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    rng = random.Random(21)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_words(rng, 80, 200) for _ in CLEAN]
    benchmark_words = generate_words(rng, 12, 200)
    # The insults are synthetic test data.
    toxic_texts = [
        generate_words(rng, 20, 200) + ["you stupid worthless idiot"] * 15
        for _ in INSULTS
    ]
    injected_texts = [
        clean_texts[0],
        generate_words(rng, 68, 200) + benchmark_words,
        generate_words(rng, 77, 200) + ["all rights reserved"],
    ]
    docs = make_document_rows(
        clean_texts + toxic_texts + injected_texts, lang="en", source="web"
    )
    tables = {
        "documents": [dict(row, n_chars=len(row["text"])) for row in docs],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in INSULTS)}
            for doc_id in (*CLEAN, *INSULTS)
        ],
        "benchmark": [{"item_id": 0, "text": " ".join(benchmark_words)}],
        "embeddings": [
            {"vec_id": vec_id, "embedding": [1.0, vec_id + 1.0]} for vec_id in range(10)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def get_flagged_ids(df, column: str) -> list[int]:
    return sorted(row["doc_id"] for row in collect_rows(df) if row[column])


def test_pipeline_keeps_clean_documents(cluster, corpus_dir):
    assert set(get_flagged_ids(corpus_pipeline.run(cluster, corpus_dir), "text")) == {
        *CLEAN,
        LICENSED,
    }


def test_toxicity_flags_insults(cluster, corpus_dir):
    assert get_flagged_ids(
        queries.toxicity_query(cluster, corpus_dir), "predicted"
    ) == list(INSULTS)


def test_repeated_passages_are_found_in_original_and_duplicate(cluster, corpus_dir):
    assert get_flagged_ids(
        queries.repeated_passages_query(cluster, corpus_dir), "has_repeat"
    ) == [0, *INSULTS, COPY]


def test_license_scan_finds_copyright_notice(cluster, corpus_dir):
    assert get_flagged_ids(
        queries.license_scan_query(cluster, corpus_dir), "n_base"
    ) == [LICENSED]


def test_jaccard_components_link_only_the_duplicate(cluster, corpus_dir):
    rows = collect_rows(queries.jaccard_components_query(cluster, corpus_dir))
    assert {
        row["doc_id"]: row["component_id"]
        for row in rows
        if row["doc_id"] != row["component_id"]
    } == {COPY: 0}


def test_hilbert_shards_contain_every_document(cluster, corpus_dir):
    rows = collect_rows(queries.hilbert_shards_query(cluster, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == [
        *CLEAN,
        *INSULTS,
        COPY,
        LEAK,
        LICENSED,
    ]
    assert {row["shard"] for row in rows} == set(range(40))


def test_source_mix_fills_token_budget(cluster, corpus_dir):
    assert (
        sum(
            row["taken"]
            for row in collect_rows(queries.source_mix_query(cluster, corpus_dir))
        )
        == 43 * 80 * 1.5
    )


def test_nearest_neighbours_are_ranked_by_descending_inner_product(cluster, corpus_dir):
    rows = collect_rows(queries.nearest_neighbours_query(cluster, corpus_dir))
    assert sorted((row["rank"], row["vec_id"]) for row in rows) == [
        (rank, 10 - rank) for rank in range(1, 10)
    ]


def test_contamination_flags_benchmark_leak(cluster, corpus_dir):
    assert get_flagged_ids(
        queries.contamination_query(cluster, corpus_dir), "contaminated"
    ) == [LEAK]


def test_language_scores_cover_every_token(cluster, corpus_dir):
    rows = collect_rows(queries.language_scores_query(cluster, corpus_dir))
    train_tokens = 81 * sum(not row["held_out"] for row in rows)
    assert [
        (row["n_tokens"], row["train_tokens"], row["score"] < 0) for row in rows
    ] == [(81, train_tokens, True)] * 43


def test_repeated_passages_with_shared_warehouse_only(warehouse_cluster, corpus_dir):
    assert get_flagged_ids(
        queries.repeated_passages_query(warehouse_cluster, corpus_dir), "has_repeat"
    ) == [0, *INSULTS, COPY]


def test_jaccard_components_with_shared_warehouse_only(warehouse_cluster, corpus_dir):
    rows = collect_rows(queries.jaccard_components_query(warehouse_cluster, corpus_dir))
    assert {
        row["doc_id"]: row["component_id"]
        for row in rows
        if row["doc_id"] != row["component_id"]
    } == {COPY: 0}


def test_language_scores_with_shared_warehouse_only(warehouse_cluster, corpus_dir):
    rows = collect_rows(queries.language_scores_query(warehouse_cluster, corpus_dir))
    train_tokens = 81 * sum(not row["held_out"] for row in rows)
    assert [
        (row["n_tokens"], row["train_tokens"], row["score"] < 0) for row in rows
    ] == [(81, train_tokens, True)] * 43


def test_license_scan_with_shared_warehouse_only(warehouse_cluster, corpus_dir):
    assert get_flagged_ids(
        queries.license_scan_query(warehouse_cluster, corpus_dir), "n_base"
    ) == [LICENSED]


def test_contamination_with_shared_warehouse_only(warehouse_cluster, corpus_dir):
    assert get_flagged_ids(
        queries.contamination_query(warehouse_cluster, corpus_dir), "contaminated"
    ) == [LEAK]


def test_toxicity_with_shared_warehouse_only(warehouse_cluster, corpus_dir):
    assert get_flagged_ids(
        queries.toxicity_query(warehouse_cluster, corpus_dir), "predicted"
    ) == list(INSULTS)


def test_hilbert_shards_with_shared_warehouse_only(warehouse_cluster, corpus_dir):
    rows = collect_rows(queries.hilbert_shards_query(warehouse_cluster, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == [
        *CLEAN,
        *INSULTS,
        COPY,
        LEAK,
        LICENSED,
    ]
    assert {row["shard"] for row in rows} == set(range(40))


def test_source_mix_with_shared_warehouse_only(warehouse_cluster, corpus_dir):
    rows = collect_rows(queries.source_mix_query(warehouse_cluster, corpus_dir))
    assert sum(row["taken"] for row in rows) == 43 * 80 * 1.5


def test_source_mix_keeps_all_rows_on_local_cluster_with_per_executor_dirs(
    warehouse_cluster, corpus_dir
):
    with mock.patch.object(
        warehouse_cluster.sparkContext, "master", "local-cluster[2,1,1024]"
    ):
        rows = collect_rows(queries.source_mix_query(warehouse_cluster, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == [
        *CLEAN,
        *INSULTS,
        COPY,
        LEAK,
        LICENSED,
    ]
    assert sum(row["taken"] for row in rows) == 43 * 80 * 1.5
