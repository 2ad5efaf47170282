"""Each corpus pipeline stage applies its transformation and produces valid input for the next stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tapeloom.llm.__main__ import main
from tapeloom.llm.corpus import read_corpus_table
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_words,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def passed_on(spark, sample_dir, tmp_path_factory):
    """Return the input rows and each stage's output for clean documents plus injected bad rows and edge cases."""
    rng = random.Random(16)
    clean_rows = [
        dict(row, source=f"s{row['doc_id'] % 3}")
        for row in make_document_rows(generate_words(rng, 200) for _ in range(90))
    ]
    benchmark_text = read_corpus_table(spark, sample_dir, "benchmark").first()["text"]
    # The insults are synthetic test data.
    injected_texts = [
        "you stupid, worthless idiot",
        clean_rows[0]["text"],
        clean_rows[1]["text"] + " more",
        generate_words(rng, 50) + [benchmark_text],
    ]
    docs = documents(
        spark,
        clean_rows
        + make_document_rows(injected_texts, first=100)
        + make_edge_case_rows(),
    )
    results = {"input": collect_rows(docs)}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path_factory.mktemp(name) / "docs")
        stage(spark, docs, sample_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        results[name] = collect_rows(docs)
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_filter_removes_only_its_injected_rows(passed_on):
    assert ids(passed_on["input"]) - ids(passed_on["toxicity"]) == Counter([100])
    assert ids(passed_on["toxicity"]) - ids(passed_on["near_duplicates"]) == Counter(
        [101, 102, 9100]
    )
    assert ids(passed_on["near_duplicates"]) - ids(
        passed_on["decontamination"]
    ) == Counter([103])


def test_mixing_upsamples_rows_unchanged_and_sharding_keeps_all_rows(passed_on):
    assert all(row in passed_on["decontamination"] for row in passed_on["mixing"])
    assert ids(passed_on["mixing"])[0] == 2
    assert ids(passed_on["sharding"]) == ids(passed_on["mixing"])
    assert {row["shard"] for row in passed_on["sharding"]} == set(range(40))


def test_every_stage_preserves_input_columns(passed_on):
    columns = {name: list(rows[0]) for name, rows in passed_on.items()}
    assert columns.pop("sharding") == [
        *columns["input"],
        "curve_index",
        "shard",
        "slot",
    ]
    assert all(names == columns["input"] for names in columns.values())


def test_empty_input_tables_return_no_rows(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_corpus_table(spark, sample_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_report_runs_from_cli(spark, sample_dir, tmp_path):
    main(["license_scan", "--data", sample_dir, "--output", str(tmp_path / "scan")])
    assert (
        not spark.read.parquet(str(tmp_path / "scan")).where("labels = 'mit'").isEmpty()
    )
