"""Tests for detecting benchmark n-grams at any position and item length, and removing matched spans or documents."""

import random

import pytest

from tapeloom.llm import decontamination
from tapeloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tapeloom.llm.queries import contamination_query
from tapeloom.schemas import LONG, TEXT, build_schema
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    plain_words,
    generate_words,
    positions_to_spans,
    run_reference_sql,
    sliding_windows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df


def make_benchmark_df(spark, items):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return with_conflicting_columns(
        make_df(spark, rows, build_schema(item_id=LONG, text=TEXT))
    )


def brute_force_contamination(row: dict, items: list[tuple], window_words: int) -> dict:
    words = plain_words(row["text"])
    hit_positions = set()
    matched_ids = set()
    for item_id, text in items:
        item_words = plain_words(text)
        size = min(len(item_words), window_words)
        item_ngrams = set(sliding_windows(item_words, size)) if item_words else set()
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in item_ngrams
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return dict(
        doc_id=row["doc_id"],
        n_words=len(words),
        n_hit=len(hit_positions),
        item_ids=sorted(matched_ids - {None}),
        spans=positions_to_spans(hit_positions),
    )


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_contamination_matches_brute_force_with_full_and_folded_sets(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(15)
    items = [
        (size, ", ".join(generate_words(rng, size, 3)).upper())
        for size in (3, 4, 5, 6, 9, 20)
    ]
    longest_text = max((row["text"] or "" for row in make_edge_case_rows()), key=len)
    items += [
        items[0],
        (30, None),
        (31, "--"),
        (None, "w2 w2 w2 w2"),
        (32, "É é"),
        (33, longest_text[-80:]),
    ]
    rows = make_document_rows(
        generate_words(rng, rng.randrange(40), 3) for _ in range(150)
    )
    rows += [*rows[:20], *make_edge_case_rows(), {"doc_id": None, "text": items[0][1]}]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), window_words=5
    )
    assert_same_rows(
        result_df, [brute_force_contamination(row, items, 5) for row in rows]
    )


def test_false_positives_from_saturated_folded_set_are_discarded(cramped, monkeypatch):
    monkeypatch.setattr(decontamination, "FOLDED_CELLS", 1)
    rng = random.Random(16)
    items = [(item_id, " ".join(generate_words(rng, 30, 6))) for item_id in range(10)]
    rows = make_document_rows(generate_words(rng, 40, 6) for _ in range(60))
    result_df = find_contamination(
        documents(cramped, rows), make_benchmark_df(cramped, items), window_words=5
    )
    assert_same_rows(
        result_df, [brute_force_contamination(row, items, 5) for row in rows]
    )


def test_removes_contaminated_spans_or_drops_documents(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "what is two plus two")])
    docs_df = documents(
        spark,
        make_document_rows(
            ["(Quiz) What is TWO plus two? Four.", "What is two plus three?"]
        )
        + make_edge_case_rows(),
    )
    expected_df = documents(
        spark,
        make_document_rows(["(Quiz) Four.", "What is two plus three?"])
        + make_edge_case_rows(),
    )
    assert_same_rows(remove_contaminated_spans(docs_df, benchmark_df), expected_df)
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        docs_df.where("doc_id IS DISTINCT FROM 0"),
    )


def test_empty_inputs_produce_no_matches(spark):
    docs_df = documents(spark, make_document_rows(["a b", None]))
    assert_same_rows(drop_contaminated(docs_df, make_benchmark_df(spark, [])), docs_df)
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_same_rows(
        contamination_query(spark, sample_dir),
        run_reference_sql("contamination", sample_dir),
    )
