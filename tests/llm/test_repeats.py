"""The sparse suffix array finds the same repeated spans as a brute-force sliding window comparison."""

import random
from collections import defaultdict

import pytest

from tapeloom.llm.corpus import read_corpus_table
from tapeloom.llm.queries import repeated_passages_query
from tapeloom.llm.repeats import find_repeated_passages, remove_repeats
from tests.llm.support import (
    collect_by_id,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_words,
    spaced_words,
    positions_to_spans,
    sliding_windows,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_repeated_spans(rows: list[dict], min_words: int) -> list[dict]:
    doc_ids_by_window = defaultdict(set)
    windows_by_doc = {
        row["doc_id"]: sliding_windows(spaced_words(row["text"]), min_words)
        for row in rows
    }
    for doc_id, doc_windows in windows_by_doc.items():
        for window in doc_windows:
            doc_ids_by_window[window].add(doc_id)

    def find_matching_spans(doc_id: int, predicate) -> list[dict]:
        starts = [
            start
            for start, window in enumerate(windows_by_doc[doc_id])
            if predicate(doc_ids_by_window[window])
        ]
        return positions_to_spans(
            start + offset for start in starts for offset in range(min_words)
        )

    return [
        {
            "doc_id": doc_id,
            "repeated_spans": find_matching_spans(doc_id, lambda ids: len(ids) > 1),
            "removed_spans": find_matching_spans(doc_id, lambda ids: min(ids) < doc_id),
        }
        for doc_id in windows_by_doc
    ]


@pytest.mark.parametrize(
    ("min_words", "vocabulary", "crowd"), [(12, 2, 1000), (9, 3, 4), (1, 3000, 2)]
)
def test_small_vocabulary_matches_brute_force(cramped, min_words, vocabulary, crowd):
    """A small vocabulary produces all kinds of overlapping matches and many suffixes with a common prefix."""
    rng = random.Random(min_words)
    texts = [generate_words(rng, rng.randrange(60), vocabulary) for _ in range(80)]
    rows = make_document_rows(
        [*texts, texts[3], texts[3], texts[7], ["w0"] * 40, ["w0"] * 30]
    )
    rng.shuffle(rows)
    actual_df = find_repeated_passages(documents(cramped, rows), min_words, crowd)
    assert_same_rows(
        actual_df.drop("text"), brute_force_repeated_spans(rows, min_words)
    )


def test_keeps_first_occurrence_and_leaves_edge_case_rows_unchanged(spark):
    rng = random.Random(4)
    passage = " ".join(generate_words(rng, 50))
    too_short = " ".join(generate_words(rng, 49))
    texts = [
        f"a {passage} b",
        f" Intro,\n{passage.upper()}\n\tend. ",
        f"c {too_short} d",
        f"e {too_short} f",
        passage,
    ]
    rows = [
        *make_document_rows(texts),
        {"doc_id": None, "text": f"g {passage}"},
        *make_edge_case_rows(),
    ]
    remaining_texts = {1: " Intro,\nend. ", 4: "", 5: "g "}
    expected = [
        {**row, "text": remaining_texts.get(i, row["text"])}
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        remove_repeats(documents(spark, rows + rows[1:2])),
        documents(spark, expected + expected[1:2]),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir):
    actual_by_id = collect_by_id(repeated_passages_query(spark, sample_dir))
    docs = collect_rows(read_corpus_table(spark, sample_dir, "documents"))
    for doc, expected in zip(docs, brute_force_repeated_spans(docs, 50), strict=True):
        row = actual_by_id[doc["doc_id"]]
        assert {name: row[name] for name in expected} == expected
        assert row["has_repeat"] == (row["n_repeated_words"] >= 50)
        assert (
            len(spaced_words(row["text"]))
            == len(spaced_words(doc["text"])) - row["n_removed_words"]
        )
