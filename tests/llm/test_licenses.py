"""Tests for matching licence phrases at any position, and edited notices by merging alignment diagonals."""

import random

import pytest

from tapeloom.llm.corpus import read_corpus_table
from tapeloom.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES
from tapeloom.llm.licenses import scan_licenses
from tapeloom.llm.queries import license_scan_query
from tests.llm.support import (
    collect_by_id,
    documents,
    make_document_rows,
    make_edge_case_rows,
    plain_words,
    generate_words,
    sliding_windows,
)
from tests.support import collect_rows

(NOTICE,) = [
    [word.decode() for word in plain_words(text)]
    for name, _, text in LICENSE_NOTICES
    if name == "mit notice"
]
NOTICE_PARTS = NOTICE[:24], NOTICE[24:48], NOTICE[48:]

CASES = {
    "adjacent": "CC-BY cc_by (cc by",
    "broken": "all the rights reserved; general public licenses; ccby; cc é by",
    "edited": [
        "see",
        *NOTICE_PARTS[0],
        "two",
        "more",
        *NOTICE_PARTS[1],
        *NOTICE_PARTS[2][1:],
        "end",
    ],
    "twice": NOTICE + NOTICE,
    "reordered": NOTICE_PARTS[2] + NOTICE_PARTS[1] + NOTICE_PARTS[0],
    "locally swapped": [
        word
        for n in range(0, 72, 6)
        for word in NOTICE[n + 3 : n + 6] + NOTICE[n : n + 3]
    ],
    "half": NOTICE[:36],
    "at the end of a long text": generate_words(random.Random(5), 200_000)
    + ["All", "Rights", "Reserved"],
}


@pytest.fixture(scope="module")
def scanned(cramped):
    rows = make_document_rows(CASES.values())
    return collect_rows(
        scan_licenses(documents(cramped, rows + rows[:1] + make_edge_case_rows()))
    )


def get_matches(scan_results: list[dict], case: str) -> list[tuple]:
    row = next(row for row in scan_results if row["doc_id"] == list(CASES).index(case))
    return [
        (match["label"], match["start"], match["end"], match["coverage"])
        for match in row["matches"]
    ]


def test_adjacent_phrase_matches_are_not_merged(scanned):
    assert get_matches(scanned, "adjacent") == [
        ("cc-by", start, start + 2, 1.0) for start in (0, 2, 4)
    ]
    assert get_matches(scanned, "at the end of a long text") == [
        ("reserved", 200_000, 200_003, 1.0)
    ]


def test_edited_notice_matches_once_and_repeated_notice_matches_twice(scanned):
    n_words = len(NOTICE)
    assert get_matches(scanned, "edited") == [
        ("mit", 1, n_words + 2, (n_words - 1) / n_words)
    ]
    assert get_matches(scanned, "twice") == [
        ("mit", 0, n_words, 1.0),
        ("mit", n_words, 2 * n_words, 1.0),
    ]


@pytest.mark.parametrize("case", ["broken", "reordered", "locally swapped", "half"])
def test_near_misses_are_rejected(scanned, case):
    assert get_matches(scanned, case) == []


def test_returns_one_result_per_edge_case_or_duplicate_row(spark, scanned):
    edge_case_results = [
        row for row in scanned if row["doc_id"] is None or row["doc_id"] >= 9000
    ]
    assert sorted(row["n_words"] for row in edge_case_results) == sorted(
        len(plain_words(row["text"])) for row in make_edge_case_rows()
    )
    assert not any(row["matches"] for row in edge_case_results)
    first, second = (row for row in scanned if row["doc_id"] == 0)
    assert first == second
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_base_phrases_match_brute_force_on_sample_data(spark, sample_dir):
    results_by_id = collect_by_id(license_scan_query(spark, sample_dir))
    for doc in collect_rows(read_corpus_table(spark, sample_dir, "documents")):
        words, row = plain_words(doc["text"]), results_by_id[doc["doc_id"]]
        phrase_labels = {
            tuple(plain_words(text)): label for _, label, text in BASE_PHRASES
        }
        matches = [
            (pos, phrase_labels[ngram])
            for size in (2, 3)
            for pos, ngram in enumerate(sliding_windows(words, size))
            if ngram in phrase_labels
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (
            len(words),
            len(matches),
            ",".join(labels),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert set(labels) <= set(row["labels"].split(",")) and (
            row["score"] > 0
        ) == bool(row["labels"])
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {
        row["labels"] for row in results_by_id.values()
    }
