"""Tokenization is consistent across JVM column expressions, Python workers and plain Python."""

import itertools

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.llm import words
from tapeloom.llm.batches import SLICE_BYTES, hash_words, text_slices
from tests.llm.support import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    plain_words,
    spaced_words,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbZ9 \t\n\x0b\x00\x1c._É\xa0", max_size=40),
    min_size=1,
    max_size=8,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_hashes_are_equal_iff_words_are_equal(texts, normalize):
    expected = [(plain_words if normalize else spaced_words)(text) for text in texts]
    actual = hash_words(pa.array(["skipped", *texts], pa.string())[1:], plain=normalize)
    assert actual.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = list(itertools.chain(*expected))
    assert (
        len(set(zip(all_tokens, actual.hashes.tolist())))
        == len(set(all_tokens))
        == len(set(actual.hashes.tolist()))
    )


def test_long_word_and_span_hashes_are_order_sensitive():
    actual = hash_words(
        pa.array(
            [f"{'a' * 8}{'b' * 8}{'c' * 8} {'a' * 8}{'c' * 8}{'b' * 8}", "x y x y"]
        )
    )
    assert actual.hashes[0] != actual.hashes[1]
    first, second, third = actual.span_hashes(np.array([2, 3, 4]), 2)
    assert first == third != second


def test_slices_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["a", None, "b" * (3 * SLICE_BYTES), "c", ""])
    assert list(text_slices(texts)) == [slice(0, 3), slice(3, 5)]


def test_column_expressions_match_python_tokenizers(spark):
    rows = make_edge_case_rows() + make_document_rows(
        ["".join(map(chr, range(256))), "ΑΣ.Α a_b"]
    )
    tokenized_df = documents(spark, rows).select(
        "text",
        words.split_normalized_words("text"),
        words.count_normalized_words("text"),
        words.split_on_whitespace("text"),
    )
    for text, normalized_tokens, count, whitespace_tokens in tokenized_df.collect():
        assert [word.encode() for word in normalized_tokens] == plain_words(
            text
        ) and count == len(normalized_tokens)
        assert [word.encode().lower() for word in whitespace_tokens] == spaced_words(
            text
        )
