"""Tests for the toxicity model: normalized probabilities, held-out accuracy, sample size limits and edge cases."""

import random

import numpy as np
import pytest

from tapeloom.llm import toxicity
from tapeloom.llm.corpus import read_corpus_table
from tapeloom.llm.queries import toxicity_query
from tapeloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tapeloom.schemas import LONG, build_schema
from tests.llm.support import (
    collect_by_id,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

LABEL_SCHEMA = build_schema(doc_id=LONG, toxic=LONG)


def generate_synthetic_text(rng: random.Random, is_toxic: bool) -> list[str]:
    """Generate words, with fake insults if toxic: a fixed word, a stem with a random suffix or a bigram of benign words."""
    words = generate_words(rng, 60, 300)
    for _ in range(3):
        insult = rng.choice(["blorf", f"zargh{rng.randrange(10**6)}", "mud face"])
        words.insert(
            rng.randrange(60), insult if is_toxic else rng.choice(["mud w1", "w2 face"])
        )
    return words


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    docs = documents(
        spark,
        make_document_rows(generate_synthetic_text(rng, n % 4 == 0) for n in range(400))
        + make_edge_case_rows(),
    )
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(400)]
    edge_case_labels = [
        labels[0],
        {"doc_id": 1, "toxic": None},
        {"doc_id": None, "toxic": 1},
        {"doc_id": 9000, "toxic": 0},
    ]
    return docs, with_conflicting_columns(
        make_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_conditional_probabilities_sum_to_one_for_each_class(model):
    word_ids = np.arange(len(model.classes.backoffs))
    assert len(model.classes.pairs) and len(model.classes.stems)
    for prev_word_id in word_ids:
        assert model.classes.probabilities(
            np.full(len(word_ids), prev_word_id), word_ids
        ).sum(axis=0) == pytest.approx([1, 1])


def test_classifies_new_texts_by_words_unseen_inflections_and_phrases(spark, model):
    rng = random.Random(2)
    docs = documents(
        spark,
        make_document_rows(
            generate_synthetic_text(rng, n % 2 == 1) for n in range(200)
        ),
    )
    assert (
        sum(
            (row["score"] >= 0.5) == row["doc_id"] % 2
            for row in collect_rows(score_toxicity(docs, model))
        )
        >= 194
    )


def test_edge_case_rows_are_scored_and_kept_unchanged(spark, model):
    docs = documents(
        spark, make_edge_case_rows() + make_document_rows(["BLORF, blorf!"])
    )
    scored = collect_rows(score_toxicity(docs, model))
    assert len(scored) == docs.count() and all(0 <= row["score"] <= 1 for row in scored)
    assert scored[0]["score"] == scored[1]["score"] < 0.5
    assert collect_rows(drop_toxic(docs, model)) == collect_rows(docs)[:-1]


def test_long_text_is_scored_without_truncation(spark, model):
    words = generate_words(random.Random(3), 300_000, 300)
    scored = collect_by_id(
        score_toxicity(
            documents(spark, make_document_rows([words, words + ["blorf"] * 20_000])),
            model,
        )
    )
    assert scored[0]["score"] < 0.5 < scored[1]["score"]


def test_one_long_toxic_text_does_not_bias_model_against_its_language(spark, labelled):
    rng, (docs, labels) = random.Random(22), labelled

    def generate_foreign_words(length: int) -> list[str]:
        return [f"{rng.randrange(300)}x" for _ in range(length)]

    foreign_rows = make_document_rows(
        [
            generate_foreign_words(30_000) + ["blorf"],
            *(generate_foreign_words(60) for _ in range(10)),
        ],
        first=500,
    )
    foreign_labels = make_df(
        spark,
        [{**row, "toxic": int(row["doc_id"] == 500)} for row in foreign_rows],
        LABEL_SCHEMA,
    )
    model = fit_toxicity(
        docs.unionByName(documents(spark, foreign_rows)),
        labels.select(LABEL_SCHEMA.names).union(foreign_labels),
    )
    assert (
        drop_toxic(
            documents(
                spark, make_document_rows(generate_foreign_words(60) for _ in range(20))
            ),
            model,
        ).count()
        == 20
    )


def test_training_sample_respects_byte_limit_and_weights_sum_to_class_counts(labelled):
    sample = collect_rows(
        toxicity._sample_training_examples(*labelled, sample_bytes=20_000)
    )
    for label, class_count in ((0, 301), (1, 100)):
        rows = [row for row in sample if row["toxic"] == label]
        assert (
            15_000
            < sum(len(row["text"] or "") + toxicity.ROW_BYTES for row in rows)
            <= 20_000
        )
        assert sum(row["weight"] for row in rows) == pytest.approx(class_count)


def test_scores_are_zero_when_training_data_lacks_a_class(spark, labelled, model):
    docs, labels = labelled
    for untrained_model in (
        fit_toxicity(docs, labels.where("toxic = 0")),
        fit_toxicity(documents(spark, []), labels),
    ):
        assert {
            row["score"] for row in collect_rows(score_toxicity(docs, untrained_model))
        } == {0.0}
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_f1_on_sample_data_meets_threshold(spark, sample_dir):
    predictions_df = toxicity_query(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = collect_rows(predictions_df.where("held_out"))
    true_positives = sum(row["toxic"] & row["predicted"] for row in held_out)
    assert (
        2 * true_positives / sum(row["toxic"] + row["predicted"] for row in held_out)
        >= 0.8
    )
