"""Tests for the suffix-tree language model: normalized probabilities, context pruning and exact word counts."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tapeloom.llm.batches import hash_words
from tapeloom.llm.corpus import read_corpus_table
from tapeloom.llm.language_model import fit_language_model, score_texts
from tapeloom.llm.queries import language_scores_query
from tapeloom.llm.suffix_tree import build_level
from tests.llm.support import (
    collect_by_id,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_words,
    spaced_words,
)
from tests.support import assert_same_rows, collect_rows

NOISE = [f"w{i}" for i in range(20)]
PHRASES = ("red stone bridge falls", "old stone bridge stands")
BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score"]


def compute_base_scores(rows: list[dict], train_rows: list[dict]) -> list[dict]:
    counts = Counter(
        token for row in train_rows for token in [*spaced_words(row["text"]), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    scores = []
    for row in rows:
        token_counts = [counts[token] for token in [*spaced_words(row["text"]), None]]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        scores.append(
            dict(
                zip(
                    BASE_COLUMNS,
                    (
                        row["doc_id"],
                        len(token_counts),
                        sum(map(bool, token_counts)),
                        score,
                    ),
                )
            )
        )
    return scores


def compute_tree_scores(rows: list[dict], train_rows: list[dict]) -> list[dict]:
    """Compute reference suffix-tree scores token by token on unhashed words, using n-grams seen at least three times."""

    def extract_ngrams(row: dict) -> list[tuple]:
        tokens = (None, *spaced_words(row["text"]), None)
        return [tokens[max(0, end - 4) : end + 1] for end in range(1, len(tokens))]

    def get_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / smoothed_total
        return ngram_probs.get(ngram) or backoffs.get(ngram[:-1], 1) * get_probability(
            ngram[1:]
        )

    def compute_divergence(ngrams: list[tuple]) -> float:
        context_count = counts[ngrams[0][:-1]]
        outcomes = [(counts[ngram], get_probability(ngram[1:])) for ngram in ngrams]
        outcomes.append(
            (
                context_count - sum(count for count, _ in outcomes),
                1 - sum(prob for _, prob in outcomes),
            )
        )
        return sum(
            count * math.log(count / context_count / prob)
            for count, prob in outcomes
            if count
        )

    counts = Counter(
        ngram[start:]
        for row in train_rows
        for ngram in extract_ngrams(row)
        for start in range(len(ngram))
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
    penalty = math.log(sum(unigram_counts)) / 2
    ngram_probs, backoffs = {}, {}
    for order in range(2, 6):
        candidates_by_context = defaultdict(list)
        for ngram, count in counts.items():
            if (
                len(ngram) == order
                and count >= 3
                and compute_divergence([ngram]) >= penalty
            ):
                candidates_by_context[ngram[:-1]].append(ngram)
        for context, ngrams in candidates_by_context.items():
            if compute_divergence(ngrams) >= penalty * (len(ngrams) + 1):
                for ngram in ngrams:
                    ngram_probs[ngram] = (
                        counts[ngram] - 0.75 + 4 * get_probability(ngram[1:])
                    ) / (counts[context] + 4)
                backoffs[context] = (1 - sum(map(get_probability, ngrams))) / (
                    1 - sum(get_probability(ngram[1:]) for ngram in ngrams)
                )

    scores = []
    for row in rows:
        ngrams = extract_ngrams(row)
        context_lengths = [
            max(
                (n for n in range(1, len(ngram)) if ngram[-n - 1 : -1] in backoffs),
                default=0,
            )
            for ngram in ngrams
        ]
        score = math.fsum(math.log10(get_probability(ngram)) for ngram in ngrams)
        scores.append(
            {
                "doc_id": row["doc_id"],
                "score": score,
                "mean_context": sum(context_lengths) / len(ngrams),
            }
        )
    return scores


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on random words mixed with two phrases whose last word depends on the word three positions earlier."""
    rng = random.Random(13)
    fragments = [*NOISE, *PHRASES]
    texts = [rng.choices(fragments, k=int(rng.expovariate(1 / 40))) for _ in range(500)]
    return fit_language_model(documents(spark, make_document_rows(texts)))


def predict_next_token(model, context: str) -> tuple[dict[str, float], int]:
    """Return the next-token distribution after ``context`` and the length of the matched context.

    The distribution covers every known word, an out-of-vocabulary word and the end-of-text token.
    """
    next_words = [*NOISE, *set(" ".join(PHRASES).split()), "unseen", ""]
    tokens = hash_words(
        pa.array([f"{context} {word}" for word in next_words])
    ).with_ends()
    word_ids = model.tree.word_numbers(tokens)
    unigram_log_probs = np.log10(
        np.append(model.tree.probabilities, model.unseen_probability)
    )
    log_probs, context_lengths = model.tree.descend(
        tokens, word_ids, unigram_log_probs[word_ids]
    )
    positions = tokens.bounds[:-1] + len(context.split())
    return (
        dict(zip(next_words, 10 ** log_probs[positions])),
        context_lengths[positions[0]],
    )


@pytest.mark.parametrize(
    "context",
    ["", "w1", "unseen", "stone", "red stone", "w3 red stone bridge", "w1 bridge"],
)
def test_next_token_probabilities_sum_to_one(model, context):
    assert sum(predict_next_token(model, context)[0].values()) == pytest.approx(1)


def test_contexts_are_pruned_to_informative_length(model):
    contexts = (
        "w1 w2",
        "w1 red",
        "w1 red stone",
        "w1 red stone bridge",
        "w1 stone bridge",
    )
    assert [predict_next_token(model, context)[1] for context in contexts] == [
        0,
        1,
        1,
        3,
        1,
    ]
    assert predict_next_token(model, "old stone bridge")[0]["stands"] > 0.99
    assert predict_next_token(model, "w1 stone bridge")[0]["stands"] == pytest.approx(
        0.5, abs=0.05
    )


def test_word_order_changes_score_but_not_base_score(spark, model):
    scores_by_id = collect_by_id(
        score_texts(
            documents(
                spark, make_document_rows([PHRASES[0], "bridge red falls stone"])
            ),
            model,
        )
    )
    assert scores_by_id[0]["base_score"] == pytest.approx(scores_by_id[1]["base_score"])
    assert (
        scores_by_id[0]["score"]
        > scores_by_id[0]["base_score"]
        > scores_by_id[1]["score"]
    )
    words = [*PHRASES[0].split(), ""]
    token_probs = [
        predict_next_token(model, " ".join(words[:pos]))[0][word]
        for pos, word in enumerate(words)
    ]
    assert scores_by_id[0]["score"] == pytest.approx(np.log10(token_probs).sum())


def test_edge_case_rows_and_rare_words_are_counted_exactly(cramped):
    rng = random.Random(14)
    train_rows = make_edge_case_rows() + make_document_rows(
        generate_words(rng, 30, 400) for _ in range(100)
    )
    rows = train_rows + make_document_rows(
        [["unseen", *generate_words(rng, 5, 400)] for _ in range(400)], first=100
    )
    scored_df = score_texts(
        documents(cramped, rows),
        fit_language_model(documents(cramped, train_rows), min_share=1e-4),
    )
    assert_same_rows(
        scored_df.select(BASE_COLUMNS),
        compute_base_scores(rows, train_rows),
        tolerance=1e-9,
    )
    assert all(-math.inf < row["score"] < 0 for row in collect_rows(scored_df))


@pytest.mark.parametrize(
    "session, min_share", [("spark", 1e-6), ("spark", 0.01), ("cramped", 1.0)]
)
def test_rare_contexts_are_retained_regardless_of_min_share(
    request, session, min_share
):
    spark = request.getfixturevalue(session)
    rng = random.Random(15)
    rare_texts = (
        ["north gate tower bell rings", "south gate tower bell cracks"] * 12
        + ["amber moth"] * 3
        + ["jade owl"] * 2
    )
    texts = [rng.choices([*NOISE, *PHRASES], k=rng.randrange(30)) for _ in range(200)]
    train_rows = make_edge_case_rows() + make_document_rows(
        texts + rare_texts, first=100
    )
    rows = train_rows + make_document_rows(
        ["amber owl", "unseen gate tower bell rings", "south gate tower bell rings"],
        first=1000,
    )
    model = fit_language_model(documents(spark, train_rows), min_share=min_share)
    scored_df = score_texts(documents(spark, rows), model).select(
        "doc_id", "score", "mean_context"
    )
    assert_same_rows(scored_df, compute_tree_scores(rows, train_rows), tolerance=1e-9)


def test_build_level_does_not_broadcast_states(spark, monkeypatch):
    n_states = 20_000
    broadcast_row_counts = []
    original_broadcast = broadcast

    def record_broadcast(df):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    # Each word has exactly one successor, so every word becomes a state.
    words_df = spark.range(n_states)
    unigrams_df = words_df.selectExpr(
        "id AS name",
        "10L AS count",
        f"1 / {n_states} AS probability",
        "0 AS state_length",
    )
    bigrams_df = words_df.selectExpr(
        "xxhash64(id) AS name",
        "id AS context",
        f"(id + 1) % {n_states} AS suffix",
        "10L AS count",
    )
    level_rows = collect_rows(
        build_level(bigrams_df, unigrams_df, level=1, train_tokens=10 * n_states)
    )
    assert sorted(row["state"]["name"] for row in level_rows) == list(range(n_states))
    assert [row["probability"] for row in level_rows] == pytest.approx(
        [(10 - 0.75 + 4 / n_states) / 14] * n_states
    )
    assert sum(broadcast_row_counts) < n_states / 100


def test_handles_empty_inputs(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    (row,) = collect_rows(
        score_texts(documents(spark, make_document_rows(["a b"])), empty_model)
    )
    assert (row["n_tokens"], row["n_known"], row["score"]) == (3, 0, 0.0)
    assert score_texts(documents(spark, []), model).isEmpty()


def test_tree_outperforms_unigram_baseline_on_held_out_sample_data(spark, sample_dir):
    docs = collect_rows(read_corpus_table(spark, sample_dir, "documents"))
    train_rows = [
        doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 5 != 1
    ]
    scored_rows = collect_rows(language_scores_query(spark, sample_dir))
    assert_same_rows(
        [{name: row[name] for name in BASE_COLUMNS} for row in scored_rows],
        compute_base_scores(docs, train_rows),
        1e-9,
    )
    held_out_rows = [row for row in scored_rows if row["held_out"]]
    assert {row["train_tokens"] for row in scored_rows} == {
        sum(row["n_tokens"] for row in scored_rows if not row["held_out"])
    }
    assert len(held_out_rows) == len(docs) - len(train_rows)
    assert sum(row["score"] > row["base_score"] for row in held_out_rows) > 0.8 * len(
        held_out_rows
    )
