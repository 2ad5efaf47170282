"""Score texts with a probabilistic suffix tree trained on a full corpus.

Each pass adds one level to the tree and counts over all training tokens. Levels are stored as DataFrames, pruned only
by ``MIN_COUNT`` and the divergence test, and the root includes every word regardless of frequency. Scoring terms for
frequent n-grams are shipped in the task closure; the rest stay in DataFrames and are looked up with joins.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from tapeloom.llm.batches import (
    END_TOKEN,
    Columns,
    to_list_array,
    hash_words,
    map_text_batches,
)
from tapeloom.llm.grams import NameFilter, count_ngrams, hash_ngrams
from tapeloom.llm.suffix_tree import Level, SuffixTree, build_level, compute_level_terms
from tapeloom.operators.skew import join_salted
from tapeloom.settings import BROADCAST_BYTES
from tapeloom.sources.scratch import frees_scratch, materialize

# Additive smoothing pseudocount, applied at the root to every word and to the single out-of-vocabulary token.
ROOT_PRIOR = 0.5

# Counts below this are too low to be reliable, regardless of corpus size.
MIN_COUNT = 3

_TERM_COLUMNS = ("gain", "log_backoff", "step")
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree of frequent n-grams, scoring terms for rare words and n-grams, and a rare n-gram hash filter."""

    tree: SuffixTree
    rare_words: DataFrame
    rare_grams: DataFrame
    rare_names: NameFilter
    unseen_probability: float


def fit_language_model(
    docs: DataFrame, max_context: int = 4, min_share: float = 1e-6
) -> LanguageModel:
    """Train a language model on the ``text`` column of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. Null texts are treated as
    empty, and duplicate rows are counted each time. A model trained on empty input assigns probability 1 to every text.

    N-grams with a relative frequency of at least ``min_share`` (at most ``1 / min_share`` per level) are shipped in the
    task closure instead of being joined. This only affects execution: scores are the same for any ``min_share``.
    """
    texts = docs.select("text")
    vocabulary = materialize(_count_words(texts), "vocabulary")
    total_tokens, vocabulary_size = vocabulary.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    smoothed_total = total_tokens + ROOT_PRIOR * (vocabulary_size + 1)
    with _prefer_shuffled_hash_join(docs.sparkSession):
        terms = tree_terms(texts, vocabulary, total_tokens, smoothed_total, max_context)

    is_frequent = (
        col("count") >= max(MIN_COUNT, math.ceil(total_tokens * min_share))
    ) | (col("name") == END_TOKEN)
    frequent_terms = terms.where(is_frequent).toArrow().to_pandas()
    rare_terms = terms.where(~is_frequent)
    depth = terms.agg(F.max("level")).first()[0] or 0
    levels = [
        frequent_terms[frequent_terms["level"] == level] for level in range(depth + 1)
    ]
    tree = SuffixTree(
        (levels[0]["count"].to_numpy() + ROOT_PRIOR) / smoothed_total,
        total_tokens,
        tuple(map(_as_level, levels)),
    )
    rare_words = rare_terms.where("level = 0")
    rare_ngrams = rare_terms.where("level > 0")
    return LanguageModel(
        tree,
        rare_words,
        rare_ngrams,
        NameFilter.of(rare_ngrams),
        ROOT_PRIOR / smoothed_total,
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``mean_context`` for each row.

    ``score`` is the log10 probability of the whole text, with each token predicted from its longest matching context;
    ``mean_context`` is the mean length of those contexts. ``base_score`` uses only the root's unigram probabilities,
    and ``n_known`` counts the tokens seen in training. A null or empty text is scored as a single end-of-text token.
    Duplicate rows and rows with a null ID are each scored, other columns are ignored, and empty input returns no rows.
    """
    tree = model.tree
    rare_ngram_filter = model.rare_names
    root_log_probs = np.log10(np.append(tree.probabilities, model.unseen_probability))

    def score_batch(batch: pa.RecordBatch) -> Columns:
        tokens = hash_words(batch["text"]).with_ends()
        token_ids = tree.word_numbers(tokens)
        log_probs, context_lengths = tree.descend(
            tokens, token_ids, root_log_probs[token_ids]
        )
        token_metrics = {
            "n_known": token_ids >= 0,
            "base_score": root_log_probs[token_ids],
            "score": log_probs,
            "context": context_lengths,
        }
        doc_totals = {
            name: np.add.reduceat(values, tokens.bounds[:-1])
            for name, values in token_metrics.items()
        }
        unmatched_words = to_list_array(
            tokens.hashes[token_ids < 0], tokens.counts - doc_totals["n_known"]
        )
        ngram_hashes = hash_ngrams(tokens, len(tree.levels) - 1)[1:]
        positions, levels = np.nonzero(rare_ngram_filter.passes(ngram_hashes).T)
        candidate_ngrams = to_list_array(
            ngram_hashes[levels, positions],
            np.diff(np.searchsorted(positions, tokens.bounds)),
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.counts,
            **doc_totals,
            "words": unmatched_words,
            "grams": candidate_ngrams,
        }

    schema = (
        "doc_id long, n_tokens long, n_known long, base_score double, score double, context long,"
        " words array<long>, grams array<long>"
    )
    scored = map_text_batches(
        docs.select(col("doc_id").cast("long"), "text"), score_batch, schema
    )
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )

    # A context's terms apply to the next token, which is in the same text, so they can be summed per row. Rare words
    # were scored as out-of-vocabulary, and adding their gain corrects both scores.
    ngram_aggs = {
        "score": F.sum(col("gain") + col("log_backoff")),
        "context": F.sum("step"),
    }
    word_aggs = ngram_aggs | {"n_known": count("*"), "base_score": F.sum("gain")}
    result = scored.drop("words", "grams")
    for column, terms, aggs in (
        ("grams", model.rare_grams, ngram_aggs),
        ("words", model.rare_words, word_aggs),
    ):
        with _prefer_shuffled_hash_join(docs.sparkSession):
            matched_terms = join_salted(
                scored.select("row", explode(column).alias("name")),
                terms,
                "name",
                spread="row",
            )
            adjustments = matched_terms.groupBy("row").agg(
                *(expr.alias(f"rare_{name}") for name, expr in aggs.items())
            )
            adjustments = materialize(adjustments, column)
        adjusted_columns = {
            name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in aggs
        }
        result = (
            result.join(adjustments, "row", "left")
            .withColumns(adjusted_columns)
            .select(result.columns)
        )
    mean_context = (col("context") / col("n_tokens")).alias("mean_context")
    return result.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score", mean_context
    )


@contextmanager
def _prefer_shuffled_hash_join(spark: SparkSession) -> Iterator[None]:
    """Let AQE use a shuffled hash join, avoiding a sort, when every partition of one side fits in memory."""
    original_threshold = spark.conf.get(_HASH_JOIN_THRESHOLD_KEY)
    spark.conf.set(_HASH_JOIN_THRESHOLD_KEY, BROADCAST_BYTES.get(spark))
    try:
        yield
    finally:
        spark.conf.set(_HASH_JOIN_THRESHOLD_KEY, original_threshold)


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        word_hashes, counts = np.unique(
            hash_words(batch["text"]).with_ends().hashes.view(np.int64),
            return_counts=True,
        )
        return {"name": word_hashes, "count": counts}

    return (
        map_text_batches(texts, count_batch, "name long, count long")
        .groupBy("name")
        .agg(F.sum("count").alias("count"))
    )


@frees_scratch
def tree_terms(
    texts: DataFrame, vocabulary: DataFrame, total: int, mass: float, max_context: int
) -> DataFrame:
    """Return scoring terms for the full tree, with a row for every word, context and predicted n-gram.

    A word's gain is relative to an out-of-vocabulary word.
    """
    terms = vocabulary.withColumns(
        {
            "level": lit(0),
            "gain": log10(1 + col("count") / ROOT_PRIOR),
            "log_backoff": lit(0.0),
            "step": lit(0),
        }
    )
    root_columns = {
        "probability": (col("count") + ROOT_PRIOR) / mass,
        "state_length": lit(0),
    }
    ngrams = vocabulary.where(col("count") >= MIN_COUNT).withColumns(root_columns)
    for level in range(1, max_context + 1):
        if ngrams.isEmpty():
            break
        ngrams = next_level(texts, ngrams, level, total)
        terms = terms.unionByName(
            compute_level_terms(ngrams, level), allowMissingColumns=True
        )
    return (
        terms.groupBy("name", "level", "count")
        .agg(*(F.sum(name).alias(name) for name in _TERM_COLUMNS))
        .fillna(0)
    )


@frees_scratch
def next_level(texts: DataFrame, below: DataFrame, level: int, total: int) -> DataFrame:
    return build_level(
        materialize(count_ngrams(texts, level, below, total, MIN_COUNT), "counts"),
        below,
        level,
        total,
    )


def _as_level(terms: pd.DataFrame) -> Level:
    return Level(
        pd.Index(terms["name"]), *(np.append(terms[name], 0) for name in _TERM_COLUMNS)
    )
