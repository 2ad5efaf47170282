"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), built as one n-gram table per level.

A context becomes a state if its next-token distribution diverges from that of its longest suffix that is a state. A
token's log10 probability is the sum of the root term, the ``log_backoff`` of every state ending just before the token,
and the ``gain`` of every predicted n-gram ending with it. Similarly, summing ``step`` over those states gives the
length of the longest one. The terms can therefore be looked up independently, some within a task and the rest by a join.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, log10, struct, when

from tapeloom.llm.batches import Words
from tapeloom.llm.grams import hash_ngrams
from tapeloom.operators.skew import find_hot_keys, in_skew_sample, join_with_salts
from tapeloom.sources.scratch import materialize

# Smoothing: subtract DISCOUNT from each count and add PARENT_WEIGHT pseudo-counts from the parent state's distribution.
DISCOUNT = 0.75
PARENT_WEIGHT = 4.0


@dataclass(frozen=True)
class Level:
    """Scoring terms for the n-gram hashes in ``names``, with a trailing 0 as the default for other n-grams."""

    names: pd.Index
    gains: np.ndarray
    log_backoffs: np.ndarray
    steps: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """A tree's frequent n-grams, as arrays for in-task lookup. ``probabilities`` is the root (level 0) distribution."""

    probabilities: np.ndarray
    train_tokens: int
    levels: tuple[Level, ...]

    def word_numbers(self, tokens: Words) -> np.ndarray:
        """Return each token's index in the frequent-word vocabulary, or -1 if absent."""
        return self.levels[0].names.get_indexer(tokens.hashes.view(np.int64))

    def descend(
        self, tokens: Words, word_ids: np.ndarray, root_log_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's log10 probability and state length, using only the frequent n-grams."""
        log_probs = root_log_probs.copy()
        state_lengths = np.zeros(len(word_ids), np.int64)
        ngram_ids = word_ids
        for previous_level, level, hashes in zip(
            self.levels, self.levels[1:], hash_ngrams(tokens, len(self.levels) - 1)[1:]
        ):
            context_ids = np.roll(ngram_ids, 1)
            ngram_ids = level.names.get_indexer(hashes)
            log_probs += (
                previous_level.log_backoffs[context_ids] + level.gains[ngram_ids]
            )
            state_lengths += previous_level.steps[context_ids]
        return log_probs, state_lengths


def build_level(
    ngrams: DataFrame, previous_level: DataFrame, level: int, train_tokens: int
) -> DataFrame:
    """Build a level's table from its materialized n-gram counts and the previous level's table.

    Each n-gram gets the ``probability`` of its last token under the tree and the ``state_length`` of the state used.
    N-grams predicted by their own context also get a ``gain``, and that context as their ``state``.

    A BIC penalty applies: each parameter (one per predicted token, plus one for the state) must improve the
    log-likelihood by half the log of the corpus size.
    """
    count, context_count, parent_prob, backoff = map(
        col, ("count", "seen", "expected", "backoff")
    )
    penalty = math.log(train_tokens) / 2
    divergence = _relative_entropy(count, context_count * parent_prob)
    is_significant = (
        divergence
        + _relative_entropy(context_count - count, context_count * (1 - parent_prob))
        >= penalty
    )
    smoothed_prob = (count - DISCOUNT + PARENT_WEIGHT * parent_prob) / (
        context_count + PARENT_WEIGHT
    )

    sample = ngrams.where(in_skew_sample("name"))
    hot_keys = {key: find_hot_keys(sample, key) for key in ("suffix", "context")}
    for key, columns in {
        "suffix": ["probability AS expected", "state_length"],
        "context": ["count AS seen"],
    }.items():
        lookup = previous_level.selectExpr(f"name AS {key}", *columns)
        ngrams = join_with_salts(ngrams, lookup, hot_keys[key], key, spread="name")
    ngrams = materialize(ngrams.drop("suffix"), "grams")

    remaining_mass = 1 - F.sum(parent_prob)
    total_divergence = F.sum(divergence) + _relative_entropy(
        context_count - F.sum(count), context_count * remaining_mass
    )
    states = (
        ngrams.where(is_significant)
        .groupBy("context", "seen")
        .agg(
            (total_divergence >= penalty * (F.count("*") + 1)).alias("is_state"),
            ((1 - F.sum(smoothed_prob)) / remaining_mass).alias("backoff"),
        )
        .where("is_state")
        .select("context", "backoff")
    )
    states = materialize(states, "states")

    is_predicted = is_significant & backoff.isNotNull()
    backoff_prob = coalesce(backoff, lit(1.0)) * parent_prob
    state = struct(
        col("context").alias("name"),
        context_count.alias("count"),
        log10(backoff).alias("log_backoff"),
        (level - col("state_length")).alias("step"),
    )
    # The states table grows with the corpus, so use a shuffle join and never broadcast it.
    return join_with_salts(
        ngrams, states, hot_keys["context"], "context", spread="name", how="left"
    ).select(
        "name",
        "count",
        when(is_predicted, smoothed_prob).otherwise(backoff_prob).alias("probability"),
        when(backoff.isNotNull(), level)
        .otherwise(col("state_length"))
        .alias("state_length"),
        when(is_predicted, log10(smoothed_prob / backoff_prob)).alias("gain"),
        when(is_predicted, state).alias("state"),
    )


def compute_level_terms(level_df: DataFrame, level: int) -> DataFrame:
    """Return a level's scoring terms: one row per predicted n-gram and one per state (a previous-level n-gram)."""
    predicted = level_df.where(col("gain").isNotNull())
    gains = predicted.select("name", "count", "gain", lit(level).alias("level"))
    states = predicted.select("state.*", lit(level - 1).alias("level")).distinct()
    return gains.unionByName(states, allowMissingColumns=True)


def _relative_entropy(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
