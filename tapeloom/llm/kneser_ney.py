"""Interpolated Kneser-Ney bigram models for two text classes, with a shared backoff distribution.

    P_c(w | v) = max(n_c(v, w) - D, 0) / n_c(v) + backoff_c(v) * P_c(unit of w) * P_shared(w | unit of w)

Unigrams and bigrams both use continuation counts (the number of distinct preceding words), which are not inflated by
duplicate documents or repetition within a document. Words are grouped into vocabulary units. A discriminative word,
one whose rate differs significantly between the classes, gets its own unit. Any other word maps to its longest
discriminative stem, which covers rare and unseen inflections, or else to a single fallback unit. Counts within a unit
are pooled across classes, and non-discriminative bigrams assign all their probability mass to the backoff. An
expression seen once or twice in only one class is therefore equally likely under both and adds no noise.

Arrays have one column per class.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tapeloom.llm.batches import BYTE_MASKS, Words
from tapeloom.llm.divergence import count_divergence

DISCOUNT = 0.75
STEM_BYTES = (8, 7, 6, 5, 4)

# A feature is discriminative if its divergence is significant (p below about 1e-4) and its rates differ by this ratio.
MIN_DIVERGENCE = 8.0
MIN_RATE_RATIO = 8.0


@dataclass(frozen=True)
class ClassLanguageModels:
    """Bigram language models for both classes.

    ``word_probabilities`` has one row per known word, then one per stem for unseen words, then a final fallback row.
    """

    vocabulary: pd.Index
    stems: pd.Index
    word_probabilities: np.ndarray
    backoffs: np.ndarray
    pairs: pd.Index
    pair_probabilities: np.ndarray

    def mean_log_likelihoods(self, words: Words) -> np.ndarray:
        """Return the mean natural log-likelihood per token for each text and class, including the end-of-text token."""
        tokens = words.with_ends()
        token_ids = self._rows_of(tokens)
        log_probs = np.log(self.probabilities(np.roll(token_ids, 1), token_ids))
        return np.add.reduceat(log_probs, tokens.bounds[:-1]) / tokens.counts[:, None]

    def probabilities(self, previous: np.ndarray, current: np.ndarray) -> np.ndarray:
        """Return ``P_c(current | previous)`` for words given as row indices into ``word_probabilities``."""
        probabilities = self.backoffs.take(
            previous, axis=0
        ) * self.word_probabilities.take(current, axis=0)
        bigram_ids = self.pairs.get_indexer(previous * len(self.backoffs) + current)
        probabilities[bigram_ids >= 0] += self.pair_probabilities[
            bigram_ids[bigram_ids >= 0]
        ]
        return probabilities

    def _rows_of(self, tokens: Words) -> np.ndarray:
        token_ids = self.vocabulary.get_indexer(tokens.hashes.view(np.int64))
        oov_indices = np.flatnonzero(token_ids < 0)
        token_ids[oov_indices] = len(self.vocabulary) + len(self.stems)
        for stem_length in reversed(STEM_BYTES):
            stem_ids = self.stems.get_indexer(
                tokens.beginnings[oov_indices] & BYTE_MASKS[stem_length]
            )
            token_ids[oov_indices[stem_ids >= 0]] = (
                len(self.vocabulary) + stem_ids[stem_ids >= 0]
            )
        return token_ids


def estimate_class_models(
    unigrams: pd.DataFrame, bigrams: pd.DataFrame
) -> ClassLanguageModels:
    """Build both models from continuation counts, whose columns end in ``_0`` and ``_1`` for the two classes.

    ``unigrams`` holds each ``word`` with its prefix (``beginning``) and ``count``. ``bigrams`` holds the candidate
    (``previous``, ``word``) pairs with their ``count``, and the ``total`` count of all bigrams with that previous word.
    """
    vocabulary = pd.Index(unigrams["word"])
    continuation_counts = _get_class_columns(unigrams, "count")
    stems, units = _assign_vocabulary_units(
        continuation_counts, unigrams["beginning"].to_numpy().view(np.uint64)
    )

    oov_units = np.arange(len(stems) + 1)
    row_units = np.concatenate((units, oov_units))
    shared_probabilities = np.concatenate(
        (continuation_counts.sum(axis=1), np.ones(len(oov_units)))
    )
    shared_probabilities /= np.bincount(row_units, shared_probabilities)[row_units]
    word_probabilities = _unit_probabilities(
        _sum_by_group(units, continuation_counts, row_units.max() + 1)
    )[row_units]

    previous, current = (
        vocabulary.get_indexer(bigrams[name]) for name in ("previous", "word")
    )
    counts = _get_class_columns(bigrams, "count")
    totals = _get_class_columns(bigrams, "total")
    is_discriminative = _classes_differ(counts, totals)
    bigram_probabilities = (
        counts[is_discriminative] - _discounts(counts[is_discriminative])
    ) / totals[is_discriminative]
    return ClassLanguageModels(
        vocabulary=vocabulary,
        stems=stems,
        word_probabilities=word_probabilities * shared_probabilities[:, None],
        backoffs=1
        - _sum_by_group(
            previous[is_discriminative], bigram_probabilities, len(row_units)
        ),
        pairs=pd.Index(
            previous[is_discriminative] * len(row_units) + current[is_discriminative]
        ),
        pair_probabilities=bigram_probabilities,
    )


def _assign_vocabulary_units(
    counts: np.ndarray, prefixes: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the discriminative stems and each word's unit ID.

    IDs are assigned to stems first, then to the fallback unit, then to discriminative words.
    """
    totals = counts.sum(axis=0)
    is_discriminative = _classes_differ(counts, totals)
    word_stems = np.zeros(len(counts), np.uint64)
    for stem_length in STEM_BYTES:
        unassigned_words = np.flatnonzero(
            ~is_discriminative
            & (word_stems == 0)
            & (prefixes > BYTE_MASKS[stem_length - 1])
        )
        stems, stem_ids = np.unique(
            prefixes[unassigned_words] & BYTE_MASKS[stem_length], return_inverse=True
        )
        has_discriminative_stem = _classes_differ(
            _sum_by_group(stem_ids, counts[unassigned_words], len(stems)), totals
        )[stem_ids]
        word_stems[unassigned_words[has_discriminative_stem]] = stems[
            stem_ids[has_discriminative_stem]
        ]
    stems = pd.Index(np.unique(word_stems[word_stems > 0]))
    units = np.where(word_stems > 0, stems.get_indexer(word_stems), len(stems))
    units[is_discriminative] = len(stems) + 1 + np.arange(is_discriminative.sum())
    return stems, units


def _unit_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate unit probabilities from discounted counts, interpolated with the number of classes using each unit."""
    discounts = _discounts(counts)
    classes_per_unit = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
    return (
        counts
        - discounts
        + discounts.sum(axis=0) * classes_per_unit / classes_per_unit.sum()
    ) / counts.sum(axis=0)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Return the discount for each count, scaled proportionally for fractional counts below 1."""
    return DISCOUNT * np.minimum(counts, 1)


def _classes_differ(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    pooled_rate = counts.sum(axis=-1, keepdims=True) / totals.sum(
        axis=-1, keepdims=True
    )
    rates = counts / np.maximum(totals, 1)
    is_significant = (
        count_divergence(counts, totals, pooled_rate).sum(axis=1) >= MIN_DIVERGENCE
    )
    return is_significant & (rates.max(axis=1) >= MIN_RATE_RATIO * rates.min(axis=1))


def _get_class_columns(table: pd.DataFrame, prefix: str) -> np.ndarray:
    return table[[f"{prefix}_0", f"{prefix}_1"]].to_numpy(float)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in values.T]
    ).astype(float)
