"""Divergence statistics used by the language models for significance testing."""

import numpy as np


def relative_entropy(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return ``observed * ln(observed / expected)`` elementwise, or 0 where ``observed`` is 0."""
    return observed * np.log(
        np.divide(observed, expected, out=np.ones(observed.shape), where=observed > 0)
    )


def count_divergence(
    successes: np.ndarray, trials: np.ndarray, rate: np.ndarray
) -> np.ndarray:
    """Return ``trials`` times the KL divergence of the observed rate from ``rate``, which is half the G statistic."""
    return relative_entropy(successes, trials * rate) + relative_entropy(
        trials - successes, trials * (1 - rate)
    )
