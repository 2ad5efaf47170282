"""A conditional random field over a page's DOM nodes, with exact inference by sum-product message passing.

A node is ``FRAME`` if it encloses the article without being part of it, ``CONTENT`` if it belongs to the article, and
``NOISE`` otherwise. Each parent-child edge has a potential over both states, log-linear in the child's features.
Evidence propagates in both directions: paragraphs help classify their container, which in turn helps classify an
ambiguous child such as a one-word paragraph.
"""

import numpy as np

from tapeloom.llm.dom import Forest
from tapeloom.llm.dom_features import extract_node_features
from tapeloom.llm.minimise import minimise

FRAME, CONTENT, NOISE = range(3)

# Rows are parent states and columns are child states. A page's root is treated as the child of a FRAME node.
_ALLOWED_TRANSITIONS = np.array(
    [[True, True, True], [False, True, True], [False, False, True]]
)

L2_PENALTY = 1.0
TOLERANCE = 0.01


def content_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the marginal probability that each node is ``CONTENT``, given its whole page."""
    features, _ = extract_node_features(forest)
    edge_marginals, _ = sum_product(forest, _log_potentials(features, weights))
    return edge_marginals[:, CONTENT].sum(axis=0)


def sum_product(forest: Forest, log_potentials: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the pairwise marginals of each edge and the sum of the pages' log partition functions.

    Potentials and marginals are indexed by ``[parent state, child state, child node]``.
    """
    # The extra last column is a virtual parent shared by all roots.
    evidence, node_marginals = np.zeros((2, 3, len(forest.parent) + 1))
    conditionals = []
    for level in reversed(forest.levels):
        joint = log_potentials.take(level, axis=2) + evidence.take(level, axis=1)
        log_max = joint.max(axis=1)
        scaled = np.exp(joint - log_max[:, None])
        total = scaled.sum(axis=1)
        conditionals.append(scaled / total[:, None])
        for state, message in enumerate(log_max + np.log(total)):
            np.add.at(evidence[state], forest.parent[level], message)

    node_marginals[FRAME, -1] = 1
    edge_marginals = np.empty_like(log_potentials)
    for level in forest.levels:
        joint = (
            conditionals.pop()
            * node_marginals.take(forest.parent[level], axis=1)[:, None]
        )
        edge_marginals[:, :, level], node_marginals[:, level] = joint, joint.sum(axis=0)
    return edge_marginals, evidence[FRAME, -1]


def train(forest: Forest, is_article_text: np.ndarray) -> np.ndarray:
    """The weights that maximise the penalised conditional likelihood of the labelled pages."""
    features, num_features = extract_node_features(forest)
    patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)

    def count_features(edge_marginals: np.ndarray) -> np.ndarray:
        by_pattern = (
            np.bincount(pattern_ids, row).repeat(patterns.shape[1])
            for row in edge_marginals.reshape(9, -1)
        )
        return np.concatenate(
            [np.bincount(patterns.ravel(), row, num_features) for row in by_pattern]
        )

    states = np.append(_label_node_states(forest, is_article_text), FRAME)
    one_hot_labels = np.zeros((3, 3, len(features)))
    one_hot_labels[states[forest.parent], states[:-1], np.arange(len(features))] = 1
    observed_counts = count_features(one_hot_labels)

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_potentials = _log_potentials(
            patterns, weights.reshape(3, 3, num_features)
        ).take(pattern_ids, axis=2)
        edge_marginals, log_partition = sum_product(forest, log_potentials)
        value = (
            log_partition
            - observed_counts @ weights
            + L2_PENALTY / 2 * weights @ weights
        )
        return (
            value,
            count_features(edge_marginals) - observed_counts + L2_PENALTY * weights,
        )

    return minimise(loss, np.zeros(len(observed_counts)), TOLERANCE).reshape(
        3, 3, num_features
    )


def _log_potentials(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.where(
        _ALLOWED_TRANSITIONS[:, :, None],
        sum(weights.take(feature_ids, axis=2) for feature_ids in features.T),
        -np.inf,
    )


def _label_node_states(forest: Forest, is_article_text: np.ndarray) -> np.ndarray:
    """Label each node's state, rooting the article at the lowest common ancestor element of its text nodes."""
    levels = forest.levels
    subtree_counts = is_article_text.astype(np.int64)
    for level in reversed(levels[1:]):
        np.add.at(subtree_counts, forest.parent[level], subtree_counts[level])
    is_common_ancestor = (
        (subtree_counts > 0)
        & (subtree_counts == subtree_counts[levels[0]][forest.page])
        & ~is_article_text
    )
    states = np.where(subtree_counts > 0, CONTENT, NOISE)
    states[forest.parent[is_common_ancestor & (forest.parent >= 0)]] = FRAME
    return states
