"""K-means that is independent of input order and partitioning, and never returns an empty cluster.

MLlib's k-means guarantees neither. Here k-means++ seeds are sampled from all points by hash, and Lloyd iterations run
over all points with fixed-point sums. Several trials share each pass, and the one with the lowest inertia is selected.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tapeloom.functions.geometry import squared_distances
from tapeloom.operators.vectors import as_matrix, sum_over_batches

# The fit has converged once at most this fraction of the points would change cluster.
CONVERGENCE_FRACTION = 0.005

_FIXED_POINT = 2.0**28
# Vectors within this squared distance differ only by rounding error, e.g. those of two proportional price series.
_DISTANCE_EPSILON = 1e-12


class Clustering(NamedTuple):
    """Fitted clusters. Points are assigned to the nearest of ``anchors``; ``centres`` are the resulting means."""

    anchors: np.ndarray
    centres: np.ndarray


class LloydStepResult(NamedTuple):
    """Cluster sizes, cluster means and the number of reassigned points for each trial."""

    sizes: np.ndarray
    means: np.ndarray
    moved: np.ndarray


def fit_kmeans(points: DataFrame, clusters: int, num_trials: int = 16) -> Clustering:
    """Cluster materialized ``points`` by ``vector``. Given too few distinct vectors, each forms its own cluster."""
    seeds: list[np.ndarray] = []
    while (
        len(seeds) < clusters
        and len(sampled := _sample_seeds(points, seeds, num_trials)) == num_trials
    ):
        seeds.append(sampled)
    if not seeds:
        return Clustering(np.empty((0, 0)), np.empty((0, 0)))

    model = None
    anchors = _best_trial(points, np.stack(seeds, axis=1))
    while True:
        (sizes,), (means,), (moved,) = lloyd_step(
            points, anchors[None], (model.anchors if model else anchors)[None]
        )
        if model and moved <= CONVERGENCE_FRACTION * sizes.sum():
            return model
        if sizes.all():
            model, anchors = Clustering(anchors, means), means
        else:
            model = None
            anchors = _reseed(points, anchors, empty=int(sizes.argmin()))


def lloyd_step(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> LloydStepResult:
    """Run one Lloyd iteration for all trials in one pass. Centre arrays have shape (trials, clusters, dimensions)."""
    num_trials, k, num_dims = centres.shape

    def compute_trial_stats(
        vectors: np.ndarray, current: np.ndarray, previous: np.ndarray
    ) -> np.ndarray:
        labels = _assign_clusters(vectors, current)
        sums = np.zeros(current.shape, np.int64)
        np.add.at(sums, labels, np.rint(vectors * _FIXED_POINT).astype(np.int64))
        moved = np.count_nonzero(labels != _assign_clusters(vectors, previous))
        return np.concatenate([[moved], np.bincount(labels, minlength=k), sums.ravel()])

    def compute_batch_stats(vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                compute_trial_stats(vectors, *trial)
                for trial in zip(centres, previous_centres)
            ]
        )

    totals = sum_over_batches(points, compute_batch_stats, "long").reshape(
        num_trials, -1
    )
    sizes = totals[:, 1 : 1 + k]
    sums = totals[:, 1 + k :].reshape(num_trials, k, num_dims)
    means = np.where(
        sizes[..., None] > 0,
        sums / _FIXED_POINT / np.maximum(sizes, 1)[..., None],
        centres,
    )
    return LloydStepResult(sizes, means, totals[:, 0])


def _assign_clusters(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _sample_seeds(
    points: DataFrame, seeds: list[np.ndarray], num_trials: int
) -> np.ndarray:
    """Sample one point per trial, if any remain, weighted by squared distance to that trial's nearest seed.

    Selects the point with the highest priority: its weight divided by exponential noise derived from the point's hash.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            distances = [
                [((vectors - centre) ** 2).sum(axis=1) for centre in seed]
                for seed in seeds
            ]
            weights = np.min(distances, axis=0) if seeds else 1.0
            priorities = (
                np.where(weights < _DISTANCE_EPSILON, 0, weights)
                / as_matrix(batch["lots"]).T
            )
            candidates = batch["vector"].take(priorities.argmax(axis=1))
            yield pa.record_batch(
                {
                    "trial": np.arange(num_trials),
                    "bid": priorities.max(axis=1),
                    "vector": candidates,
                }
            )

    hashes = (
        xxhash64("vector", lit(trial), lit(len(seeds))) for trial in range(num_trials)
    )
    noise = array(
        *(-log((shiftrightunsigned(value, 12) + 0.5) / 2**52) for value in hashes)
    )
    df = points.select("vector", noise.alias("lots")).mapInArrow(
        sample, "trial long, bid double, vector array<double>"
    )
    selected = (
        df.where("bid > 0")
        .groupBy("trial")
        .agg(F.max(struct("bid", "vector"))["vector"].alias("vector"))
    )
    return as_matrix(selected.toArrow().sort_by("trial")["vector"])


def _best_trial(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run all trials to convergence and return the means with the lowest inertia.

    Minimising inertia is equivalent to maximising the size-weighted sum of the means' squared norms.
    """
    step = lloyd_step(points, centres, centres)
    converged = np.zeros(len(centres), bool)
    while not converged.all():
        centres, step = step.means, lloyd_step(points, step.means, centres)
        converged |= step.moved <= CONVERGENCE_FRACTION * step.sizes.sum(axis=1)
    return step.means[(step.sizes * (step.means**2).sum(axis=2)).sum(axis=1).argmax()]


def _reseed(points: DataFrame, centres: np.ndarray, empty: int) -> np.ndarray:
    """Replace the centre of an empty cluster with the point farthest from its nearest centre."""
    farthest = points.orderBy(
        array_min(squared_distances(centres)).desc(), "vector"
    ).first()
    return np.vstack([np.delete(centres, empty, axis=0), farthest.vector])
