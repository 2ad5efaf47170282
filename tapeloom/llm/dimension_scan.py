"""Per-task top-k search with adaptive dimension sampling (after Gao and Long, 2023).

After a random rotation, the first ``d`` of ``D`` dimensions hold a Beta(d/2, (D-d)/2) share of any squared distance.
Candidates are therefore read one block of dimensions at a time, and pruned as soon as their partial distance makes
them unlikely to enter the query's current top k. Inner product search reduces to distances between unit vectors:
``q.x >= t`` if and only if the squared distance of the unit vectors is at most ``2 - 2t / (|q||x|)``.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_DIMENSIONS = 16

# Candidates per tile. Scanning in tiles lets the pruning bounds tighten even within a long list.
TILE_ROWS = 256

# Queries per tile, chosen to keep their distances in the CPU cache.
TILE_QUERIES = 384

# While more than this fraction of a tile's pairs is unpruned, a dense matrix product is cheaper than gathering them.
DENSITY_THRESHOLD = 0.01

# Approximate number of vector components per batch when computing exact scores.
EXACT_VALUES = 2**16

# Allows for rounding error in unit vectors stored in single precision.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Vectors:
    """Original ``values`` by row, and their rotated unit vectors as ``blocks[block, row, dimension]``."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray, rotated: np.ndarray) -> "Vectors":
        padded = np.pad(
            rotated.astype(np.float32, copy=False),
            ((0, 0), (0, -rotated.shape[1] % BLOCK_DIMENSIONS)),
        )
        blocks = padded.reshape(len(ids), -1, BLOCK_DIMENSIONS).transpose(1, 0, 2)
        return cls(
            ids,
            values,
            np.sqrt(np.einsum("ij,ij->i", values, values, dtype=float)),
            blocks,
        )


class TopKScanner:
    """Tracks the top ``k`` candidates for each query. ``confidence`` is the pruning bound in standard deviations.

    ``min_scores`` are scores already reached by ``k`` candidates elsewhere, so anything below them can be skipped.
    """

    def __init__(
        self,
        queries: Vectors,
        candidates: Vectors,
        k: int,
        confidence: float,
        min_scores: np.ndarray | float = -np.inf,
    ):
        self.queries = queries
        self.candidates = candidates
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.blocks_read = 0
        self._floors = np.full(len(queries.ids), min_scores, float)
        dimensions = queries.values.shape[1]
        fraction = np.minimum(
            np.arange(1, len(queries.blocks) + 1) * BLOCK_DIMENSIONS / dimensions, 1
        )
        std_dev = np.sqrt(2 * fraction[:-1] * (1 - fraction[:-1]) / (dimensions + 2))
        self._share_steps = np.diff(
            np.minimum(fraction[:-1] + confidence * std_dev, 1), prepend=0, append=1
        )

    def scan_list(self, query_rows: np.ndarray, rows: np.ndarray) -> None:
        """Scan the candidates at ``rows`` for the queries at ``query_rows``, in descending order of candidate norm."""
        rows = rows[
            np.lexsort((self.candidates.ids[rows], -self.candidates.norms[rows]))
        ]
        blocks = self.candidates.blocks[:, rows]
        squared_norms = np.vecdot(blocks, blocks)
        right = np.dstack((blocks, squared_norms, np.ones_like(squared_norms)))
        for start in range(0, len(query_rows), TILE_QUERIES):
            self._scan_strips(query_rows[start : start + TILE_QUERIES], rows, right)

    def _scan_strips(
        self, query_rows: np.ndarray, rows: np.ndarray, right: np.ndarray
    ) -> None:
        """Scan the candidates tile by tile for one batch of queries.

        Both matrices have two extra columns, so that a block's product equals its squared distance minus its share
        of the radius.
        """
        blocks = self.queries.blocks[:, query_rows]
        squared_norms = np.vecdot(blocks, blocks)
        left = np.dstack((-2 * blocks, np.ones_like(squared_norms), squared_norms))
        pending, n_pending = [], 0
        for start in range(0, len(rows), TILE_ROWS):
            tile = slice(start, start + TILE_ROWS)
            left[:, :, -1] = squared_norms - self._share_steps[:, None] * self._radius(
                query_rows, rows[tile]
            )
            query_idx, candidate_idx = self._survivors(left, right[:, tile])
            pending.append((query_rows[query_idx], rows[tile][candidate_idx]))
            n_pending += len(query_idx)
            if 4 * n_pending >= len(query_rows) * self.scores.shape[1] or (
                n_pending and tile.stop >= len(rows)
            ):
                self._admit(*np.hstack(pending))
                pending, n_pending = [], 0

    def _radius(self, query_rows: np.ndarray, tile_rows: np.ndarray) -> np.ndarray:
        """Return the largest squared distance at which any row of the tile can reach each query's minimum score.

        The result is always finite.
        """
        bound = self._floors[query_rows] / self.queries.norms[query_rows]
        cosine = np.minimum(
            bound / self.candidates.norms[tile_rows[0]],
            bound / self.candidates.norms[tile_rows[-1]],
        )
        return 2 - 2 * cosine.clip(-1e30, 2)

    def _survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of pairs whose partial distance never exceeds the pruning bound."""
        excess, next_block = left[0] @ right[0].T, 1
        active = excess <= TOLERANCE
        self.blocks_read += excess.size
        while (
            next_block < len(left)
            and (n_active := np.count_nonzero(active)) > DENSITY_THRESHOLD * excess.size
        ):
            excess += left[next_block] @ right[next_block].T
            active &= excess <= TOLERANCE
            self.blocks_read += n_active
            next_block += 1
        query_idx, candidate_idx = np.divmod(np.flatnonzero(active), excess.shape[1])
        excess = excess[query_idx, candidate_idx]
        for block in range(next_block, len(left)):
            excess += np.einsum(
                "ij,ij->i",
                left[block].take(query_idx, axis=0),
                right[block].take(candidate_idx, axis=0),
            )
            self.blocks_read += len(query_idx)
            active = np.flatnonzero(excess <= TOLERANCE)
            query_idx = query_idx[active]
            candidate_idx = candidate_idx[active]
            excess = excess[active]
        return query_idx, candidate_idx

    def _exact(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        """Compute the inner products of the given pairs in double precision, summing in dimension order."""
        scores = np.zeros(len(query_idx))
        batch_size = EXACT_VALUES // self.queries.values.shape[1] + 1
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            left = self.queries.values[query_idx[batch]]
            right = self.candidates.values[candidate_idx[batch]]
            scores[batch] += np.multiply(left, right, dtype=float).cumsum(axis=1)[:, -1]
        return scores

    def _admit(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> None:
        """Compute exact scores for the given pairs and merge them into each query's top k."""
        exact_scores = self._exact(query_idx, candidate_idx)
        candidate_ids = self.candidates.ids[candidate_idx]
        eligible = (exact_scores >= self._floors[query_idx]) & (
            candidate_ids != self.queries.ids[query_idx]
        )
        affected = np.unique(query_idx[eligible])
        k = self.scores.shape[1]
        query_rows = np.concatenate((np.repeat(affected, k), query_idx[eligible]))
        scores = np.concatenate((self.scores[affected].ravel(), exact_scores[eligible]))
        ids = np.concatenate((self.ids[affected].ravel(), candidate_ids[eligible]))
        order = np.lexsort((ids, -scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_k], ids[top_k]
        self._floors[affected] = np.maximum(
            self._floors[affected], self.scores[affected, -1]
        )
