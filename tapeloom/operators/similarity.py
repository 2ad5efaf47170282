"""Exact all-pairs similarity search over unit vectors. Each pair is scored at most once, and many are pruned.

Each vector is assigned to its nearest pivot's cell. The distance between vectors in different cells is at least the sum
of their margins (distances to the boundary between the cells), so pairs whose sum exceeds the search radius are pruned.
Each pair of cells is compared once, split into bounded-size tiles so that a large cell is spread over many tasks.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from tapeloom.operators.cells import fit_pivots, map_tiles, map_vectors, mask_to_lists
from tapeloom.operators.vectors import as_matrix
from tapeloom.settings import TILE_ROWS
from tapeloom.sources.scratch import materialize

_TOLERANCE = 1e-6

# Builds the output columns from a tile's symbols, a (2, n) array of its similar pairs' indices, and their scores.
ResultBuilder = Callable[[pa.ChunkedArray, np.ndarray, np.ndarray], dict]


def similar_pairs(
    vectors: DataFrame, threshold: float, comparisons: Accumulator | None = None
) -> DataFrame:
    """Return every pair with a ``correlation`` of at least ``threshold`` exactly once, smaller symbol first.

    ``comparisons`` accumulates the number of pairs scored.
    """

    def build_pairs(
        symbols: pa.ChunkedArray, edges: np.ndarray, scores: np.ndarray
    ) -> dict:
        return {
            "one": symbols.take(edges[0]),
            "other": symbols.take(edges[1]),
            "correlation": scores,
        }

    pairs = _search(
        vectors,
        threshold,
        build_pairs,
        "one string, other string, correlation double",
        comparisons,
    )
    return pairs.selectExpr(
        "least(one, other) AS symbol_a",
        "greatest(one, other) AS symbol_b",
        "correlation",
    )


def similar_links(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the ``similar_pairs`` graph as per-tile connected components, linear in tile size even for dense graphs.

    Emits one row per tile and linked symbol, with its degree (``links``) and component's smallest symbol (``root``).
    """

    def find_components(
        symbols: pa.ChunkedArray, edges: np.ndarray, _scores: np.ndarray
    ) -> dict:
        sorted_symbols, ranks = np.unique(symbols.to_numpy(), return_inverse=True)
        edges = ranks[edges]
        roots = np.arange(len(sorted_symbols))
        while (roots[edges[0]] != roots[edges[1]]).any():
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            roots = roots[roots]
        nodes, degrees = np.unique(edges, return_counts=True)
        return {
            "symbol": sorted_symbols[nodes],
            "root": sorted_symbols[roots[nodes]],
            "links": degrees,
        }

    return _search(
        vectors, threshold, find_components, "symbol string, root string, links long"
    )


def _search(
    vectors: DataFrame,
    threshold: float,
    build_result: ResultBuilder,
    schema: str,
    comparisons: Accumulator | None = None,
) -> DataFrame:
    radius = math.sqrt(2 - 2 * threshold) + _TOLERANCE

    def score_tile(tile: pa.Table) -> dict:
        tile = tile.sort_by(
            [("block", "ascending"), ("margin", "ascending"), ("symbol", "ascending")]
        )
        block, low, high, margins = (
            tile[name].to_numpy() for name in ("block", "low", "high", "margin")
        )
        matrix = as_matrix(tile["vector"])
        high_start = np.searchsorted(block, high[0])
        edges = [np.empty((2, 0), np.int64)]
        scores = [np.empty(0)]
        for i in np.flatnonzero(block == low):
            start = max(high_start, i + 1)
            end = high_start + np.searchsorted(
                margins[high_start:], radius - margins[i], "right"
            )
            row_scores = matrix[start:end] @ matrix[i]
            if comparisons is not None:
                comparisons.add(len(row_scores))
            if len(matches := np.flatnonzero(row_scores >= threshold)):
                edges.append(np.stack([np.full(len(matches), i), start + matches]))
                scores.append(row_scores[matches].clip(max=1))
        return build_result(tile["symbol"], np.hstack(edges), np.concatenate(scores))

    return map_tiles(_tiles(vectors, radius), ["low", "high"], score_tile, schema)


def _tiles(vectors: DataFrame, radius: float) -> DataFrame:
    """Replicate each vector to every tile pairing its ``block`` with a block of a cell bordering within ``radius``."""
    tile_rows = TILE_ROWS.get(vectors.sparkSession)
    num_vectors = vectors.count()
    pivots = fit_pivots(
        vectors, max(math.isqrt(num_vectors) // 4, num_vectors // tile_rows)
    )
    pivot_distances = np.maximum(
        [np.linalg.norm(pivots - pivot, axis=1) for pivot in pivots], _TOLERANCE
    )

    def assign_cells(batch: pa.RecordBatch, matrix: np.ndarray) -> dict:
        similarities = matrix @ pivots.T
        home_cell = similarities.argmax(axis=1)
        margins = (
            similarities.max(axis=1, keepdims=True) - similarities
        ) / pivot_distances[home_cell]
        in_radius = margins <= radius
        nearby = {
            "cell": mask_to_lists(np.arange(len(pivots)), in_radius),
            "margin": mask_to_lists(margins, in_radius),
        }
        return {
            "symbol": batch["symbol"],
            "vector": batch["vector"],
            "home": home_cell,
            **nearby,
        }

    schema = "symbol string, vector array<double>, home long, cell array<long>, margin array<double>"
    assignments = materialize(map_vectors(vectors, assign_cells, schema), "cells")
    exploded = assignments.select(
        "symbol", "vector", "home", inline(arrays_zip("cell", "margin"))
    )

    # One row per pair of cells, which bounds the broadcast size.
    block_counts = exploded.groupBy("home", "cell").agg(
        ceil(count("*") / tile_rows).alias("blocks")
    )
    cell_pairs = block_counts.join(
        block_counts.toDF("cell", "home", "opposite_blocks"), ["home", "cell"]
    )
    paired_block = shiftleft("cell", 32) + col("opposite")
    return (
        exploded.join(broadcast(cell_pairs), ["home", "cell"])
        .withColumn(
            "block", shiftleft("home", 32) + pmod(xxhash64("symbol"), col("blocks"))
        )
        .withColumn("opposite", explode(sequence(lit(0), col("opposite_blocks") - 1)))
        .withColumns(
            {
                "low": least("block", paired_block),
                "high": greatest("block", paired_block),
            }
        )
        .select("low", "high", "block", "margin", "symbol", "vector")
    )
