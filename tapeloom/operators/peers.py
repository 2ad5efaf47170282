"""Approximate nearest neighbour search over unit vectors.

Each vector is assigned to its nearest pivot's cell and probes a fixed number of cells; a scored pair is a candidate for
both vectors. The probe count is the smallest that reaches the target recall on a sample of symbols, whose exact
neighbours are found in one pass over all vectors. The more clustered the vectors are, the fewer pairs are scored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tapeloom.operators.cells import fit_pivots, map_tiles, map_vectors, mask_to_lists
from tapeloom.operators.cleaning import top_n_per_key
from tapeloom.operators.vectors import as_matrix, sum_over_batches
from tapeloom.settings import TILE_ROWS
from tapeloom.sources.scratch import materialize

RECALL_SAMPLE_SIZE = 512
TARGET_RECALL = 0.95


def nearest_peers(
    vectors: DataFrame, k: int, comparisons: Accumulator | None = None
) -> DataFrame:
    """Return each symbol's ``k`` approximate nearest neighbours with their exact ``correlation``.

    ``comparisons`` accumulates the number of pairs scored.
    """

    def score_tile(tile: pa.Table) -> dict:
        tile = tile.sort_by("symbol")
        matrix = as_matrix(tile["vector"])
        is_member = tile["resident"].to_numpy()
        queries = np.flatnonzero(~is_member)
        members = np.flatnonzero(is_member)
        scores = (matrix[queries] @ matrix[members].T).clip(-1, 1)
        if comparisons is not None:
            comparisons.add(scores.size)
        # Take k + 1, since a symbol may match itself.
        (query, query_match), (member, member_match) = _top_k_indices(
            scores, k + 1
        ), _top_k_indices(scores.T, k + 1)
        return {
            "symbol": tile["symbol"].take(np.append(queries[query], members[member])),
            "peer": tile["symbol"].take(
                np.append(members[query_match], queries[member_match])
            ),
            "correlation": np.append(
                scores[query, query_match], scores[member_match, member]
            ),
        }

    schema = "symbol string, peer string, correlation double"
    candidates = map_tiles(
        _tiles(_probing(vectors, k)), ["cell", "row", "column"], score_tile, schema
    )
    pairs = (
        candidates.where("symbol != peer")
        .repartition("symbol")
        .groupBy("symbol", "peer")
    )
    position = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("correlation"), "peer")
    )
    ranked = pairs.agg(F.max("correlation").alias("correlation")).withColumn(
        "position", position
    )
    return ranked.where(col("position") <= k).select(
        "symbol", "position", "peer", "correlation"
    )


def _probing(vectors: DataFrame, k: int) -> DataFrame:
    """Assign each vector its ``home`` cell and the ``cells`` to probe, always enough to contain ``k`` peers."""
    pivots = fit_pivots(vectors, math.isqrt(vectors.count()))
    sizes = sum_over_batches(
        vectors,
        lambda matrix: np.bincount(
            _compute_probe_ranks(matrix, pivots)[1], None, len(pivots)
        ),
        "long",
    )
    num_probes = _estimate_probe_count(vectors, pivots, k)

    def assign_cells(batch: pa.RecordBatch, matrix: np.ndarray) -> dict:
        nearest = np.argsort(-matrix @ pivots.T, axis=1, kind="stable")
        probe_mask = (np.arange(len(pivots)) < num_probes) | (
            sizes[nearest].cumsum(axis=1) - sizes[nearest] <= k
        )
        cells = mask_to_lists(nearest, probe_mask)
        return {
            "symbol": batch["symbol"],
            "vector": batch["vector"],
            "home": nearest[:, 0],
            "cells": cells,
        }

    schema = "symbol string, vector array<double>, home long, cells array<long>"
    return materialize(map_vectors(vectors, assign_cells, schema), "cells")


def _estimate_probe_count(vectors: DataFrame, pivots: np.ndarray, k: int) -> int:
    sample = vectors.orderBy(xxhash64("symbol")).limit(RECALL_SAMPLE_SIZE).toArrow()
    symbols = sample["symbol"].to_numpy()
    queries = as_matrix(sample["vector"])

    def score_batch(batch: pa.RecordBatch, matrix: np.ndarray) -> dict:
        scores = queries @ matrix.T
        query, peer = _top_k_indices(scores, k + 1)
        (query_ranks, query_cells), (peer_ranks, peer_cells) = _compute_probe_ranks(
            queries, pivots
        ), _compute_probe_ranks(matrix, pivots)
        probe_rank = np.minimum(
            query_ranks[query, peer_cells[peer]], peer_ranks[peer, query_cells[query]]
        )
        pair = {"symbol": symbols[query], "peer": batch["symbol"].take(peer)}
        return {**pair, "score": scores[query, peer], "turn": probe_rank}

    scored = map_vectors(
        vectors, score_batch, "symbol string, peer string, score double, turn long"
    ).where("symbol != peer")
    probe_ranks = (
        top_n_per_key(scored, ["symbol"], [desc("score"), "turn"], k)
        .toArrow()["turn"]
        .to_numpy()
    )
    return (
        int(np.quantile(probe_ranks, TARGET_RECALL, method="higher")) + 1
        if len(probe_ranks)
        else 1
    )


def _tiles(assignments: DataFrame) -> DataFrame:
    """Split each cell into bounded-size tiles, so that each pair of query and cell member appears in exactly one."""
    tile_rows = TILE_ROWS.get(assignments.sparkSession)
    queries = (
        assignments.withColumn("cell", explode("cells"))
        .drop("cells")
        .withColumn("resident", lit(False))
    )
    members = assignments.drop("cells").withColumns(
        {"cell": col("home"), "resident": lit(True)}
    )

    # One row per cell, which bounds the broadcast size.
    block_counts = queries.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("rows"),
        ceil(count_if(col("cell") == col("home")) / tile_rows).alias("columns"),
    )
    df = queries.unionByName(members).join(
        broadcast(block_counts.where("columns > 0")), "cell"
    )

    def assign_blocks(count_col: str, replicate: Column) -> Column:
        hashed_block = array(pmod(xxhash64("symbol"), col(count_col)))
        return explode(
            when(replicate, sequence(lit(0), col(count_col) - 1)).otherwise(
                hashed_block
            )
        )

    is_member = col("resident")
    return df.withColumn("row", assign_blocks("rows", is_member)).withColumn(
        "column", assign_blocks("columns", ~is_member)
    )


def _compute_probe_ranks(
    matrix: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each vector, every cell's zero-based rank in its probe order, and its nearest cell."""
    nearest = np.argsort(-matrix @ pivots.T, axis=1, kind="stable")
    return np.argsort(nearest, axis=1), nearest[:, 0]


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the ``k`` highest scores in each row."""
    effective_k = min(k, scores.shape[1])
    columns = np.argpartition(-scores, effective_k - 1, axis=1)[:, :effective_k]
    return np.repeat(np.arange(len(scores)), effective_k), columns.ravel()
