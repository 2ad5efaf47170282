"""Approximate maximum inner product search using an inverted file (IVF) index and an adaptive dimension scan.

Centroids and the number of lists to probe are fitted on a sample of at most ``sample_rows`` vectors; every row is
indexed. The inverted lists are concatenated and split into segments of bounded size, so a large list spans several.
Each task searches one segment for a bounded block of the queries that probe it, and returns only their top k. A query
first searches the segments of its nearest list; its k-th best score there is the threshold for the other segments.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    try_divide,
    xxhash64,
)

from tapeloom.llm.batches import to_list_array, lengths_to_offsets, flatten_list_array
from tapeloom.llm.corpus import hash_sample
from tapeloom.llm.dimension_scan import TopKScanner, Vectors
from tapeloom.operators.skew import broadcast_if_small
from tapeloom.sources.scratch import materialize

SAMPLE_ROWS = 32_768
SAMPLE_ROWS_PER_LIST = 32
TUNING_QUERIES = 256
KMEANS_ITERATIONS = 10

# Approximate per-task limits on the number of values held for indexed vectors, and for queries plus their results.
# Each query is shuffled once per segment and each segment once per block of queries, so both should be large.
SEGMENT_VALUES = 2**23
BLOCK_VALUES = 2**23

# Below that limit, an index with n * n times this many components is split into n segments to increase parallelism.
SPLIT_VALUES = 2**18

_VALUES_PER_BATCH = 2**20
_MATCHES_DDL = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``rows`` holds each ``vec_id`` with its ``vector`` and assigned inverted ``list``."""

    rows: DataFrame
    rotation: np.ndarray
    centres: np.ndarray
    list_sizes: np.ndarray
    probes: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        probes: int | None = None,
        confidence: float = 3.0,
        segment_values: int = SEGMENT_VALUES,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Queries have the same schema and validation rules as the indexed table. A query never matches the row with its
        own id, and matches all others if there are at most ``k``. Ties are broken by the smaller ``vec_id``.
        """
        num_rows = max(int(self.list_sizes.sum()), 1)
        num_values = num_rows * len(self.rotation)
        segment_rows = math.ceil(
            num_rows
            / math.ceil(
                max(num_values / segment_values, math.sqrt(num_values / SPLIT_VALUES))
            )
        )
        probe_plan = materialize(
            self._probing(queries, k, probes or self.probes, segment_rows), "probes"
        )

        def search_segments(planned_queries: DataFrame, segments_col: str) -> DataFrame:
            query_segments = planned_queries.select(
                "vec_id",
                "vector",
                "lists",
                "floor",
                explode(segments_col).alias("segment"),
            )
            return self._matches(query_segments, k, confidence, segment_rows)

        near_matches = materialize(
            _select_top_k(
                search_segments(probe_plan.withColumn("floor", lit(-math.inf)), "near"),
                k,
            ),
            "near",
        )
        thresholds = near_matches.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        return _select_top_k(
            near_matches.drop("rank").unionByName(
                search_segments(probe_plan.join(thresholds, "vec_id", "left"), "far")
            ),
            k,
        )

    def recall(self, queries: DataFrame, k: int) -> float:
        """Return the recall@k of ``search`` against an exact search of every list with no probabilistic pruning."""
        join_keys = ["query_id", "vec_id"]
        ground_truth = self.search(
            queries, k, probes=len(self.centres), confidence=math.inf
        ).select(*join_keys)
        joined = ground_truth.join(self.search(queries, k), join_keys, "left")
        return joined.agg(
            coalesce(try_divide(F.count("rank"), F.count("*")), lit(1.0))
        ).first()[0]

    def _matches(
        self, query_segments: DataFrame, k: int, confidence: float, segment_rows: int
    ) -> DataFrame:
        """Return up to ``k`` matches per query and ``segment``, scoring at least the query's ``floor`` if it is set."""
        rotation, sizes = self.rotation, self.list_sizes
        position = lit(lengths_to_offsets(sizes))[col("list")] + pmod(
            xxhash64("vec_id"), lit(sizes)[col("list")]
        )
        num_blocks = ceil(F.count("*") * (len(rotation) + k) / BLOCK_VALUES)
        block_counts = broadcast_if_small(
            materialize(
                query_segments.groupBy("segment").agg(num_blocks.alias("blocks")),
                "demand",
            )
        )
        query_blocks = query_segments.join(block_counts, "segment").withColumn(
            "block", pmod(xxhash64("vec_id"), col("blocks"))
        )
        segments = self.rows.withColumn("segment", floor(position / segment_rows)).join(
            block_counts, "segment"
        )
        segments = segments.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )

        left, right = (
            df.drop("blocks").groupBy("segment", "block")
            for df in (query_blocks, segments)
        )
        return left.cogroup(right).applyInArrow(
            lambda block, segment: _search_segment(
                block, segment, rotation, k, confidence
            ),
            _MATCHES_DDL,
        )

    def _probing(
        self, queries: DataFrame, k: int, probes: int, segment_rows: int
    ) -> DataFrame:
        """Add a ``lists`` bitmap of each query's ``probes`` nearest lists, or more if needed to return ``k`` rows.

        ``near`` holds the segments of the nearest list, and ``far`` the remaining segments to probe.
        """
        rotation = self.rotation
        centroids = self.centres
        sizes = self.list_sizes
        offsets = lengths_to_offsets(self.list_sizes)
        segment_starts = np.arange(0, offsets[-1], segment_rows)
        overlaps = np.maximum(offsets[:-1, None], segment_starts) < np.minimum(
            offsets[1:, None], segment_starts + segment_rows
        )
        chunk_rows = _VALUES_PER_BATCH // sum(overlaps.shape) + 1

        def assign_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(start, chunk_rows)
                for batch in batches
                for start in range(0, len(batch), chunk_rows)
            )
            for batch in chunks:
                nearest = np.argsort(
                    -_normalize_and_rotate(batch, rotation) @ centroids.T,
                    axis=1,
                    kind="stable",
                )
                rows_before = np.cumsum(sizes[nearest], axis=1) - sizes[nearest]
                selected = (
                    (np.arange(len(centroids)) < probes) | (rows_before <= k)
                ) & (sizes[nearest] > 0)
                list_mask = np.zeros_like(selected)
                np.put_along_axis(list_mask, nearest, selected, axis=1)
                bitmaps = np.packbits(list_mask, axis=1, bitorder="little").view(
                    np.int8
                )
                batch = batch.append_column(
                    "lists",
                    to_list_array(
                        bitmaps.ravel(), np.full(len(batch), bitmaps.shape[1])
                    ),
                )
                near_mask = overlaps[
                    nearest[np.arange(len(batch)), selected.argmax(axis=1)]
                ]
                for name, segment_mask in ("near", near_mask), (
                    "far",
                    (list_mask.astype(np.float32) @ overlaps > 0) & ~near_mask,
                ):
                    batch = batch.append_column(
                        name,
                        to_list_array(
                            np.nonzero(segment_mask)[1], segment_mask.sum(axis=1)
                        ),
                    )
                yield batch

        valid_queries = _deduplicate_vectors(
            _filter_valid_vectors(queries), len(rotation)
        )
        return valid_queries.mapInArrow(
            assign_probes,
            _extend_vector_ddl(
                valid_queries, "lists array<byte>, near array<long>, far array<long>"
            ),
        )


def build_index(
    vectors: DataFrame,
    k: int = 20,
    target_recall: float = 0.96,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index the ``embedding`` of each ``vec_id``, tuned for a recall@k of about ``target_recall``.

    A row is dropped if its id or vector is null, if the vector is zero or has a null or non-finite component, or if
    its length is not the most common one. Rows are deduplicated by id, keeping the greatest vector. Other columns
    are ignored, and an index built from an empty table returns no matches.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    deduplicated = _deduplicate_vectors(valid_vectors, dimensions)

    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    )[0]
    sampled_vectors = hash_sample(deduplicated, count, sample_rows, "vec_id", lit(seed))
    sample = _to_matrix(sampled_vectors.toArrow()["vector"], dimensions) @ rotation
    training, tuning = sample[::2], sample[1::2]
    centroids = _fit_centroids(
        _l2_normalize(training),
        min(math.isqrt(count), len(training) // SAMPLE_ROWS_PER_LIST),
    )

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids = (_normalize_and_rotate(batch, rotation) @ centroids.T).argmax(
                axis=1
            )
            yield batch.append_column("list", pa.array(list_ids, pa.int32()))

    indexed = materialize(
        deduplicated.mapInArrow(
            assign_lists, _extend_vector_ddl(deduplicated, "list int")
        ),
        "vectors",
    )
    sizes = dict(indexed.groupBy("list").count().collect())
    list_sizes = np.array([sizes.get(list_id, 0) for list_id in range(len(centroids))])
    return VectorIndex(
        indexed,
        rotation,
        centroids,
        list_sizes,
        _estimate_num_probes(tuning, centroids, k, target_recall),
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Keep finite, non-zero vectors with an id. Single precision is shuffled as is; tasks upcast for exact scores."""
    vector_type = (
        "array<float>"
        if rows.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    vectors = rows.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type).alias("vector")
    )
    return vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    return (
        vectors.where(size("vector") == dimensions)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )


def _extend_vector_ddl(rows: DataFrame, extra_columns: str) -> str:
    return f"vec_id long, vector {dict(rows.dtypes)['vector']}, {extra_columns}"


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _fit_centroids(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Run spherical k-means, initialized from the first rows of a randomly ordered sample."""
    if count < 2:
        return np.zeros((1, unit_vectors.shape[1]))
    centroids = unit_vectors[:count]
    for _ in range(KMEANS_ITERATIONS):
        sums = 1e-6 * centroids
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = _l2_normalize(sums)
    return centroids


def _estimate_num_probes(
    vectors: np.ndarray, centroids: np.ndarray, k: int, target_recall: float
) -> int:
    """Estimate how many lists to probe to reach ``target_recall``, using vectors held out from centroid fitting.

    Neighbours within a sample are farther apart than in the full table, so this tends to overestimate.
    """
    if len(vectors) <= k + 1:
        return len(centroids)
    queries = vectors[:TUNING_QUERIES]
    scores = queries @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    neighbour_lists = (vectors @ centroids.T).argmax(axis=1)[
        np.argpartition(-scores, k, axis=1)[:, :k]
    ]
    probe_ranks = np.take_along_axis(
        np.argsort(np.argsort(-queries @ centroids.T, axis=1), axis=1),
        neighbour_lists,
        axis=1,
    )
    return int(np.quantile(probe_ranks, target_recall, method="higher")) + 1


def _search_segment(
    block: pa.Table, segment: pa.Table, rotation: np.ndarray, k: int, confidence: float
) -> pa.Table:
    if not len(block) or not len(segment):
        return pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    block = block.sort_by("vec_id")
    thresholds = block["floor"].fill_null(-math.inf).to_numpy()
    scanner = TopKScanner(
        _table_to_vectors(block, rotation),
        _table_to_vectors(segment, rotation),
        k,
        confidence,
        thresholds,
    )
    probe_bitmaps = _to_matrix(block["lists"], len(block["lists"][0]))
    list_ids = segment["list"].to_numpy()
    for list_id in np.unique(list_ids):
        scanner.scan_list(
            np.flatnonzero(probe_bitmaps[:, list_id // 8] >> (list_id % 8) & 1),
            np.flatnonzero(list_ids == list_id),
        )
    query_idx, match_idx = np.nonzero(scanner.scores > -np.inf)
    matches = {
        "query_id": scanner.queries.ids[query_idx],
        "vec_id": scanner.ids[query_idx, match_idx],
        "score": scanner.scores[query_idx, match_idx],
    }
    return pa.table(matches)


def _normalize_and_rotate(batch: pa.RecordBatch, rotation: np.ndarray) -> np.ndarray:
    return (
        _l2_normalize(_to_matrix(batch["vector"], len(rotation)).astype(float))
        @ rotation
    )


def _table_to_vectors(table: pa.Table, rotation: np.ndarray) -> Vectors:
    batches = table.to_batches(_VALUES_PER_BATCH // len(rotation) + 1)
    rotated = np.concatenate(
        [_normalize_and_rotate(batch, rotation).astype(np.float32) for batch in batches]
    )
    return Vectors.of(
        table["vec_id"].to_numpy(), _to_matrix(table["vector"], len(rotation)), rotated
    )


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return flatten_list_array(list_array)[0].reshape(-1, dimensions)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
