"""Market structure from daily returns: common factors (PCA) and peer groups (k-means)."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, greatest, least, lit, posexplode

from tapeloom.functions.geometry import (
    dot_products,
    nearest_row_index,
    squared_distances,
)
from tapeloom.operators.kmeans import fit_kmeans
from tapeloom.operators.vectors import return_vectors, sum_over_batches
from tapeloom.sources.inputs import read_bronze

FACTORS = 3
MIN_EIGENVALUE = 1e-9
CLUSTERS = 8


def market_factors(bronze: DataFrame, num_factors: int = FACTORS) -> DataFrame:
    """Compute each symbol's loading on the leading principal components of the symbols' correlation matrix.

    That matrix has a row per symbol and is never materialized. The day-by-day Gram matrix of the same vectors has the
    same eigenvalues and is bounded by the number of days. A loading is a symbol's vector times one of its eigenvectors.
    """
    vectors = return_vectors(bronze)

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), matrix])
        return (augmented.T @ augmented).ravel()

    flat_moments = sum_over_batches(vectors, compute_moments)
    moments = (
        flat_moments.reshape(math.isqrt(len(flat_moments)), -1)
        if len(flat_moments)
        else np.ones((1, 1))
    )
    num_symbols = moments[0, 0]
    vector_sum = moments[0, 1:]
    gram = moments[1:, 1:]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = [
        index
        for index in np.argsort(-eigenvalues)[:num_factors]
        if eigenvalues[index] >= MIN_EIGENVALUE
    ]
    components = eigenvectors.T[top_indices]
    components[components @ vector_sum < 0] *= -1

    loadings = vectors.select(
        "symbol", posexplode(dot_products(components)).alias("place", "loading")
    )
    explained = lit((eigenvalues[top_indices] / num_symbols).tolist()).cast(
        "array<double>"
    )[col("place")]
    loading = greatest(lit(-1.0), least(lit(1.0), "loading"))
    factor = col("place") + 1
    return loadings.select(
        "symbol",
        factor.alias("factor"),
        loading.alias("loading"),
        explained.alias("explained"),
    )


def symbol_clusters(bronze: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Return each symbol's k-means cluster, numbered by smallest symbol, and its squared distance to the centroid."""
    vectors = return_vectors(bronze)
    model = fit_kmeans(vectors, clusters)
    assignments = vectors.withColumn("place", nearest_row_index(model.anchors))
    min_symbols = dict(assignments.groupBy("place").agg(F.min("symbol")).collect())
    cluster_order = lit(sorted(min_symbols, key=min_symbols.get)).cast("array<int>")
    return assignments.select(
        "symbol",
        array_position(cluster_order, col("place")).cast("int").alias("cluster"),
        squared_distances(model.centres)[col("place")].alias("distance"),
    )


def market_factors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_factors(read_bronze(spark, data_dir))


def symbol_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return symbol_clusters(read_bronze(spark, data_dir))
