"""Dot products and distances between the ``vector`` column and the rows of a small matrix, such as centroids."""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_min,
    from_json,
    lit,
    struct,
    transform,
    zip_with,
)


def dot_products(matrix: np.ndarray) -> Column:
    return _sum_terms_per_row(matrix, lambda x, y: x * y)


def squared_distances(matrix: np.ndarray) -> Column:
    return _sum_terms_per_row(matrix, lambda x, y: (x - y) * (x - y))


def nearest_row_index(matrix: np.ndarray) -> Column:
    """Return the zero-based index of the nearest matrix row, breaking ties by lowest index."""
    candidates = transform(
        squared_distances(matrix),
        lambda distance, i: struct(distance, i.alias("place")),
    )
    return array_min(candidates)["place"]


def _sum_terms_per_row(
    matrix: np.ndarray, term: Callable[[Column, Column], Column]
) -> Column:
    """Sum the element-wise ``term`` per matrix row. The matrix is a JSON string that Spark constant-folds."""
    rows = from_json(lit(json.dumps(matrix.tolist())), "array<array<double>>")
    return transform(
        rows,
        lambda row: aggregate(
            zip_with("vector", row, term), lit(0.0), lambda a, b: a + b
        ),
    )
