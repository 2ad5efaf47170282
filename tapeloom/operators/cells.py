"""Partition unit vectors into cells around pivots and process them in tiles. Cells only affect work distribution."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapeloom.operators.kmeans import lloyd_step
from tapeloom.operators.vectors import as_matrix

MAX_CELLS = 1024
PIVOT_STEPS = 3

_ASSIGNMENT_BATCH_ROWS = 1024


def fit_pivots(vectors: DataFrame, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` unit pivots: sample distinct vectors by hash, then refine them with Lloyd iterations."""
    candidates = (
        vectors.select("vector").distinct().orderBy(xxhash64("vector"), "vector")
    )
    pivots = as_matrix(
        candidates.limit(min(max(num_cells, 1), MAX_CELLS)).toArrow()["vector"]
    )
    for _ in range(PIVOT_STEPS if len(pivots) > 1 else 0):
        (means,) = lloyd_step(vectors, pivots[None], pivots[None]).means
        norms = np.linalg.norm(means, axis=1, keepdims=True)
        pivots = np.divide(means, norms, out=pivots.copy(), where=norms > 0)
    return pivots


def map_vectors(
    df: DataFrame, func: Callable[[pa.RecordBatch, np.ndarray], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each small batch of rows and its vector matrix. It must return the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _ASSIGNMENT_BATCH_ROWS):
                batch = input_batch.slice(start, _ASSIGNMENT_BATCH_ROWS)
                yield pa.RecordBatch.from_pydict(
                    func(batch, as_matrix(batch["vector"])), arrow_schema
                )

    return df.mapInArrow(map_batches, schema)


def map_tiles(
    tiles: DataFrame, key: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each tile. It must return the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    # Tiles cost far more to compute than to shuffle, so parallelism must follow tile count rather than data size.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.repartition(num_partitions, *key)
        .groupBy(*key)
        .applyInArrow(lambda tile: pa.table(func(tile), arrow_schema), schema)
    )


def mask_to_lists(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Return the list of ``values`` selected by each row of the boolean matrix ``mask``."""
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.broadcast_to(values, mask.shape)[mask])
