"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from tapeloom.operators.skew import join_salted
from tapeloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the two-column ``edges`` with its connected ``component``.

    Each iteration merges every node into the minimum of itself and its neighbours, contracting the graph until no edges
    remain. Alternate iterations order the nodes by a reseeded hash, so even a long chain needs only O(log n) of them.
    Each iteration is materialized to avoid recomputation after executor loss, and joins are salted for hub nodes.
    """
    remaining_edges = _symmetrize_edges(edges.toDF("node", "neighbour"))
    mappings = []
    for iteration in itertools.count():
        sort_key = xxhash64(lit(iteration), "neighbour") if iteration % 2 else lit(0)
        candidates = remaining_edges.select(
            "node", explode(array("node", "neighbour")).alias("neighbour")
        )
        representative = F.min(struct(sort_key, "neighbour"))["neighbour"].alias(
            "component"
        )
        mapping = materialize(candidates.groupBy("node").agg(representative), "merges")
        mappings.append(mapping)
        # Each edge exists in both directions, so relabelling and reversing it twice relabels both endpoints.
        for edge_filter in (lit(True), col("node") != col("neighbour")):
            relabelled = join_salted(
                remaining_edges, mapping, "node", spread="neighbour"
            )
            reversed_edges = relabelled.select(
                col("neighbour").alias("node"), col("component").alias("neighbour")
            )
            remaining_edges = materialize(
                reversed_edges.where(edge_filter).distinct(), "edges"
            )
        if remaining_edges.isEmpty():
            break

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        joined = join_salted(
            previous_mapping,
            labels.toDF("component", "final"),
            "component",
            "node",
            "left",
        )
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
