"""Symbol co-movement reports based on the correlation of daily returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tapeloom.operators.components import connected_components
from tapeloom.operators.peers import nearest_peers
from tapeloom.operators.similarity import similar_links, similar_pairs
from tapeloom.operators.vectors import return_vectors
from tapeloom.sources.inputs import read_bronze
from tapeloom.sources.scratch import materialize

STRONG_CORRELATION = 0.8
PEERS = 5


def correlated_pairs(
    bronze: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Return all symbol pairs whose daily returns have a correlation of at least ``threshold``."""
    return similar_pairs(return_vectors(bronze), threshold)


def approx_similar_symbols(bronze: DataFrame, num_peers: int = PEERS) -> DataFrame:
    """Find each symbol's approximate nearest neighbours by similarity of daily returns."""
    return nearest_peers(return_vectors(bronze), num_peers)


def comovement_groups(
    bronze: DataFrame, threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Group strongly correlated symbols into connected components, within which signals are not independent.

    Each group is identified by its smallest symbol. ``links`` counts a symbol's direct, strongly correlated neighbours.
    """
    vectors = return_vectors(bronze)
    links = materialize(similar_links(vectors, threshold), "links")
    labels = connected_components(links.select("symbol", "root")).withColumnRenamed(
        "node", "symbol"
    )
    combined = (
        vectors.select("symbol").unionByName(links, True).unionByName(labels, True)
    )
    members = combined.groupBy("symbol").agg(
        coalesce(F.max("component"), "symbol").alias("component"),
        coalesce(F.sum("links"), lit(0)).alias("links"),
    )
    members = materialize(members, "members")
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    # Materializing both sides lets Spark split the skewed join for a very large group across tasks.
    joined = members.join(materialize(groups, "groups"), "component")
    return joined.select("symbol", "group_symbol", "group_size", "links")


def correlated_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlated_pairs(read_bronze(spark, data_dir))


def approx_similar_symbols_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_similar_symbols(read_bronze(spark, data_dir))


def comovement_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return comovement_groups(read_bronze(spark, data_dir))
