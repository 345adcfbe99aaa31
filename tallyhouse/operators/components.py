"""Connected components of an undirected graph.

Uses iterative graph contraction, following Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020). The number of iterations is logarithmic in the size of the graph, and
fully contracted components are excluded from later iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tallyhouse.functions.columns import to_column
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.workspace import materialize


def build_star_edges(
    df: DataFrame, node_col: str, key_col: str, salt_col: str
) -> DataFrame:
    """Connect each node to the minimum node with the same non-null key.

    This builds one star per key, which avoids generating all pairs.
    """
    non_null_df = df.filter(to_column(key_col).isNotNull())
    hubs = (
        non_null_df.groupBy(to_column(key_col))
        .agg(
            F.min(to_column(node_col)).alias("_hub"),
            F.max(to_column(node_col)).alias("_top"),
        )
        .filter(col("_hub") < col("_top"))
    )
    return (
        skew_join(non_null_df, hubs, [key_col], salt_col)
        .select("_hub", to_column(node_col))
        .toDF("a", "b")
    )


def with_components(
    df: DataFrame, node_col: str, edges: DataFrame, salt_col: str
) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of each row's node.

    Node IDs must be bigints, and ``edges`` must have two node ID columns.
    """
    labels = component_labels(edges).toDF(node_col, "component")
    labelled_df = skew_join(df, labels, [node_col], salt_col, "left")
    return labelled_df.withColumn(
        "component", coalesce("component", to_column(node_col))
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's representative node as ``label``."""
    edges = _deduplicate_edges(edges)
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        # The first iteration ranks by ID to contract each star to its hub. Later iterations rank
        # by hash to shorten long paths.
        leaders = materialize(
            _select_leaders(edges, step=len(leader_mappings)), "leaders"
        )
        leader_mappings.append(leaders)
        edges = _deduplicate_edges(_contract_edges(edges, leaders))

    labels = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        joined_df = skew_join(
            leaders, labels.toDF("leader", "label"), ["leader"], "node", "left"
        )
        labels = joined_df.select("node", coalesce("label", "leader"))
    return labels.toDF("node", "label")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = (
        edges.toDF("a", "b").select(least("a", "b"), greatest("a", "b")).toDF("a", "b")
    )
    return materialize(canonical_edges.filter(col("a") < col("b")).distinct(), "links")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("b", "a")).toDF("node", "other")


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Select each node's leader: the minimum, by ID or hash, of the node and its neighbours."""

    def rank(name: str) -> Column:
        return xxhash64(lit(step), name) if step else col(name)

    min_neighbours = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(min_by("other", rank("other")).alias("other"))
    )
    leader = when(rank("other") < rank("node"), col("other")).otherwise(col("node"))
    return min_neighbours.select("node", leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders."""
    endpoints = skew_join(_symmetrize_edges(edges), leaders, ["node"], "other")
    by_edge = endpoints.groupBy(least("node", "other"), greatest("node", "other"))
    return by_edge.agg(F.min("leader").alias("a"), F.max("leader").alias("b")).select(
        "a", "b"
    )
