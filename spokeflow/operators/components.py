"""Connected components of an undirected graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from spokeflow.operators.lookup import Lookup
from spokeflow.workspace import checkpoint


def with_connected_component(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, an arbitrary label that identifies each node's connected component.

    ``edges`` has two columns of node IDs. The graph is contracted until no edges remain: every
    node merges into the node with the lowest hash among itself and its neighbours. Rehashing on
    each iteration contracts even a long chain in a logarithmic number of iterations (Bögeholz,
    Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    labelled_nodes = nodes.withColumn("component", col(node_col))
    edges = edges.toDF("a", "b")
    for iteration in count():
        edges = checkpoint(_deduplicate_edges(edges))
        if edges.isEmpty():
            return labelled_nodes
        representatives = Lookup(_select_representatives(edges, iteration), ["_node"])
        labelled_nodes = _relabel_nodes(labelled_nodes, "component", representatives)
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", representatives), "b", representatives
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return canonical_edges.where(col("a") != col("b")).distinct()


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    hash_a, hash_b = (xxhash64(lit(iteration), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("_node"),
        when(hash_a < hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("_node").agg(min_by("offer", "hash").alias("_leader"))


def _relabel_nodes(df: DataFrame, node_col: str, representatives: Lookup) -> DataFrame:
    """Replace nodes with their representatives. Unmatched nodes already label a final component."""
    joined_df = representatives.attach(df.withColumn("_node", col(node_col)), "left")
    return joined_df.withColumn(node_col, coalesce("_leader", node_col)).drop(
        "_node", "_leader"
    )
