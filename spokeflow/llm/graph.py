"""Connected components labelled by their smallest node, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from spokeflow.workspace import materialize


def find_connected_components(
    edges: DataFrame, may_broadcast: bool = True
) -> DataFrame:
    """Map each ``node`` in the two-column ``edges`` to its ``component``, the smallest reachable node.

    Self-loops and edges with a null endpoint are ignored, and duplicate edges are harmless.
    Spark broadcasts the nodes if their files are small. Disable ``may_broadcast`` for highly
    compressible nodes such as URLs, where file size underestimates memory use.

    In each iteration a node's parent is the smallest of itself and its neighbours. The edge to the
    parent is redirected to the grandparent, and every other edge to the parents of its endpoints,
    until only stars remain (based on Liu and Tarjan, "Simple concurrent labeling algorithms for
    connected components", 2019). Path lengths halve with each iteration, the edge count never
    grows, and adjacency lists are never collected.
    """
    edges = _orient_edges(edges.toDF("a", "b"))
    while True:
        edges = materialize(edges, "links")
        nodes = materialize(_build_neighbourhoods(edges), "parents")
        if nodes.where(~col("is_settled")).isEmpty():
            return nodes.select("node", col("parent").alias("component"))
        nodes = nodes if may_broadcast else nodes.hint("merge")
        for endpoint in ("high", "low"):
            edges = edges.join(
                nodes.select("node", "parent").toDF(endpoint, f"{endpoint}_parent"),
                endpoint,
            )
        is_parent_edge = col("low") == col("high_parent")
        new_endpoint = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        edges = _orient_edges(
            edges.select(new_endpoint.alias("a"), col("low_parent").alias("b"))
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.where(col("a") != col("b"))
    return valid_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )


def _build_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's ``parent``, with ``is_settled`` set for star centres and leaves."""
    symmetric_edges = edges.selectExpr(
        "stack(2, high, low, low, high) AS (node, neighbour)"
    )
    min_neighbour = F.min("neighbour")
    max_neighbour = F.max("neighbour")
    return symmetric_edges.groupBy("node").agg(
        least("node", min_neighbour).alias("parent"),
        ((col("node") < min_neighbour) | (min_neighbour == max_neighbour)).alias(
            "is_settled"
        ),
    )
