"""Connected components of a graph stored as an edge list.

Edges are rewired by alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) until every node points to the smallest node in its
component. This converges in a logarithmic number of steps, even for a single long path. An edge
always points from a ``node`` to a ``root`` that sorts before it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextpick.kernels.components import contract_links
from nextpick.operators.skew import skew_join
from nextpick.runtime import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` must have two non-null columns of the same sortable type. Roots get no output row.
    """
    edges = _contract_edges(pairs.toDF("node", "root"))
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(materialize(_large_star(edges))))
    return edges.distinct()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Compress paths within each partition to save iterations and remove redundant edges."""
    return materialize(
        edges.hint("rebalance", "node").mapInArrow(contract_links, edges.schema)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its destination points to, if any."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "first")
    joined = skew_join(edges, min_neighbors, "root", "left")
    return joined.select("node", F.coalesce("first", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("first"))
    joined = skew_join(edges, min_neighbors, "node").filter(
        F.col("root") != F.col("first")
    )
    return (
        min_neighbors.union(joined.select("root", "first"))
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple roots, or both incoming and outgoing edges."""
    roots_by_node = edges.union(edges.select("root", "root")).groupBy("node")
    return (
        roots_by_node.agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )
