"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from revtide.joins import balanced_join
from revtide.llm.tables import Materializer


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return ``(node, root)`` pairs that map each non-root node to its root, the smallest node in its component.

    ``edges`` has the same columns, with ``root < node``. Large-star and small-star steps alternate until the graph is
    a star forest (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). No step increases the edge
    count, and a node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    edges = materializer(edges.distinct())
    while not _is_star_forest(edges):
        edges = materializer(_small_star(materializer(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = balanced_join(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to the smallest of them."""
    joined = balanced_join(edges, _min_neighbours(edges, "node"), ["node"])
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, is_leaf)"
    )
    return (
        endpoints.groupBy("vertex")
        .agg(expr("any(is_leaf) AND count(*) > 1 AS is_open"))
        .filter("is_open")
        .isEmpty()
    )
