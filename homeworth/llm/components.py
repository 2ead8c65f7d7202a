"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.llm.groups import with_group_totals
from homeworth.sources.storage import checkpoint


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in a two-column edge list. A root is its component's smallest node.

    The edge count never grows, and even a path graph converges in a logarithmic number of iterations. Each iteration
    is checkpointed.
    """
    non_loop_pairs = pairs.toDF("a", "b").filter("a != b")
    edges = checkpoint(
        non_loop_pairs.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], "other", least=F.min("other")
    )
    return (
        neighbours.filter("other > node")
        .selectExpr("other AS high", "least(node, least) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smaller_neighbours = with_group_totals(edges, ["high"], "low", least=F.min("low"))
    return smaller_neighbours.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()
