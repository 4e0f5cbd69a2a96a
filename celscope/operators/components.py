"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from celscope.operators.skew import skew_aware_join
from celscope.sources.workspace import materialize, unit_of_work


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with the smallest node in its ``component``.

    The smallest node itself gets no row. A node's parent is its smallest neighbour, if that is smaller
    than the node. Each iteration redirects an edge to a parent to the grandparent, and any other edge
    to the parents of its endpoints (based on Liu and Tarjan, 2019). The edge count never grows, paths
    shorten geometrically, and at convergence each component is a star graph. Every iteration is
    materialized, so losing an executor only recomputes the current one.
    """
    with unit_of_work():
        edges = materialize(_canonicalize_edges(edges))
        while not (parents := materialize(_find_unconverged_nodes(edges))).isEmpty():
            with_parents = _join_parent(
                _join_parent(edges, "a", parents, edges), "b", parents, edges
            )
            updated_edges = with_parents.selectExpr(
                "if(b > a_parent, a_parent, a) AS a", "coalesce(b_parent, b) AS b"
            )
            edges = materialize(_canonicalize_edges(updated_edges))
        return materialize(edges.toDF("node", "component"), outlive_unit=True)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes with a parent and degree > 1, with that parent. Only these cause edge updates."""
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    nodes = adjacency.groupBy("node").agg(
        F.min("neighbour").alias("parent"), count("*").alias("degree")
    )
    return nodes.filter("parent < node AND degree > 1").drop("degree")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a`` > ``b``, and deduplicate."""
    return (
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _join_parent(
    df: DataFrame, endpoint: str, parents: DataFrame, edges: DataFrame
) -> DataFrame:
    return skew_aware_join(
        df,
        parents.toDF(endpoint, f"{endpoint}_parent"),
        [endpoint],
        "left",
        ["a", "b"],
        keys_like=edges,
    )
