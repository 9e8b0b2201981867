"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import skew_safe_join, stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in the two-column ``edge_list`` with its smallest reachable node as ``component``.

    The smallest node of each component is omitted. The edge count never grows, and even a chain
    converges in a logarithmic number of steps. Adjacency lists are never collected: each node's
    minimum neighbour is aggregated and joined back.
    """
    endpoints = F.greatest(*edge_list.columns).alias("node"), F.least(
        *edge_list.columns
    ).alias("parent")
    edges = stored(
        edge_list.select(*endpoints).where(F.col("node") != F.col("parent")).distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = stored(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = skew_safe_join(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum parent and attach its other parents to that parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_safe_join(edges, _min_parents(edges), ["node"])
    return joined.select(
        child.alias("node"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("edges") > 1)).isEmpty()
