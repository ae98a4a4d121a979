"""Connected components of an edge table, by repeated contraction to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of the edges (a, b) with the smallest node it can reach.

    Each pass links all neighbours of a node, and the node itself, to the smallest of them.
    That keeps components whole and shortens every path, until each component is a star
    around its smallest node.  Returns (node, component); nodes without edges are not listed.
    """
    edges = materialize(edges.where("a != b").select("a", "b").distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        least = materialize(least, "least-neighbours")
        linked = both.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        edges = materialize(linked.union(own).where("a != b").distinct(), "edges")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b"), F.col("b")).distinct())
