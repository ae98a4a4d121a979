"""Merchandise tree operators: flattening levels into paths, and walking parent chains.

The tree is an adjacency list (node, parent, level).  Flattening is a chain of four left
joins, one per level.  The integrity walk follows parent links for every node at once, one
join per step, until no walk is still moving; the number of steps is the longest chain, and
each walk carries the nodes it visited so a cycle stops it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_hierarchy(
    nodes: DataFrame,
    id_col: str,
    parent_col: str,
    level_col: str,
    name_col: str,
    level_names: Sequence[str],
) -> DataFrame:
    """One row per path from a level-1 node down through each level.

    Every attachment is optional: a node without children gives one row with NULL deeper
    levels, and a node with k children gives k rows.  Identical node rows count once;
    rows with a NULL level are ignored; ids compare as exact text.
    """
    nodes = nodes.select(id_col, name_col, parent_col, level_col).distinct()
    path = None
    prev = None
    for depth, label in enumerate(level_names, start=1):
        level = nodes.where(F.col(level_col) == depth).select(
            F.col(id_col).alias(f"{label}_id"),
            F.col(name_col).alias(f"{label}_name"),
            F.col(parent_col).alias(f"__{label}_parent"),
        )
        if path is None:
            path = level.drop(f"__{label}_parent")
        else:
            path = path.join(level, path[f"{prev}_id"] == level[f"__{label}_parent"], "left").drop(
                f"__{label}_parent"
            )
        prev = label
    return path


def walk_to_top(
    nodes: DataFrame,
    id_col: str,
    parent_col: str,
    level_col: str,
    root_level: int = 1,
) -> DataFrame:
    """Walks every node up its parent chain and reports where and how the walk ends.

    A node's parent is the smallest non-NULL parent value among its rows.  The walk stops at
    a node whose parent is NULL or ``''`` (a top), whose parent is not on file (``'broken'``),
    or whose parent this walk already visited (``'cycle'``).  ``top_id`` is the last node
    visited and ``hops`` the parent links followed.  A top whose level is ``root_level``
    has status ``'root'``, any other top ``'top'``.  Every walk ends: each step either stops
    it or adds a node it has not visited yet.
    """
    from martkit.session import checkpoint_dir

    checkpoint_dir(nodes.sparkSession)
    graph = (
        nodes.groupBy(F.col(id_col).alias("node"))
        .agg(
            F.min(parent_col).alias("parent"),
            F.max(F.coalesce(F.col(level_col) == root_level, F.lit(False))).alias("is_root_level"),
        )
        .cache()
    )
    known = graph.select(F.col("node").alias("__known"))
    walks = graph.select(
        F.col("node").alias("start"),
        F.col("node").alias("current"),
        F.lit(0).cast("long").alias("hops"),
        F.array(F.col("node")).alias("visited"),
        F.lit(None).cast("string").alias("status"),
    )
    done = None
    step = 0
    cached: list[DataFrame] = [graph]
    while True:
        # Look at the current node's parent and decide whether the walk stops here.
        here = walks.join(graph, walks["current"] == graph["node"], "left").join(
            known, F.col("parent") == F.col("__known"), "left"
        )
        status = (
            F.when(F.col("parent").isNull() | (F.col("parent") == ""),
                   F.when(F.col("is_root_level"), F.lit("root")).otherwise(F.lit("top")))
            .when(F.col("__known").isNull(), F.lit("broken"))
            .when(F.array_contains("visited", F.col("parent")), F.lit("cycle"))
        )
        here = here.select("start", "current", "hops", "visited", "parent", status.alias("status"))
        here = here.checkpoint(eager=True) if step % 4 == 3 else here.cache()
        cached.append(here)
        finished = here.where(F.col("status").isNotNull()).select(
            "start", F.col("current").alias("top_id"), "hops", "status"
        )
        done = finished if done is None else done.unionByName(finished)
        moving = here.where(F.col("status").isNull())
        if moving.isEmpty():
            break
        walks = moving.select(
            "start",
            F.col("parent").alias("current"),
            (F.col("hops") + 1).alias("hops"),
            F.concat("visited", F.array(F.col("parent"))).alias("visited"),
            F.lit(None).cast("string").alias("status"),
        )
        step += 1
    result = done.select(F.col("start").alias(id_col), "top_id", "hops", "status").checkpoint(eager=True)
    for frame in cached:
        frame.unpersist()
    return result
