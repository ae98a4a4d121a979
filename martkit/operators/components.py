"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.session import checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group): for every id of ``links`` (a, b) the smallest id it reaches.

    Two steps alternate.  First each id links its larger neighbours to its smallest one, then
    its smaller ones and itself.  Both keep groups whole, and chains at least halve, so a long
    chain needs few rounds.  Links to one id are never gathered in a task; rounds are
    checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct().checkpoint()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        smaller = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.union(least).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            heads = links.select(F.col("b").alias("id"), F.col("b").alias("group")).distinct()
            return links.select(F.col("a").alias("id"), F.col("b").alias("group")).union(heads)
        before = now
