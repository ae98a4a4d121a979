"""Join and union operators the loads compose.

Every join with a condition is a plain equi-join, so NULL keys never match.  Lookups are
reduced to one row per key before they meet the wider side, so a join adds columns without
multiplying rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import normalize_text
from martkit.operators.ranking import OrderItem, latest_per_key


def left_lookup(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Adds the lookup's columns; rows without a match keep NULLs."""
    return df.join(lookup, list(on), "left")


def inner_match(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Pairs the rows that share a key."""
    return left.join(right, list(on), "inner")


def join_latest(
    df: DataFrame,
    versions: DataFrame,
    df_key: str,
    version_key: str,
    order: Sequence[OrderItem],
    columns: Sequence[str],
) -> DataFrame:
    """Left-joins ``df`` to the newest version per key (greatest ``order``, NULL lowest,
    ties broken on the remaining columns), taking only ``columns`` from it.

    There is no time bound: the newest version wins whatever the row's own time.
    """
    newest = latest_per_key(versions, [version_key], order).select(
        F.col(version_key).alias("__version_key"), *columns
    )
    return df.join(newest, df[df_key] == newest["__version_key"], "left").drop("__version_key")


def cast_key_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left"
) -> DataFrame:
    """Joins an id to a text id **as text**, so an integer 7 matches ``'7'`` but not ``'007'``."""
    return left.join(right, left[left_key].cast("string") == right[right_key].cast("string"), how)


def normalized_text_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left"
) -> DataFrame:
    """Joins text keys ignoring case and surrounding white space."""
    return left.join(right, normalize_text(left[left_key]) == normalize_text(right[right_key]), how)


def residual_join(left: DataFrame, right: DataFrame, on: Column, extra: Column, how: str = "left") -> DataFrame:
    """An equi-join with a further predicate inside the join condition."""
    return left.join(right, on & extra, how)


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenates frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)


def union_distinct(*frames: DataFrame) -> DataFrame:
    """Distinct rows over all frames; NULLs collapse to one row.  One aggregate for all
    branches, combined map-side."""
    return union_all(*frames).distinct()
