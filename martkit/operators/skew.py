"""Lookups that stay balanced when one key holds a large share of the rows.

A lookup too large to broadcast shuffles both sides by key, and all rows of a key land in one
task.  Adaptive execution splits such a task, but only where each side is shuffled for the join
itself; a lookup that was grouped by the same key is not.  Joining on a hash of the key as well
makes Spark shuffle the grouped lookup, one row per key, once more, and so lets it split the hot
keys of the other side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_lookup(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, null_safe: bool = False) -> DataFrame:
    """Left-joins ``lookup``, which is grouped by ``lookup_key``, to ``df`` so that hot keys can be split.

    With ``null_safe`` a NULL key finds the lookup's NULL row.
    """
    left, right = df[key], lookup[lookup_key]
    same = left.eqNullSafe(right) if null_safe else left == right
    kind = df.schema[key].dataType  # equal values of different types have different hashes
    return df.join(lookup, same & (F.xxhash64(left) == F.xxhash64(right.cast(kind))), "left")
