"""Choosing one row per key: newest version, highest id, first phone, preferred name.

The scripts this library replaces use ``ROW_NUMBER() OVER (PARTITION BY key ORDER BY ...)``
and keep rank 1.  Here the same choice is an **aggregate**: the greatest (or least) struct
of ``(ordering columns..., remaining columns...)`` per key.  Spark compares structs field by
field with NULL lowest, which is exactly "greatest first, NULL lowest, ties broken on the
remaining columns".  As an aggregate it combines map-side before the shuffle, so a key that
holds a third of all rows reaches the reducer as one partial row per map task instead of a
single huge window partition.  Ties on every column are identical rows, so the choice is
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.skew import spread_lookup

OrderItem = str | Column


def _pick(
    df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem], greatest: bool
) -> DataFrame:
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    fields: list[Column] = []
    used: set[str] = set()
    for i, item in enumerate(order):
        if isinstance(item, str):
            fields.append(F.col(item).alias(item))
            used.add(item)
        else:
            fields.append(item.alias(f"__order_{i}"))
    fields += [F.col(c).alias(c) for c in payload if c not in used]
    agg = F.max if greatest else F.min
    picked = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("__pick"))
    return picked.select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem]) -> DataFrame:
    """One row per key: the greatest ``order`` tuple, NULL lowest; remaining columns (in
    table order, greatest first) break ties.  NULL key values form their own group."""
    return _pick(df, keys, order, greatest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[OrderItem]) -> DataFrame:
    """One row per key: the least ``order`` tuple (NULL sorts first, so filter NULL ids out
    beforehand when they must not win)."""
    return _pick(df, keys, order, greatest=False)


def highest_id_per_key(
    df: DataFrame, key: str, id_col: str, where: Column | None = None
) -> DataFrame:
    """Filters first, then keeps the row with the highest id per key."""
    if where is not None:
        df = df.filter(where)
    return latest_per_key(df, [key], [id_col])


def preferred_value(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[OrderItem],
    out: str = "preferred_value",
) -> DataFrame:
    """Gives every row the ``value`` of its key's first row under ``order`` (greatest first),
    keeping all rows.  NULL keys form one group.

    The winner per key is computed as a map-side-combined aggregate and looked up again, where
    the rows of a hot key can be split, so no key becomes one oversized partition.
    """
    fields = [
        (F.col(o) if isinstance(o, str) else o).alias(f"__order_{i}") for i, o in enumerate(order)
    ]
    fields.append(F.col(value).alias("__value"))
    winners = (
        df.groupBy(F.col(key).alias("__pkey"))
        .agg(F.max(F.struct(*fields)).alias("__win"))
        .select("__pkey", F.col("__win.__value").alias(out))
    )
    return spread_lookup(df, winners, key, "__pkey", null_safe=True).drop("__pkey")
