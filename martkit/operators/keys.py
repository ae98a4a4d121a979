"""Surrogate keys and dimension key resolution.

Numbering rows ``1..n`` in a sort order is the classic place where Spark jobs fall back to a
global window (all rows through one task).  :func:`number_rows` instead range-partitions the
rows, sorts within partitions, counts each partition (one small row per partition), and
adds each partition's running offset to the position inside it.  The sorted rows are
checkpointed first, so the count job and the numbering job see the same partitions even if
an executor is lost and a stage recomputes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.skew import spread_lookup

OrderItem = str | Column

_POS_BITS = 33  # monotonically_increasing_id keeps the row's position in its low 33 bits


def _asc(item: OrderItem) -> Column:
    return F.col(item).asc_nulls_first() if isinstance(item, str) else item


def number_rows(
    df: DataFrame, order: Sequence[OrderItem], out: str, start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Adds ``out`` = ``start, start+1, ...`` in ascending ``order`` (NULL first).

    Rows equal on every ordering column are ordered by a hash of the whole row, so rows that
    differ get repeatable numbers; wholly identical rows are told apart by a seeded random
    salt, which only swaps rows nobody can tell apart.  Both tie-breakers also let range
    partitioning split a group that holds a large share of the rows.
    """
    spark = df.sparkSession
    from martkit.session import checkpoint_dir

    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    salted = df.withColumns(
        {"__tie_hash": F.xxhash64(*[F.col(c) for c in columns]), "__tie_salt": F.rand(17)}
    )
    sort = [_asc(o) for o in order] + [F.col("__tie_hash").asc(), F.col("__tie_salt").asc()]
    ordered = (
        salted.repartitionByRange(n, *sort)
        .sortWithinPartitions(*sort)
        .withColumn("__rowid", F.monotonically_increasing_id())
        .drop("__tie_hash", "__tie_salt")
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("__rowid"), _POS_BITS)
    counts = ordered.groupBy(part.alias("__part")).count().collect()
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(counts, key=lambda r: r["__part"]):
        offsets[int(row["__part"])] = running
        running += int(row["count"])
    if not offsets:
        return ordered.drop("__rowid").withColumn(out, F.lit(None).cast("long"))
    starts = F.broadcast(spark.createDataFrame(list(offsets.items()), "__part long, __offset long"))
    pos = F.col("__rowid") - F.shiftleft(part, _POS_BITS)
    numbered = ordered.join(starts, part == F.col("__part")).withColumn(out, F.col("__offset") + pos + F.lit(start))
    return numbered.drop("__rowid", "__part", "__offset")


def assign_surrogate_keys(
    df: DataFrame, key_col: str, order: Sequence[OrderItem], current_max: int | None = None
) -> DataFrame:
    """Keeps existing keys and numbers rows whose ``key_col`` is NULL from the current
    maximum: ``M+1 .. M+n`` in ascending ``order`` (NULL first), ``M`` being the largest
    existing key or 0.  Key 0 (the unknown member) is never assigned.

    ``current_max`` may be given when the caller already knows ``M`` (for example from the
    mart before a merge), which saves a pass over ``df``.
    """
    if current_max is None:
        current_max = df.agg(F.max(key_col).alias("m")).collect()[0]["m"]
    top = max(int(current_max or 0), 0)
    keep = df.filter(F.col(key_col).isNotNull())
    fresh = number_rows(df.filter(F.col(key_col).isNull()).drop(key_col), order, key_col, top + 1)
    return keep.unionByName(fresh.select(*df.columns))


def rank_keys(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Distinct non-NULL ``keys`` tuples numbered ``1..n`` in ascending order (dense rank)."""
    keys = list(keys)
    distinct = df.select(*keys).dropna().distinct()
    return number_rows(distinct, keys, out)


def add_dense_rank(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Gives every row the dense rank of its ``keys`` tuple (NULL when a part is NULL)."""
    ranks = rank_keys(df, keys, out)
    return df.join(ranks, list(keys), "left")


def lookup_valid_only(
    df: DataFrame, lookup: DataFrame, cond: Column, left_key: str, right_key: str
) -> DataFrame:
    """Left-joins ``lookup``, one row per key, only to the rows where ``cond`` holds; the other
    rows get NULL lookup columns without taking part in the join.

    Placeholder ids (guest 0, NULL) can be a large share of a fact.  Joined, they would all
    hash to one reducer; routed around the join they never shuffle at all.  Real ids that hold
    many rows can be split (:mod:`martkit.operators.skew`).
    """
    valid = df.where(F.coalesce(cond, F.lit(False)))
    other = df.where(~F.coalesce(cond, F.lit(False)))
    joined = spread_lookup(valid, lookup, left_key, right_key)
    missing = other.select(
        *[F.col(c) for c in df.columns],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in lookup.schema.fields],
    )
    return joined.unionByName(missing)


def resolve_key(
    fact: DataFrame,
    dim: DataFrame,
    fact_col: str,
    dim_col: str,
    key_col: str,
    out: str,
    default: int | None = 0,
) -> DataFrame:
    """Adds ``out`` = the dimension's ``key_col`` where ``fact_col`` equals ``dim_col``,
    else ``default`` (0 for the unknown member).  The dimension side is reduced to one key
    per id first, so the lookup never multiplies fact rows."""
    lookup = dim.groupBy(F.col(dim_col).alias("__id")).agg(F.min(key_col).alias("__key"))
    joined = lookup_valid_only(fact, lookup, F.col(fact_col).isNotNull(), fact_col, "__id").drop("__id")
    key = F.col("__key") if default is None else F.coalesce(F.col("__key"), F.lit(default)).cast("long")
    return joined.withColumn(out, key).drop("__key")
