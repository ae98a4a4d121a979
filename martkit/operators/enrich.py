"""Enrichment operators: orphan keys, newest values per type, survivorship, backfills.

Each is a generic ``DataFrame -> DataFrame`` step; the loads in :mod:`martkit.plans` give
them their feeds and business rules.  All per-key reductions are aggregates that combine
map-side, and every lookup is one row per key before it is joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import load_timestamp
from martkit.operators.merge import anti_join
from martkit.operators.ranking import OrderItem, first_per_key, latest_per_key


@dataclass(frozen=True)
class Branch:
    """One feed column that uses ids of a dimension, with the rows it counts."""

    df: DataFrame
    column: str
    where: Column | None = None


def orphan_keys(branches: Sequence[Branch], dim: DataFrame, dim_key: str, out: str, run_ts=None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ids used by any branch but missing from ``dim[dim_key]``, compared as text,
    each stamped with the run's load time.  A NULL id is one candidate and is an orphan.
    With ``by``, columns that all branches have, ids are distinct per value of these."""
    candidates = None
    for b in branches:
        rows = b.df if b.where is None else b.df.where(b.where)
        part = rows.select(*by, F.col(b.column).cast("string").alias(out))
        candidates = part if candidates is None else candidates.unionByName(part)
    known = dim.select(F.col(dim_key).cast("string").alias(out))
    return anti_join(candidates.distinct(), known, [out]).select(*by, out, load_timestamp(run_ts).alias("load_date"))


def pivot_latest(
    events: DataFrame,
    key: str,
    type_col: str,
    types: Mapping[object, str],
    value: str,
    ts: str,
    prefix: str,
    date_of_ts=F.to_date,
) -> DataFrame:
    """One row per key with ``<prefix>_<label>`` (the newest ``value`` of that type) and
    ``<prefix>_<label>_date`` (the day of its ``ts``) for each listed type.

    Newest is the greatest ``ts``, NULL lowest, then the greatest value.  One conditional
    aggregate covers every type, instead of one pass and one join per type.
    """
    listed = events.where(F.col(type_col).isin(list(types)))
    newest = listed.groupBy(key).agg(
        *[
            F.max(F.when(F.col(type_col) == code, F.struct(ts, value))).alias(f"__{label}")
            for code, label in types.items()
        ]
    )
    cols = []
    for label in types.values():
        cols.append(F.col(f"__{label}.{value}").alias(f"{prefix}_{label}"))
        cols.append(date_of_ts(F.col(f"__{label}.{ts}")).alias(f"{prefix}_{label}_date"))
    return newest.select(key, *cols)


@dataclass(frozen=True)
class Source:
    """A ranked value source: each key's chosen row is the greatest (or least) ``order``."""

    df: DataFrame
    key: str
    value: str
    order: Sequence[OrderItem]
    greatest: bool = True


def survive_value(sources: Sequence[Source], key_out: str, value_out: str) -> DataFrame:
    """Per key, the value of the first source (in list order) whose chosen row has one.

    A source picks one row per key first; a NULL in that row moves on to the next source,
    never to the same source's other rows.  The ranked candidates are unioned and reduced
    in one aggregate.
    """
    candidates = None
    for rank, src in enumerate(sources, start=1):
        pick = latest_per_key if src.greatest else first_per_key
        chosen = pick(src.df, [src.key], src.order)
        part = chosen.select(F.col(src.key).alias(key_out), F.lit(rank).alias("__rank"), F.col(src.value).alias("__value"))
        candidates = part if candidates is None else candidates.unionByName(part)
    return (
        candidates.where(F.col("__value").isNotNull())
        .groupBy(key_out)
        .agg(F.min(F.struct("__rank", "__value")).alias("__best"))
        .select(key_out, F.col("__best.__value").alias(value_out))
    )


def resolve_with_source(
    label_rules: Sequence[tuple[Column, str]], values: Sequence[Column]
) -> tuple[Column, Column]:
    """Two independent first-match chains: the label of the first rule whose condition holds,
    and the first non-NULL of ``values``.  They may come from different sources."""
    label = None
    for cond, name in label_rules:
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label, F.coalesce(*values)


def backfill_from_feeds(
    master: DataFrame, master_key: str, feeds: Sequence[tuple[DataFrame, str, str]], out: str, first: str | None = None
) -> DataFrame:
    """Adds ``out`` = the master's ``first`` column, else for each feed in order the
    smallest non-NULL value of that feed's rows whose key equals the master key.

    Each feed is reduced to one value per key before it meets the master, so a key found on
    a large share of feed rows costs one partial row per map task.
    """
    df = master
    fallbacks = []
    for i, (feed, key, value) in enumerate(feeds):
        reduced = feed.groupBy(F.col(key).alias(f"__fk{i}")).agg(F.min(value).alias(f"__fv{i}"))
        df = df.join(reduced, df[master_key] == reduced[f"__fk{i}"], "left").drop(f"__fk{i}")
        fallbacks.append(F.col(f"__fv{i}"))
    head = [F.col(first)] if first else []
    return df.withColumn(out, F.coalesce(*head, *fallbacks)).drop(*[f"__fv{i}" for i in range(len(feeds))])


def extract_attribute(
    df: DataFrame,
    df_key: str,
    attributes: DataFrame,
    attr_key: str,
    name_col: str,
    name: str,
    value_col: str,
    order: Sequence[OrderItem],
    out: str,
) -> DataFrame:
    """Adds ``out`` = the value of the attribute named exactly ``name`` for each row's key:
    the attribute row with the greatest ``order`` (then the greatest value)."""
    needed = list(dict.fromkeys([attr_key, value_col, *[o for o in order if isinstance(o, str)]]))
    named = attributes.where(F.col(name_col) == F.lit(name)).select(*needed)
    newest = latest_per_key(named, [attr_key], list(order) + [value_col]).select(
        F.col(attr_key).alias("__attr_key"), F.col(value_col).alias(out)
    )
    return df.join(newest, df[df_key] == newest["__attr_key"], "left").drop("__attr_key")
