"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql, columns=None):
    """The Spark result and the SQL result hold the same multiset of rows."""
    columns = columns or spark_df.columns
    got = Counter(rows_of_spark(spark_df, columns))
    want = Counter(rows_of_duck(con, sql, columns))
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"missing from spark {missing}; unexpected in spark {extra}"
        )
