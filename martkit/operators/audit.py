"""Feed audits: orphan ids, repeated business keys and date text quality.

Each audit is a single pass per feed with map-side-combined aggregates: values are counted
per distinct id before any join, so a hot id (a guest account on 15% of sale lines) travels
as one partial row per map task.  Results from several feeds are unioned into one report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martkit.functions import has_zone_offset, is_valid_date_text


def missing_value(c: Column, is_text: bool) -> Column:
    """A value that means "no id": NULL or 0, or for text NULL or ``''``."""
    return c.isNull() | (c == F.lit("") if is_text else c == F.lit(0))


def orphan_counts(
    df: DataFrame,
    col: str,
    reference: DataFrame,
    ref_col: str,
    label: str,
    refers_to: str,
) -> DataFrame:
    """One report row: rows checked, missing rows, orphan rows and distinct orphan ids of
    ``df[col]`` against ``reference[ref_col]`` (compared with plain equality)."""
    is_text = isinstance(df.schema[col].dataType, StringType)
    per_value = df.groupBy(F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    known = reference.select(F.col(ref_col).alias("__ref")).distinct().withColumn("__known", F.lit(True))
    joined = per_value.join(known, per_value["__v"] == known["__ref"], "left")
    missing = missing_value(F.col("__v"), is_text)
    orphan = ~missing & F.col("__known").isNull()
    report = joined.agg(
        F.sum("__n").alias("rows_checked"),
        F.sum(F.when(missing, F.col("__n")).otherwise(0)).alias("missing_rows"),
        F.sum(F.when(orphan, F.col("__n")).otherwise(0)).alias("orphan_rows"),
        F.sum(F.when(orphan, 1).otherwise(0)).alias("orphan_ids"),
    )
    return report.select(
        F.lit(label).alias("column"),
        F.lit(refers_to).alias("refers_to"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("rows_checked", "missing_rows", "orphan_rows", "orphan_ids")
        ],
    )


def duplicate_key_profile(df: DataFrame, keys: Sequence[str], feed: str) -> DataFrame:
    """One report row on how a feed's business keys repeat.

    A key with two or more rows is *identical* when all its rows are equal (NULLs equal too) and
    *conflicting* otherwise.  NULL-key rows are only counted.  Rows are compared by two 64-bit
    hashes, of which the smallest and greatest per key suffice, so only keys and hashes are
    shuffled.
    """
    keys = list(keys)
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    whole_row = [*df.columns, *[F.col(c).isNull() for c in df.columns]]  # hashes skip NULL values
    hashed = df.select(
        *keys, F.xxhash64(*whole_row).alias("__h1"), F.xxhash64(F.lit(1), *whole_row, F.lit(2)).alias("__h2")
    )
    per_key = hashed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[agg(h).alias(f"{h}_{name}") for h in ("__h1", "__h2") for name, agg in (("min", F.min), ("max", F.max))],
    )
    identical = (F.col("__h1_min") == F.col("__h1_max")) & (F.col("__h2_min") == F.col("__h2_max"))
    repeated = ~key_null & (F.col("__rows") >= 2)
    report = per_key.agg(
        F.sum("__rows").alias("rows_total"),
        F.sum(F.when(key_null, F.col("__rows")).otherwise(0)).alias("null_key_rows"),
        F.sum(F.when(~key_null, 1).otherwise(0)).alias("keys"),
        F.sum(F.when(repeated & identical, 1).otherwise(0)).alias("repeated_identical"),
        F.sum(F.when(repeated & ~identical, 1).otherwise(0)).alias("repeated_conflicting"),
    )
    return report.select(
        F.lit(feed).alias("feed"),
        F.lit(",".join(keys)).alias("key_columns"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("rows_total", "null_key_rows", "keys", "repeated_identical", "repeated_conflicting")
        ],
    )


def date_text_profile(df: DataFrame, cols: Sequence[str], table: str) -> DataFrame:
    """Per text date column of one feed, how many values are NULL, blank, valid and invalid,
    and how many valid values carry a zone offset.

    The columns are unpivoted into ``(column, value)`` rows and each value is classified
    once, so one scan and one small aggregate cover every column of the feed.
    """
    long = df.select(*cols).unpivot([], list(cols), "column", "value")
    v = F.col("value")
    valid = F.coalesce(is_valid_date_text(v), F.lit(False))
    kind = (
        F.when(v.isNull(), F.lit("null"))
        .when(v == "", F.lit("blank"))
        .when(valid & has_zone_offset(v), F.lit("offset"))
        .when(valid, F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )
    classified = long.select(F.concat(F.lit(f"{table}."), F.col("column")).alias("column"), kind.alias("kind"))

    def count(*kinds: str) -> F.Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), 1).otherwise(0)).cast("long")

    return classified.groupBy("column").agg(
        count("null").alias("null_values"),
        count("blank").alias("blank_values"),
        count("valid", "offset").alias("valid_values"),
        count("invalid").alias("invalid_values"),
        count("offset").alias("offset_values"),
    )


def key_coverage(
    fact: DataFrame, fact_name: str, foreign_key: str, value: Column, dimension: DataFrame | None
) -> DataFrame:
    """One report row: how many rows of a fact find their dimension row through ``value``.

    A row is resolved when its value is not 0 and is in the first column of ``dimension``; every
    other row is on the unknown member.  Without a dimension all rows count as having no key.
    Rows are counted per value before the join, so a value that most rows share stays one row
    per task.
    """
    if dimension is None:
        counts = fact.agg(F.count("*").alias("fact_rows"))
        return counts.select(
            F.lit(fact_name).alias("fact"), F.lit(foreign_key).alias("foreign_key"), "fact_rows",
            F.lit(0).cast("long").alias("resolved_rows"), F.lit(0).cast("long").alias("unknown_rows"),
            F.col("fact_rows").alias("no_key_rows"),
        )
    per_value = fact.groupBy(value.alias("__value")).agg(F.count("*").alias("__rows"))
    known = dimension.select(F.col(dimension.columns[0]).alias("__known")).distinct()
    joined = per_value.join(known, F.col("__value") == F.col("__known"), "left")
    resolved = F.col("__known").isNotNull() & (F.col("__value").cast("string") != "0")
    counts = joined.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum(F.when(resolved, F.col("__rows"))), F.lit(0)).alias("resolved_rows"),
    )
    return counts.select(
        F.lit(fact_name).alias("fact"), F.lit(foreign_key).alias("foreign_key"), "fact_rows", "resolved_rows",
        (F.col("fact_rows") - F.col("resolved_rows")).alias("unknown_rows"), F.lit(0).cast("long").alias("no_key_rows"),
    )
