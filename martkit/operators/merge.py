"""Merging a staged batch into a mart by business key.

Three merge kinds cover every load:

* :func:`replace_by_key` - all stage rows, plus mart rows whose key is in no stage row.
* :func:`upsert` - a type 1 merge: a stage row whose key has existing mart rows yields one
  row per existing row, keeping that row's surrogate key and taking every other column from
  the stage (so ``m`` existing and ``n`` staged rows of one key give ``m * n`` rows); a new
  key keeps a NULL surrogate; mart rows whose key is absent from the stage stay unchanged.
* :func:`upsert_drop_null_keys` - :func:`upsert` after dropping NULL-key rows on both sides.

Keys compare with plain ``=``, so a NULL key part never matches: such rows pass through from
both sides.  Each merge is one plan of joins and a union; Spark picks the join strategy,
and adaptive execution splits a skewed key's partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.guards import one_row_per_key


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key equals that of no ``right`` row (NULL parts never match)."""
    return left.join(right.select(*keys), list(keys), "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key equals that of some ``right`` row, each kept once."""
    return left.join(right.select(*keys), list(keys), "left_semi")


def replace_by_key(mart: DataFrame, stage: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All stage rows plus the mart rows whose key matches no stage row."""
    stage = stage.select(*mart.columns)
    return stage.unionByName(anti_join(mart, stage, keys))


def upsert(
    mart: DataFrame,
    stage: DataFrame,
    keys: Sequence[str],
    preserve: Sequence[str],
    on_duplicate: str = "multiply",
) -> DataFrame:
    """Type 1 merge that keeps the mart's ``preserve`` columns (its surrogate key) for
    matched keys and takes everything else, NULLs included, from the stage.

    With ``on_duplicate="raise"`` staged rows of one key must agree: equal rows count once, and
    rows that differ stop the merge.
    """
    if on_duplicate not in ("multiply", "raise"):
        raise ValueError("on_duplicate must be 'multiply' or 'raise'")
    keys = list(keys)
    if on_duplicate == "raise":
        stage = one_row_per_key(stage.drop(*preserve), keys)
    preserve = list(preserve)
    columns = mart.columns
    kept = mart.select(*keys, *[F.col(p).alias(f"__keep_{p}") for p in preserve])
    matched = stage.drop(*preserve).join(kept, keys, "left")
    for p in preserve:
        matched = matched.withColumnRenamed(f"__keep_{p}", p)
    updated = matched.select(*columns)
    return updated.unionByName(anti_join(mart, stage, keys))


def upsert_drop_null_keys(
    mart: DataFrame, stage: DataFrame, keys: Sequence[str], preserve: Sequence[str]
) -> DataFrame:
    """:func:`upsert` after dropping rows with any NULL key part from both sides."""
    return upsert(mart.dropna(subset=list(keys)), stage.dropna(subset=list(keys)), keys, preserve)


def classify_changes(
    earlier: DataFrame, later: DataFrame, keys: Sequence[str], out: str = "change"
) -> DataFrame:
    """One row per key in either input, labelled by presence only: ``'new'`` (later only),
    ``'updated'`` (both) or ``'unchanged'`` (earlier only).  Values are never compared.

    Written as a union and one aggregate rather than a full outer join, so it combines
    map-side and any key skew collapses before the shuffle.
    """
    keys = list(keys)
    tagged = earlier.select(*keys, F.lit(1).alias("__e"), F.lit(0).alias("__l")).unionByName(
        later.select(*keys, F.lit(0).alias("__e"), F.lit(1).alias("__l"))
    )
    seen = tagged.groupBy(*keys).agg(F.max("__e").alias("__e"), F.max("__l").alias("__l"))
    label = (
        F.when((F.col("__e") == 1) & (F.col("__l") == 1), "updated")
        .when(F.col("__l") == 1, "new")
        .otherwise("unchanged")
    )
    return seen.select(*keys, label.alias(out))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Sets columns on the rows where ``cond`` is true; other rows keep their values."""
    return df.withColumns(
        {name: F.when(cond, value).otherwise(F.col(name)) for name, value in assignments.items()}
    )


def soft_delete(
    dim: DataFrame,
    ids: DataFrame,
    key: str,
    flag: str = "deleted_flag",
    id_col: str | None = None,
    when: str = "absent",
) -> DataFrame:
    """Turns a FALSE ``flag`` TRUE for rows whose ``key`` is absent from (or, with
    ``when="present"``, present in) the id list.  TRUE and NULL flags are left as they are.

    An empty list therefore flags every row in ``"absent"`` mode.  The list is made distinct
    before the join so it never multiplies dimension rows.
    """
    if when not in ("absent", "present"):
        raise ValueError("when must be 'absent' or 'present'")
    marker = (
        ids.select(F.col(id_col or key).alias(key))
        .where(F.col(key).isNotNull())
        .distinct()
        .withColumn("__listed", F.lit(True))
    )
    joined = dim.join(marker, key, "left")
    listed = F.col("__listed").isNotNull()
    hit = ~listed if when == "absent" else listed
    return update_where(joined, hit & (F.col(flag) == F.lit(False)), {flag: F.lit(True)}).select(
        *dim.columns
    )
