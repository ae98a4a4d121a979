"""The highest surrogate key of every warehouse table, and the key ranges that runs reserved.

A load starts numbering above the stored highest key, so it need not look for the maximum in
the table, and a key is never given twice, not even after its row was deleted.  Every range is
stored under its table and run: a run that is stopped and repeated with its suffix finds its
range again and gives the same keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.keys import OrderItem, number_rows
from martkit.sources.buckets import Buckets
from martkit.sources.feeds import path_exists
from martkit.sources.tables import log_run, read_log, table_path

KEY_REGISTER = "key_register"


class KeyRange(NamedTuple):
    """The keys ``previous_max_key + 1`` to ``max_key`` of one run."""

    previous_max_key: int
    new_rows: int

    @property
    def max_key(self) -> int:
        return self.previous_max_key + self.new_rows


def read_key_register(spark: SparkSession, warehouse: str) -> DataFrame:
    """All reserved ranges: table_name, run_id, previous_max_key, new_rows and max_key."""
    schema = "table_name string, previous_max_key bigint, new_rows bigint, max_key bigint"
    if not path_exists(spark, table_path(warehouse, KEY_REGISTER)):
        return spark.createDataFrame([], f"{schema}, run_id string")
    return read_log(spark, warehouse, KEY_REGISTER, schema)


def number_new_rows(
    df: DataFrame,
    warehouse: str,
    table: str,
    key: str,
    order: Sequence[OrderItem],
    run: str,
    stored_max: Callable[[], int | None],
    buckets: Buckets | None = None,
) -> tuple[DataFrame, KeyRange]:
    """Gives the rows of ``df`` without a ``key`` the next keys of ``table``, in ``order``.

    The range is reserved for ``run``.  ``stored_max`` finds the table's largest key; it is only
    asked for a table that the register does not have yet.  Returns all rows and the new range.
    Only the new rows are written on the way, and dealt to ``buckets`` if there are any.
    """
    spark = df.sparkSession
    ranges = read_key_register(spark, warehouse).where(F.col("table_name") == table)
    mine = F.when(F.col("run_id") == f"{table}.{run}", F.struct("previous_max_key", "new_rows"))
    top, own = ranges.agg(F.max("max_key"), F.max(mine)).first()
    if own is not None:
        start = own["previous_max_key"]
    else:
        start = top if top is not None else max(stored_max() or 0, 0)
    new = number_rows(df.where(F.col(key).isNull()).drop(key), order, key, start + 1)
    found = KeyRange(start, new.count())
    if own is not None and found.new_rows > own["new_rows"] and top > start + own["new_rows"]:
        raise ValueError(f"run {run} of {table} has more new rows than it reserved keys for, and later runs follow it")
    if found.new_rows:
        row = [(table, found.previous_max_key, found.new_rows, found.max_key)]
        schema = "table_name string, previous_max_key bigint, new_rows bigint, max_key bigint"
        log_run(spark.createDataFrame(row, schema).coalesce(1), warehouse, KEY_REGISTER, f"{table}.{run}")
    new = new.select(*df.columns)
    return df.where(F.col(key).isNotNull()).unionByName(buckets.deal(new) if buckets else new), found
