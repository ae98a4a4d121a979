"""Warehouse tables on Parquet: create, read, reload, append, back up and publish.

A warehouse is a folder; each table is ``<warehouse>/<table>``.  Parquet offers no
transactions, and overwriting a path that the same plan reads deletes the data before the
plan runs.  So a rewrite of a mart always goes through :func:`publish_with_backup`:

1. copy the mart's files to ``<table>__backup_<suffix>`` unless that backup already completed
   (each copy is a fresh attempt folder inside it; only a committed attempt counts),
2. build the new mart **from the backup** (never from the mart being overwritten),
3. overwrite the mart.

A run stopped at any point can be rerun with the same suffix: a completed backup is reused
and is never taken again from a half-written mart.  Completion is Spark's ``_SUCCESS``
marker, which is written only after every task committed.

A table can be bucketed by its business key (:mod:`martkit.sources.buckets`).  It stays so when
it is published again, its backup has the same buckets, and merging a batch into it then shuffles
the batch alone.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.sources.buckets import Buckets, buckets_of, read_buckets, write_buckets
from martkit.sources.copies import copy_folder
from martkit.sources.feeds import path_exists


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def backup_name(table: str, suffix: str) -> str:
    """Backup table name from the table and the run suffix."""
    return f"{table}__backup_{suffix}"


def new_run_suffix(now: _dt.datetime | None = None) -> str:
    """A fresh run suffix: UTC time to the microsecond plus a short random tag.

    Two runs on one day, or even in one second, never share a suffix.
    """
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex[:6]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table folder holds a fully committed write."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def create_table(spark: SparkSession, warehouse: str, table: str, schema: StructType) -> str:
    """Creates an empty typed table if nothing is there yet; returns its path."""
    path = table_path(warehouse, table)
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return path


class StoppedRunError(RuntimeError):
    """A mart was left half-written by a stopped run that has not been rerun yet."""


def read_table(
    spark: SparkSession, warehouse: str, table: str, schema: StructType | None = None
) -> DataFrame:
    return _read(spark, table_path(warehouse, table), schema)


def _read(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    buckets = buckets_of(spark, path)
    if buckets is not None:
        return read_buckets(spark, path, buckets, schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Selects ``schema``'s columns by name, in its order, cast to its types.

    Columns the frame lacks become typed NULLs.  Binding by name (never by position) keeps a
    reordered select from shifting values into the wrong column.
    """
    from pyspark.sql import functions as F

    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        expr = F.col(src) if src is not None else F.lit(None)
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def reload_table(df: DataFrame, warehouse: str, table: str, buckets: Buckets | None = None) -> str:
    """Replaces a table's contents with ``df``.  ``df`` must not read this same table.

    With ``buckets`` the files are bucketed.  Rows that are not dealt that way yet
    (:meth:`Buckets.deal`) make up to one file per task and bucket.
    """
    path = table_path(warehouse, table)
    if buckets is None:
        df.write.mode("overwrite").parquet(path)
    else:
        write_buckets(df, path, buckets)
    return path


def append_table(df: DataFrame, warehouse: str, table: str) -> str:
    """Appends ``df`` to a table, never replacing what is there.  The table must not be bucketed."""
    path = table_path(warehouse, table)
    if buckets_of(df.sparkSession, path) is not None:
        raise ValueError(f"{path} is bucketed; publish it anew in place of appending to it")
    df.write.mode("append").parquet(path)
    return path


def log_run(df: DataFrame, warehouse: str, table: str, run: str) -> None:
    """Writes what one run adds to a log; repeating the run replaces its own rows and no others.

    ``run`` may have letters, digits, dots, dashes and underscores.
    """
    if not re.fullmatch(r"[A-Za-z0-9._-]+", run):
        raise ValueError(f"run {run!r} cannot name a folder")
    df.write.mode("overwrite").parquet(f"{table_path(warehouse, table)}/run_id={run}")


def log_runs(df: DataFrame, warehouse: str, table: str) -> None:
    """Like :func:`log_run` for many runs at once, told apart by the column ``run_id``."""
    writer = df.write.partitionBy("run_id").option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite").parquet(table_path(warehouse, table))


def read_log(spark: SparkSession, warehouse: str, table: str, schema: str) -> DataFrame:
    """All runs of a log whose own columns are ``schema``, with their ``run_id``."""
    return spark.read.schema(f"{schema}, run_id string").parquet(table_path(warehouse, table))


def _committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The first fully committed ``attempt-*`` folder of a backup, if any."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    attempts = sorted(
        status.getPath().toString()
        for status in fs.listStatus(path)
        if status.isDirectory() and status.getPath().getName().startswith("attempt-")
    )
    for attempt in attempts:
        if is_complete(spark, attempt):
            return attempt
    return None


def backup_path(spark: SparkSession, warehouse: str, table: str, suffix: str) -> str | None:
    """Where the completed backup of ``table`` for ``suffix`` lies, or None."""
    return _committed_attempt(spark, table_path(warehouse, backup_name(table, suffix)))


def read_backup(
    spark: SparkSession, warehouse: str, table: str, suffix: str, schema: StructType | None = None
) -> DataFrame:
    path = backup_path(spark, warehouse, table, suffix)
    if path is None:
        raise FileNotFoundError(f"no completed backup of {table} for run {suffix}")
    return _read(spark, path, schema)


def snapshot_table(
    spark: SparkSession, warehouse: str, table: str, suffix: str, schema: StructType | None = None
) -> str:
    """Copies a table to its backup for ``suffix`` unless that backup already completed;
    returns the completed backup's folder.

    Each copy goes to a fresh ``attempt-*`` folder inside the backup table and only a
    committed attempt counts, so an attempt cut short by a stopped run is ignored and never
    removed.  A new attempt copies the mart, which a stopped attempt never touched (the mart
    is only overwritten after its backup completed).

    Tasks copy the files as they are.  Where they cannot reach the store by themselves, Spark
    reads and writes the rows.
    """
    done = backup_path(spark, warehouse, table, suffix)
    if done is not None:
        return done
    src = table_path(warehouse, table)
    attempts = table_path(warehouse, backup_name(table, suffix))
    if is_complete(spark, src):
        attempt = f"{attempts}/attempt-{uuid.uuid4().hex}"
        if copy_folder(spark, src, attempt):
            return attempt
        data = _read(spark, src, schema)
    elif path_exists(spark, src):
        raise StoppedRunError(
            f"{src} was left half-written by a stopped run; rerun that run with its own suffix, "
            "which rebuilds the table from its completed backup"
        )
    elif schema is not None:
        data = spark.createDataFrame([], schema)
    else:
        raise FileNotFoundError(f"table {src} does not exist and no schema was given")
    return reload_table(data, attempts, f"attempt-{uuid.uuid4().hex}", buckets_of(spark, src))


def publish_with_backup(
    spark: SparkSession,
    warehouse: str,
    table: str,
    build: Callable[[DataFrame], DataFrame],
    suffix: str,
    schema: StructType | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Backs a mart up under ``suffix``, builds the new mart from the backup and overwrites it.

    ``build`` receives the backed-up mart and returns the new mart.  Rerunning with the same
    suffix after a stop reuses the completed backup, so the result is the same as an
    uninterrupted run.  Returns the published mart as read back from storage.

    ``buckets`` says how to bucket the new mart; by default it is as its backup was.
    """
    backup = snapshot_table(spark, warehouse, table, suffix, schema)
    new = build(_read(spark, backup, schema))
    if schema is not None:
        new = conform(new, schema)
    reload_table(new, warehouse, table, buckets or buckets_of(spark, backup))
    return read_table(spark, warehouse, table, schema)
