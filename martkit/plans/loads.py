"""Loading one table by itself, outside a whole refresh.

A load goes to the ``warehouse`` folder that it is given, under a ``run`` suffix: the table is backed
up, built from the backup and rewritten, so a stopped load is repeated with its suffix.  Without a
warehouse a load fills a new one below the shared work folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martkit.plans.marts import MartSpec
from martkit.session import work_dir
from martkit.sources import log_run, new_run_suffix, publish_with_backup, read_log, read_table, reload_table


def publish_load(
    spark: SparkSession, spec: MartSpec, build: Callable[[DataFrame], DataFrame], warehouse: str | None, run: str | None
) -> DataFrame:
    """Publishes the mart that ``build`` makes of the one on file; a new mart starts empty."""
    warehouse = warehouse or work_dir(spark, "warehouse")
    return publish_with_backup(spark, warehouse, spec.name, build, run or new_run_suffix(), spec.schema)


def replace_side_table(rows: DataFrame, table: str, warehouse: str | None) -> DataFrame:
    """Replaces a table that a load keeps beside its marts, and returns it as stored."""
    spark = rows.sparkSession
    warehouse = warehouse or work_dir(spark, "warehouse")
    reload_table(rows, warehouse, table)
    return read_table(spark, warehouse, table, rows.schema)


def add_to_log(rows: DataFrame, table: str, warehouse: str | None, run: str | None) -> DataFrame:
    """Adds the rows of a run to a log that is never replaced, and returns them as stored."""
    spark = rows.sparkSession
    warehouse, run = warehouse or work_dir(spark, "warehouse"), run or new_run_suffix()
    log_run(rows, warehouse, table, run)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return read_log(spark, warehouse, table, columns).where(f"run_id = '{run}'").drop("run_id")
