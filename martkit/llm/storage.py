"""Writing intermediate tables to the shared work folder, and exact running sums."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.session import work_dir


#: Tables written for the result that is being made, if they are to be removed after it.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet under the shared checkpoint folder and reads it back.

    This cuts the lineage, survives lost executors, and gives later joins the table's true
    size to choose their strategy by.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if _scratch.get() is not None:
        _scratch.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_alone(make: Callable[[], DataFrame], spark: SparkSession, name: str) -> DataFrame:
    """Materializes what ``make`` returns, then removes the tables that were materialized on the way.

    So nothing that ``make`` keeps but its result may need them afterwards.  If it fails, they stay.
    """
    written: list[str] = []
    outer = _scratch.set(written)
    try:
        df = make()
    finally:
        _scratch.reset(outer)
    result = materialize(df, name)
    for path in written:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    return result


def long_texts(df: DataFrame, rows: int = 1000) -> DataFrame:
    """``df`` itself, after limiting its session to ``rows`` rows per Arrow batch.

    Whole documents go to the Python workers; at Spark's default of 10,000 a batch of long ones
    would fill their memory.  A lower limit that the session already has stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark = df.sparkSession
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))
    return df


def running_sums(
    df: DataFrame, narrow: DataFrame, group: str, key: str, value: str, name: str, rows_per_bucket: int = 100_000
) -> DataFrame:
    """Adds to every row, as ``name``, the exact sum of ``value`` over its group's earlier rows.

    Rows are ordered by ``key``, an evenly spread hash of 63 bits, and then by ``value``.  The
    top bits of the key cut every group into buckets; sums per bucket give each bucket its
    start, and the rows are then summed bucket by bucket.  So a group that holds most rows is
    spread over 256 buckets or more, and no task sees a whole group.

    ``narrow`` has the rows of ``df`` with these three columns only; reading it twice should be
    cheap.  NULL is a group like any other.
    """
    bits = max(8, (narrow.count() // rows_per_bucket).bit_length())
    bucket = F.shiftright(key, 63 - bits)
    totals = narrow.groupBy(F.col(group).alias("_group"), bucket.alias("_bucket")).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_group", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    starts = materialize(starts, "bucket-starts")
    inside = Window.partitionBy(group, "_in").orderBy(key, value).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn("_in", bucket).withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    placed = summed.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_in") == F.col("_bucket")))
    return placed.withColumn(name, F.col(name) + F.col("_offset")).drop("_in", "_group", "_bucket", "_offset")


def hash_key(*columns: str, seed: int = 0):
    """An evenly spread, repeatable, non-negative 63-bit key of the columns."""
    return F.xxhash64(*columns, F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))
