"""An upsert sink for ``foreachBatch`` on plain Parquet that touches only what changed.

The target table is hash-partitioned into ``buckets`` folders by its key.  Each micro-batch:

1. is cached, since it is read twice (a stateful micro-batch is costly to recompute);
2. lists the buckets its keys fall into (at most ``buckets`` values);
3. reads only those buckets (partition pruning), drops the rows whose key is in the batch
   and adds the batch rows;
4. overwrites just those buckets (dynamic partition overwrite): tasks write to a staging
   folder and the job commit swaps the touched bucket folders in, so the old bucket files
   it reads stay in place until every task has finished.

A streamed aggregate emits each key once per micro-batch, and an upsert by unique keys is
idempotent, so a micro-batch replayed after a failure - even one that had already replaced
some buckets - leaves the same table.  Keys compare null-safely: a streamed aggregate emits
a NULL key as a group of its own, and its next update must replace the earlier row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from martkit.sources.feeds import path_exists

BUCKET = "__bucket"


def _stored_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BUCKET, IntegerType())])


def read_upserted(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current rows of an upserted table (empty when nothing was written yet)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(_stored_schema(schema)).option("basePath", root).parquet(root)
    return stored.drop(BUCKET)


class UpsertSink:
    """``foreachBatch`` function that upserts each micro-batch by ``keys``."""

    def __init__(self, root: str, keys: Sequence[str], schema: StructType, buckets: int = 64):
        self.root = root
        self.keys = list(keys)
        self.schema = schema
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*self.schema.fieldNames()).withColumn(BUCKET, self._bucket()).persist()
        try:
            self._upsert(spark, rows)
        finally:
            rows.unpersist()

    def _upsert(self, spark: SparkSession, rows: DataFrame) -> None:
        touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        if not touched:
            return
        if path_exists(spark, self.root):
            current = (
                spark.read.schema(_stored_schema(self.schema))
                .option("basePath", self.root)
                .parquet(self.root)
                .where(F.col(BUCKET).isin(touched))
            )
        else:
            current = spark.createDataFrame([], _stored_schema(self.schema))
        batch_keys = rows.select(*[F.col(k).alias(f"__k_{k}") for k in self.keys])
        cond = None
        for k in self.keys:
            c = current[k].eqNullSafe(batch_keys[f"__k_{k}"])
            cond = c if cond is None else cond & c
        kept = current.join(batch_keys, cond, "left_anti")
        updated = kept.unionByName(rows).repartition(BUCKET)
        (
            updated.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.root)
        )
