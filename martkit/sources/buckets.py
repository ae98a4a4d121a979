"""Tables whose files are bucketed by key, so that merging a batch does not shuffle the table.

Spark keeps the bucketing of a table in its catalog.  A warehouse folder has to be readable
without one, so the folder itself notes how its files were dealt, and reading it declares a
table for that folder just long enough to get a DataFrame.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: The note in a bucketed table's folder; readers of Parquet skip names with an underscore.
NOTE = "_buckets.json"


@dataclass(frozen=True)
class Buckets:
    """Rows with equal hashes of ``columns`` lie in the same one of ``count`` buckets."""

    columns: tuple[str, ...]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """``df`` with one partition per bucket, which then becomes one file per bucket."""
        return df.repartition(self.count, *self.columns)


def _file(spark: SparkSession, name: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def buckets_of(spark: SparkSession, path: str) -> Buckets | None:
    """How the table in the folder ``path`` is bucketed, None if it is not."""
    fs, note = _file(spark, f"{path}/{NOTE}")
    if not fs.exists(note):
        return None
    stream = fs.open(note)
    try:
        found = json.loads(stream.readUTF())
    finally:
        stream.close()
    return Buckets(tuple(found["columns"]), found["count"])


def write_buckets(df: DataFrame, path: str, buckets: Buckets) -> None:
    """Replaces the table in the folder ``path`` by ``df``, bucketed.

    A write that stops before the note is there leaves a plain table.
    """
    spark, name = df.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").mode("overwrite").option("path", path)
    try:
        writer.bucketBy(buckets.count, *buckets.columns).saveAsTable(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # the catalog's entry; the files stay
    fs, note = _file(spark, f"{path}/{NOTE}")
    stream = fs.create(note, True)
    try:
        stream.writeUTF(json.dumps({"columns": buckets.columns, "count": buckets.count}))
    finally:
        stream.close()


def read_buckets(spark: SparkSession, path: str, buckets: Buckets, schema: StructType | None = None) -> DataFrame:
    """Reads a bucketed table so that joins and groupings by its bucket columns need no shuffle."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = (schema or spark.read.parquet(path).schema).toDDL()
    keys = ", ".join(f"`{c}`" for c in buckets.columns)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) INTO {buckets.count} BUCKETS LOCATION '{location}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
