"""Structured Streaming versions of the loads.

Each job reads a feed folder as a file stream (new files are new micro-batches, in any
order), keeps what it needs in Spark's state store, and writes through a sink that is
exactly-once under restarts:

* newest-version jobs (points headers, consents) keep one row per key in a streaming
  aggregate - the greatest ``(ordering..., rest...)`` struct - so a late older version can
  never overwrite a newer one, and upsert each micro-batch's changed keys into the fact,
  rewriting only the hash buckets those keys fall into;
* accumulating jobs (orphan buyers, daily points) keep running counts and sums per key;
  there is deliberately no watermark, because late lines must still count in their own day;
* the sales fact stream appends each micro-batch through the file sink, whose metadata log
  makes replays after a restart invisible to readers.

Every job takes a ``checkpoint`` folder; restarting with the same folder resumes from the
last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions import clean_timestamp, valid_numeric_id
from martkit.plans.individuals import latest_consents
from martkit.plans.points import (
    NEWEST_POINTS_HEADERS_SQL,
    POINTS_HEADER_FACT_LOAD_SQL,
    map_points_header,
    newest_points_headers,
)
from martkit.plans.sales import SALES_LOAD_COLUMNS, stage_sales_return_fact
from martkit.session import work_dir
from martkit.sources import feed_path, read_feed, stream_feed
from martkit.plans.sqltext import ts19 as _t19
from martkit.sources.schema import schema
from martkit.streaming.sinks import UpsertSink, read_upserted

POINTS_HEADER_STREAM_COLUMNS = [
    "points_transaction_id",
    "transaction_status",
    "receipt_base",
    "tier_name",
    "transaction_datetime",
    "individual_id",
]

CONSENT_SCHEMA = schema(
    "irecipientid bigint, ioptintypeid bigint, ioptin boolean, tslastmodified timestamp"
)
ORPHAN_STREAM_SCHEMA = schema("recipient_id bigint, first_seen timestamp, lines bigint")
ROLLUP_STREAM_SCHEMA = schema(
    "recipient_id bigint, day date, lines bigint, base_points double, bonus_points double"
)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (on local disk, checkpointed as changelogs) rather
    than in executor memory, so one row per key can grow to many millions of keys.

    A provider the session already names explicitly is left alone, since a checkpoint must
    be restarted with the provider that wrote it.
    """
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    current = spark.conf.get(_PROVIDER_KEY, default)
    if current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def _materialise(static: DataFrame) -> DataFrame:
    """Computes the static side of a stream-static join once.

    Spark re-plans the static side for every micro-batch; checkpointing it means each batch
    scans the stored result instead of re-reducing the whole feed.
    """
    from martkit.session import checkpoint_dir

    checkpoint_dir(static.sparkSession)
    return static.checkpoint(eager=True)


def _run(query_writer, available_now: bool = True, timeout: float | None = None):
    """Starts a streaming write and waits for it (``availableNow`` drains what is on file)."""
    writer = query_writer.trigger(availableNow=True) if available_now else query_writer
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout)
    return query


def _upsert_stream(
    updates: DataFrame, sink_dir: str, keys: list[str], schema: StructType, checkpoint: str, available_now: bool,
    buckets: int = 64,
):
    use_disk_backed_state(updates.sparkSession)
    sink = UpsertSink(sink_dir, keys, schema, buckets)
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    return _run(writer, available_now)


def points_header_stream(
    spark: SparkSession, source: str, sink_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 64,
):
    """Maintains the points header fact from a stream of header versions.

    State holds the newest version per transaction; each micro-batch's changed
    transactions are upserted into the fact by ``points_transaction_id``.
    """
    stream = stream_feed(spark, source, "pointsheader", max_files_per_trigger)
    facts = map_points_header(newest_points_headers(stream)).select(*POINTS_HEADER_STREAM_COLUMNS)
    schema = StructType([facts.schema[c] for c in POINTS_HEADER_STREAM_COLUMNS])
    return _upsert_stream(facts, sink_dir, ["points_transaction_id"], schema, checkpoint, available_now, buckets)


def points_header_stream_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    from martkit.plans.marts import POINTS_HEADER_FACT

    schema = StructType([POINTS_HEADER_FACT.schema[c] for c in POINTS_HEADER_STREAM_COLUMNS])
    return read_upserted(spark, sink_dir, schema)


def consent_stream(
    spark: SparkSession, source: str, sink_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 64,
):
    """Keeps each member's newest consent per type from a stream of consent changes."""
    stream = stream_feed(spark, source, "emailoptdown", max_files_per_trigger)
    newest = latest_consents(stream)
    return _upsert_stream(newest, sink_dir, ["irecipientid", "ioptintypeid"], CONSENT_SCHEMA, checkpoint, available_now, buckets)


def recipient_orphan_stream_job(
    spark: SparkSession, source: str, recipients: DataFrame, sink_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 64,
):
    """Accumulates buyer ids of streamed sale lines that no member record has.

    The member ids are a static side of a stream-static anti join.  Per orphan id the state
    keeps the line count and the earliest valid transaction time.
    """
    stream = stream_feed(spark, source, "saledetail", max_files_per_trigger)
    known = _materialise(recipients.select(F.col("recipient_id").alias("__known")).distinct())
    buyers = stream.where(valid_numeric_id("recipient_id"))
    orphans = buyers.join(known, buyers["recipient_id"] == known["__known"], "left_anti")
    counts = orphans.groupBy("recipient_id").agg(
        F.min(clean_timestamp("transaction_date")).alias("first_seen"),
        F.count(F.lit(1)).alias("lines"),
    )
    return _upsert_stream(counts, sink_dir, ["recipient_id"], ORPHAN_STREAM_SCHEMA, checkpoint, available_now, buckets)


def points_rollup_stream_job(
    spark: SparkSession, source: str, pointsheader: DataFrame, sink_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, buckets: int = 64,
):
    """Sums points per member and day from streamed points lines.

    Each line takes the member of its header's newest version (a static side); the day is
    the UTC date of the line's ``last_modified``.  Late lines add to their own day.
    """
    stream = stream_feed(spark, source, "pointsdetail", max_files_per_trigger)
    owners = _materialise(
        newest_points_headers(pointsheader).select(
            F.col("transaction_id").alias("__tid"), F.col("fk_recipient_id").alias("recipient_id")
        )
    )
    lines = stream.join(owners, stream["transaction_id"] == owners["__tid"], "left")
    daily = lines.groupBy(
        "recipient_id", F.to_date(clean_timestamp("last_modified")).alias("day")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("base_point_amount").alias("base_points"),
        F.sum("bonus_point_amount").alias("bonus_points"),
    )
    return _upsert_stream(daily, sink_dir, ["recipient_id", "day"], ROLLUP_STREAM_SCHEMA, checkpoint, available_now, buckets)


def sales_return_fact_stream_job(
    spark: SparkSession, source: str, sink_dir: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Appends streamed sale lines to the sales fact with the batch load's cleaning."""
    stream = stream_feed(spark, source, "saledetail", max_files_per_trigger)
    facts = stage_sales_return_fact(stream).select(*SALES_LOAD_COLUMNS)
    writer = (
        facts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", sink_dir)
    )
    return _run(writer, available_now)


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_dir(spark, name)
    return f"{root}/table", f"{root}/_checkpoint"


def points_header_stream_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Runs the points header stream over the feed on file and returns the fact."""
    sink, checkpoint = _dirs(spark, "points_header_stream")
    points_header_stream(spark, feed_path(feed_dir, "pointsheader"), sink, checkpoint)
    return points_header_stream_table(spark, sink)


def consent_stream_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    sink, checkpoint = _dirs(spark, "consent_stream")
    consent_stream(spark, feed_path(feed_dir, "emailoptdown"), sink, checkpoint)
    return read_upserted(spark, sink, CONSENT_SCHEMA)


def recipient_orphan_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    sink, checkpoint = _dirs(spark, "recipient_orphan_stream")
    recipient_orphan_stream_job(
        spark, feed_path(feed_dir, "saledetail"), read_feed(spark, feed_dir, "recipients"), sink, checkpoint
    )
    return read_upserted(spark, sink, ORPHAN_STREAM_SCHEMA)


def points_rollup_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    sink, checkpoint = _dirs(spark, "points_rollup_stream")
    points_rollup_stream_job(
        spark, feed_path(feed_dir, "pointsdetail"), read_feed(spark, feed_dir, "pointsheader"), sink, checkpoint
    )
    return read_upserted(spark, sink, ROLLUP_STREAM_SCHEMA)


def sales_return_fact_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    sink, checkpoint = _dirs(spark, "sales_return_fact_stream")
    sales_return_fact_stream_job(spark, feed_path(feed_dir, "saledetail"), sink, checkpoint)
    return spark.read.parquet(sink)


# Reference SQL (DuckDB, over views named after the feeds): the final state after the whole
# feed has streamed through equals these batch results.
POINTS_HEADER_STREAM_LATEST_SQL = (
    "SELECT " + ", ".join(POINTS_HEADER_STREAM_COLUMNS) + f" FROM ({POINTS_HEADER_FACT_LOAD_SQL})"
)

RECIPIENT_ORPHAN_STREAM_SQL = f"""
SELECT recipient_id, MIN({_t19('transaction_date')}) AS first_seen, COUNT(*) AS lines
FROM saledetail
WHERE recipient_id IS NOT NULL AND recipient_id <> 0
  AND recipient_id NOT IN (SELECT recipient_id FROM recipients WHERE recipient_id IS NOT NULL)
GROUP BY recipient_id
"""

POINTS_ROLLUP_STREAM_SQL = f"""
SELECT h.fk_recipient_id AS recipient_id, CAST({_t19('d.last_modified')} AS DATE) AS day,
  COUNT(*) AS lines, SUM(d.base_point_amount) AS base_points, SUM(d.bonus_point_amount) AS bonus_points
FROM pointsdetail d LEFT JOIN ({NEWEST_POINTS_HEADERS_SQL}) h ON d.transaction_id = h.transaction_id
GROUP BY 1, 2
"""
