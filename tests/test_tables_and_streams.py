"""Two runs on disk, a run stopped mid-overwrite, and streams restarted from checkpoints."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martkit.operators.merge import upsert
from martkit.plans.individuals import latest_consents
from martkit.plans.points import stage_points_header_fact
from martkit.plans.sales import SALES_LOAD_COLUMNS, stage_sales_return_fact
from martkit.sources import (
    FEED_SCHEMAS,
    backup_name,
    backup_path,
    publish_with_backup,
    read_backup,
    reload_table,
    snapshot_table,
    table_path,
)
from martkit.sources.schema import schema
from martkit.streaming import jobs
from martkit.streaming.sinks import read_upserted

DIM = schema("sk bigint, k bigint, v string")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_publish_backs_up_then_rewrites_and_a_stopped_run_restarts_from_its_backup(spark, scratch_dir):
    mart = spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], DIM)
    stage = spark.createDataFrame([(None, 2, "B"), (None, 3, "C")], DIM)
    reload_table(mart, scratch_dir, "dim")

    def build(base):
        return upsert(base, stage, ["k"], ["sk"])

    expected = _sorted(upsert(mart, stage, ["k"], ["sk"]))

    # A copy cut short by an earlier stopped attempt is ignored and left in place.
    stale = os.path.join(table_path(scratch_dir, backup_name("dim", "run1")), "attempt-0-stopped")
    os.makedirs(stale)
    open(os.path.join(stale, "part-0.parquet"), "w").close()
    snapshot_table(spark, scratch_dir, "dim", "run1", DIM)
    backup = read_backup(spark, scratch_dir, "dim", "run1")
    failing = build(backup).withColumn("v", F.when(F.col("k") < 0, F.col("v")).otherwise(F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        reload_table(failing, scratch_dir, "dim")

    result = publish_with_backup(spark, scratch_dir, "dim", build, "run1", DIM)
    assert _sorted(result) == expected
    assert _sorted(read_backup(spark, scratch_dir, "dim", "run1", DIM)) == _sorted(mart)
    backups = [d for d in os.listdir(scratch_dir) if d.startswith(backup_name("dim", "run1"))]
    assert backups == [backup_name("dim", "run1")]
    assert os.path.exists(stale)
    first_backup = backup_path(spark, scratch_dir, "dim", "run1")
    publish_with_backup(spark, scratch_dir, "dim", build, "run1", DIM)
    assert backup_path(spark, scratch_dir, "dim", "run1") == first_backup

    again = publish_with_backup(spark, scratch_dir, "dim", build, "run2", DIM)
    assert _sorted(again) == expected


# Made-up points header versions for the stream tests.
HEADERS = [
    (1, 10, 1, None, 7, 70, 1.0, 1.0, 5.0, 0.0, 0.0, 0.0, 0.0, "P", "Gold", "2024-01-01", "2024-01-02 00:00:00"),
    (1, 10, 2, None, 7, 70, 1.0, 1.0, 6.0, 0.0, 0.0, 0.0, 0.0, "P", "Gold", "2024-01-01", "2024-01-05 00:00:00"),
    (1, 10, 3, None, 7, 70, 1.0, 1.0, 4.0, 0.0, 0.0, 0.0, 0.0, "P", "Gold", "2024-01-01", "2024-01-03 00:00:00"),
    (2, 11, 1, 5, 0, 71, None, None, None, None, None, None, None, None, " gold ", "2024-02-01T10:00:00Z", ""),
    (2, 11, 4, 5, 0, 71, None, None, 9.0, None, None, None, None, None, " gold ", "2024-02-01T10:00:00Z", None),
    (3, 12, 1, 6, None, 72, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, "Q", "GOLD", "2024-03-01 00:00:00.5-05:00", "2024-03-01"),
]


def _write_parts(spark, rows, name, folder, parts):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        spark.createDataFrame([rows[j] for j in part], FEED_SCHEMAS[name]).coalesce(1).write.mode(
            "overwrite"
        ).parquet(os.path.join(folder, f"part-{i}"))


def test_points_header_stream_keeps_newest_version_across_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    # Newest version of transaction 1 arrives first; an older one arrives after a restart.
    _write_parts(spark, HEADERS, "pointsheader", src, [[1, 3], [0, 5]])
    sink, ckpt = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "ckpt")
    jobs.points_header_stream(spark, src + "/part-*", sink, ckpt, max_files_per_trigger=1)
    spark.createDataFrame([HEADERS[2], HEADERS[4]], FEED_SCHEMAS["pointsheader"]).coalesce(1).write.parquet(
        os.path.join(src, "part-9")
    )
    jobs.points_header_stream(spark, src + "/part-*", sink, ckpt, max_files_per_trigger=1)
    jobs.points_header_stream(spark, src + "/part-*", sink, ckpt, max_files_per_trigger=1)
    got = _sorted(jobs.points_header_stream_table(spark, sink))
    batch = stage_points_header_fact(spark.createDataFrame(HEADERS, FEED_SCHEMAS["pointsheader"]))
    want = _sorted(batch.select(*jobs.POINTS_HEADER_STREAM_COLUMNS))
    assert got == want
    assert {r[0]: r[1] for r in got}[1] == 2


# Made-up consent changes, including a late older row and a NULL consent type.
CONSENTS = [
    (5, 12, True, "2024-01-01 00:00:00"),
    (5, 12, False, "2024-01-02 00:00:00"),
    (5, 12, None, "2024-01-02 00:00:00"),
    (5, None, True, None),
    (0, 12, True, "2024-01-03 00:00:00"),
    (None, 13, True, "2024-01-03 00:00:00"),
    (6, 13, True, None),
    (6, 13, False, None),
]


def test_consent_stream_matches_batch_after_late_rows_and_restart(spark, scratch_dir):
    rows = [(a, b, c, None if d is None else dt.datetime.fromisoformat(d)) for a, b, c, d in CONSENTS]
    src = os.path.join(scratch_dir, "src")
    _write_parts(spark, rows, "emailoptdown", src, [[1, 3], [2, 6]])
    sink, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    jobs.consent_stream(spark, src + "/part-*", sink, ckpt, max_files_per_trigger=1)
    spark.createDataFrame([rows[i] for i in (0, 4, 5, 7)], FEED_SCHEMAS["emailoptdown"]).coalesce(1).write.parquet(
        os.path.join(src, "part-9")
    )
    jobs.consent_stream(spark, src + "/part-*", sink, ckpt, max_files_per_trigger=1)
    got = _sorted(read_upserted(spark, sink, jobs.CONSENT_SCHEMA))
    want = _sorted(latest_consents(spark.createDataFrame(rows, FEED_SCHEMAS["emailoptdown"])))
    assert got == want


def test_sales_fact_stream_neither_loses_nor_repeats_lines(spark, scratch_dir, sf_small):
    lines = spark.read.schema(FEED_SCHEMAS["saledetail"]).parquet(os.path.join(sf_small, "saledetail.parquet"))
    src = os.path.join(scratch_dir, "src")
    first, second = lines.randomSplit([0.5, 0.5], seed=7)
    second.write.parquet(os.path.join(src, "part-0"))
    sink, ckpt = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "ckpt")
    jobs.sales_return_fact_stream_job(spark, src + "/part-*", sink, ckpt)
    first.write.parquet(os.path.join(src, "part-1"))
    jobs.sales_return_fact_stream_job(spark, src + "/part-*", sink, ckpt)
    jobs.sales_return_fact_stream_job(spark, src + "/part-*", sink, ckpt)
    got = spark.read.parquet(sink)
    want = stage_sales_return_fact(lines).select(*SALES_LOAD_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_sink_rewrites_only_touched_buckets_and_replays_idempotently(spark, scratch_dir):
    from martkit.streaming.sinks import BUCKET, UpsertSink

    sink_schema = schema("k bigint, v string")
    root = os.path.join(scratch_dir, "table")
    sink = UpsertSink(root, ["k"], sink_schema, buckets=16)
    sink(spark.createDataFrame([(i, "a") for i in range(200)] + [(None, "n")], sink_schema), 0)

    def bucket_files():
        out = {}
        for d in os.listdir(root):
            if d.startswith(BUCKET):
                out[d] = sorted(os.listdir(os.path.join(root, d)))
        return out

    before = bucket_files()
    update = spark.createDataFrame([(3, "b"), (None, "m")], sink_schema)
    sink(update, 1)
    sink(update, 1)
    after = bucket_files()
    changed = {d for d in after if after[d] != before.get(d)}
    assert 1 <= len(changed) <= 2
    got = {r.k: r.v for r in read_upserted(spark, root, sink_schema).collect()}
    assert len(got) == 201 and got[3] == "b" and got[None] == "m" and got[4] == "a"


def test_a_new_run_refuses_a_half_written_mart(spark, scratch_dir):
    from martkit.sources.tables import StoppedRunError

    mart = spark.createDataFrame([(1, 1, "a")], DIM)
    reload_table(mart, scratch_dir, "dim")
    snapshot_table(spark, scratch_dir, "dim", "run1", DIM)
    failing = mart.withColumn("v", F.raise_error(F.lit("stop")))
    with pytest.raises(Exception):
        reload_table(failing, scratch_dir, "dim")
    with pytest.raises(StoppedRunError):
        publish_with_backup(spark, scratch_dir, "dim", lambda base: base, "run2", DIM)
    rebuilt = publish_with_backup(spark, scratch_dir, "dim", lambda base: base, "run1", DIM)
    assert _sorted(rebuilt) == _sorted(mart)


def _split_feed(spark, sf_dir, name, parts, seed):
    rows = spark.read.schema(FEED_SCHEMAS[name]).parquet(os.path.join(sf_dir, f"{name}.parquet"))
    return rows.randomSplit([1.0] * parts, seed=seed)


@pytest.mark.parametrize("name", ["points_rollup", "recipient_orphan"])
def test_accumulating_streams_match_batch_after_restarts(spark, scratch_dir, sf_small, name):
    from tests.oracle import assert_same_rows, duck

    feed = "pointsdetail" if name == "points_rollup" else "saledetail"
    src = os.path.join(scratch_dir, "src")
    pieces = _split_feed(spark, sf_small, feed, 3, seed=11)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")

    def run():
        if name == "points_rollup":
            headers = spark.read.schema(FEED_SCHEMAS["pointsheader"]).parquet(os.path.join(sf_small, "pointsheader.parquet"))
            jobs.points_rollup_stream_job(spark, src + "/part-*", headers, sink, ckpt, max_files_per_trigger=1)
        else:
            members = spark.read.schema(FEED_SCHEMAS["recipients"]).parquet(os.path.join(sf_small, "recipients.parquet"))
            jobs.recipient_orphan_stream_job(spark, src + "/part-*", members, sink, ckpt, max_files_per_trigger=1)

    # The last piece arrives first; the rest arrive after a restart, and a final restart adds nothing.
    pieces[2].write.parquet(os.path.join(src, "part-0"))
    run()
    pieces[0].write.parquet(os.path.join(src, "part-1"))
    pieces[1].write.parquet(os.path.join(src, "part-2"))
    run()
    run()
    if name == "points_rollup":
        got, sql = read_upserted(spark, sink, jobs.ROLLUP_STREAM_SCHEMA), jobs.POINTS_ROLLUP_STREAM_SQL
    else:
        got, sql = read_upserted(spark, sink, jobs.ORPHAN_STREAM_SCHEMA), jobs.RECIPIENT_ORPHAN_STREAM_SQL
    assert_same_rows(got, duck(sf_small), sql)
