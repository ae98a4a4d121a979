"""Bucketed marts merge without a shuffle of their own rows, and backups are copies of the files."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martkit.plans import refresh
from martkit.plans.marts import LOYALTY_OFFER_DIMENSION, SALES_RETURN_FACT, merge_into
from martkit.sources import Buckets, append_table, buckets_of, copies, publish_with_backup, read_backup, read_table, reload_table
from martkit.sources import snapshot_table, table_path
from martkit.sources.tables import conform


def _contents(folder: str) -> dict[str, bytes]:
    return {str(f.relative_to(folder)): f.read_bytes() for f in Path(folder).rglob("*") if f.is_file() and f.suffix != ".crc"}


def _rows(df):
    return sorted(map(str, df.collect()))


def _offers(spark, ids, text):
    return conform(ids.select(F.col("id").alias("offer_id"), F.lit(text).alias("offer_master_id")), LOYALTY_OFFER_DIMENSION.schema)


@pytest.fixture()
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("spec", [LOYALTY_OFFER_DIMENSION, SALES_RETURN_FACT], ids=lambda spec: spec.name)
def test_merging_into_a_bucketed_mart_shuffles_the_batch_only(spark, scratch_dir, no_broadcast, spec):
    keys = [F.col("id").cast(spec.schema[k].dataType).alias(k) for k in spec.keys]
    mart = conform(spark.range(200).select(*keys), spec.schema)
    buckets = Buckets(spec.keys, 6)
    reload_table(buckets.deal(mart), scratch_dir, spec.name, buckets)
    read = read_table(spark, scratch_dir, spec.name, spec.schema)
    assert _rows(read) == _rows(mart)

    batch = buckets.deal(conform(spark.range(150, 250).select(*keys), spec.schema))
    merged = refresh.merge_again(spec, read.where(F.col(spec.keys[0]).isNotNull()), batch)
    assert _rows(merged) == _rows(merge_into(spec, mart, batch))
    plan = merge_into(spec, read, batch)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    for line, later in zip(plan.splitlines(), plan.splitlines()[1:]):
        if "Exchange" in line:
            below = plan[plan.index(line) :]
            assert re.search(r"(FileScan|Range)", below).group() == "Range", plan


def test_a_bucketed_mart_stays_so_through_two_runs_and_a_repeated_one(spark, scratch_dir):
    spec = LOYALTY_OFFER_DIMENSION

    def publish(batch, run, **more):
        return _rows(refresh._publish(spark, scratch_dir, spec, lambda base: batch, run, **more))

    odd = spark.createDataFrame([(None,), (5,)], "id long")
    first = publish(_offers(spark, spark.range(50).union(odd), "old"), "one", bucket_count=4)
    path = table_path(scratch_dir, spec.name)
    assert buckets_of(spark, path) == Buckets(("offer_id",), 4)
    assert len(first) == 51
    second = publish(_offers(spark, spark.range(40, 60).union(odd), "new"), "two")
    assert buckets_of(spark, path) == Buckets(("offer_id",), 4)
    assert publish(_offers(spark, spark.range(40, 60).union(odd), "new"), "two") == second

    mart = read_table(spark, scratch_dir, spec.name, spec.schema)
    found = {r["offer_id"]: (r["loyalty_offer_key"], r["offer_master_id"]) for r in mart.collect()}
    assert mart.count() == len(found) == 61
    assert {k for k, (_, text) in found.items() if text == "new"} == {None, 5, *range(40, 60)}
    old = {r["offer_id"]: r["loyalty_offer_key"] for r in read_backup(spark, scratch_dir, spec.name, "two").collect()}
    assert all(found[k][0] == key for k, key in old.items() if k is not None)
    assert len({key for key, _ in found.values()}) == 61
    with pytest.raises(ValueError, match="bucketed"):
        append_table(mart, scratch_dir, spec.name)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_a_backup_is_whole_however_the_warehouse_is_named(spark, scratch_dir, scheme):
    reload_table(spark.range(100), f"{scheme}{scratch_dir}", "dim")
    snapshot_table(spark, f"{scheme}{scratch_dir}", "dim", "run")
    assert sorted(r["id"] for r in read_backup(spark, scratch_dir, "dim", "run", spark.range(0).schema).collect()) == list(range(100))


@pytest.mark.parametrize("buckets", [None, Buckets(("k",), 3)], ids=["plain", "bucketed"])
def test_a_backup_has_the_files_of_its_table(spark, scratch_dir, buckets):
    warehouse = f"{scratch_dir}/with space & 'quote'"
    mart = spark.range(1000).selectExpr("id k", "if(id % 7 = 0, null, uuid()) v")
    reload_table(mart, warehouse, "dim", buckets)
    backup = snapshot_table(spark, warehouse, "dim", "run")
    before = _contents(table_path(warehouse, "dim"))
    assert _contents(backup.removeprefix("file:")) == before and "_SUCCESS" in before
    assert buckets_of(spark, backup) == buckets
    changed = publish_with_backup(spark, warehouse, "dim", lambda base: base.where("k < 10"), "run")
    assert changed.count() == 10
    assert _contents(backup.removeprefix("file:")) == before


def test_rows_are_copied_where_workers_cannot_reach_the_store(spark, scratch_dir, monkeypatch):
    mart = spark.range(100).selectExpr("id k")
    buckets = Buckets(("k",), 3)
    reload_table(mart, scratch_dir, "dim", buckets)
    monkeypatch.setattr("martkit.sources.tables.copy_folder", lambda *_: False)
    backup = snapshot_table(spark, scratch_dir, "dim", "run")
    assert buckets_of(spark, backup) == buckets
    assert _rows(read_backup(spark, scratch_dir, "dim", "run")) == _rows(mart)
    assert copies._store("unheard-of://host/file") is None
