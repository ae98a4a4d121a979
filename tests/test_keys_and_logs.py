"""Hot keys in lookups, the key register, run logs and inferred stores."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from martkit.operators.keys import resolve_key
from martkit.operators.ranking import preferred_value
from martkit.plans.stores import item_keys, resolve_item_store_keys, stage_store_dimension
from martkit.sources import log_run, log_runs, read_log
from martkit.sources.key_register import number_new_rows, read_key_register

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def small_partitions(spark):
    """Settings under which small tables are shuffled and split like large ones."""
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("kind", ["keys", "preferred"])
def test_lookups_split_a_hot_key(spark, small_partitions, kind):
    rows = spark.range(400_000).select(F.when(F.rand(1) < 0.3, 7).otherwise(F.col("id") % 5000).alias("buyer"), F.rand(2).alias("amount"))
    if kind == "keys":
        members = spark.range(1, 5001).select(F.col("id").alias("member"), (F.col("id") * 10).alias("key"))
        found = resolve_key(rows, members, "buyer", "member", "key", "member_key")
        assert found.where("buyer > 0 and member_key != buyer * 10 or buyer = 0 and member_key != 0").count() == 0
    else:
        found = preferred_value(rows, "buyer", "amount", ["amount"])
        assert found.where("preferred_value < amount").count() == 0
    assert found.count() == 400_000
    tasks = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert max(tasks) <= 2 * statistics.median(tasks), sorted(tasks)


def test_preferred_value_of_null_keys(spark):
    rows = spark.createDataFrame([(None, "a", 1), (None, "b", 2), (1, "c", 0)], "id long, name string, rank int")
    assert sorted(r["preferred_value"] for r in preferred_value(rows, "id", "name", ["rank"]).collect()) == ["b", "b", "c"]


def test_keys_start_above_the_stored_highest_key(spark, scratch_dir):
    def load(rows, run, stored=lambda: pytest.fail("the register knows the highest key")):
        keyed, found = number_new_rows(spark.createDataFrame(rows, "key long, id string"), scratch_dir, "shop", "key", ["id"], run, stored)
        return {r["id"]: r["key"] for r in keyed.collect()}, tuple(found)

    assert load([(4, "a"), (None, "c"), (None, "b")], "r1", lambda: 4) == ({"a": 4, "b": 5, "c": 6}, (4, 2))
    # The row with the highest key is gone; its key is not given again.
    assert load([(4, "a"), (5, "b"), (None, "d")], "r2") == ({"a": 4, "b": 5, "d": 7}, (6, 1))
    before = sorted(map(tuple, read_key_register(spark, scratch_dir).collect()))
    assert load([(4, "a"), (None, "c"), (None, "b")], "r1") == ({"a": 4, "b": 5, "c": 6}, (4, 2))
    assert load([(4, "a"), (5, "b")], "r3") == ({"a": 4, "b": 5}, (7, 0))
    assert sorted(map(tuple, read_key_register(spark, scratch_dir).collect())) == before
    with pytest.raises(ValueError, match="later runs"):
        load([(None, "c"), (None, "b"), (None, "x")], "r1")


def test_a_repeated_run_replaces_its_own_log_entries(spark, scratch_dir):
    def entries():
        return sorted(map(tuple, read_log(spark, scratch_dir, "log", "id string").collect()))

    log_runs(spark.createDataFrame([("a", "2024-01"), ("b", "2024-02"), ("c", "undated")], "id string, run_id string"), scratch_dir, "log")
    log_run(spark.createDataFrame([("x",), ("y",)], "id string"), scratch_dir, "log", "2024-02")
    assert entries() == [("a", "2024-01"), ("c", "undated"), ("x", "2024-02"), ("y", "2024-02")]
    log_run(spark.createDataFrame([], "id string"), scratch_dir, "log", "2024-02")
    assert entries() == [("a", "2024-01"), ("c", "undated")]
    with pytest.raises(ValueError, match="folder"):
        log_run(spark.createDataFrame([], "id string"), scratch_dir, "log", "../other")


def test_sale_lines_find_their_item_subclass_and_store(spark):
    lines = spark.createDataFrame([("1", "s1"), ("01", "s1 "), (None, None), ("2", "")], "item_number_sku string, store_number string")
    cards = spark.createDataFrame([("s2",)], "sstorenum string")
    salon = spark.createDataFrame([("s1",)], "salon_store_num string")
    stores = stage_store_dimension(lines, cards, salon)
    assert sorted((r["store_id"], r["store_nk"]) for r in stores.collect()) == [(s, f"LOCATION-STORE-{s}") for s in ("s1", "s1 ", "s2")]
    stores = spark.createDataFrame([("s1", 5), ("s1 ", 6)], "store_id string, store_key long")
    items = spark.createDataFrame([("1", 3, "b"), ("2", 4, "z")], "item_id string, item_key long, subclass_id string")
    subclasses = spark.createDataFrame([("b", 9)], "subclass_id string, subclass_key long")
    found = resolve_item_store_keys(lines, item_keys(items, subclasses), stores)
    keys = found.select("item_number_sku", "offering_item_key", "subclass_key", "store_key").collect()
    assert sorted(map(tuple, keys), key=str) == [("01", 0, 0, 6), ("1", 3, 9, 5), ("2", 4, 0, 0), (None, 0, 0, 0)]
