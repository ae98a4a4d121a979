"""Loads of one table: backed up, safe to repeat, and side tables replaced or added to."""

from __future__ import annotations

import pytest

from martkit.plans import dimensions, individuals, items, points, sales
from martkit.sources import backup_path, read_table


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (sales.sales_return_fact_load, "sales_return_fact"),
        (points.points_header_fact_load, "points_header_fact"),
        (dimensions.item_meta_dimension_load, "item_meta_dimension"),
    ],
)
def test_a_repeated_load_starts_from_its_backup(spark, sf_small, scratch_dir, load, table):
    first = load(spark, sf_small, scratch_dir, "monday").count()
    assert first > 0
    assert spark.read.parquet(backup_path(spark, scratch_dir, table, "monday")).count() == 0
    assert load(spark, sf_small, scratch_dir, "monday").count() == first
    load(spark, sf_small, scratch_dir, "tuesday")
    assert spark.read.parquet(backup_path(spark, scratch_dir, table, "tuesday")).count() == first


def test_side_tables_are_replaced_and_the_item_log_grows_by_run(spark, sf_small, scratch_dir):
    lines = sales.sale_line_quarantine(spark, sf_small, scratch_dir).count()
    assert sales.sale_line_quarantine(spark, sf_small, scratch_dir).count() == lines > 0
    members = individuals.recipient_orphan_log(spark, sf_small, scratch_dir)
    assert members.select("load_date").distinct().count() == 1
    assert individuals.recipient_orphan_log(spark, sf_small, scratch_dir).count() == read_table(spark, scratch_dir, "recipient_orphan_log").count()
    for run in ("monday", "tuesday", "tuesday"):
        rows = items.item_orphan_log(spark, sf_small, scratch_dir, run)
        assert rows.columns == ["item_id", "load_date"]
    assert read_table(spark, scratch_dir, "item_orphan_log").count() == 2 * rows.count() > 0
