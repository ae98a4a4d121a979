"""Checks that stop a load: conflicting rows of one key, and too many texts that are no dates."""

from __future__ import annotations

import pytest

from martkit.operators.guards import LostDatesError, check_dates, watch_dates
from martkit.operators.merge import upsert
from martkit.plans.refresh import refresh_star_schema
from martkit.sources.feeds import path_exists

SCHEMA = "sk long, id long, name string"


def test_conflicting_rows_of_a_key_stop_the_merge(spark):
    mart = spark.createDataFrame([(7, 1, "old")], SCHEMA)
    agreed = spark.createDataFrame([(None, 1, "a"), (None, 1, "a"), (None, 2, None), (None, 2, None), (None, None, "x"), (None, None, "y")], SCHEMA)
    merged = upsert(mart, agreed, ["id"], ["sk"], on_duplicate="raise").collect()
    assert sorted(map(tuple, merged), key=str) == sorted([(7, 1, "a"), (None, 2, None), (None, None, "x"), (None, None, "y")], key=str)
    assert upsert(mart, agreed, ["id"], ["sk"]).count() == 6
    conflict = agreed.union(spark.createDataFrame([(None, 2, "b")], SCHEMA))
    with pytest.raises(Exception, match="conflicting rows for id=2"):
        upsert(mart, conflict, ["id"], ["sk"], on_duplicate="raise").collect()
    with pytest.raises(ValueError, match="on_duplicate"):
        upsert(mart, agreed, ["id"], ["sk"], on_duplicate="ignore")


def test_lost_dates_are_counted_as_the_feed_is_read(spark):
    rows = [("2024-01-01", "N/A"), ("", None), (None, ""), ("2024-02-30", "2024-01-01T00:00:00Z")]
    feed, watch = watch_dates(spark.createDataFrame(rows, "signed string, opened string"), ["signed", "opened"])
    feed.write.format("noop").mode("overwrite").save()
    assert check_dates(watch, 0.5) == {"signed": 1, "opened": 1}
    with pytest.raises(LostDatesError, match="signed"):
        check_dates(watch, 0.4)


def test_a_refresh_that_loses_dates_publishes_nothing_of_that_load(spark, sf_small, scratch_dir):
    with pytest.raises(LostDatesError):
        refresh_star_schema(spark, sf_small, scratch_dir, suffix="strict", most_lost_dates=0.0)
    assert path_exists(spark, f"{scratch_dir}/feed_date_quality_report")
    assert not path_exists(spark, f"{scratch_dir}/email_address_dimension")
