"""Two refreshes of one warehouse: keys stay, logs append or replace, facts resolve keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from martkit.plans.marts import MARTS
from martkit.plans.refresh import refresh_star_schema
from martkit.sources import buckets_of, path_exists, read_table, table_path
from martkit.sources.key_register import read_key_register


def _counts(df):
    return {r["table"]: r["rows"] for r in df.collect()}


def test_two_refreshes_keep_keys_and_treat_logs_as_declared(spark, sf_small, scratch_dir):
    first = _counts(refresh_star_schema(spark, sf_small, scratch_dir, suffix="run1"))
    keys_before = {
        name: {tuple(r[:-1]): r[-1] for r in read_table(spark, scratch_dir, name).select(*spec.keys, spec.surrogate).collect()}
        for name, spec in MARTS.items()
        if spec.surrogate and name in first
    }
    second = _counts(refresh_star_schema(spark, sf_small, scratch_dir, suffix="run2"))

    assert second["item_orphan_log"] == 2 * first["item_orphan_log"]
    assert second["recipient_orphan_log"] == first["recipient_orphan_log"]
    for name, before in keys_before.items():
        spec = MARTS[name]
        mart = read_table(spark, scratch_dir, name)
        assert mart.where(F.col(spec.surrogate).isNull()).count() == 0, name
        assert mart.where(F.col(spec.surrogate) <= 0).count() == 0, name
        after = {tuple(r[:-1]): r[-1] for r in mart.select(*spec.keys, spec.surrogate).collect()}
        for key, sk in before.items():
            if None not in key:
                assert after.get(key) == sk, (name, key)

    offers = read_table(spark, scratch_dir, "loyalty_offer_dimension")
    assert offers.select("offer_id").distinct().count() == offers.select("loyalty_offer_key").distinct().count()
    register = {r["table_name"]: r["top"] for r in read_key_register(spark, scratch_dir).groupBy("table_name").agg(F.max("max_key").alias("top")).collect()}
    for name in keys_before:
        assert register[name] == read_table(spark, scratch_dir, name).agg(F.max(MARTS[name].surrogate)).first()[0], name
    runs = read_table(spark, scratch_dir, "item_orphan_log").groupBy("run_id").count().collect()
    assert {r["run_id"]: r["count"] for r in runs} == dict.fromkeys(("run1", "run2"), first["item_orphan_log"])

    sales = read_table(spark, scratch_dir, "sales_return_fact")
    item_ids = read_table(spark, scratch_dir, "item_dimension").select("item_key", "item_id")
    joined = sales.join(item_ids, sales["offering_item_key"] == item_ids["item_key"])
    assert joined.where("item_id != sku_number").count() == 0
    catalogued = sales.join(item_ids, sales["sku_number"] == item_ids["item_id"], "left_semi").count()
    assert joined.count() == catalogued > 0
    store_ids = read_table(spark, scratch_dir, "store_dimension").select("store_key", F.col("store_id").alias("id"))
    assert sales.where("store_id != ''").count() == sales.join(store_ids, "store_key").where("store_id = id").count()
    assert sales.where("subclass_key > 0").count() > 0
    assert sales.where(F.col("individual_key").isNull() | F.col("transaction_date_key").isNull()).count() == 0
    assert sales.where(F.col("member_flag").isNull()).count() == 0
    lines = spark.read.parquet(f"{sf_small}/saledetail.parquet")
    digit_sku = F.coalesce(F.col("item_number_sku").rlike("^[0-9]+$"), F.lit(False))
    # Keyed rows are replaced, and rows whose item key is NULL are not added again.
    assert sales.where(F.col("item_key").isNotNull()).count() == lines.where(digit_sku).count()
    assert sales.where(F.col("item_key").isNull()).count() == lines.where(~digit_sku).count()
    assert {k: v for k, v in first.items() if k != "item_orphan_log"} == {k: v for k, v in second.items() if k != "item_orphan_log"}
    tickets = spark.read.parquet(f"{sf_small}/salonsaledetail.parquet").select("salon_tran_num", "salon_store_num")
    assert second["salon_sales_header_fact"] == tickets.distinct().count()


def test_fact_dates_find_their_day_and_leavers_are_flagged(spark, sf_small, scratch_dir):
    day = spark.sql("SELECT explode(sequence(DATE'2023-12-01', DATE'2026-01-31')) AS business_day_date")
    days = day.selectExpr(
        "business_day_date", "year(business_day_date) calendar_year", "quarter(business_day_date) calendar_quarter",
        "month(business_day_date) calendar_month", "weekofyear(business_day_date) calendar_week",
        "dayofweek(business_day_date) calendar_week_day", "1 weekday_flag",
    )
    holidays = spark.createDataFrame([], "holiday_date date, holiday_flag int, holiday_name string")
    fiscal = spark.createDataFrame([], "date_ date, period_year long, period string, week_number long")
    nobody = spark.createDataFrame([], "recipient_id long")
    refresh_star_schema(spark, sf_small, scratch_dir, suffix="a", calendar_feeds=(days, holidays, fiscal))
    refresh_star_schema(spark, sf_small, scratch_dir, suffix="b", current_member_ids=nobody)
    calendar = read_table(spark, scratch_dir, "date_dimension").select("date_key")
    for fact, column in (
        ("sales_return_fact", "transaction_date_key"), ("sales_return_fact", "order_date_key"),
        ("points_header_fact", "transaction_date_key"), ("salon_sales_header_fact", "salon_transaction_date_key"),
    ):
        keys = read_table(spark, scratch_dir, fact).select(F.col(column).alias("date_key")).where("date_key between 20240101 and 20251231")
        assert keys.count() > 0 and keys.join(calendar, "date_key", "left_anti").count() == 0, (fact, column)
    assert read_table(spark, scratch_dir, "individual_dimension").where("not deleted_flag").count() == 0


def test_refresh_resolves_fact_keys_against_loaded_dimensions(spark, sf_small, scratch_dir):
    refresh_star_schema(spark, sf_small, scratch_dir, suffix="keys", bucket_count=3)
    for name, spec in MARTS.items():
        if path_exists(spark, table_path(scratch_dir, name)):
            buckets = buckets_of(spark, table_path(scratch_dir, name))
            assert buckets.count == 3 and set(spec.keys) <= set(buckets.columns), name
    headers = read_table(spark, scratch_dir, "points_header_fact")
    lines = read_table(spark, scratch_dir, "points_detail_fact")
    items = read_table(spark, scratch_dir, "item_dimension")
    assert headers.where(F.col("individual_key").isNull() | F.col("transaction_date_key").isNull()).count() == 0
    assert lines.where(F.col("points_header_key").isNull() | F.col("offering_item_key").isNull()).count() == 0
    known = {r[0] for r in headers.select("points_header_key").collect()} | {0}
    assert {r[0] for r in lines.select("points_header_key").distinct().collect()} <= known
    item_keys = {r[0] for r in items.select("item_key").collect()} | {0}
    assert {r[0] for r in lines.select("offering_item_key").distinct().collect()} <= item_keys
    cards = read_table(spark, scratch_dir, "credit_card_points_header_fact")
    assert cards.where(F.col("individual_key").isNull()).count() == 0
    coverage = {(r.fact, r.foreign_key): r for r in read_table(spark, scratch_dir, "fact_key_coverage").collect()}
    sales_rows = read_table(spark, scratch_dir, "sales_return_fact").count()
    cov = coverage[("sales_return_fact", "individual_key")]
    assert cov.fact_rows == sales_rows == cov.resolved_rows + cov.unknown_rows
    assert cov.no_key_rows == 0 and cov.resolved_rows > 0
    members = read_table(spark, scratch_dir, "individual_dimension")
    emails = read_table(spark, scratch_dir, "email_address_dimension")
    assert members.where(F.col("primary_email_touchpoint_key").isNotNull()).count() > 0
    email_keys = {r[0] for r in emails.select("email_touchpoint_key").collect()}
    assert {r[0] for r in members.select("primary_email_touchpoint_key").where("primary_email_touchpoint_key IS NOT NULL").collect()} <= email_keys
