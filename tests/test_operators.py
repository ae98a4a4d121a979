"""Hand-worked cases for the column functions and warehouse operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martkit.functions import (
    clean_date,
    clean_timestamp,
    is_valid_date_text,
    parse_timestamp,
    valid_numeric_id,
    valid_text_id,
)
from martkit.operators.keys import assign_surrogate_keys, number_rows
from martkit.operators.merge import classify_changes, replace_by_key, soft_delete, upsert, upsert_drop_null_keys
from martkit.operators.ranking import latest_per_key, preferred_value
from martkit.plans.calendar import fiscal_calendar
from martkit.plans.sales import sales_measures
from martkit.sources.schema import schema


def col_values(df, c):
    return [r[0] for r in df.select(c).collect()]


def test_date_texts_are_read_by_casts_and_not_by_patterns(spark):
    """Patterns take twice as long a value, and nearly every load reads dates."""
    texts = ["0000-01-01", "1582-10-10", "1500-02-29", "2024-02-29", "2025-02-30", "2025-01-01 24:00:00", "2025-01-01T23:59:59+02"]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    read = df.select(clean_date("s").cast("string"), clean_timestamp("s").cast("string"), is_valid_date_text("s"))
    assert "gettimestamp" not in read._jdf.queryExecution().toString().lower()
    days = [(s, f"{s} 00:00:00", True) for s in ("0000-01-01", "1582-10-10")]
    assert [tuple(r) for r in read.collect()] == [
        *days, (None, None, False), ("2024-02-29", "2024-02-29 00:00:00", True), (None, None, False),
        ("2025-01-01", None, False), ("2025-01-01", "2025-01-01 23:59:59", True),
    ]


def test_clean_date_and_timestamp_handle_blank_invalid_and_offsets(spark):
    df = spark.createDataFrame(
        [("",), (None,), ("2018-07-26 10:11:12",), ("2018-02-30",), ("2018-07-26 10:11:12.987-05:00",),
         ("31/12/2024",), ("N/A",), ("0000-00-00 00:00:00",), ("2018-07-26T10:11:12Z",), ("2018-07-26",)],
        "s string",
    )
    out = df.select(
        clean_date("s").alias("d"), clean_timestamp("s").alias("t"), is_valid_date_text("s").alias("v")
    ).collect()
    assert [r.d for r in out] == [
        None, None, dt.date(2018, 7, 26), None, dt.date(2018, 7, 26), None, None, None,
        dt.date(2018, 7, 26), dt.date(2018, 7, 26),
    ]
    assert out[4].t == dt.datetime(2018, 7, 26, 10, 11, 12)
    assert out[8].t == dt.datetime(2018, 7, 26, 10, 11, 12)
    assert out[9].t == dt.datetime(2018, 7, 26)
    assert [r.v for r in out] == [False, None, True, False, True, False, False, False, True, True]


def test_parse_timestamp_keeps_fraction_and_applies_offset(spark):
    df = spark.createDataFrame([("2024-03-05 10:11:12.250-05:00",), ("2024-03-05",), ("2024-02-30",)], "s string")
    got = col_values(df.select(parse_timestamp("s").alias("t")), "t")
    assert got == [dt.datetime(2024, 3, 5, 15, 11, 12, 250000), dt.datetime(2024, 3, 5), None]


def test_id_validity(spark):
    df = spark.createDataFrame([(None,), ("",), ("0",), ("00",), ("7",)], "s string")
    assert col_values(df.select(valid_text_id("s").alias("v")), "v") == [False, False, False, True, True]
    nums = spark.createDataFrame([(None,), (0,), (5,)], "n bigint")
    assert col_values(nums.select(valid_numeric_id("n").alias("v")), "v") == [False, False, True]


MART = [(10, 1, "a"), (20, 2, "b"), (30, None, "c")]
STAGE = [(None, 2, "B"), (None, 3, "C"), (None, None, "D")]
SCHEMA = "sk bigint, k bigint, v string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_replace_by_key(spark):
    mart, stage = spark.createDataFrame(MART, SCHEMA), spark.createDataFrame(STAGE, SCHEMA)
    assert _rows(replace_by_key(mart, stage, ["k"])) == _rows(
        spark.createDataFrame([(10, 1, "a"), (None, 2, "B"), (None, 3, "C"), (30, None, "c"), (None, None, "D")], SCHEMA)
    )


def test_upsert_keeps_surrogates_and_passes_null_keys(spark):
    mart, stage = spark.createDataFrame(MART, SCHEMA), spark.createDataFrame(STAGE, SCHEMA)
    assert _rows(upsert(mart, stage, ["k"], ["sk"])) == _rows(
        spark.createDataFrame([(10, 1, "a"), (20, 2, "B"), (None, 3, "C"), (30, None, "c"), (None, None, "D")], SCHEMA)
    )


def test_upsert_drop_null_keys(spark):
    mart, stage = spark.createDataFrame(MART, SCHEMA), spark.createDataFrame(STAGE, SCHEMA)
    assert _rows(upsert_drop_null_keys(mart, stage, ["k"], ["sk"])) == _rows(
        spark.createDataFrame([(10, 1, "a"), (20, 2, "B"), (None, 3, "C")], SCHEMA)
    )


def test_upsert_multiplies_duplicate_keys(spark):
    mart = spark.createDataFrame([(1, 5, "x"), (2, 5, "y")], SCHEMA)
    stage = spark.createDataFrame([(None, 5, "p"), (None, 5, "q"), (None, 5, "r")], SCHEMA)
    out = upsert(mart, stage, ["k"], ["sk"])
    assert out.count() == 6
    assert sorted(col_values(out, "sk")) == [1, 1, 1, 2, 2, 2]


def test_upsert_twice_is_idempotent_and_never_changes_keys(spark):
    mart = spark.createDataFrame([(1, 1, "a"), (2, 2, "b")], SCHEMA)
    stage = spark.createDataFrame([(None, 2, "B"), (None, 3, "C")], SCHEMA)
    once = upsert(mart, stage, ["k"], ["sk"])
    twice = upsert(once, stage, ["k"], ["sk"])
    assert _rows(once) == _rows(twice)
    assert {r.k: r.sk for r in once.collect() if r.sk is not None} == {1: 1, 2: 2}
    empty = spark.createDataFrame([], SCHEMA)
    assert _rows(upsert(mart, empty, ["k"], ["sk"])) == _rows(mart)


def test_classify_changes(spark):
    earlier = spark.createDataFrame([(1,), (2,)], "k bigint")
    later = spark.createDataFrame([(2,), (3,)], "k bigint")
    got = {r.k: r.change for r in classify_changes(earlier, later, ["k"]).collect()}
    assert got == {1: "unchanged", 2: "updated", 3: "new"}


def test_soft_delete(spark):
    dim = spark.createDataFrame([(1, False), (2, False), (3, True), (4, None)], "k bigint, deleted_flag boolean")
    ids = spark.createDataFrame([(1,), (3,)], "k bigint")
    got = {r.k: r.deleted_flag for r in soft_delete(dim, ids, "k").collect()}
    assert got == {1: False, 2: True, 3: True, 4: None}
    nobody = spark.createDataFrame([], "k bigint")
    assert all(r.deleted_flag for r in soft_delete(dim.where("k < 3"), nobody, "k").collect())


def test_latest_per_key_breaks_ties_on_remaining_columns_and_null_lowest(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-02", 5), (1, "2024-01-02", 7), (1, None, 9), (2, None, 1), (2, None, None)],
        "k bigint, ts string, v bigint",
    )
    got = {r.k: (r.ts, r.v) for r in latest_per_key(df, ["k"], ["ts"]).collect()}
    assert got == {1: ("2024-01-02", 7), 2: (None, 1)}


def test_preferred_value_ranks_blank_last_and_keeps_every_row(spark):
    df = spark.createDataFrame([(1, "Hair", 1), (1, "", 2)], "sid bigint, name string, seq bigint")
    order = [F.coalesce(F.col("name") != "", F.lit(True)), "seq", F.col("name").isNull(), "name"]
    out = preferred_value(df, "sid", "name", order, "best")
    assert col_values(out, "best") == ["Hair", "Hair"]
    df2 = df.unionByName(spark.createDataFrame([(1, None, 3)], "sid bigint, name string, seq bigint"))
    assert col_values(preferred_value(df2, "sid", "name", order, "best"), "best") == [None, None, None]
    blanks = spark.createDataFrame([(None, "", 1), (None, "", 2)], "sid bigint, name string, seq bigint")
    assert col_values(preferred_value(blanks, "sid", "name", order, "best"), "best") == ["", ""]


def test_number_rows_is_dense_ordered_and_spans_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v")).repartition(7)
    out = number_rows(df, ["v"], "n", partitions=5).collect()
    assert sorted((r.v, r.n) for r in out) == [(v, v + 1) for v in range(500)]


def test_assign_surrogate_keys_continues_from_the_maximum(spark):
    df = spark.createDataFrame([(5, "a"), (None, "c"), (2, "b"), (None, "b"), (None, None)], "sk bigint, name string")
    got = sorted((r.name or "", r.sk) for r in assign_surrogate_keys(df, "sk", ["name"]).collect())
    assert got == [("", 6), ("a", 5), ("b", 2), ("b", 7), ("c", 8)]


def test_sales_measures_hand_cases(spark):
    rows = [(100.0, 4, -10.0, -5.0, 2.0, 3.0, 4.0, 6.0, 1.0, 7.0, 8.0, 40.0),
            (100.0, 0, -10.0, -5.0, None, None, 4.0, 6.0, 1.0, 7.0, 8.0, 40.0)]
    names = ["p", "q", "mk", "mc", "cc", "em", "wd", "sh", "mi", "bb", "k", "c"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} {'bigint' if n == 'q' else 'double'}" for n in names))
    m = sales_measures(*[F.col(n) for n in ["p", "q", "mk", "mc", "cc", "em", "wd", "sh", "mi", "bb", "k", "c"]])
    out = df.select(*[v.alias(k) for k, v in m.items()]).collect()
    assert out[0].item_price_modification_amount == -24 and out[0].net_sales_amount == 93
    assert out[0].unit_price_amount == 25 and out[0].transaction_price_modification_amount == 7
    assert out[0].gross_margin_amount == 42 and out[0].extended_discount_amount == 24
    assert out[1].item_price_modification_amount == -19 and out[1].net_sales_amount == 88
    assert out[1].unit_price_amount is None and out[1].gross_margin_amount == 47


def test_fiscal_calendar_hand_cases(spark):
    days = spark.createDataFrame(
        [(dt.date(2018, 7, 2), 2018, 3, 7, 27, 2, 1), (dt.date(2018, 7, 7), 2018, 3, 7, 27, 7, 0)],
        schema(
            "business_day_date date, calendar_year bigint, calendar_quarter bigint, calendar_month bigint, "
            "calendar_week bigint, calendar_week_day bigint, weekday_flag bigint"
        ),
    )
    holidays = spark.createDataFrame([(dt.date(2018, 7, 2), 1, "Holiday")], schema("holiday_date date, holiday_flag bigint, holiday_name string"))
    fiscal = spark.createDataFrame([(dt.date(2018, 7, 2), 2018, 6, 25)], schema("date_ date, period_year bigint, period bigint, week_number bigint"))
    out = {r.business_day_date: r for r in fiscal_calendar(days, holidays, fiscal).collect()}
    first, second = out[dt.date(2018, 7, 2)], out[dt.date(2018, 7, 7)]
    assert (first.calendar_holiday_flag, first.fiscal_quarter, first.fiscal_all) == (0, 2, 20180625)
    assert (second.calendar_holiday_flag, second.fiscal_quarter, second.fiscal_all) == (1, None, 0)


@pytest.mark.parametrize("flag,expected", [("0", False), ("1", True), ("", True), (None, True)])
def test_multi_use_flag(spark, flag, expected):
    from martkit.plans.dimensions import stage_loyalty_offer_dimension

    df = spark.createDataFrame(
        [(1, "m", "2024-01-01", "", flag, "c")],
        "offer_id bigint, offer_master_id string, offer_start_date string, offer_end_date string, "
        "is_multi_use string, offer_classification string",
    )
    assert col_values(stage_loyalty_offer_dimension(df), "is_multi_use") == [expected]


def test_newest_row_pick_combines_map_side_for_a_hot_key(spark):
    # Made-up rows where one key holds a third of all rows.
    rows = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).alias("k"),
        F.col("id").cast("string").alias("ts"),
        (F.col("id") * 2).alias("v"),
    )
    picked = latest_per_key(rows, ["k"], ["ts"])
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange")  # partial step sits below the shuffle
    hot = picked.where("k = 7").collect()
    assert len(hot) == 1 and hot[0].ts == max(str(i) for i in range(0, 3000, 3))


def test_member_flag_matches_any_id_but_null(spark):
    from martkit.plans.sales import member_flags
    from martkit.sources import FEED_SCHEMAS

    def sale(sale_id, rid, day):
        row = dict.fromkeys(FEED_SCHEMAS["saledetail"].fieldNames())
        row.update(sale_id=sale_id, recipient_id=rid, transaction_date=day, item_number_sku="1")
        return tuple(row[c] for c in FEED_SCHEMAS["saledetail"].fieldNames())

    def member(rid, card, signed):
        row = dict.fromkeys(FEED_SCHEMAS["recipients"].fieldNames())
        row.update(recipient_id=rid, card_number=card, sign_up_date=signed)
        return tuple(row[c] for c in FEED_SCHEMAS["recipients"].fieldNames())

    # Made-up sale lines and members (card numbers included) for the test.
    lines = spark.createDataFrame(
        [sale(1, 0, "2024-05-01"), sale(2, None, "2024-05-01"), sale(3, 5, "2024-05-01"),
         sale(4, 5, "2024-01-01"), sale(5, 6, "2024-05-01"), sale(6, 5, "N/A")],
        FEED_SCHEMAS["saledetail"],
    )
    members = spark.createDataFrame(
        [member(0, "C0", "2024-02-01"), member(5, "C5", "2024-03-01"), member(5, "", "2023-01-01"),
         member(6, None, "2020-01-01")],
        FEED_SCHEMAS["recipients"],
    )
    got = {r.transaction_id: r.member_flag for r in member_flags(lines, members).collect()}
    assert got == {"1": 1, "2": 0, "3": 1, "4": 0, "5": 0, "6": 0}


def test_walk_to_top_reports_root_top_broken_and_cycle(spark):
    from martkit.operators.hierarchy import flatten_hierarchy, walk_to_top

    nodes = spark.createDataFrame(
        [
            ("1", "All", None, 1), ("10", "Div", "1", 2), ("100", "Dept", "10", 3),
            ("11", "Empty division", "1", 2), ("100", "Dept", "10", 3),
            ("7", "Orphan top", "", 5), ("8", "Lost", "999", 5),
            ("a", "A", "b", 5), ("b", "B", "a", 5), ("c", "C", "a", 4),
        ],
        schema("id string, name string, parent string, lvl bigint"),
    )
    got = {r.id: (r.top_id, r.hops, r.status) for r in walk_to_top(nodes, "id", "parent", "lvl").collect()}
    assert got == {
        "1": ("1", 0, "root"), "10": ("1", 1, "root"), "100": ("1", 2, "root"), "11": ("1", 1, "root"),
        "7": ("7", 0, "top"), "8": ("8", 0, "broken"),
        "a": ("b", 1, "cycle"), "b": ("a", 1, "cycle"), "c": ("b", 2, "cycle"),
    }
    paths = flatten_hierarchy(nodes, "id", "parent", "lvl", "name", ["root", "division", "department"]).collect()
    assert sorted((p.root_id, p.division_id, p.department_id) for p in paths) == [
        ("1", "10", "100"), ("1", "11", None)
    ]


def _frame(spark, name, rows):
    from martkit.sources import FEED_SCHEMAS

    return spark.createDataFrame(rows, FEED_SCHEMAS[name])


def test_phone_survivorship_moves_to_the_next_source_not_older_rows(spark):
    from martkit.plans.individuals import PhoneSources, survive_phones

    base = spark.createDataFrame([(1,), (2,), (3,), (4,)], "recipient_id bigint")
    sources = PhoneSources(
        # Made-up phone numbers for the test.
        phones=_frame(spark, "phonenumber", [(1, 1, None), (2, 1, "111"), (5, 2, "555"), (6, 2, "666")]),
        surveys=_frame(spark, "surveydata", [(1, 1, None, "222", "s"), (1, 3, None, None, "s"), (2, 3, None, "333", "s")]),
        card_accounts=spark.createDataFrame(
            [(3, dt.datetime(2024, 1, 1), "h-old", None, None), (4, dt.datetime(2024, 1, 2), None, None, "e4"),
             (4, dt.datetime(2024, 1, 1), "h4-old", None, None)],
            "irecipientid bigint, tslastmodified timestamp, shomephonenumber string, smobilephonenumber string, semployeephonenumber string",
        ),
    )
    got = {r.recipient_id: r.primary_complete_phone_number for r in survive_phones(base, "recipient_id", sources).collect()}
    assert got == {1: "222", 2: "555", 3: "333", 4: "e4"}


def test_gender_label_and_value_follow_independent_chains(spark):
    from martkit.plans.individuals import GENDER_SOURCE_LABELS, GenderSources, resolve_gender

    # Made-up members, surveys, preferences, name scores and demographics for the test.
    base = spark.createDataFrame(
        [(1, "Ann", None), (2, "Bob", "U"), (3, "Cy", None), (4, "Dee", " f ")],
        "recipient_id bigint, first_name string, gender string",
    )
    sources = GenderSources(
        surveys=_frame(spark, "surveydata", [(1, 3, 1, None, "s"), (2, 3, 9, None, "s"), (3, 2, 1, None, "s")]),
        preferences=_frame(spark, "preference", [(1, 1, "gender", "other"), (2, 1, "color", "female")]),
        name_scores=_frame(spark, "name_gender_scores", [(" ann ", -0.4), ("CY", 0.0)]),
        demographics=_frame(spark, "demographics", [(3, "Male")]),
    )
    got = {r.recipient_id: (r.gender_source, r.final_gender) for r in resolve_gender(base, sources).collect()}
    assert got == {
        1: (GENDER_SOURCE_LABELS["preference"], "F"),
        2: (GENDER_SOURCE_LABELS["survey"], "M"),
        3: (GENDER_SOURCE_LABELS["demographics"], "M"),
        4: (GENDER_SOURCE_LABELS["record"], " f "),
    }


def test_number_rows_spreads_a_hot_group_and_keeps_keys_dense(spark):
    # Made-up rows: a third share one ordering key.
    df = spark.range(0, 900).select(
        F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"), (F.col("id") % 7).alias("x")
    )
    out = number_rows(df, ["k"], "n", partitions=6)
    sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 300
    keys = sorted(r.n for r in out.collect())
    assert keys == list(range(1, 901))
    hot = sorted(r.n for r in out.where("k = -1").collect())
    assert hot == list(range(1, 301))
    # Rows that differ keep their numbers from run to run; identical rows may swap.
    first = sorted((r.k, r.x, r.n) for r in out.collect())
    again = sorted((r.k, r.x, r.n) for r in number_rows(df, ["k"], "n", partitions=6).collect())
    assert [(k, x) for k, x, _ in first] == [(k, x) for k, x, _ in again]
    assert {(k, x): sorted(n for kk, xx, n in first if (kk, xx) == (k, x)) for k, x, _ in first} == {
        (k, x): sorted(n for kk, xx, n in again if (kk, xx) == (k, x)) for k, x, _ in again
    }


def test_amounts_numeric_cannot_hold_become_null(spark):
    from martkit.functions import round9, to_numeric

    df = spark.createDataFrame([(1.23456789012,), (float("nan"),), (float("inf"),), (1e40,), (None,)], "x double")
    out = df.select(to_numeric("x").alias("n"), round9("x").alias("r")).collect()
    assert str(out[0].n) == "1.234567890" and out[0].r == 1.23456789
    assert [r.n for r in out[1:]] == [None, None, None, None]


def test_collapse_stage_keeps_newest_row_per_key_and_every_null_key_row(spark):
    from martkit.plans.marts import LOYALTY_OFFER_DIMENSION, collapse_stage

    rows = [
        (None, 1, "m", dt.date(2024, 1, 1), dt.date(2024, 2, 1), True, "c"),
        (None, 1, "m", dt.date(2024, 1, 1), dt.date(2024, 3, 1), True, "c"),
        (None, None, "x", None, None, True, "c"),
        (None, None, "y", None, None, True, "c"),
    ]
    stage = spark.createDataFrame(rows, LOYALTY_OFFER_DIMENSION.schema)
    out = collapse_stage(LOYALTY_OFFER_DIMENSION, stage).collect()
    assert sorted((r.offer_id or 0, r.offer_end or dt.date(1, 1, 1)) for r in out) == [
        (0, dt.date(1, 1, 1)), (0, dt.date(1, 1, 1)), (1, dt.date(2024, 3, 1))
    ]


def test_key_coverage_counts_resolved_unknown_and_missing(spark):
    from martkit.operators.audit import key_coverage

    fact = spark.createDataFrame([(5,), (5,), (0,), (None,), (7,)], "a bigint")
    keys = spark.createDataFrame([(5,), (5,), (0,), (6,)], "k bigint")
    assert key_coverage(fact, "f", "a", F.col("a"), keys).collect() == [("f", "a", 5, 2, 3, 0)]
    assert key_coverage(fact, "f", "a", F.col("a"), None).collect() == [("f", "a", 5, 0, 0, 5)]


def test_fallback_to_prior_fills_only_gaps_and_never_multiplies(spark):
    from martkit.plans.items import fallback_to_prior

    current = spark.createDataFrame(
        [("i1", "cat-new", None), ("i2", None, None), ("i3", None, "d3")], "item_id string, category_id string, root_id string"
    )
    prior = spark.createDataFrame(
        [("i1", "cat-old", "r1"), ("i2", "c2b", "r2"), ("i2", "c2a", "r2"), ("i2", None, None), ("i9", "x", "y")],
        "item_id string, category_id string, root_id string",
    )
    got = {r.item_id: (r.category_id, r.root_id) for r in fallback_to_prior(current, prior, "item_id", ["category_id", "root_id"]).collect()}
    assert got == {"i1": ("cat-new", "r1"), "i2": ("c2a", "r2"), "i3": (None, "d3")}
    assert fallback_to_prior(current, prior, "item_id", ["category_id", "root_id"]).count() == 3


def test_soft_delete_present_mode_flags_listed_ids_only(spark):
    dim = spark.createDataFrame([(1, False), (2, False), (3, True)], "k bigint, deleted_flag boolean")
    ids = spark.createDataFrame([(2,), (2,), (None,)], "k bigint")
    got = {r.k: r.deleted_flag for r in soft_delete(dim, ids, "k", when="present").collect()}
    assert got == {1: False, 2: True, 3: True}
    assert soft_delete(dim, ids, "k", when="present").count() == 3
