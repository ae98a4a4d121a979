"""Hand-worked cases for the generic join and enrichment operators."""

from __future__ import annotations

import datetime as dt

from martkit.operators.enrich import Branch, orphan_keys, pivot_latest
from martkit.operators.joins import cast_key_join, join_latest, normalized_text_join, residual_join, union_distinct


def test_cast_key_join_compares_as_text(spark):
    ids = spark.createDataFrame([(7,)], "n bigint")
    texts = spark.createDataFrame([("7",), ("007",)], "t string")
    got = [r.t for r in cast_key_join(ids, texts, "n", "t", "inner").collect()]
    assert got == ["7"]


def test_normalized_text_join_ignores_case_and_outer_space(spark):
    names = spark.createDataFrame([(" ann\t",), ("Bo b",), ("\u00a0bob ",)], "name string")
    scores = spark.createDataFrame([("ANN", 1.0), ("bob", 2.0)], "first string, score double")
    got = {r.name: r.score for r in normalized_text_join(names, scores, "name", "first").collect()}
    assert got == {" ann\t": 1.0, "Bo b": None, "\u00a0bob ": 2.0}


def test_union_distinct_collapses_nulls(spark):
    a = spark.createDataFrame([(1,), (None,)], "x bigint")
    b = spark.createDataFrame([(1,), (None,), (2,)], "x bigint")
    assert sorted((r.x is None, r.x) for r in union_distinct(a, b).collect()) == [(False, 1), (False, 2), (True, None)]


def test_residual_join_keeps_the_extra_predicate_in_the_condition(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    right = spark.createDataFrame([(1, False), (2, True)], "k2 bigint, ok boolean")
    out = residual_join(left, right, left["k"] == right["k2"], right["ok"])
    assert sorted((r.k, r.ok) for r in out.collect()) == [(1, None), (2, True)]


def test_join_latest_takes_the_newest_version_without_a_time_bound(spark):
    lines = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "id bigint, v string")
    versions = spark.createDataFrame([(1, "a", 10), (1, "b", 11), (2, None, 20), (2, "", 21)], "id bigint, ts string, sale bigint")
    got = {r.id: r.sale for r in join_latest(lines, versions, "id", "id", ["ts"], ["sale"]).collect()}
    assert got == {1: 11, 2: 21, 3: None}


def test_orphan_keys_hand_case(spark):
    used = spark.createDataFrame([(1,), (2,), (2,), (0,), (None,), (None,)], "id bigint")
    dim = spark.createDataFrame([(1,)], "id bigint")
    out = orphan_keys([Branch(used, "id")], dim, "id", "id", dt.datetime(2025, 1, 1))
    assert sorted((r.id is None, r.id) for r in out.collect()) == [(False, "0"), (False, "2"), (True, None)]
    assert {r.load_date for r in out.collect()} == {dt.datetime(2025, 1, 1)}


def test_pivot_latest_hand_case(spark):
    events = spark.createDataFrame(
        [(5, 12, True, dt.datetime(2024, 1, 1)), (5, 12, False, dt.datetime(2024, 1, 2)), (5, 16, True, dt.datetime(2024, 1, 3))],
        "id bigint, t bigint, v boolean, ts timestamp",
    )
    out = pivot_latest(events, "id", "t", {12: "promo", 13: "rewards"}, "v", "ts", "opt").first()
    assert (out.opt_promo, out.opt_promo_date) == (False, dt.date(2024, 1, 2))
    assert (out.opt_rewards, out.opt_rewards_date) == (None, None)
