"""Merge laws on generated batches with unique, non-NULL business keys."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martkit.operators.merge import replace_by_key, upsert
from martkit.sources.schema import schema

SCHEMA = schema("sk bigint, k bigint, v string")

keys = st.lists(st.integers(min_value=1, max_value=30), unique=True, max_size=12)
values = st.sampled_from(["a", "b", "", None])


def _batch(spark, ks, vs, with_keys):
    rows = [((i + 1) * 10 if with_keys else None, k, vs[i % len(vs)] if vs else None) for i, k in enumerate(ks)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((x is None, str(x)) for x in row))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(mart_keys=keys, stage_keys=keys, vs=st.lists(values, min_size=1, max_size=4))
def test_upsert_laws(spark, mart_keys, stage_keys, vs):
    mart = _batch(spark, mart_keys, vs, with_keys=True)
    stage = _batch(spark, stage_keys, list(reversed(vs)), with_keys=False)
    once = upsert(mart, stage, ["k"], ["sk"])
    twice = upsert(once, stage, ["k"], ["sk"])
    assert _rows(once) == _rows(twice)
    assert {r.k for r in once.collect()} == set(mart_keys) | set(stage_keys)
    before = {r.k: r.sk for r in mart.collect()}
    for r in once.collect():
        if r.k in before:
            assert r.sk == before[r.k]
        else:
            assert r.sk is None
    empty = spark.createDataFrame([], SCHEMA)
    assert _rows(upsert(mart, empty, ["k"], ["sk"])) == _rows(mart)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(mart_keys=keys, stage_keys=keys, vs=st.lists(values, min_size=1, max_size=4))
def test_replace_by_key_laws(spark, mart_keys, stage_keys, vs):
    mart = _batch(spark, mart_keys, vs, with_keys=False)
    stage = _batch(spark, stage_keys, list(reversed(vs)), with_keys=False)
    once = replace_by_key(mart, stage, ["k"])
    assert _rows(replace_by_key(once, stage, ["k"])) == _rows(once)
    assert sorted(r.k for r in once.collect()) == sorted(set(mart_keys) | set(stage_keys))
    staged = {r.k: r.v for r in stage.collect()}
    for r in once.collect():
        if r.k in staged:
            assert r.v == staged[r.k]
