"""Mixing, sharding and fingerprints on small made-up tables."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from martkit.llm.fingerprints import PrefixHashes, compare_with_next, likeness
from martkit.llm.mixing import mix_plan, mixed_documents, word_count
from martkit.llm.sharding import shard_by_bytes


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, size string")


def _made_up_rows(seed, count):
    rng = random.Random(seed)
    texts = [" ".join(["w"] * int(rng.paretovariate(0.9))) for _ in range(count)]
    return [(i, t, rng.choice(["big"] * 8 + ["small", "mid", None]), len(t), "kept") for i, t in enumerate(texts)]


def _expected_targets(sizes, most=3):
    """Shares by weight 1, 2, 3 in turn, the excess over the limit shared again until none is above."""
    names = sorted((n for n in sizes if n is not None), key=str.encode) + ([None] if None in sizes else [])
    weight = {n: i % 3 + 1 for i, n in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        free = [n for n in names if n not in fixed]
        rest = total - sum(fixed.values())
        share = {n: rest * weight[n] / sum(weight[m] for m in free) for n in free}
        above = [n for n in free if share[n] > most * sizes[n]]
        if not above:
            return fixed | share
        fixed |= {n: most * sizes[n] for n in above}


def test_mix_meets_each_target_exactly(spark):
    docs = _docs(spark, _made_up_rows(1, 700)).repartition(6)
    plan = mix_plan(docs, word_count("text")).cache()
    taken = F.col("copies") * F.col("size") + F.col("head")
    assert plan.where(taken > 3 * F.col("size")).count() == 0 and plan.count() == 700
    sums = plan.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"), F.sum(taken).alias("taken")).collect()
    want = _expected_targets({r["source"]: r["size"] for r in sums})
    for r in sums:
        assert abs(r["target"] - want[r["source"]]) < 1e-6 * r["target"] + 1e-9
        assert abs(r["taken"] - r["target"]) <= 0.5
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = mixed.groupBy("source").agg(F.sum(word_count("text")).alias("n"))
    # The document at the cut is taken whole if at least half of it is paid for, else left.
    whole = F.col("copies") * F.col("size") + F.when(2 * F.col("head") >= F.col("size"), F.sign("head") * F.col("size")).otherwise(0)
    want = {r["source"]: r["n"] for r in plan.groupBy("source").agg(F.sum(whole).alias("n")).collect()}
    assert {r["source"]: r["n"] for r in words.collect()} == want
    cuts = {r["source"]: r["size"] for r in plan.where("head > 0").collect()}
    assert cuts and all(2 * abs(want[r["source"]] - r["taken"]) <= cuts.get(r["source"], 0) for r in sums)
    assert mixed.join(docs, ["doc_id", "text"], "left_anti").count() == 0
    assert mixed.where("n_chars != length(text) or size != 'kept'").count() == 0


def test_mix_of_odd_rows(spark):
    rows = [(1, None, "a", 0, "x"), (2, "", "a", 0, "x"), (3, "one two", None, 7, "x"), (3, "one two", None, 7, "x"), (None, " w ", "b", 3, "x")]
    docs = _docs(spark, rows)
    plan = {(r["doc_id"], r["source"]): r for r in mix_plan(docs, word_count("text")).collect()}
    assert plan[1, "a"]["target"] == 0 and plan[None, "b"]["target"] == 2 and plan[3, None]["target"] == 3
    assert mixed_documents(docs).where("source = 'a'").count() == 2
    assert mixed_documents(docs.limit(0)).count() == 0


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rows = _made_up_rows(2, 3000)
    docs = _docs(spark, rows).repartition(5)
    got = shard_by_bytes(docs, shards=7).select("doc_id", "size", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in got) == list(range(3000))
    largest, by_shard = max(r["size"] for r in got), {}
    for r in got:
        assert r["size"] == len(rows[r["doc_id"]][1].encode()) + 8
        by_shard.setdefault(r["shard"], []).append(r)
    sizes = [sum(r["size"] for r in part) for part in by_shard.values()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 2 * largest
    for part in by_shard.values():
        assert sorted(r["slot"] for r in part) == list(range(len(part)))


def test_shards_of_odd_rows(spark):
    rows = [(None, None, None, None, None)] * 3 + [(1, "é", None, 1, "x")] * 2
    got = shard_by_bytes(_docs(spark, rows), shards=3).collect()
    assert sorted(r["size"] for r in got) == [8, 8, 8, 10, 10]
    assert len({(r["shard"], r["slot"]) for r in got}) == 5
    assert shard_by_bytes(_docs(spark, []), shards=3).count() == 0


def test_spans_and_common_extensions():
    rng = random.Random(3)
    for _ in range(300):
        a, b = ("".join(rng.choices("abé\U0001F600", weights=[8, 1, 1, 1], k=rng.randint(0, 40))) for _ in range(2))
        x, y = PrefixHashes.of(a), PrefixHashes.of(b)
        i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
        want = 0
        while i + want < len(a) and j + want < len(b) and a[i + want] == b[j + want]:
            want += 1
        assert x.common_extension(i, y, j) == want
        assert (x.fingerprint() == y.fingerprint()) == (a == b)


def test_likeness_follows_the_shared_text():
    text = "".join(random.Random(4).choices("abcdefgh ", k=5000))
    own = PrefixHashes.of(text).fingerprint()
    assert likeness(own, own) == 1
    assert likeness(own, PrefixHashes.of(text[:2500] + "X" + text[2501:]).fingerprint()) > 0.9
    assert 0.6 < likeness(own, PrefixHashes.of(text[:3750]).fingerprint()) < 0.8
    assert likeness(own, PrefixHashes.of(text[::-1]).fingerprint()) < 0.1
    assert likeness(own, PrefixHashes.of("").fingerprint()) == 0


def test_likeness_sees_text_shared_between_edits_at_both_ends():
    text = "".join(random.Random(7).choices("abcdefgh ", k=5000))
    for whole in (text, "the same line again\n" * 250):
        edited = "X" + whole[1:-1] + "Y"
        assert likeness(*(PrefixHashes.of(t).fingerprint() for t in (whole, edited))) > 0.9
    moved = PrefixHashes.of(text[2500:] + text[:2500]).fingerprint()
    assert likeness(PrefixHashes.of(text).fingerprint(), moved) > 0.9


def test_edited_texts_use_the_next_document(spark):
    rng = random.Random(6)
    rows = [(3 * i, "".join(rng.choices("ab é\n", k=rng.choice([0, 1, 5, 40, 900])))) for i in range(90)] + [(271, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in compare_with_next(docs, rows_per_part=10).collect()}
    assert len(got) == len(rows)
    for k, (doc_id, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % len(rows)][1] or ""
        cut = len(text) // 4
        edited = text[: len(text) - cut] + after[:cut]
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id]["near_next"] == likeness(PrefixHashes.of(text).fingerprint(), PrefixHashes.of(after).fingerprint())


def test_fingerprints_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "x"), (None, None), (1, "y"), (1, "y")], "doc_id long, text string")
    assert compare_with_next(docs).count() == 4
    assert compare_with_next(docs.limit(0)).count() == 0
    assert compare_with_next(docs.where("text = 'x'")).count() == 1
