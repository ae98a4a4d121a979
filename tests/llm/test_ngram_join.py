"""Near-duplicate groups against a brute-force comparison of all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from martkit.llm import ngram_join
from martkit.llm.ngram_join import drop_near_duplicates, near_duplicate_groups


def _shingles(text, width):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def _brute_force(rows, width, percent):
    sets = [(i, _shingles(t, width)) for i, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(i for (i, _), h in zip(sets, group) if h == g) for g in group}
    return sorted((i, len(s), least[g]) for (i, s), g in zip(sets, group))


def _made_up_texts(seed, count):
    """Random word sequences with copies, edited copies, chains of edits and a shared passage."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=25))
    texts = []
    for _ in range(count):
        kind = rng.random()
        if texts and kind < 0.5:
            edited = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
        elif kind < 0.65:
            texts.append(" ".join(rng.choices(words, k=rng.randint(5, 60))) + " " + passage)
        else:
            texts.append(" ".join(rng.choices(words, k=rng.choice([1, 3, 6, 12, 30, 80, 200, 600]))))
    return texts


def test_groups_equal_brute_force(spark):
    for seed, width, percent in ((1, 4, 85), (2, 5, 80), (3, 2, 60)):
        rows = list(enumerate(_made_up_texts(seed, 260)))
        random.Random(seed).shuffle(rows)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        got = sorted(tuple(r) for r in near_duplicate_groups(docs, width=width, percent=percent).collect())
        assert got == _brute_force(rows, width, percent)


def test_odd_rows(spark):
    rows = [
        (1, None, "x"),
        (2, "", None),
        (3, " \t\n", "x"),
        (4, "One", "x"),
        (5, "oNE", "x"),
        (6, "one two", "x"),
        (6, "one two", "x"),
        (7, "É é", None),
        (8, "é é", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(tuple(r) for r in near_duplicate_groups(docs).collect())
    assert got == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (6, 1, 6), (7, 1, 7), (8, 1, 8)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []


def test_null_ids_join_groups_without_naming_them(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (None, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {(None, 3), (3, 3), (None, None)}


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    other = " ".join(f"v{i}" for i in range(60))
    rows = [
        (1, long, "a"), (1, long, "a"), (2, long + " end", "b"), (None, long, "c"),  # one group, a row of it repeated
        (3, other, "d"), (2, "quite another text under the same id", "e"),
        (None, "no id but copies of each other", "f"), (None, "no id but copies of each other", "f"),
        (4, None, "g"), (5, "", "h"), (None, None, "i"), (None, None, "i"), (4, None, "g"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(3)
    kept = sorted(r["component_id"] for r in drop_near_duplicates(docs).collect())
    assert kept == ["a", "d", "e", "f", "g", "h", "i", "i"]
    assert drop_near_duplicates(docs.limit(0)).columns == docs.columns


def test_texts_that_only_share_a_passage_are_not_fetched_for_comparison(spark, monkeypatch):
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [" ".join([passage, *(f"w{rng.randrange(10**6)}" for _ in range(140))]) for _ in range(200)]
    texts.append(texts[0] + " end")
    compared, links = [], ngram_join._links

    def counted(members, sets, *limits):
        compared.append(sets.count())
        return links(members, sets, *limits)

    monkeypatch.setattr(ngram_join, "_links", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    linked = near_duplicate_groups(docs).where("doc_id != component_id").collect()
    assert [(r.doc_id, r.component_id) for r in linked] == [(200, 0)]
    assert compared == [2]


def test_sketches_keep_every_pair_that_may_be_linked():
    rng = np.random.default_rng(3)
    for percent in (40, 80, 95):
        for size in (1, 7, 63, 64, 65, 300, 511, 520, 3000):
            union = rng.integers(0, 2**63, size, dtype=np.uint64)
            cut = size * (100 - percent) // 100
            for own, other in ((cut, 0), (cut // 2, cut - cut // 2)):  # as different as links may be
                sets = [np.sort(union[own:]), np.sort(union[: size - other])]
                group = pa.table({"node": [1, 2], "n_shingles": list(map(len, sets)), "sketch": list(map(ngram_join.sketch, sets))})
                assert len(ngram_join._families_within(group, percent)) == 2
