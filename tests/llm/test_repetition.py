"""Periodic runs, repeated byte strings and conversation tries against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from martkit.llm import conversation_trie, repeated_spans
from martkit.llm.conversation_trie import trie_report
from martkit.llm.periodic_runs import Grammar, find_runs, periodic_runs, run_digests
from martkit.llm.repeated_spans import without_repeated_strings


def _runs_by_comparing(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j + period - i >= max(6, 4 * period):
                found.setdefault((i, j + period - i), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _words(rng):
    """Made-up words, mostly with a periodic end."""
    words = [rng.randrange(rng.randint(1, 4)) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.7:
        at = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - at) // 3))
        words[at:] = [words[at + i % period] for i in range(len(words) - at)]
    return words


def test_runs_equal_those_found_by_comparing():
    rng = random.Random(1)
    for _ in range(400):
        texts = [_words(rng) for _ in range(rng.randint(1, 6))]
        flat = np.array([w for words in texts for w in words], dtype=np.int64)
        text, *runs = find_runs(flat, np.array([len(words) for words in texts]))
        for i, words in enumerate(texts):
            assert [tuple(map(int, run)) for t, *run in zip(text, *runs, strict=True) if t == i] == _runs_by_comparing(words)


def test_grammar_extensions_equal_plain_comparison():
    rng = random.Random(2)
    for _ in range(100):
        symbols = np.array([90, *[rng.randrange(2) for _ in range(rng.randint(2, 80))], 91])
        a, b = np.array([rng.sample(range(len(symbols)), 2) for _ in range(20)]).T
        plain = []
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            n = 0
            while max(i, j) + n < len(symbols) and symbols[i + n] == symbols[j + n]:
                n += 1
            plain.append(n)
        assert Grammar(symbols).common_extension(a, b).tolist() == plain


def test_runs_of_odd_rows(spark):
    long = "x " + "a b " * 40_000 + "y"
    rows = [(1, None, 5), (1, " \n ", 5), (None, "a a a a a a", 5), (4, " a a\ta a a a b", 5), (5, long, 5), (5, long, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in periodic_runs(docs).collect()]
    assert found == [
        (1, 0, [], ""), (1, 0, [], ""), (None, 6, [(0, 6, 1)], "a"), (4, 7, [], " a a a a a a b"),
        (5, 80_002, [(1, 80_000, 2)], "x a b y"), (5, 80_002, [(1, 80_000, 2)], "x a b y"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
    digests = run_digests(periodic_runs(docs)).collect()
    assert digests[4][1:6] == (1, 1, 80_000, 2, 40_000_000) and digests[0][1:6] == (0, None, None, None, None)
    assert digests[4]["runs_sha256"] == hashlib.sha256(b"1,80000,2\n").hexdigest()


def _without_repeats(texts, width):
    places = defaultdict(int)
    for text in texts:
        for i in range(len(text) - width + 1):
            places[text[i : i + width]] += 1
    for text in texts:
        gone = set()
        for i in range(len(text) - width + 1):
            if places[text[i : i + width]] > 1:
                gone.update(range(i, i + width))
        yield bytes(byte for i, byte in enumerate(text) if i not in gone)


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(20, 90))) for _ in range(8)]
    texts = [None, "", "short", "z" * 300, "xy" * 70, "z" * 39]
    for _ in range(120):  # passages within texts of their own, and near copies of whole texts
        text = "".join(rng.choices("abcdé ", k=rng.randint(0, 120))).join(rng.choices(passages, k=rng.randint(1, 4)))
        texts.append(text)
        if rng.random() < 0.3:
            at = rng.randrange(len(text))
            texts += [text, text[:at] + "#" + text[at + 1 :]]
    rows = [(i if i % 50 else None, text, 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    expected = sorted((i or -1, kept) for (i, _, _), kept in zip(rows, _without_repeats([(t or "").encode() for t in texts], 40), strict=True))
    for shard in (4096, 2):  # with two texts to a shard nearly every match lies between shards
        monkeypatch.setattr(repeated_spans, "SHARD", shard)
        found = without_repeated_strings(docs, 40).collect()
        assert sorted((r["doc_id"] or -1, bytes(r["kept"])) for r in found) == expected
        for r in found:
            assert r["n_bytes"] - sum(s["end"] - s["start"] for s in r["removed"]) == len(r["kept"])
    assert without_repeated_strings(docs.limit(0)).count() == 0


def test_a_row_repeated_with_its_id_repeats_its_text(spark):
    docs = spark.createDataFrame([(1, "ab" * 30 + "c" * 9), (1, "ab" * 30 + "c" * 9), (2, "d" * 15)], "doc_id long, text string")
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in without_repeated_strings(docs, 40).collect()) == [
        (1, b""), (1, b""), (2, b"d" * 15),
    ]


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD", 7)
    rng = random.Random(4)
    rows, talks = [(None, 0, "user", "no conversation", 1)], {}
    for conv in range(60):  # made-up turns of few different texts, so that many conversations start alike
        talks[conv] = [(rng.choice(["user", "bot"]), rng.choice(["a", "bb", "", "\U0001f600"])) for _ in range(rng.randint(0, 5))]
        for turn, (role, text) in enumerate(talks[conv]):
            rows.append((conv, turn or None, role, text or None, 1))
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")

    members = defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
    expected = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        inner = {p[:-1] for p in members if p}
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(prefix))
        expected.append((
            convs[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(convs),
            sum(len(p) == len(prefix) + 1 for p in below), sum(p not in inner for p in below), saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    assert sorted(map(tuple, trie_report(turns, ids).collect()), key=str) == sorted(expected, key=str)
    assert trie_report(turns.limit(0)).count() == 0
