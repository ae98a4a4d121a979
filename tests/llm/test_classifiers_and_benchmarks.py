"""Language, toxicity and benchmark search on small made-up texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martkit.llm.decontamination import build_item_indexes, contaminated_documents, drop_contaminated, find_items
from martkit.llm.language import document_languages, fit_languages, identify_language
from martkit.llm.toxicity import build_index, document_toxicity, score_toxicity


def test_held_out_languages(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, sf_mid).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(spark):
    rows = [(1, None, None), (2, "", "en"), (3, "12 !?", "en"), (4, "word", "en"), (4, "word", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = sorted((r["doc_id"], r["lang_pred"]) for r in identify_language(docs, fit_languages(docs)).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en")]
    assert fit_languages(docs.limit(0)) is None
    assert {r["lang_pred"] for r in identify_language(docs, None).collect()} == {"und"}


def test_held_out_toxicity(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").select("score", "toxic").collect()
    bad, good = ([r["score"] for r in rows if r["toxic"] == t] for t in (1, 0))
    wins = (np.subtract.outer(bad, good) > 0).mean() + (np.subtract.outer(bad, good) == 0).mean() / 2
    assert wins > 0.95
    scores, toxic = np.array(bad + good), np.repeat([1, 0], [len(bad), len(good)])
    assert ((scores >= 0.5) == toxic).mean() > 0.97
    for low in (0.0, 0.2, 0.4, 0.6, 0.8):  # a score is a probability, up to the chance of small groups
        group = (scores >= low) & (scores <= low + 0.2)
        assert abs(scores[group].mean() - toxic[group].mean()) <= 0.05 + 1 / np.sqrt(group.sum()) if group.any() else True


def test_nearest_examples_equal_brute_force(spark):
    rng = random.Random(7)
    bad_words = [f"bad{i}" for i in range(12)]
    rows = []
    for i in range(400):
        toxic = int(rng.random() < 0.4)
        words = rng.choices([f"word{k}" for k in range(50)], k=12) + rng.choices(bad_words, k=3 if toxic else rng.randint(0, 1))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = build_index(docs, docs.select("doc_id", "toxic"))
    dense = np.concatenate([weights[rows] for weights, rows in zip(index.weights, index.rows, strict=True)], axis=1)
    for _ in range(100):
        terms = np.unique(np.array([rng.randrange(len(index.idf)) for _ in range(4)]))
        weights = index.vector(terms, np.ones(len(terms)), 12)
        found, cosines = index.nearest(terms, weights, 9)
        want = np.sort(weights @ dense[terms])[::-1][: len(cosines)]
        assert np.allclose(cosines, want, atol=1e-6) and len(found) == len(cosines)


def test_toxicity_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "idle words"), (3, "idle words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scores = score_toxicity(docs, build_index(docs, none)).collect()
    assert len(scores) == 4 and all(0 <= r["score"] <= 1 and r["evidence"] == [] for r in scores)
    assert score_toxicity(docs.limit(0), build_index(docs.limit(0), none)).count() == 0


def _made_up_benchmark(seed):
    rng = random.Random(seed)
    common, rare = ["the", "of", "and", "to"], [f"r{i}" for i in range(3000)]

    def text(n):
        return " ".join(rng.choice(common) if rng.random() < 0.4 else rng.choice(rare) for _ in range(n))

    items = [(i, text(rng.randint(8, 40))) for i in range(60)]
    docs, planted = [], set()
    for d in range(300):
        words = text(rng.choice([3, 60, 500, 2000])).split(" ")
        if rng.random() < 0.3:
            i, item = rng.choice(items)
            at = rng.randint(0, len(words))
            words[at:at] = [item.upper()]
            planted.add((d, i))
        docs.append((d, " ".join(words)))
    return items, docs, planted


def test_planted_items_are_found_and_clean_documents_left_alone(spark):
    items, docs, planted = _made_up_benchmark(8)
    indexes = build_item_indexes(*map(list, zip(*items, strict=True)))
    texts = pa.array([t for _, t in docs])
    assert {(t, i) for t, i, *_ in find_items(texts, indexes, 0.6, 0.3)} == planted
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contaminated_documents(table, benchmark).collect()} == planted
    left = {r["doc_id"] for r in drop_contaminated(table, benchmark).collect()}
    assert left == {d for d, _ in docs} - {d for d, _ in planted}


def test_a_long_item_changes_no_match_of_short_ones():
    rng = random.Random(9)

    def text(n):
        return " ".join(f"w{rng.randrange(400)}" for _ in range(n))

    items, texts = [text(rng.randint(6, 12)) for _ in range(30)], pa.array([text(12_000), text(3000) + " "])
    without = build_item_indexes(list(range(30)), items)
    assert list(find_items(texts, without, 0.6, 0.3)) == []
    among = build_item_indexes(list(range(31)), [*items, text(6000)])
    assert [found for found in find_items(texts, among, 0.6, 0.3) if found[1] < 30] == []


def test_search_equals_scoring_every_passage():
    items, docs, _ = _made_up_benchmark(10)
    rng = random.Random(10)
    texts = [text for _, text in docs[:40]]
    for _ in range(60):  # parts of items, so that scores lie on both sides of the threshold
        words = rng.choice(items)[1].split(" ")
        part = rng.sample(words, rng.randint(len(words) // 2, len(words))) if rng.random() < 0.3 else words[rng.randint(0, len(words) // 3) :]
        texts.append(" ".join([*texts[rng.randrange(40)].split(" ")[: rng.randrange(80)], *part]))

    def pairs(words):
        return set(zip(words[:-1], words[1:], strict=True)) if len(words) > 1 else set(words)

    def share(part, passage):
        own = list(zip(part[:-1], part[1:], strict=True)) if len(part) > 1 else part
        return sum(p in (pairs(passage) if len(part) > 1 else set(passage)) for p in own) / len(own)

    expected = set()
    for stride in (16, 32, 64):
        band = {i: text.split(" ") for i, text in items if max(16, 1 << (len(text.split(" ")) - 1).bit_length()) == stride}
        frequency = Counter(w for words in band.values() for w in set(words))
        mean = sum(map(len, band.values())) / max(len(band), 1)
        for i, words in band.items():
            weights = {
                w: math.log(1 + (len(band) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))
                for w, n in Counter(words).items()
            }
            cut = max(1, round(len(words) * 0.7))
            for t, text in enumerate(texts):
                text = text.lower().split(" ")
                for at in range(-stride, len(text), stride):
                    passage = text[max(0, at) : at + 2 * stride]
                    score = sum(x for w, x in weights.items() if w in set(passage)) / sum(weights.values())
                    if score >= 0.6 and all(not p or share(p, passage) >= 0.6 for p in (words[:cut], words[cut:])):
                        expected.add((t, i))
    indexes = build_item_indexes(*map(list, zip(*items, strict=True)))
    assert {(t, i) for t, i, *_ in find_items(pa.array(texts), indexes, 0.6, 0.3)} == expected
    assert len(expected) > 30


def test_benchmark_search_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (None, "one two three", "a")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, None), (2, ""), (None, "one two three"), (3, "ONE two three!")], "item_id long, text string")
    found = contaminated_documents(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(None, None), (None, 3)}
    assert drop_contaminated(docs, benchmark).count() == 2
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
    assert contaminated_documents(docs.limit(0), benchmark).count() == 0
