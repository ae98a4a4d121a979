"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over terms that tell toxic from other examples: words, and first
letters of words, so that unseen word forms count too.  For every text the exact nearest
examples by cosine are found in an inverted index whose blocks of examples carry each term's
largest weight: blocks that cannot hold a nearer example are skipped.  Their votes, weighted by
nearness, give a share, which is turned into a probability by what such shares meant for the
examples themselves, each scored without its own vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.language import held_out
from martkit.llm.sampling import sample_per_label
from martkit.llm.storage import long_texts, materialize
from martkit.llm.words import PUNCTUATION, ROWS, word_hashes

#: Lengths in bytes of the word beginnings that count as terms.
PREFIXES = (5, 7, 8)
BLOCK = 64


def _term_lists(texts: pa.Array, vocabulary: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per text its distinct terms, their counts and its number of words.

    With a sorted ``vocabulary`` the terms are positions in it, and other terms are left out.
    """
    if len(texts) > ROWS:
        for at in range(0, len(texts), ROWS):
            yield from _term_lists(texts.slice(at, ROWS), vocabulary)
        return
    hashes, first = word_hashes(pc.utf8_lower(texts), PUNCTUATION, PREFIXES)
    if vocabulary is not None:
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        hit = vocabulary[place] == hashes
    for a, b in zip(first[:-1], first[1:], strict=True):
        terms = hashes[:, a:b][hashes[:, a:b] > 0] if vocabulary is None else place[:, a:b][hit[:, a:b]]
        yield *np.unique(terms, return_counts=True), int(b - a)


def _distinct_terms(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        lists = [t[0].view(np.int64) for t in _term_lists(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int64()))], names=["toxic", "terms"])


def telling_terms(sample: DataFrame, least_examples: int = 3) -> np.ndarray:
    """All terms of at least so many toxic examples that make a text e times likelier to be toxic, or more."""
    terms = sample.select("toxic", "text").mapInArrow(_distinct_terms, "toxic int, terms array<long>")
    terms = materialize(terms, "example-terms")
    sizes = {r["toxic"]: r["count"] for r in terms.groupBy("toxic").count().collect()}
    counts = terms.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5) * (sizes.get(0, 0) + 1) / (sizes.get(1, 0) + 1))
    telling = counts.where((F.col("bad") >= least_examples) & (odds > 1)).select("term").collect()
    return np.sort(np.array([r["term"] for r in telling], dtype=np.int64).view(np.uint64))


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each term of the vocabulary stands, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]):
        found, n = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for terms, _, _ in _term_lists(batch.column(0), vocabulary):
                found[terms] += 1
        yield pa.RecordBatch.from_arrays([pa.array([*range(-1, len(vocabulary))]), pa.array([n, *found])], names=["term", "n"])

    rows = long_texts(docs).select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {r["term"]: r["n"] for r in rows}
    return np.array([counts.get(i, 0) for i in range(len(vocabulary))]), counts.get(-1, 0)


@dataclass
class NeighbourIndex:
    """Labelled examples as blocks of term weights, with each term's largest weight per block.

    A block holds only the terms that its examples have.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    weights: list[np.ndarray]  # per block: its terms x examples, after a row of zeros
    rows: np.ndarray  # block x term: the term's row in the block, 0 if it has none
    largest: np.ndarray  # term x block
    toxic: np.ndarray
    votes: np.ndarray
    ids: np.ndarray
    base_rate: float
    neighbours: int
    doubt: float
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def vector(self, terms: np.ndarray, counts: np.ndarray, words: int) -> np.ndarray:
        """Term weights as part of a unit vector; the words outside the vocabulary add to its length."""
        own = (1 + np.log(counts)) * self.idf[terms]
        rest = 0.1 * self.idf.mean() ** 2 * np.sqrt(words) if len(self.idf) else 0.0
        return own / np.sqrt((own**2).sum() + rest) if len(own) else own

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The exact ``k`` nearest examples with a shared term, and their cosines."""
        bounds = weights @ self.largest[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= (cosines[-1] if len(cosines) == k else 0.0):
                break
            near = weights @ self.weights[block][self.rows[block, terms]]
            found = np.concatenate([found, block * BLOCK + np.arange(BLOCK)])
            cosines = np.concatenate([cosines, near])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found[cosines > 0], cosines[cosines > 0]

    def share(self, terms: np.ndarray, counts: np.ndarray, words: int, without: int | None = None):
        """The share of toxic votes, drawn to the base rate by some doubt, and the voters.

        ``without`` is the number of an example that has no vote.
        """
        if not len(terms):
            return self.base_rate, np.zeros(0, np.int64)
        more = 0 if without is None else 1
        near, cosines = self.nearest(terms, self.vector(terms, counts, words), self.neighbours + more)
        kept = np.flatnonzero(near != (-1 if without is None else without))[: self.neighbours]
        near, votes = near[kept], cosines[kept] * self.votes[near[kept]]
        return (votes @ self.toxic[near] + self.doubt * self.base_rate) / (votes.sum() + self.doubt), near

    def score(self, terms: np.ndarray, counts: np.ndarray, words: int):
        """The probability that a text is toxic, and the ids of the voters."""
        share, near = self.share(terms, counts, words)
        return np.interp(share, *self.curve), self.ids[near]


def rising_curve(shares: np.ndarray, toxic: np.ndarray, weights: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """How often texts of a share are toxic: a curve that never falls, through means of neighbours.

    Shares are cut into ``steps`` groups of like size; groups that would make the curve fall are
    joined.
    """
    order = np.argsort(shares, kind="stable")
    joined: list[tuple[float, float, float]] = []  # weight, weighted share, weighted label
    for part in np.array_split(order, steps):
        if not len(part):
            continue
        w = weights[part]
        joined.append((w.sum(), w @ shares[part], w @ toxic[part]))
        while len(joined) > 1 and joined[-2][2] * joined[-1][0] >= joined[-1][2] * joined[-2][0]:
            last = joined.pop()
            joined[-1] = tuple(map(sum, zip(joined[-1], last, strict=True)))
    return np.array([s / w for w, s, _ in joined]), np.array([t / w for w, _, t in joined])


def build_index(docs: DataFrame, labels: DataFrame, most_examples: int = 3000, neighbours: int = 15, doubt: float = 0.3) -> NeighbourIndex:
    """Indexes a sample of bounded size of the documents that ``labels`` (doc_id, toxic) marks.

    At most about ``most_examples`` examples of each label are used, with all their telling terms.
    Term frequencies are counted over all of ``docs``.  Rows without a label are left out.
    ``neighbours`` examples vote, and ``doubt`` votes go to the share of toxic examples.
    """
    usable = labels.where("toxic is not null").selectExpr("doc_id", "cast(toxic as int) toxic")
    chosen, shares = sample_per_label(usable, "toxic", most_examples)
    sample = materialize(docs.select("doc_id", "text").join(chosen, "doc_id"), "examples")
    vocabulary = telling_terms(sample)
    if not len(vocabulary):
        vocabulary = np.zeros(1, dtype=np.uint64)
    frequency, total = document_frequencies(docs, vocabulary)
    idf = np.log((total + 1) / (frequency + 1)) + 0.1

    def vectors(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            lists = list(_term_lists(batch.column(2), vocabulary))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([t.astype(np.int32) for t, _, _ in lists], pa.list_(pa.int32())),
                    pa.array([c.astype(np.int32) for _, c, _ in lists], pa.list_(pa.int32())),
                    pa.array([n for _, _, n in lists], pa.int64()),
                ],
                names=["doc_id", "toxic", "terms", "counts", "words"],
            )

    kind = sample.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, toxic int, terms array<int>, counts array<int>, words long"
    examples = sample.select("doc_id", "toxic", "text").mapInArrow(vectors, schema)
    # Examples with like terms share a block, which keeps the blocks' largest weights telling.
    examples = examples.orderBy(F.get("terms", F.lit(0)), "toxic", "doc_id").collect()

    blocks = max(1, -(-len(examples) // BLOCK))
    toxic = np.zeros(blocks * BLOCK)
    toxic[: len(examples)] = [e["toxic"] for e in examples]
    scale = {k: shares.get(1, 1.0) / s for k, s in shares.items()}
    votes = np.zeros(blocks * BLOCK)
    votes[: len(examples)] = [scale[e["toxic"]] for e in examples]
    rate = float(votes @ toxic / max(votes.sum(), 1e-9))
    ids = np.array([e["doc_id"] for e in examples] + [None] * (blocks * BLOCK - len(examples)), dtype=object)
    rows = np.zeros((blocks, len(idf)), np.int32)
    index = NeighbourIndex(vocabulary, idf, [], rows, np.zeros((len(idf), blocks), np.float32), toxic, votes, ids, rate, neighbours, doubt)
    vectors = [(np.array(e["terms"], dtype=np.int64), np.array(e["counts"]), e["words"]) for e in examples]
    for block in range(blocks):
        members = vectors[block * BLOCK : (block + 1) * BLOCK]
        present = np.unique(np.concatenate([terms for terms, _, _ in members] or [np.zeros(0, np.int64)]))
        rows[block, present] = np.arange(1, len(present) + 1)
        weights = np.zeros((len(present) + 1, BLOCK), np.float32)
        for i, vector in enumerate(members):
            weights[rows[block, vector[0]], i] = index.vector(*vector)
        index.weights.append(weights)
        index.largest[present, block] = weights[1:].max(axis=1)
    if examples:
        shares = np.array([index.share(*vector, without=i)[0] for i, vector in enumerate(vectors)])
        index.curve = rising_curve(shares, toxic[: len(examples)], votes[: len(examples)])
    return index


def score_toxicity(docs: DataFrame, index: NeighbourIndex) -> DataFrame:
    """Scores every row of ``docs`` (doc_id, text) from 0 to 1; higher is likelier toxic.

    Returns doc_id, score and ``evidence``, the ids of the examples that voted.  NULL texts,
    empty texts and texts without a telling term get the score of texts without votes, and no
    evidence.  Repeated rows are scored alike.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]):
        index = shared.value
        for batch in batches:
            found = [index.score(*t) for t in _term_lists(batch.column(1), index.vocabulary)]
            evidence = pa.array([list(ids) for _, ids in found], pa.list_(batch.column(0).type))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([float(s) for s, _ in found]), evidence], names=["doc_id", "score", "evidence"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return long_texts(docs).select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, evidence array<{kind}>")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(5, 0)).select("doc_id", "toxic")
    index = build_index(docs, labels)
    return score_toxicity(docs, index).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
