"""Finding benchmark items in training text with a BM25 index of the items.

Every passage of every training text is a query against the index.  Items lie in blocks, and
each term knows its largest weight in each block (block-max).  Common terms, which together can
add only little to any item, do not open a block; a block whose bound from the other terms stays
below what is needed is skipped, and only the rest is scored in full.  Items that reach the
threshold are verified word by word: both the question part and the answer part must be there.

Items of like length share an index and its length of passages.  So a passage is never much
longer than the item it is held against, whatever other items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.storage import long_texts
from martkit.llm.words import PUNCTUATION, ROWS, mix, word_hashes

BLOCK = 8
K1, B = 1.2, 0.75


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts - starts, counts)


@dataclass
class ItemIndex:
    """Benchmark items: per term its weights by item and its largest weight by block.

    Weights are BM25 weights over the item's score against itself, so 1 is a full match.
    """

    ids: list
    words: list[np.ndarray]
    terms: np.ndarray
    weights: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # per block: terms, item in the block, weight
    block_start: np.ndarray
    block_count: np.ndarray
    block_of: np.ndarray
    block_largest: np.ndarray
    common_most: float
    stride: int


def build_item_indexes(ids: list, texts: list[str | None], common_share: float = 0.4) -> list[ItemIndex]:
    """Indexes the items that have words, one index for those of up to 16 words, up to 32, and so on."""
    hashes, first = word_hashes(pc.utf8_lower(pa.array(texts, pa.string())), PUNCTUATION)
    bands: dict[int, list[int]] = {}
    for i, size in enumerate(np.diff(first).tolist()):
        if size:
            bands.setdefault(max(16, 1 << (size - 1).bit_length()), []).append(i)
    return [
        _build_index([ids[i] for i in kept], [hashes[first[i] : first[i + 1]] for i in kept], common_share, stride)
        for stride, kept in sorted(bands.items())
    ]


def _build_index(ids: list, words: list[np.ndarray], common_share: float, stride: int) -> ItemIndex:
    """Terms count as common from the commonest on, up to ``common_share`` of any item's score."""
    terms, frequency = np.unique(np.concatenate([np.unique(w) for w in words]), return_counts=True)
    idf = np.log(1 + (len(words) - frequency + 0.5) / (frequency + 0.5))
    mean = sum(map(len, words)) / len(words)
    weights, load = [], np.zeros(len(words))
    for w in words:
        own, counts = np.unique(w, return_counts=True)
        place = np.searchsorted(terms, own)
        value = idf[place] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * len(w) / mean))
        weights.append(dict(zip(place.tolist(), (value / value.sum()).tolist(), strict=True)))
    holders: dict[int, list[tuple[int, float]]] = {}
    for i, item in enumerate(weights):
        for t, x in item.items():
            holders.setdefault(t, []).append((i, x))
    common = set()
    for t in np.argsort(-frequency, kind="stable").tolist():
        grown = load.copy()
        for i, x in holders[t]:
            grown[i] += x
        if grown.max() > common_share:
            break
        load = grown
        common.add(t)
    count, blocks, largest = np.zeros(len(terms), np.int64), [], []
    for t in range(len(terms)):
        best: dict[int, float] = {}
        for i, x in holders[t] if t not in common else ():
            best[i // BLOCK] = max(best.get(i // BLOCK, 0.0), x)
        count[t] = len(best)
        blocks += best
        largest += best.values()
    by_block = []
    for b in range(0, len(words), BLOCK):
        rows = [(t, i, x) for i, item in enumerate(weights[b : b + BLOCK]) for t, x in item.items()]
        by_block.append(tuple(np.array(column) for column in zip(*rows, strict=True)))
    return ItemIndex(
        ids,
        words,
        terms,
        by_block,
        np.cumsum(count) - count,
        count,
        np.array(blocks, np.int64),
        np.array(largest),
        float(load.max(initial=0.0)),
        stride,
    )


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's two-word sequences that the passage holds (of its words, if it has but one)."""
    if len(part) > 1:
        part, passage = mix(part[:-1]) + part[1:], mix(passage[:-1]) + passage[1:]
    return float(np.isin(part, passage).mean())


def _open_blocks(cell: np.ndarray, terms: np.ndarray, cells: int, index: ItemIndex, least: float) -> Iterator[tuple[int, int]]:
    """(passage, block) wherever the block's bound from the passage's terms reaches ``least``.

    Passage ``p`` is the cells ``p`` and ``p + 1``; ``cell`` is sorted.  A limited number of
    cells is summed at a time, so long texts and large indexes need no more memory.
    """
    blocks = int(index.block_of.max(initial=0)) + 1
    step = max(1, 4_000_000 // blocks)
    for low in range(0, cells, step):
        a, b = np.searchsorted(cell, [low, low + step + 1])
        starts, counts = index.block_start[terms[a:b]], index.block_count[terms[a:b]]
        entry = _ranges(starts, counts)
        key = np.repeat(cell[a:b] - low, counts) * blocks + index.block_of[entry]
        size = min(step, cells - low) + 1
        sums = np.bincount(key, weights=index.block_largest[entry], minlength=size * blocks).reshape(size, blocks)
        passages, found = np.nonzero(sums[:-1] + sums[1:] >= least)
        yield from zip((passages + low).tolist(), found.tolist(), strict=True)


def find_items(texts: pa.Array, indexes: list[ItemIndex], threshold: float, answer_share: float) -> Iterator[tuple]:
    """(text number, item id, score, question overlap, answer overlap) of every verified item."""
    hashes, first = word_hashes(pc.utf8_lower(texts), PUNCTUATION)
    if len(hashes):
        for index in indexes:
            yield from _find(hashes, first, index, threshold, answer_share)


def _find(hashes: np.ndarray, first: np.ndarray, index: ItemIndex, threshold: float, answer_share: float) -> Iterator[tuple]:
    """Searches the words of all texts for the items of one index.

    Passages are two strides long and start every stride, a stride being no shorter than any
    item, so every occurrence of an item lies whole in a passage.
    """
    place = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    place = np.where(index.terms[place] == hashes, place, -1)
    at = np.flatnonzero(place >= 0)
    at = at[index.block_count[place[at]] > 0]
    text = np.searchsorted(first, at, side="right") - 1
    cells = np.concatenate([[0], np.cumsum(np.diff(first) // index.stride + 2)])
    cell = cells[text] + (at - first[text]) // index.stride + 1
    found: dict[tuple[int, int], tuple] = {}
    present = np.zeros(len(index.terms) + 1, dtype=bool)
    for passage, block in _open_blocks(cell, place[at], int(cells[-1]), index, threshold - index.common_most):
        t = int(np.searchsorted(cells, passage, side="right")) - 1
        a = first[t] + max(0, passage - cells[t] - 1) * index.stride
        b = min(first[t + 1], first[t] + (passage - cells[t] + 1) * index.stride)
        present[place[a:b]] = True
        terms, items, weights = index.weights[block]
        scores = np.bincount(items, weights=weights * present[terms])
        present[place[a:b]] = False
        for inner in np.flatnonzero(scores >= threshold).tolist():
            i, score = block * BLOCK + inner, float(scores[inner])
            if found.get((t, i), (0.0,))[0] >= score:
                continue
            words = index.words[i]
            cut = max(1, round(len(words) * (1 - answer_share)))
            overlaps = [_overlap(part, hashes[a:b]) if len(part) else 1.0 for part in (words[:cut], words[cut:])]
            if min(overlaps) >= threshold:
                found[t, i] = (score, *overlaps)
    for (t, i), values in sorted(found.items()):
        yield t, index.ids[i], *values


def item_indexes(benchmark: DataFrame, most_items: int = 10_000) -> Iterator[list[ItemIndex]]:
    """The indexes of ``benchmark`` (item_id, text), in parts of about ``most_items`` items at most."""
    parts = -(-benchmark.count() // most_items)
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text")
        rows = sorted(rows.collect(), key=lambda r: (r["item_id"] is None, r["item_id"], r["text"] or ""))
        yield build_item_indexes([r["item_id"] for r in rows], [r["text"] for r in rows])


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, answer_share: float = 0.3
) -> DataFrame:
    """Every benchmark item found in every document.

    An item is found when a passage of the text reaches ``threshold`` of the item's BM25 score
    against itself and holds that share of the word pairs of its question and of its answer;
    the answer is the last ``answer_share`` of an item's words.  Words are runs of letters and
    digits without regard to case.

    Returns doc_id, item_id, score, question_overlap and answer_overlap, one row per document
    and item; clean documents, NULL and empty texts have none.  Items without words match
    nothing.  Repeated rows are searched and returned like others.
    """
    doc_kind, item_kind = docs.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    schema = (
        f"doc_id {doc_kind.simpleString()}, item_id {item_kind.simpleString()}, score double, "
        "question_overlap double, answer_overlap double"
    )
    result = docs.sparkSession.createDataFrame([], schema)
    for indexes in item_indexes(benchmark):
        result = result.union(long_texts(docs).select("doc_id", "text").mapInArrow(_search(indexes, threshold, answer_share), schema))
    return result


def _search(indexes: list[ItemIndex], threshold: float, answer_share: float):
    def search(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows = list(find_items(part.column(1), indexes, threshold, answer_share))
                if rows:
                    texts, items, *values = zip(*rows, strict=True)
                    columns = [part.column(0).take(pa.array(texts)), pa.array(items), *map(pa.array, values)]
                    yield pa.RecordBatch.from_arrays(
                        columns, names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                    )

    return search


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, answer_share: float = 0.3) -> DataFrame:
    """``docs`` without the documents in which an item is found; same rules, all columns kept."""
    place = docs.columns.index("text")
    for indexes in item_indexes(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], indexes=indexes):
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for at in range(0, batch.num_rows, ROWS):
                    for t, *_ in find_items(batch.column(place).slice(at, ROWS), indexes, threshold, answer_share):
                        clean[at + t] = False
                yield batch.filter(pa.array(clean))

        docs = long_texts(docs).mapInArrow(keep, docs.schema)
    return docs


def document_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """All items of the benchmark table that occur in the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return contaminated_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
