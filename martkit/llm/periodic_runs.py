"""Periodic runs of words: text that repeats itself at once, four times or more.

A batch of texts is compressed by recompression: blocks of one repeated symbol and pairs of
neighbours are replaced in turn until no symbol occurs twice.  Equal stretches of text compress
alike but for their borders, so how far the texts at two places agree is found by climbing this
grammar and coming down again, in steps that grow with its height and not with the match.

A run of period p holds a place of every grid with steps of 3 p.  So for each period the places
of its grid are extended both ways; the sum of all grids grows as n log n.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.storage import long_texts
from martkit.llm.words import mix

#: A run has so many words at least, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
_BATCH_WORDS = 200_000

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _phrases(symbols: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the phrases that replace ``symbols``, and the symbols of the phrases.

    Even turns join blocks of equal symbols.  Odd turns join pairs whose first symbol is in one
    half of the alphabet and whose second is in the other; every turn halves it anew.
    """
    size = np.int64(len(symbols) + 1)
    if turn % 2 == 0:
        starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
        second = np.diff(np.append(starts, len(symbols)))
    else:
        left = mix(symbols.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1) == 0
        pair = np.append(left[:-1] & ~left[1:], False)
        starts = np.flatnonzero(~np.append(False, pair[:-1]))
        second = np.where(pair[starts], symbols[np.minimum(starts + 1, len(symbols) - 1)].astype(np.int64) + 1, 0)
    return starts, symbols[starts].astype(np.int64) * size + second


class Grammar:
    """A run-length grammar of one symbol sequence whose first and last symbols occur only there."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]] = []
        kinds, names = np.unique(symbols, return_inverse=True)
        names, turn = names.astype(np.int32), 0
        while len(kinds) < len(names):
            starts, content = _phrases(names, turn)
            if len(starts) < len(names):
                phrase = np.zeros(len(names), dtype=np.int32)
                phrase[starts[1:]] = 1
                edges = np.append(starts, len(names)).astype(np.int32)
                self.levels.append((names, np.cumsum(phrase, dtype=np.int32), edges, turn % 2 == 0))
                kinds, names = np.unique(content, return_inverse=True)
                names = names.astype(np.int32)
            turn += 1
        self.length = len(symbols)

    def reversed(self) -> Grammar:
        """The same grammar read from the end."""
        other = object.__new__(Grammar)
        other.length = self.length
        other.levels = [
            (names[::-1], (phrase[-1] - phrase)[::-1], (edges[-1] - edges)[::-1], blocks)
            for names, phrase, edges, blocks in self.levels
        ]
        return other

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from places ``a`` on equal those from ``b`` on; ``a`` and ``b`` differ everywhere."""
        x, y = a.copy(), b.copy()
        top = np.full(len(a), len(self.levels))
        climbing = np.arange(len(a))
        for level, (names, phrase, edges, _) in enumerate(self.levels):
            p, q = x[climbing], y[climbing]
            left_p, left_q = edges[phrase[p] + 1] - p, edges[phrase[q] + 1] - q
            inside = (edges[phrase[p]] != p) | (edges[phrase[q]] != q)
            step = np.where((names[p] == names[q]) & inside, np.minimum(left_p, left_q), 0)
            p, q = p + step, q + step
            up = (edges[phrase[p]] == p) & (edges[phrase[q]] == q)
            x[climbing], y[climbing] = np.where(up, phrase[p], p), np.where(up, phrase[q], q)
            top[climbing[~up]] = level
            climbing = climbing[up]
            if not len(climbing):
                break
        for level in range(min(len(self.levels), int(top.max(initial=0))) - 1, -1, -1):
            names, _, edges, blocks = self.levels[level]
            down = np.flatnonzero(top > level)
            p, q = x[down], y[down]
            step = np.minimum(edges[p + 1] - edges[p], edges[q + 1] - edges[q]) if blocks else 1
            p, q = edges[p], edges[q]
            step = np.where(names[p] == names[q], step, 0)
            x[down], y[down] = p + step, q + step
        return x - a


def find_runs(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of texts laid end to end: text number, start, length and period, in this order.

    ``symbols`` has the words of all texts as numbers, ``sizes`` the number of words of each.
    """
    order = np.argsort(-sizes, kind="stable")  # long texts first: a period concerns a leading part
    ends = np.cumsum(sizes[order] + 1)
    own = np.concatenate([[0], np.cumsum(sizes)])[order]
    line = np.empty(len(symbols) + len(sizes) + 1, dtype=np.int64)
    marks = np.concatenate([[0], ends])
    words = np.ones(len(line), dtype=bool)
    words[marks] = False
    line[marks] = int(symbols.max(initial=-1)) + 1 + np.arange(len(marks))
    line[words] = symbols[np.repeat(own - (marks[:-1] + 1), sizes[order]) + np.flatnonzero(words)]

    places, periods = [], []
    most = int(sizes.max(initial=0)) // LEAST_PERIODS
    reach = ends[np.searchsorted(-sizes[order], -LEAST_PERIODS * np.arange(1, most + 1), side="right") - 1]
    for p in range(1, most + 1):
        end, step = int(reach[p - 1]), (LEAST_PERIODS - 1) * p
        hits = np.flatnonzero(line[1 : end - p : step] == line[1 + p : end : step])
        if len(hits):
            places.append(hits * step + 1)
            periods.append(np.full(len(hits), p))
    if not places:
        return (np.zeros(0, np.int64),) * 4
    at, period = np.concatenate(places), np.concatenate(periods)
    grammar = Grammar(line)
    after = grammar.common_extension(at, at + period)
    before = grammar.reversed().common_extension(len(line) - at, len(line) - at - period)
    start, length = at - before, before + after + period
    kept = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[kept], length[kept], period[kept]
    # A multiple of a run's period gives the same stretch again; the smallest is its period.
    ranked = np.lexsort((period, length, start))
    first = np.append(True, (np.diff(start[ranked]) != 0) | (np.diff(length[ranked]) != 0))[: len(ranked)]
    start, length, period = (v[ranked[first]] for v in (start, length, period))
    place = np.searchsorted(marks, start) - 1
    text, start = order[place], start - marks[place] - 1
    by_text = np.lexsort((period, start, text))
    return text[by_text], start[by_text], length[by_text], period[by_text]


def _batches(texts: list[bytes]) -> Iterator[list[list[bytes]]]:
    """Words of the texts in groups of bounded size; a longer text makes a group of its own."""
    group, size = [], 0
    for text in texts:
        words = text.split()  # bytes split at the six ASCII white-space characters only
        if group and size + len(words) > _BATCH_WORDS:
            yield group
            group, size = [], 0
        group.append(words)
        size += len(words)
    if group:
        yield group


def _collapse(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    if len(start):
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        words = compress(words, np.cumsum(depth[:-1]) == 0)
    return b" ".join(words)


def _runs_of(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs, and the text without repetitions, for every text."""
    counts, collapsed, runs = [], [], [np.zeros((0, 3), np.int64)]
    run_counts = []
    for group in _batches(texts.cast(pa.large_binary()).fill_null(b"").to_pylist()):
        sizes = np.array([len(words) for words in group])
        flat = pa.array([w for words in group for w in words], pa.large_binary())
        text, *found = find_runs(flat.dictionary_encode().indices.to_numpy(), sizes)
        edges = np.searchsorted(text, np.arange(len(group) + 1))
        for words, a, b in zip(group, edges[:-1], edges[1:], strict=True):
            collapsed.append(_collapse(words, *(v[a:b] for v in found)))
        counts.append(sizes)
        run_counts.append(np.diff(edges))
        runs.append(np.stack(found, axis=1))
    table = np.concatenate(runs)
    structs = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(3)], ["start", "length", "period"])
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(run_counts))]) if run_counts else np.zeros(1, np.int64)
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)
    sizes = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    return pa.array(sizes, pa.int64()), lists, pa.array(collapsed, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every text of ``docs`` (doc_id, text), and the text with each run cut to one period.

    Words are what ASCII white space separates, numbered from 0.  A run is a stretch with
    smallest period p, of at least 6 words and 4 p, that neither neighbour extends.  Returns
    doc_id, n_words, ``runs`` (by start, then period) and ``collapsed``: the words that no run
    repeats, one space apart.  NULL and empty texts have no words; other columns are ignored and
    every row, repeated or not, gives one row.
    """
    key = docs.schema["doc_id"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, runs, collapsed = _runs_of(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), n_words, runs, collapsed], ["doc_id", "n_words", "runs", "collapsed"]
            )

    schema = f"doc_id {key.dataType.simpleString()}, n_words bigint, runs array<{RUN}>, collapsed string"
    return long_texts(docs.select("doc_id", "text")).mapInArrow(work, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of :func:`periodic_runs` the number of runs, the one repeated most, and digests of the outcome.

    The strongest run has the greatest exact ratio of length to period; the first wins a tie.
    """
    best = F.expr(
        f"reduce(runs, cast(null as {RUN}), (best, run) -> "
        "if(best is null or run.length * best.period > best.length * run.period, run, best))"
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the periodic runs of all documents."""
    return run_digests(periodic_runs(spark.read.parquet(f"{data_dir}/documents.parquet")))
