"""Byte strings that occur more than once in a corpus, found by merging Burrows-Wheeler orders.

Every string of the given width has one anchor: the piece in it with the smallest hash.  Equal
strings have equal anchors at equal places, so only texts around an anchor that occurs twice can
hold a repeated string.  Such surroundings, each different one once, are lined up at their
anchor and put in the order of their reversed prefixes, the order of a positional
Burrows-Wheeler transform.  One column after the other refines how the surroundings of an anchor
interleave: a stable partition by the column's symbol, which also carries along how long
neighbours agree.  Where neighbours agree over the whole width, the string is repeated.

An anchor with many different surroundings is dealt over several shards.  Each merges its own,
and the strings that start an interval of one shard's order are then matched between shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.storage import long_texts, materialize
from martkit.llm.words import mix

_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = 20
_SLICE = 1 << 19
#: Surroundings of one anchor that one shard holds, and surroundings merged at a time.
SHARD, _AT_ONCE = 4096, 16384
PLACE = "start bigint, windows int, lead int"


def _powers(base: int) -> np.ndarray:
    out = np.full(_SLICE + 4096, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def anchors(text: bytes, width: int, up: np.ndarray, down: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring strings of ``width`` bytes with one anchor.

    Returns the first string's start, the number of strings, the anchor's distance from that
    start, and the anchor's hash.  ``up`` and ``down`` are powers of an odd base and its inverse.
    """
    piece, found = width // 4, []
    data = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, len(data) - width + 1, _SLICE - width + 1):
        part = data[at : at + _SLICE]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part + np.uint64(1)) * up[: len(part)], out=sums[1:])
        hashes = mix((sums[piece:] - sums[:-piece]) * down[: len(part) - piece + 1])
        place = np.uint64((1 << _PLACE_BITS) - 1)
        least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        pieces, span = width - piece + 1, 1
        while 2 * span <= pieces:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        strings = len(part) - width + 1
        least = np.minimum(least[:strings], least[pieces - span : pieces - span + strings])
        anchor = (least & place).astype(np.int64)
        start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        anchor = anchor[start]
        found.append((start + at, np.diff(np.append(start, strings)), anchor - start, hashes[anchor].view(np.int64)))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _anchor_rows(width: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, down = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))
        for batch in batches:
            rows, parts, contents = [], [], []
            for i, text in enumerate(batch.column(2)):
                text = text.as_buffer() if text.is_valid else b""
                if len(text) < width:
                    continue
                found = anchors(text, width, up, down)
                view = memoryview(text)
                ends = (found[0] + found[1] + width - 1).tolist()
                contents += [
                    hashlib.blake2b(view[a:b], digest_size=8).digest() for a, b in zip(found[0].tolist(), ends, strict=True)
                ]
                rows.append(np.full(len(ends), i))
                parts.append(found)
            if not rows:
                continue
            start, windows, lead, anchor = map(np.concatenate, zip(*parts, strict=True))
            owners = pa.RecordBatch.from_arrays(batch.columns[:2], ["doc_id", "mark"]).take(pa.array(np.concatenate(rows)))
            around = np.frombuffer(b"".join(contents), dtype=np.int64)
            columns = [start, windows.astype(np.int32), lead.astype(np.int32), anchor, around]
            names = ["doc_id", "mark", "start", "windows", "lead", "anchor", "around"]
            out = pa.RecordBatch.from_arrays([*owners.columns, *map(pa.array, columns)], names)
            for at in range(0, len(out), 20_000):
                yield out.slice(at, 20_000)

    return work


def _carried(before: np.ndarray, order: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """For ``joined`` rows of the new order the latest start of a match since the row before them."""
    low, high = order[joined - 1] + 1, order[joined]
    out = before[high]
    far = np.flatnonzero(low < high)
    if len(far):
        ranges = np.stack([low[far], high[far] + 1], axis=1).ravel()
        out[far] = np.maximum.reduceat(np.append(before, 0), ranges)[::2]
    return out


def merge_orders(group: np.ndarray, lead: np.ndarray, windows: np.ndarray, texts: list[bytes], width: int):
    """Which strings of ``width`` bytes occur in several texts of one group.

    Texts come group by group; text ``i`` holds ``windows[i]`` strings and its anchor lies at
    ``lead[i]``.  Yields per column the number of the string in each text (column minus the
    text's first), the texts where it is repeated, and those where it opens an interval of equal
    strings.
    """
    first = int(lead.max()) - lead
    last = first + windows + width - 1
    columns = np.full((int(last.max()), len(texts)), 256, dtype=np.int16)
    for i, text in enumerate(texts):
        columns[first[i] : last[i], i] = np.frombuffer(text, dtype=np.uint8)
    order = np.arange(len(texts))
    since = np.zeros(len(texts), dtype=np.int64)
    since[np.append(True, group[1:] != group[:-1])] = 1 << 30
    kinds = group.astype(np.int64) * 257
    for column, symbols in enumerate(columns):
        content = kinds[order] + symbols[order]
        moved = np.argsort(content, kind="stable")
        content = content[moved]
        same = np.append(False, (content[1:] == content[:-1]) & (content[1:] % 257 != 256))
        joined = np.flatnonzero(same)
        carried = _carried(since, moved, joined)
        since = np.full(len(texts), column + 1, dtype=np.int64)
        since[joined] = carried
        order = order[moved]
        string = column + 1 - width
        if string < 0:
            continue
        valid = (first[order] <= string) & (string < first[order] + windows[order])
        opens = since > string
        repeated = ~opens | np.append(~opens[1:], False)
        yield string - first, order[valid & repeated], order[valid & opens]


def _merged(width: int):
    def merge(held: pa.Table) -> pa.RecordBatch:
        anchor, shard = held["anchor"].to_numpy(), held["shard"].to_numpy()
        group = np.cumsum(np.append(0, (anchor[1:] != anchor[:-1]) | (shard[1:] != shard[:-1])))
        texts, windows = held["text"].to_pylist(), held["windows"].to_numpy()
        split, start = held["shards"].to_numpy() > 1, held["start"].to_numpy()
        lines = np.zeros((len(texts), int(windows.max()) + 2), dtype=bool)
        open_rows, open_starts, strings = [], [], []
        for number, repeated, opens in merge_orders(group, held["lead"].to_numpy(), windows, texts, width):
            lines[repeated, number[repeated] + 1] = True
            for i in opens[split[opens]].tolist():
                a = int(number[i])
                open_rows.append(i)
                open_starts.append(int(start[i]) + a)
                strings.append(hashlib.blake2b(texts[i][a : a + width], digest_size=16).digest())
        turns = np.diff(lines.astype(np.int8), axis=1)
        row, begin = np.nonzero(turns == 1)
        end = np.nonzero(turns == -1)[1]
        rows = np.concatenate([row, np.array(open_rows, np.int64)])
        begins = np.concatenate([start[row] + begin, np.array(open_starts, np.int64)])
        ends = np.concatenate([start[row] + end, np.array(open_starts, np.int64) + 1]) + width - 1
        owners = held.select(["doc_id", "mark"]).take(pa.array(rows)).combine_chunks()
        columns = [*[c.combine_chunks() for c in owners.columns], pa.array(begins), pa.array(ends)]
        columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
        string = pa.array([None] * len(row) + strings, pa.binary())
        return pa.RecordBatch.from_arrays([*columns, string], ["doc_id", "mark", "start", "end", "string"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size < _AT_ONCE:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            anchor, shard = table["anchor"].to_numpy(), table["shard"].to_numpy()
            edges = np.flatnonzero((anchor[1:] != anchor[:-1]) | (shard[1:] != shard[:-1])) + 1
            if len(edges):
                yield merge(table.slice(0, int(edges[-1])))
                table = table.slice(int(edges[-1]))
            held, size = table.to_batches(), len(table)
        if size:
            yield merge(pa.Table.from_batches(held).combine_chunks())

    return work


def repeated_strings(docs: DataFrame, width: int = 400) -> DataFrame:
    """Stretches of ``docs`` (doc_id, text) made of strings of ``width`` bytes that start elsewhere too.

    Returns doc_id, ``mark`` (a hash of the text), start and end, in bytes; stretches may
    overlap.  Texts are UTF-8; strings never cross rows.  A row repeated with its id repeats all
    of its strings.  ``width`` lies between 16 and 4096.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    owner = f"doc_id {kind}, mark bigint"
    found = long_texts(docs).mapInArrow(_anchor_rows(width), f"{owner}, {PLACE}, anchor bigint, around bigint")
    found = materialize(found, "anchors")
    # Written first: Spark splits a hot anchor only where both sides of a join are plain tables.
    twice = materialize(found.groupBy("anchor").count().where("count > 1").select("anchor"), "frequent-anchors")
    found = materialize(found.join(twice, "anchor", "left_semi"), "repeated-anchors")

    place = F.struct("doc_id", "mark", "start", "windows", "lead")
    around = found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    around = materialize(around, "surroundings")
    copies = found.join(around.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")
    copies = copies.select("doc_id", "mark", "start", (F.col("start") + F.col("windows") + width - 1).alias("end"))

    several = around.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"), F.count("*").alias("m"))
    wanted = around.join(several.where("m > 1").drop("m"), "anchor").select(
        "place.*", "anchor", "shards", F.pmod("around", "shards").cast("int").alias("shard")
    )
    wanted = wanted.groupBy("doc_id", "mark").agg(F.collect_list(F.struct(*wanted.columns[2:])).alias("places"))
    wanted = materialize(wanted, "wanted-surroundings").withColumnsRenamed({"doc_id": "_id", "mark": "_mark"})
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")))
    cut = F.transform(
        "places",
        lambda p: p.withField("text", F.substring("text", p["start"].cast("int") + 1, p["windows"] + (width - 1))),
    )
    texts = texts.select("doc_id", "mark", F.inline(cut))
    texts = texts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    merged = texts.mapInArrow(_merged(width), f"{owner}, start bigint, end bigint, string binary")
    merged = materialize(merged, "merged-orders")
    between = merged.where("string is not null").groupBy("string").count().where("count > 1").select("string")
    shared = merged.join(between, "string", "left_semi").drop("string")
    return copies.unionByName(merged.where("string is null").drop("string")).unionByName(shared)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, kept = [], []
        for text, starts, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            merged: list[list[int]] = []
            for a, b in sorted(zip(starts or [], ends or [], strict=True)):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            edges = [0, *[x for span in merged for x in span], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in merged])
        sizes = pa.array(list(map(len, batch.column(1).to_pylist())), pa.int64())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch.column(0), sizes, pa.array(spans, kind), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def without_repeated_strings(docs: DataFrame, width: int = 400) -> DataFrame:
    """``docs`` (doc_id, text) without any byte that a repeated string of ``width`` bytes covers.

    Every occurrence goes, the first one too.  Returns per row doc_id, n_bytes, ``removed`` (start
    and end of every removed stretch) and ``kept``, the other bytes.  Stretches may cut a
    character.  NULL and empty texts stay empty, rows without an id are treated like all others,
    and other columns are ignored.
    """
    spans = repeated_strings(docs, width).groupBy(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark"))
    spans = spans.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = materialize(spans.select("_id", "_mark", "spans.start", "spans.end"), "repeated-spans")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_mark"))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    joined = docs.select("doc_id", "text").join(spans, same, "left").select("doc_id", text, "start", "end")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return long_texts(joined).mapInArrow(_cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how much of it is repeated elsewhere in 400-byte strings, and a digest of the rest."""
    cut = without_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
