"""Exact near-duplicate join on word shingles by partitioning the shingle universe.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
Sets of like size that similar differ in at most ``k`` elements.  Each size band therefore
cuts the universe of shingle hashes into segments, and each segment gets a budget:

* budget 1: the segment must be equal in both sets, so its hash is indexed;
* budget 2: one difference is allowed, so the segment's hash and the hashes of all its
  one-element deletions are indexed.

When the budgets add up to more than ``k``, similar sets share at least one indexed hash
(pigeonhole).  The split between both kinds is chosen per band by cost: deletions are worth
their extra entries only where plain segments would hold too few shingles to be selective.
Most sets that share an entry only have a passage in common.  A sketch of each set, some bits
long, bounds from below how much two sets differ, which rules out nearly all of these without
losing a link.  The others are compared exactly, as a whole.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martkit.llm.components import connected_components
from martkit.llm.storage import long_texts, materialize, materialize_alone
from martkit.llm.words import mix, shingle_sets

#: Upper ends of neighbouring size bands differ by this factor.
BAND_RATIO = 1.3
#: Mean number of shingles per entry below which a band pays for one-deletion neighbourhoods.
GOOD_CONTENT = 5.5


@functools.cache
def band_ends(percent: int) -> np.ndarray:
    """Upper ends of the size bands; a set and its smallest similar set are at most a band apart."""
    ends = [1]
    while ends[-1] < 1 << 40:
        ends.append(max(ends[-1] + 1, int(ends[-1] * max(BAND_RATIO, 100 / percent))))
    return np.array(ends)


@functools.cache
def allocate(end: int, percent: int) -> tuple[int, int, int] | None:
    """(segments that allow one difference, segments that allow none, spare budget) of a band.

    ``end`` is the largest set size of the band.  The spare budget makes up for segments that
    a small set of the band leaves empty, as many as may be expected.  A band whose sets must
    be equal needs no segments.  None when segments would hold less than a shingle each: then
    every shingle is an entry of its own.
    """
    k = 2 * end * (100 - percent) // (100 + percent)
    if k == 0:
        return 0, 0, 0
    least = end / BAND_RATIO * percent / 100
    best = None
    for loose in range((k + 2) // 2 + 1 if k < 64 else 1):
        spare, count = 0, loose + max(0, k + 1 - 2 * loose)
        while count <= least:
            tight = count - loose
            rate = np.exp(-least / count) if count > 1 else 0.0
            empty = 2 * loose * (1 + least / count) * rate + tight * rate
            if spare >= 1.1 * empty - 0.5:
                break
            spare, count = spare + 1, loose + max(0, k + 2 + spare - 2 * loose)
        if count > least:
            continue
        cost = tight + loose * (1 + end / count) + 20.0 * max(0.0, GOOD_CONTENT - end / count)
        if best is None or cost < best[0]:
            best = (cost, loose, tight, spare)
    return best and best[1:]


def _entries(shingles: np.ndarray, band: int, end: int, percent: int) -> Iterator[np.ndarray]:
    """The index entries of one set in one size band.

    A set with more empty segments than the spare budget covers is indexed again under
    another segmentation.  Of two similar sets the one that stops first finds the other there.
    """
    plan = allocate(end, percent)
    if plan is None:
        yield mix(shingles + np.uint64(band))
        return
    loose, tight, spare = plan
    count, turn = loose + tight, 0
    while count:
        seed = mix(np.array([band * 1_000_003 + turn], dtype=np.uint64))[0]
        if count == 1:
            bounds, order = np.array([0, len(shingles)]), shingles
        else:
            order = shingles if turn == 0 else np.sort(mix(shingles + seed))
            at = (order >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            bounds = np.searchsorted(at, np.arange(count + 1, dtype=np.uint64))
        sums = np.zeros(len(order) + 1, dtype=np.uint64)
        spread = mix(order ^ seed)
        np.cumsum(spread, out=sums[1:])
        sizes = np.diff(bounds)
        tags = np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + seed
        totals = sums[bounds[1:]] - sums[bounds[:-1]] + tags
        yield mix(totals[sizes > 0])
        for i in range(loose):
            if sizes[i] > 1:
                yield mix(totals[i] - spread[bounds[i] : bounds[i + 1]])
        unusable = 2 * np.count_nonzero(sizes[:loose] < 2) + np.count_nonzero(sizes[loose:] == 0)
        if count == 1 or unusable <= spare:
            return
        turn += 1


def index_entries(shingles: np.ndarray, percent: int) -> np.ndarray:
    """All entries of one set: in its own size band, and in the next if a similar set may lie there."""
    if not len(shingles):
        return np.zeros(0, dtype=np.uint64)
    ends, n = band_ends(percent), len(shingles)
    first, last = np.searchsorted(ends, n), np.searchsorted(ends, n * 100 // percent)
    parts = [e for b in range(first, last + 1) for e in _entries(shingles, b, int(ends[b]), percent)]
    return np.concatenate([np.zeros(0, dtype=np.uint64), *parts])


def _set_hash(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def sketch(shingles: np.ndarray) -> bytes:
    """One to two bits per shingle; each shingle flips the bit that its hash names.

    So two sets differ in at least as many shingles as their sketches do in bits.
    """
    bits = max(64, 1 << max(0, len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()


def _folded(bits: bytes, length: int) -> np.ndarray:
    """The sketch that the same set has at a smaller length, in bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, dtype=np.uint64).reshape(-1, length // 8), axis=0)


def _long_lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate([*values, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _index(batches: Iterator[pa.RecordBatch], width: int, percent: int | None = None, remember: int = 500_000):
    """(id, set size, hash of the set, sketch, entries) per text.

    With ``percent`` the sketches are left out, without it the entries.  Texts with equal sets
    count as one node named by the set's hash.  A task lists the sketch or the entries of a set once, as long as it is among the last ``remember`` sets, so that copies of a text
    do not crowd the index.
    """
    seen: dict[int, None] = {}
    for batch in batches:
        sizes, nodes, sketches, entries = [], [], [], []
        for shingles in shingle_sets(batch.column(1), width):
            node = _set_hash(shingles) if len(shingles) else None
            known = node is None or node in seen
            if not known:
                seen[node] = None
                if len(seen) > remember:
                    del seen[next(iter(seen))]
            sizes.append(len(shingles))
            nodes.append(node)
            sketches.append(None if known or percent is not None else sketch(shingles))
            entries.append(np.zeros(0, np.uint64) if known or percent is None else index_entries(shingles, percent))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary()), _long_lists(entries)],
            names=["id", "n_shingles", "node", "sketch", "entries"],
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int):
    """The shingle sets of texts, but for texts that only share the id of the wanted one."""
    for batch in batches:
        nodes = batch.column(0).to_pylist()
        sets = [(node, s) for node, s in zip(nodes, shingle_sets(batch.column(1), width), strict=True) if len(s) and _set_hash(s) == node]
        kept = pa.array([node for node, _ in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([kept, _long_lists([s for _, s in sets])], names=["node", "shingles"])


def _families_within(group: pa.Table, percent: int) -> pa.Table:
    """Splits a group into families that its sketches allow to be linked, each under one of its nodes.

    Nodes that can have no link in the group are left out.
    """
    sizes, sketches = group["n_shingles"].to_numpy(), group["sketch"].to_pylist()
    lengths, part = np.array(list(map(len, sketches))), np.arange(len(sizes))
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        others = np.flatnonzero((lengths >= length) & (percent * sizes <= 100 * sizes[own].max()))
        folded = np.stack([_folded(sketches[i], length) for i in others])
        for x, at in zip(own.tolist(), np.searchsorted(others, own).tolist(), strict=True):
            apart = np.bitwise_count(folded ^ folded[at]).sum(axis=1, dtype=np.int64)
            apart = np.maximum(apart, np.abs(sizes[others] - sizes[x]))
            both = sizes[others] + sizes[x]
            near = part[others[100 * (both - apart) >= percent * (both + apart)]]
            if (near != part[x]).any():
                part[np.isin(part, near)] = part[x]
    kept = np.bincount(part)[part] > 1
    nodes = group["node"].to_numpy()
    return pa.table({"centre": nodes[part[kept]], "node": nodes[kept]})


def _links_within(group: pa.Table, percent: int) -> pa.Table:
    """Links that join all similar sets of a group: enough to connect them, not every pair.

    Sets already joined are not compared again, so a group of copies takes one pass over it.
    """
    lists = group["shingles"].combine_chunks()
    offsets = lists.offsets.to_numpy()
    _, elements = np.unique(lists.values.to_numpy()[offsets[0] : offsets[-1]], return_inverse=True)
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    part, count = np.arange(len(sizes)), len(sizes)
    held = np.zeros(elements.max(initial=0) + 1, dtype=bool)
    links = []
    for x in np.argsort(~group["central"].to_numpy(), kind="stable").tolist():
        if count == 1:
            break
        own = elements[starts[x] : starts[x] + sizes[x]]
        held[own] = True
        shared = np.add.reduceat(held[elements], starts, dtype=np.int64)
        held[own] = False
        similar = (100 * shared >= percent * (sizes + sizes[x] - shared)) & (part != part[x])
        for y in np.flatnonzero(similar).tolist():
            if part[y] != part[x]:
                part[part == part[y]] = part[x]
                links.append((x, y))
                count -= 1
    nodes = group["node"].to_numpy()
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})


def _sent_if_small(small: DataFrame, most: int) -> DataFrame:
    """A narrow stored table, marked for sending to all tasks if it has no more than ``most`` rows."""
    return F.broadcast(small) if small.count() <= most else small


def _meetings(members: DataFrame, sizes: DataFrame, most_broadcast: int, most: int = 2_000_000) -> DataFrame:
    """Deals the nodes of every centre to tasks: (centre, low, high, node, central).

    ``members`` is (centre, node), ``sizes`` (node, n).  Nodes of one centre meet in one task, or
    block by block when they have more than ``most`` in all, so that no task holds an unbounded group.
    """
    blocks = members.join(sizes, "node").groupBy("centre").agg(F.ceil(F.sum("n") / most).cast("int").alias("blocks"))
    own = F.pmod(F.hash("node"), F.col("blocks"))
    placed = members.join(materialize(blocks, "blocks"), "centre").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    placed = placed.select(
        "centre", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "node", (F.col("node") == F.col("centre")).alias("central")
    )
    return _sent_if_small(materialize(placed, "comparisons"), most_broadcast)


def _families(members: DataFrame, sketches: DataFrame, percent: int, most_broadcast: int) -> DataFrame:
    """Of ``members`` (centre, node) those that may be linked, under centres of their own: (centre, node)."""
    sketches = materialize(sketches.join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "sketches")
    # Every node counts for some shingles more than it has: the comparisons grow with the nodes.
    placed = _meetings(members, sketches.select("node", (F.col("n_shingles") + 400).alias("n")), most_broadcast)
    together = sketches.join(placed, "node").select("centre", "low", "high", "node", "n_shingles", "sketch")

    def families(group: pa.Table) -> pa.Table:
        return _families_within(group, percent)

    return together.groupBy("centre", "low", "high").applyInArrow(families, "centre long, node long").distinct()


def _links(members: DataFrame, sets: DataFrame, percent: int, most_broadcast: int) -> DataFrame:
    """Links between similar sets that share a centre; ``members`` is (centre, node)."""
    placed = _meetings(members, sets.select("node", F.size("shingles").alias("n")), most_broadcast)
    together = sets.join(placed, "node").select("centre", "low", "high", "node", "central", "shingles")
    together = together.groupBy("centre", "low", "high")

    def links(group: pa.Table) -> pa.Table:
        return _links_within(group, percent)

    return together.applyInArrow(links, "a long, b long")


def _gathered(entries: DataFrame) -> DataFrame:
    """All nodes that share one of the index entries (node, entries), under their centres: (centre, node)."""
    entry = Window.partitionBy("entry")
    shared = (
        entries.select("node", F.explode("entries").alias("entry"))
        .withColumns({"low": F.min("node").over(entry), "high": F.max("node").over(entry)})
        .where("low < high")
        .select("entry", "node")
        .distinct()
    )
    shared = materialize(shared, "shared-entries")

    size = shared.groupBy("entry").agg(F.count("*").alias("size"))
    reach = materialize(shared.join(size, "entry").groupBy("node").agg(F.sum("size").alias("reach")), "reach")
    centres = shared.join(reach, "node").groupBy("entry").agg(F.max(F.struct("reach", "node")).alias("centre"))
    members = materialize(shared.join(centres, "entry").select("centre", "node").distinct(), "members")
    # A centre joins the greatest centre it meets itself, with all its members: fewer, larger groups.
    greatest = members.groupBy("node").agg(F.max("centre").alias("greatest"))
    greatest = greatest.select(F.col("node").alias("own"), F.col("greatest.node").alias("centre"))
    members = members.select(F.col("centre.node").alias("own"), "node").join(greatest, "own")
    return members.select("centre", "node").distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
    most_broadcast: int = 500_000,
) -> DataFrame:
    """Groups documents that are linked, directly or through others, by similar shingle sets.

    Returns one row per document: the id, ``n_shingles`` (size of its set of ``width``-word
    shingles) and ``component_id`` (the smallest id of its group, its own if it has no link).
    Words are runs of non-space characters with A-Z lower-cased.  Texts with fewer words than
    ``width`` have their whole word sequence as one shingle; NULL, empty and blank texts have
    no shingles and no links.  Rows without an id are grouped with their exact copies only, and
    never name a group that has an id.  Repeated rows stay and share a group.  Other columns are ignored.

    Copies are one node.  All nodes that share an index entry are gathered under one centre, the
    node with the most company, so a family of near copies meets under few centres.  There the
    sketches leave only nodes that may be linked, and the sets of these are compared until it is
    known which of them are connected.  Lists of candidates
    are sent to all tasks only up to ``most_broadcast`` rows; beyond that the texts are shuffled.
    """
    texts = long_texts(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_shingles long, node long, sketch binary, entries array<long>"
    indexed = texts.mapInArrow(functools.partial(_index, width=width), schema).drop("entries")
    indexed = materialize(indexed, "shingle-index")
    # Entries outweigh the texts, so they go straight into their shuffle and are not stored too.
    entries = texts.mapInArrow(functools.partial(_index, width=width, percent=percent), schema)
    members = materialize_alone(lambda: _gathered(entries), docs.sparkSession, "members")
    sketches = indexed.where("sketch is not null").select("node", "n_shingles", "sketch")
    members = materialize_alone(lambda: _families(members, sketches, percent, most_broadcast), docs.sparkSession, "families")

    nodes = indexed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    nodes = materialize(nodes, "nodes")
    wanted = materialize(nodes.join(members.select("node").distinct(), "node", "left_semi"), "candidates")

    def linked() -> DataFrame:
        found = texts.join(_sent_if_small(wanted, most_broadcast), "id").select("node", "text")
        sets = materialize(found.mapInArrow(functools.partial(_sets, width=width), "node long, shingles array<long>"), "sets")
        return connected_components(_links(members, sets, percent, most_broadcast))

    grouped = materialize_alone(linked, docs.sparkSession, "components")

    least = nodes.join(grouped, "node").groupBy("component").agg(F.min("id").alias("least"))
    merged = grouped.join(least, "component").select("node", "least")
    ids = nodes.join(merged, "node", "left").select("node", F.coalesce("least", "id").alias("component_id"))
    ids = materialize(ids, "component-ids")
    return (
        indexed.select("id", "n_shingles", "node")
        .join(ids, "node", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, most_broadcast: int = 500_000) -> DataFrame:
    """``docs`` with one row left of each group: the one with the smallest ``doc_id``.

    A row is told by its id and text together, so rows that repeat an id with another text are
    documents of their own.  Of rows equal in both one stays; so it does of copies without an id.
    A row without an id stays only where its whole group has none.  Rows without text have no
    group and all stay, but for repeated ones with an id.
    The list of rows to drop is sent to all tasks if it has no more than ``most_broadcast`` rows, so
    that the texts are not shuffled.
    """
    row = F.struct(F.isnull("doc_id").alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    texts = docs.select(row.alias("_row"), "text")
    groups = near_duplicate_groups(texts, "_row", width=width, percent=percent, most_broadcast=most_broadcast)
    rows = groups.groupBy("_row").agg(
        F.max(F.col("_row") != F.col("component_id")).alias("copy"), F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n")
    )
    decided = rows.where("copy or (n > 1 and (n_shingles > 0 or not _row.no_id))").select("_row", "copy")
    decided = _sent_if_small(materialize(decided, "near-duplicates"), most_broadcast)
    keyed = docs.withColumn("_row", row)
    kept = keyed.join(decided.select("_row"), "_row", "left_anti")
    repeated = decided.where("not copy").select("_row")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicate_groups(docs, width=4, percent=85)
