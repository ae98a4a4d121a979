"""The prefix trie of conversations: which share their first turns, and for how long.

Conversations are cut by id into shards.  A shard keeps one bitmap of conversations for every
(position, turn).  Intersecting the bitmap of a node with those of the next position gives the
node's children, their sizes and the conversations that end there, depth first.  Nodes of
different shards are the same when their whole prefixes are, so the shards' tries are merged by
a hash of the prefix.  Sums over subtrees count every node once, in the shard of its first
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.storage import long_texts, materialize

#: Conversations per shard; the bits of one bitmap.
SHARD = 4096

_SHARD_NODES = (
    "shard bigint, at int, size int, parent int, node binary, depth bigint, chars bigint, n bigint, conv_id bigint, "
    "ends array<bigint>"
)
_SUMS = "node binary, parent_conv_id bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def _shard_trie(ids: np.ndarray, first: np.ndarray, turns: list[tuple[int, int]], chars: np.ndarray) -> pa.RecordBatch:
    """Nodes of the trie of some conversations, parents before children.

    Conversation ``ids[i]`` has turns ``first[i]`` to ``first[i + 1]``.
    """
    postings: dict[tuple[int, tuple[int, int]], int] = {}
    longer: list[int] = []  # per position the conversations that have a turn there
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
        bit = 1 << i
        longer.extend([0] * (b - a - len(longer)))
        for position in range(b - a):
            key = position, turns[a + position]
            postings[key] = postings.get(key, 0) | bit
            longer[position] |= bit
    longer.append(0)

    rows = []
    stack = [((1 << len(ids)) - 1, 0, -1, b"", 0)]
    while stack:
        members, depth, parent, node, size = stack.pop()
        at = len(rows)
        rest = members & longer[depth]
        rows.append((parent, node, depth, size, members.bit_count(), (members & -members).bit_length() - 1, members ^ rest))
        while rest:
            place = int(first[(rest & -rest).bit_length() - 1]) + depth
            child = members & postings[depth, turns[place]]
            name = hashlib.blake2b(node + b"%d,%d" % turns[place], digest_size=16).digest()
            stack.append((child, depth + 1, at, name, int(chars[place])))
            rest &= ~child
    parent, node, depth, size, n, least, ends = zip(*rows, strict=True)
    below = np.ones(len(rows), dtype=np.int32)
    for at in range(len(rows) - 1, 0, -1):
        below[parent[at]] += below[at]
    columns = [
        np.full(len(rows), ids[0]), np.arange(len(rows), dtype=np.int32), below, np.array(parent, np.int32), node,
        np.array(depth), np.array(size), np.array(n), ids[np.array(least)], [ids[list(_bits(e))] for e in ends],
    ]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), *[pa.int64()] * 4, pa.list_(pa.int64())]
    names = [field.split()[0] for field in _SHARD_NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _sliced(tries: pa.RecordBatch, rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(tries), rows):
        yield tries.slice(at, rows)


def _shard_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the turns, sorted by conversation, into shards and gives the trie of each."""

    def trie(held: pa.Table, until: int) -> Iterator[pa.RecordBatch]:
        held = held.slice(0, until)
        conv = held["conv_id"].to_numpy()
        real = held["chars"].is_valid().to_numpy()
        ids = conv[np.append(True, conv[1:] != conv[:-1])]
        first = np.append(np.searchsorted(conv[real], ids), real.sum())
        turns = held.filter(pa.array(real))
        keys = list(zip(turns["high"].to_pylist(), turns["low"].to_pylist(), strict=True))
        yield from _sliced(_shard_trie(ids, first, keys, turns["chars"].to_numpy()))

    held, seen, last = [], 0, None
    for batch in batches:
        if not len(batch):
            continue
        conv = batch.column(0).to_numpy()
        seen += int((conv[1:] != conv[:-1]).sum()) + int(conv[0] != last)
        last = conv[-1]
        held.append(batch)
        while seen > SHARD:
            table = pa.Table.from_batches(held).combine_chunks()
            conv = table["conv_id"].to_numpy()
            cut = int(np.flatnonzero(conv[1:] != conv[:-1])[SHARD - 1]) + 1
            yield from trie(table, cut)
            held, seen = table.slice(cut).to_batches(), seen - SHARD
    if held:
        yield from trie(pa.Table.from_batches(held).combine_chunks(), sum(map(len, held)))


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroups a stream sorted by ``key`` into tables of one key each."""
    held: list[pa.Table] = []
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        values = table[key].to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if held and held[-1][key][0].as_py() != values[a]:
                yield pa.concat_tables(held).combine_chunks()
                held = []
            held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held).combine_chunks()


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per node of a shard the sums over the part of its subtree that starts in this shard."""
    for shard in _runs(batches, "shard"):
        parent, first = shard["parent"].to_numpy(), shard["first_conv_id"].to_numpy()
        begun_here = first == shard["conv_id"].to_numpy()
        # The parent of a node comes before it, and the nodes below it make one stretch after it.
        saved = np.where(begun_here, (shard["n_convs"].to_numpy() - 1) * shard["chars"].to_numpy(), 0)
        leaves = begun_here & ~shard["branches"].to_numpy(zero_copy_only=False)
        children = np.zeros(len(parent), dtype=np.int64)
        np.add.at(children, parent[1:], begun_here[1:])
        sums = []
        for value in (leaves, saved):
            total = np.append(0, np.cumsum(value, dtype=np.int64))
            at = np.arange(len(parent))
            sums.append(total[at + shard["size"].to_numpy()] - total[at])
        above = pa.array(first[parent], mask=parent < 0)
        out = [shard["node"].combine_chunks(), above, *map(pa.array, (children, *sums))]
        out = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in out]
        yield from _sliced(pa.RecordBatch.from_arrays(out, [field.split()[0] for field in _SUMS.split(", ")]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The prefix trie of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, NULL first, and equal ones by role and a hash of the text.
    Two turns are the same when role and text are; NULL counts as empty.  Rows without a
    conv_id are left out, repeated rows are turns of their own, and other columns are ignored.
    ``conversations`` (conv_id) may add conversations without turns: members of the root.

    Returns the nodes and their end lists.  A node has: ``node`` (a hash of its prefix), conv_id
    (its smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (in its subtree)
    and saved_tokens (characters that its subtree's shared turns save).  The end lists give per
    node and shard, in order, the conversations that end there.  One conversation's turns, 24
    bytes each, meet in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.xxhash64(role, text).alias("high"),
        F.xxhash64(text, F.lit(1), role).alias("low"), F.length(text).cast("long").alias("chars"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = rows.where("conv_id is not null").repartitionByRange("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "high", "low")
    found = long_texts(rows.select("conv_id", "high", "low", "chars")).mapInArrow(_shard_tries, _SHARD_NODES)
    found = materialize(found, "shard-tries")

    nodes = found.groupBy("node").agg(
        F.min("conv_id").alias("first_conv_id"), F.first("depth").alias("depth"), F.sum("n").alias("n_convs"),
        F.max(F.col("size") > 1).alias("branches"),
    )
    nodes = materialize(nodes, "trie-nodes")
    placed = found.drop("ends", "depth", "n").join(nodes.drop("depth"), "node")
    placed = placed.repartition("shard").sortWithinPartitions("shard", "at")
    sums = placed.mapInArrow(_subtree_sums, _SUMS).groupBy("node").agg(
        F.first("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")],
    )
    trie = nodes.join(sums, "node").select(
        "node", F.col("first_conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens",
    )
    return trie, found.where(F.size("ends") > 0).select("node", "shard", "ends")


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest, done = None, None, []
    for batch in batches:
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends.values.to_pylist())).encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
            done = []
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie`, with a digest of each node's end list in place of its hash.

    The digest is the SHA-256 of the ids, in order and comma-joined.  A long list streams through
    one task shard by shard.
    """
    trie, ends = prefix_trie(turns, conversations)
    lists = long_texts(ends).repartition("node").sortWithinPartitions("node", "shard")
    digests = lists.mapInArrow(_end_digests, "node binary, ends_sha256 string")
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.join(digests, "node", "left").select(*trie.columns[1:], digest)
