"""Cutting a corpus into shards of equal bytes with a histogram sort.

Rows are ordered by a hash-random key.  Exact byte counts below candidate keys are refined
around each wanted boundary until it is met; then every row moves once, to its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.storage import hash_key, materialize, running_sums

KEY_BITS = 63


def find_splitters(keyed: DataFrame, shards: int, tolerance: float = 0.001, bits: int = 8) -> list[int]:
    """The ``shards - 1`` keys that cut ``keyed`` (key, size) into parts of equal total size.

    Each round counts rows and bytes in 2**bits equal key ranges inside every range that still
    hides a boundary; at most that many counts per boundary reach the driver.  A boundary is
    final when it misses its mark by less than ``tolerance`` of a shard, or when no rows are
    left to divide.  Then it is the nearest possible one.
    """
    total = keyed.agg(F.sum("size")).first()[0] or 0
    splitters: list[int] = [0] * (shards - 1)
    open_ranges = {0: (0, list(range(1, shards)))}  # leading bits of a range: bytes before it, boundaries inside
    depth = 0
    while open_ranges:
        inside = F.lit(True) if not depth else F.shiftright("key", KEY_BITS - depth).isin(list(open_ranges))
        step = min(bits, KEY_BITS - depth)
        depth += step
        counts = (
            keyed.where(inside)
            .groupBy(F.shiftright("key", KEY_BITS - depth).alias("range"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
            .orderBy("range")
            .collect()
        )
        found: dict[int, tuple[int, list[int]]] = {}
        for outer, (before, wanted) in open_ranges.items():
            parts = [c for c in counts if c["range"] >> step == outer]
            for boundary in wanted:
                mark, below = total * boundary / shards, before
                for part in parts:
                    if below + part["size"] >= mark:
                        break
                    below += part["size"]
                else:
                    splitters[boundary - 1] = (outer + 1) << (KEY_BITS - depth + step)
                    continue
                low, high = mark - below, below + part["size"] - mark
                if min(low, high) <= tolerance * total / shards or part["n"] == 1 or depth == KEY_BITS:
                    splitters[boundary - 1] = (part["range"] + (high < low)) << (KEY_BITS - depth)
                else:
                    found.setdefault(part["range"], (below, []))[1].append(boundary)
        open_ranges = found
    return [min(s, (1 << KEY_BITS) - 1) for s in splitters]


def _shard_of(key: Column, splitters: list[int], first: int = 0) -> Column:
    """How many splitters a key reaches, by halving."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < F.lit(splitters[middle]), _shard_of(key, splitters[:middle], first)).otherwise(
        _shard_of(key, splitters[middle + 1 :], first + middle + 1)
    )


def shard_by_bytes(docs: DataFrame, shards: int = 24, overhead: int = 8, seed: int = 0) -> DataFrame:
    """Adds ``size``, ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    A document's size is the UTF-8 length of its text, 0 for NULL, plus ``overhead``.  Shards
    differ by about the size of a document at most.  The order follows a hash of ``doc_id``, so
    every shard is a random sample and reruns agree.  Rows with the same id stay neighbours; a
    NULL id is an id like any other.  An empty table stays empty.  Columns of ``docs`` that carry
    one of the new names are replaced.
    """
    size = (F.coalesce(F.octet_length("doc.text"), F.lit(0)) + overhead).cast("long")
    rows = docs.select(F.struct("*").alias("doc"))
    keyed = rows.withColumns({"size": size, "key": hash_key("doc.doc_id", seed=seed), "one": F.lit(1).cast("long")})
    narrow = materialize(keyed.drop("doc"), "shard-keys")
    shard = _shard_of(F.col("key"), find_splitters(narrow, shards))
    placed = running_sums(
        keyed.withColumn("shard", shard), narrow.withColumn("shard", shard), "shard", "key", "one", "slot"
    )
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return placed.select(*kept, "size", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards of near equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return shard_by_bytes(docs.select("doc_id", "text")).select(
        "doc_id",
        "size",
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
