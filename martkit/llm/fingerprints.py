"""Document fingerprints from prefix polynomial hashes.

A modular prefix array of a text gives the hash of any span in constant time, so the longest
common extension of two texts is found by binary search.  A fingerprint keeps such hashes at
regular places from the start and from the end; comparing two fingerprints then searches for the
longest common beginning and end of their texts.  It also keeps a sample of the hashes of all short
spans, chosen by the hashes themselves, so that texts which differ at both ends still show what
they share in between.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.storage import long_texts
from martkit.llm.words import mix

#: Two primes below 2**31 and a base for each; products stay within 64 bits.
MODULI = np.array([2147483647, 2147483629], dtype=np.uint64)
BASES = (1_000_003, 998_244_353)
#: A fingerprint keeps more than half of this many hashes from each side.
MARKS = 32
#: Length of the short spans, and how many of their hashes a fingerprint keeps.
SPAN = 16
SPANS = 64

_POWERS: list[list[np.ndarray]] = []


def _powers(n: int) -> list[list[np.ndarray]]:
    """Powers and inverse powers of both bases, for exponents up to ``n`` at least."""
    if not _POWERS or len(_POWERS[0][0]) <= n:
        _POWERS.clear()
        for modulus, base in zip(MODULI, BASES, strict=True):
            both = []
            for b in (base, pow(base, -1, int(modulus))):
                table = np.ones(1, dtype=np.uint64)
                while len(table) <= max(n, 1 << 16):
                    table = np.concatenate([table, table * np.uint64(pow(b, len(table), int(modulus))) % modulus])
                both.append(table)
            _POWERS.append(both)
    return _POWERS


@dataclass
class PrefixHashes:
    """Prefix sums of a text's code points times powers of each base."""

    sums: np.ndarray  # modulus x (length + 1)

    @classmethod
    def of(cls, text: str, start: PrefixHashes | None = None, keep: int = 0) -> PrefixHashes:
        """Hashes of ``text``, or of the first ``keep`` code points of ``start`` followed by ``text``."""
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        sums = np.zeros((2, keep + len(codes) + 1), dtype=np.uint64)
        for m, (up, _) in enumerate(_powers(keep + len(codes))):
            if start:
                sums[m, : keep + 1] = start.sums[m, : keep + 1]
            np.cumsum(codes * up[keep : keep + len(codes)] % MODULI[m], out=sums[m, keep + 1 :])
            sums[m, keep + 1 :] += sums[m, keep]
        return cls(sums)

    def __len__(self) -> int:
        return self.sums.shape[1] - 1

    def spans(self, starts: np.ndarray, ends: np.ndarray, modulus: int = 0) -> np.ndarray:
        """Hashes of the spans; equal spans have equal hashes wherever they stand."""
        sums, m = self.sums[modulus], MODULI[modulus]
        return (sums[ends] - sums[starts]) % m * _powers(len(self))[modulus][1][starts] % m

    def common_extension(self, at: int, other: PrefixHashes, there: int) -> int:
        """Length of the longest common text from ``at`` here and from ``there`` in ``other``."""
        low, high = 0, min(len(self) - at, len(other) - there)
        while low < high:
            middle = (low + high + 1) // 2
            equal = all(self.spans(at, at + middle, m) == other.spans(there, there + middle, m) for m in (0, 1))
            low, high = (middle, high) if equal else (low, middle - 1)
        return low

    def sample(self) -> np.ndarray:
        """The smallest hashes of all spans of ``SPAN`` code points; a span that comes again has another hash."""
        starts = np.arange(max(0, len(self) - SPAN + 1))
        hashes = np.sort(self.spans(starts, starts + SPAN).astype(np.uint32)).astype(np.uint64)
        first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
        earlier = starts - np.maximum.accumulate(np.where(first, starts, 0))
        mixed = mix(hashes + (earlier.astype(np.uint64) << np.uint64(32))) >> np.uint64(32)
        return np.sort(np.partition(mixed, SPANS)[:SPANS] if len(mixed) > SPANS else mixed)

    def fingerprint(self) -> str:
        """Length, hash of the whole, hashes of beginnings and of ends at multiples of a power of two, and the sample."""
        n = len(self)
        marks = np.arange(1, n // _step(n) + 1) * _step(n)
        starts, ends = self.spans(0 * marks, marks), self.spans(n - marks, n + 0 * marks)
        whole = [int(self.spans(np.array(0), np.array(n), m)) for m in (0, 1)]
        sides, sample = ("".join(f"{x:08x}" for x in part) for part in ([*starts.tolist(), *ends.tolist()], self.sample().tolist()))
        return f"{n}:{whole[0]:08x}{whole[1]:08x}:{sides}:{sample}"


def _step(length: int) -> int:
    return 1 << max(0, (length // MARKS).bit_length())


def likeness(a: str, b: str) -> float:
    """How much of the longer text the other shares, 0 to 1.

    It is the larger of two figures: the common beginning and end that the fingerprints show, and
    the short spans that both texts have wherever they stand, as estimated from the samples.
    """
    if a == b:
        return 1.0
    (n, _, x, s), (m, _, y, t) = a.split(":"), b.split(":")
    n, m = int(n), int(m)
    step = max(_step(n), _step(m))
    total = 0
    for side in (0, 1):
        first, second = x[side * len(x) // 2 :], y[side * len(y) // 2 :]
        low, high = 0, min(n, m) // step
        while low < high:
            middle = (low + high + 1) // 2
            i, j = (middle * step // _step(k) * 8 for k in (n, m))
            low, high = (middle, high) if first[i - 8 : i] == second[j - 8 : j] else (low, middle - 1)
        total += low * step
    return max(min(total, min(n, m)) / max(n, m), _shared_spans(n, m, s, t))


def _shared_spans(n: int, m: int, s: str, t: str) -> float:
    """Share of the longer text's short spans that the other has too, from the samples of both."""
    if min(n, m) < SPAN:
        return 0.0
    one, other = ({x[i : i + 8] for i in range(0, len(x), 8)} for x in (s, t))
    smallest = sorted(one | other)[:SPANS]
    alike = sum(x in one and x in other for x in smallest) / len(smallest)
    n, m = n - SPAN + 1, m - SPAN + 1
    return min(alike / (1 + alike) * (n + m), n, m) / max(n, m)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive part by part in id order; the row after a part's last is marked ``extra``."""
    first = last = kind = None
    for batch in batches:
        out, kind = [], batch.schema.field(0).type
        for doc_id, text, part, extra in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            hashes = PrefixHashes.of(text)
            row = (part, doc_id, text, hashes, hashes.fingerprint())
            if last:
                out.append(_edited(*last[1:], text, row[4]))
            first, last = (first if last else row), (None if extra else row)
        yield _rows(out, kind)
    if last:  # no row has an id, so nothing marks the end
        yield _rows([_edited(*last[1:], first[2], first[4])], kind)


def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=COLUMNS)


COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _edited(doc_id, text: str, hashes: PrefixHashes, own: str, following: str, next_fingerprint: str) -> tuple:
    keep = len(text) - len(text) // 4
    tail = following[: len(text) // 4]
    edited = PrefixHashes.of(tail, hashes, keep).fingerprint()
    digest = hashlib.sha256((text[:keep] + tail).encode()).hexdigest()
    return doc_id, len(text), digest, own, edited, likeness(own, edited), likeness(own, next_fingerprint)


def compare_with_next(docs: DataFrame, rows_per_part: int = 1000, most_parts: int = 20_000) -> DataFrame:
    """Fingerprints every document (doc_id, text), its edited text and the next document.

    The edited text has the last quarter replaced by as much of the beginning of the next
    document by ascending numeric id; the first follows the last.  NULL texts count as empty and NULL
    ids come last.  Rows with the same id follow one another in no fixed order.

    Documents move once, into ranges of ids that are read in order; the first document of each
    range goes to the range before it as well.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    size, largest = docs.agg(F.count("*"), F.max(F.col("doc_id").cast("double"))).first()
    if not size:
        return docs.sparkSession.createDataFrame([], schema)
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(largest if largest is not None else 0.0))
    numbers = docs.select(number.alias("number"))
    parts = max(2, min(most_parts, size // rows_per_part))
    cut = QuantileDiscretizer(
        numBuckets=parts, inputCol="number", outputCol="part", relativeError=0.2 / parts, handleInvalid="keep"
    ).fit(numbers)
    ranges = cut.transform(docs.select("doc_id", number.alias("number"))).groupBy("part")
    firsts = [(r["part"], r["first"]) for r in ranges.agg(F.min("doc_id").alias("first")).orderBy("part").collect()]
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts) if first is not None}
    own = F.struct("part", F.lit(False).alias("extra"))
    places = F.array(own)
    if before:
        earlier = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("doc_id")]
        places = F.when(earlier.isNotNull(), F.array(own, F.struct(earlier.alias("part"), F.lit(True).alias("extra")))).otherwise(places)
    placed = cut.transform(keyed.withColumn("number", number)).select("doc_id", "text", F.inline(places))
    ordered = placed.repartition("part").sortWithinPartitions("part", "extra", F.col("doc_id").asc_nulls_last())
    return long_texts(ordered).select("doc_id", "text", "part", "extra").mapInArrow(_compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and with the next document."""
    return compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))
