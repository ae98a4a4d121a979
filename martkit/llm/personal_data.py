"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in text.

Fixed patterns give the base spans.  A semi-Markov conditional random field adds spans that the
patterns miss, such as two card numbers in a row: it scores whole candidate segments by features
of the whole span, and a dynamic program over segments of bounded length chooses boundaries and
kinds together.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.storage import hash_key, long_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")

#: No kind of personal data has more characters.
LONGEST_TEXT = 320
#: Longest segment in atoms; a card number of 19 single digits with gaps between them has 37.
LONGEST = 40
_ZONE = re.compile(r"(?:[A-Za-z0-9._%+()@-]+|[ ](?=[(+]?[0-9]))+")
_ATOM = re.compile(r"[0-9]+|[A-Za-z]+|.", re.S)


#: The value of a digit in a card number's check sum, at odd and at even places from the end.
_ONCE = bytes.maketrans(b"0123456789", bytes([0, 1, 2, 3, 4, 5, 6, 7, 8, 9]))
_TWICE = bytes.maketrans(b"0123456789", bytes([0, 2, 4, 6, 8, 1, 3, 5, 7, 9]))


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    codes = digits.encode()
    return (sum(codes[::-2].translate(_ONCE)) + sum(codes[-2::-2].translate(_TWICE))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> dict[str, list[Span]]:
    """Leftmost, non-overlapping pattern matches of each kind that pass its check."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    at = text.find("@")
    free = 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            free = match.end()
            found["email"].append((start, free))
        at = text.find("@", max(at + 1, free))
    if _MARK.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        found["card"] = [m.span() for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        if "+" in text:
            found["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def zones(text: str) -> Iterator[Span]:
    """Stretches around digits and @ signs that personal data could lie in."""
    end = 0
    while mark := _MARK.search(text, end):
        start = mark.start()
        while start > end and (text[start - 1] in _LOCAL or text[start - 1] in "()"):
            start -= 1
        end = _ZONE.match(text, start).end()
        yield start, end


def _features(text: str, kind: str, before: str, after: str) -> tuple[int, ...]:
    """Features of a whole span: form, check, length and clean edges."""
    digits = _digits(text)
    if kind == "email":
        at = text.find("@")
        shape = at > 0 and text.count("@") == 1 and bool(_DOMAIN.fullmatch(text, at))
        valid, size = shape, 3 <= at <= 64
    elif kind == "ip":
        shape = bool(_IP.fullmatch(text))
        valid, size = shape and all(len(p) < 4 and int(p) < 256 for p in text.split(".")), len(text) >= 7
    elif kind == "card":
        shape = bool(_CARD.fullmatch(text))
        valid, size = shape and luhn(digits), 13 <= len(digits) <= 19
    else:
        shape = bool(_PHONE.fullmatch(text))
        valid, size = shape, 9 <= len(digits) <= 15
    edges = not (before.isalnum() or before in "@+") and not after.isalnum()
    return 1, int(shape), int(shape and valid), int(shape and size), int(edges), int(shape and valid and size and edges)


#: Fewest and most digits of a number of each kind.
DIGITS = {"card": (13, 19), "phone": (9, 15)}


def _starting(text: str, borders: Sequence[int], sized: bool = False) -> Iterator[tuple[int, str, tuple[int, ...]]]:
    """Candidate segments that start at the first border: (number of atoms, kind, features).

    They have the form of their kind.  With ``sized``, so have the digits of cards and phone
    numbers the right number; then a table of numbers is left after a few atoms per start.
    """
    start, first = borders[0], text[borders[0]]
    at = text.find("@", start, borders[-1]) if first in _LOCAL else -1
    second = text.find("@", at + 1, borders[-1]) if at >= 0 else -1
    number = "card" if "0" <= first <= "9" else "phone" if first == "+" else None
    ip, digits, gap = number == "card", 0, False
    for n in range(1, len(borders)):
        end = borders[n]
        if end - start > LONGEST_TEXT or 0 <= second < end:
            at = -1
        if end - start > LONGEST_TEXT or not (number or ip or at >= 0):
            return
        last = text[end - 1]
        is_digit = "0" <= last <= "9"
        if number:
            if is_digit:
                digits, gap = digits + end - borders[n - 1], False
                if sized and digits > DIGITS[number][1]:
                    number = None
            elif n > 1 or number == "card":
                if last not in (" -" if number == "card" else " ().-") or (gap and number == "card"):
                    number = None
                gap = True
        kinds = []
        if is_digit and number and (not sized or digits >= DIGITS[number][0]):
            kinds.append(number)
        if ip and n >= 7:
            ip = False
            if is_digit:
                kinds.insert(0, "ip")
        if start <= at < end - 1 and last.isalnum():
            kinds.append("email")
        if kinds and (n >= 3 or end - start >= 13):
            before, after = text[start - 1 : start] or " ", text[end : end + 1] or " "
            for kind in kinds:
                features = _features(text[start:end], kind, before, after)
                if features[1]:
                    yield n, kind, features


class SegmentField:
    """A semi-Markov conditional random field over the atoms of a zone.

    A zone is cut into segments; one of a kind may span up to ``LONGEST`` atoms, the rest are
    single atoms without a kind and score 0.
    """

    def __init__(self) -> None:
        self.weights = {kind: [-3.0, 0.0, 0.0, 0.0, 0.0, 0.0] for kind in KINDS}

    def segments(self, text: str, start: int, end: int) -> tuple[list[int], list[tuple[int, int, str, tuple[int, ...]]]]:
        """Atom borders of a zone, and its candidate segments (first border, last border, kind, features)."""
        borders = [start, *(m.end() for m in _ATOM.finditer(text, start, end))]
        found = [(i, i + n, kind, f) for i in range(len(borders) - 1) for n, kind, f in _starting(text, borders[i : i + LONGEST + 1])]
        return borders, found

    def _score(self, kind: str, features: tuple[int, ...]) -> float:
        return sum(w for w, f in zip(self.weights[kind], features, strict=True) if f)

    def best(self, text: str, start: int, end: int) -> list[tuple[str, int, int]]:
        """The spans of the highest-scoring segmentation.

        Only the atoms that a segment from the current border may cover are held, and only
        segments that raise the score, so a zone may be as long as the text.
        """
        # Whether numbers of a wrong length can never raise the score, whatever else speaks for them.
        sized = all(w[0] + sum(max(0.0, w[k]) for k in (1, 2, 4)) <= 0 for w in map(self.weights.get, DIGITS))
        atoms = (m.end() for m in _ATOM.finditer(text, start, end))
        borders = deque([start, *islice(atoms, LONGEST)])
        score, path = 0.0, None
        ending: dict[int, tuple[float, tuple]] = {}
        while borders:
            here = borders[0]
            if here in ending and ending[here][0] > score:
                score, path = ending[here]
            ending.pop(here, None)
            if len(borders) > 1 and (text[here] in _LOCAL):
                ahead = list(borders)
                for n, kind, features in _starting(text, ahead, sized):
                    own, to = self._score(kind, features), ahead[n]
                    if own > 0 and (to not in ending or score + own > ending[to][0]):
                        ending[to] = score + own, (path, kind, here, to)
            borders.popleft()
            borders.extend(islice(atoms, 1))
        spans = []
        while path:
            path, *span = path
            spans.append(tuple(span))
        return spans[::-1]

    def fit(self, examples: list[tuple[str, set[tuple[str, int, int]]]], passes: int = 12, rate: float = 0.5) -> None:
        """Raises the likelihood of the given spans of each zone text by gradient steps."""
        prepared = [(*self.segments(text, 0, len(text)), spans) for text, spans in examples]
        for turn in range(passes):
            for borders, segments, spans in prepared:
                n = len(borders)
                gains = [math.exp(min(30.0, self._score(kind, f))) for _, _, kind, f in segments]
                ahead, behind = [1.0] + [0.0] * (n - 1), [0.0] * (n - 1) + [1.0]
                ending: dict[int, list] = {}
                starting: dict[int, list] = {}
                for (i, j, _, _), gain in zip(segments, gains, strict=True):
                    ending.setdefault(j, []).append((i, gain))
                    starting.setdefault(i, []).append((j, gain))
                for j in range(1, n):
                    ahead[j] = ahead[j - 1] + sum(ahead[i] * g for i, g in ending.get(j, ()))
                for i in range(n - 2, -1, -1):
                    behind[i] = behind[i + 1] + sum(behind[j] * g for j, g in starting.get(i, ()))
                for (i, j, kind, features), gain in zip(segments, gains, strict=True):
                    chance = ahead[i] * gain * behind[j] / ahead[-1]
                    step = rate / (1 + turn) * (((kind, borders[i], borders[j]) in spans) - chance)
                    self.weights[kind] = [w + step * f for w, f in zip(self.weights[kind], features, strict=True)]


def fit_field(docs: DataFrame, most_texts: int = 2000, most_zones: int = 600) -> SegmentField:
    """Learns the field's weights from the base spans of a bounded sample of texts.

    Zones where a pattern matched but its check failed may hide personal data, so they teach
    nothing.  The sample is the texts with the smallest hashed ids among those with a digit or @.
    It is found by these ids first, so that windows are cut from few texts.
    """
    marked = docs.where(F.rlike("text", F.lit("[0-9@]"))).select(hash_key("doc_id").alias("key"), "text")
    keys = marked.select("key").orderBy("key").limit(most_texts).agg(F.max("key")).first()[0]
    window = F.substring(F.regexp_extract("text", r"(?s)(.{0,200}[0-9@].{0,200})", 1), 1, 401)
    sample = marked.where(F.col("key") <= F.lit(keys).cast("long")).select("key", window.alias("text"))
    examples = []
    for row in sample.orderBy("key", "text").limit(most_texts).collect():
        text = row["text"]
        spans = {(kind, *span) for kind, found in base_spans(text).items() for span in found}
        for a, b in zones(text):
            own = {(kind, i - a, j - a) for kind, i, j in spans if a <= i and j <= b}
            failed = not own and any(p.search(text, a, b) for p in (_CARD, _PHONE, _IP)) and len(_digits(text[a:b])) > 19
            if not failed and b - a < 200:
                examples.append((text[a:b], own))
    field = SegmentField()
    field.fit(examples[:most_zones])
    return field


def all_spans(text: str, field: SegmentField) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """The base spans of a text, and those with the field's further spans, by kind and place."""
    base = base_spans(text)
    more = {kind: list(spans) for kind, spans in base.items()}
    ends = {kind: [end for _, end in spans] for kind, spans in base.items()}
    for a, b in zones(text):
        for kind, i, j in field.best(text, a, b):
            following = bisect_right(ends[kind], i)
            if following == len(ends[kind]) or j <= base[kind][following][0]:
                more[kind].append((i, j))
    return base, {kind: sorted(spans) for kind, spans in more.items()}


def _written(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def find_personal_data(docs: DataFrame, field: SegmentField) -> DataFrame:
    """All personal data of every document (doc_id, text).

    Returns doc_id, the number of base spans of each kind, ``base_sha256`` (of the base spans as
    kind:start:end, in the order of ``KINDS`` and then by start, joined by commas) and ``spans``
    (all spans, written likewise).  Positions are code points, ends exclusive.  NULL texts count
    as empty and have none.  Repeated rows are kept.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                base, spans = all_spans(text or "", field)
                counts = [len(base[kind]) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return long_texts(docs).select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, {counts}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_personal_data(docs, fit_field(docs))
