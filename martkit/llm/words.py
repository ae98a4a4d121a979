"""Vectorised word hashing over Arrow string columns.

Words are runs of bytes between separators.  Every word gets a 64-bit hash from prefix sums
of a byte polynomial, so a whole batch of texts is hashed with a few array operations and no
Python string per word is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SLICE = 1 << 17
#: Texts to hash at once; keeps the arrays of a batch small.
ROWS = 500

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1

#: Separators of plain words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Separators of bare words: every ASCII character that is not a letter or a digit.
PUNCTUATION = np.array([not (i >= 128 or chr(i).isalnum()) for i in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES or len(_TABLES["up"]) < n:
        size = max(n, _SLICE + 1)
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    return _TABLES["up"], _TABLES["down"]


def _hash_slice(data: np.ndarray, breaks: np.ndarray, separators: np.ndarray, prefixes: tuple[int, ...]):
    """Start positions, hashes and prefix hashes of the words of one slice of bytes."""
    inside = ~separators[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    start[breaks] = inside[breaks]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    before = breaks[breaks > 0] - 1
    end[before] = inside[before]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * up[: len(data)], out=sums[1:])
    shift = down[starts]
    hashes = [mix((sums[ends] - sums[starts]) * shift)]
    for n in prefixes:
        cut = np.minimum(ends, starts + n)
        hashes.append(np.where(cut < ends, mix((sums[cut] - sums[starts]) * shift + np.uint64(n)), np.uint64(0)))
    return starts, np.stack(hashes)


def word_hashes(
    texts: pa.Array, separators: np.ndarray = SPACES, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and per text the index of its first word.

    A-Z count as a-z.  NULL texts have no words.  Text ``i`` owns words ``first[i]:first[i + 1]``.
    With ``prefixes`` the hashes have a second row and so on for the words' first so many
    bytes, 0 where a word is no longer than that.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    hashes, places, at = [], [], 0
    while at < len(data):
        to = min(at + _SLICE, len(data))
        while to < len(data):  # cut between words
            gaps = np.flatnonzero(separators[data[at:to]])
            if len(gaps):
                to = at + int(gaps[-1]) + 1
                break
            to = min(to + _SLICE, len(data))
        breaks = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        s, h = _hash_slice(data[at:to], breaks, separators, prefixes)
        hashes.append(h)
        places.append(s + at)
        at = to
    if not hashes:
        hashes, places = [np.zeros((1 + len(prefixes), 0), np.uint64)], [np.zeros(0, np.int64)]
    words = np.concatenate(hashes, axis=1)
    return words if prefixes else words[0], np.searchsorted(np.concatenate(places), offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its word shingles.

    A text with fewer than ``width`` words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    for at in range(0, len(texts), ROWS):
        yield from _shingle_sets(texts.slice(at, ROWS), width)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, first = word_hashes(texts)
    rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for j in range(width):
        rolled = mix(rolled * _BASE + words[j : j + len(rolled)] + np.uint64(width))
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            whole = np.zeros(1, dtype=np.uint64)
            for w in words[a:b]:
                whole = mix(whole * _BASE + w + np.uint64(b - a))
            yield whole
        else:
            yield np.zeros(0, dtype=np.uint64)
