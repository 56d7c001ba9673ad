"""NumPy kernels over Arrow string columns, used inside Arrow-batched tasks.

Texts are processed straight from the Arrow buffers, a few megabytes at a time, so a
worker's memory stays bounded by the longest single text, whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_FACTORS = np.random.default_rng(11).integers(1 << 40, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BYTE_CODES = np.random.default_rng(7).integers(1 << 40, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 9, 10, 11, 12, 13]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1]


class Texts(NamedTuple):
    """Some documents' bytes end to end; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many set positions of ``mask`` each document has."""
        return np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[self.offsets])


def text_chunks(column: pa.Array) -> Iterator[Texts]:
    """Split a string column into chunks of about a megabyte (or one longer text).  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    ends = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK_BYTES, "right")) - 1)
        yield Texts(at, data[ends[at]:ends[to]], ends[at:to + 1] - ends[at])
        at = to


class Spans(NamedTuple):
    """Runs of bytes: start and end (exclusive), a 64-bit hash, and where each document's runs begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        """The document index of every run."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def runs(texts: Texts, apart: np.ndarray, data: np.ndarray | None = None) -> Spans:
    """Maximal runs of bytes where ``apart`` is false; runs never cross documents.

    ``data`` may hold a normalised copy of the bytes to hash instead.
    """
    data = texts.data if data is None else data
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Spans(none, none, np.zeros(0, np.uint64), np.zeros(len(texts.offsets), np.int64))
    inside = ~apart
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= apart[:-1]
    closes[:-1] &= apart[1:]
    edges = texts.offsets[1:-1]
    first = edges[edges < n]
    opens[first] = inside[first]
    last = edges[edges > 0] - 1
    closes[last] = inside[last]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if len(start):
        power, inverse = _power_tables(n)
        values = _BYTE_CODES[data]
        values *= power
        values[apart] = 0
        hashes = mix(np.add.reduceat(values, start) * inverse[start])
    else:
        hashes = np.zeros(0, np.uint64)
    return Spans(start, end, hashes, np.searchsorted(start, texts.offsets))


def words(texts: Texts, lower: bool = False) -> Spans:
    """Words between ASCII white space, optionally with A-Z lower-cased before hashing."""
    return runs(texts, WHITE_SPACE[texts.data], LOWER[texts.data] if lower else None)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` consecutive items within one document.

    Returns the position of each window's first item, and the window hashes.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = np.ones(len(hashes) + 1, bool)
    for k in range(1, size):
        cut = offsets[1:] - k
        whole[cut[cut >= offsets[:-1]]] = False
    at = np.flatnonzero(whole[:count])
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k:k + count] * _SHINGLE_FACTORS[k]
    return at, mix(total[at])


def word_runs(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``shingles``, for windows of any size at the same cost."""
    power, inverse = _power_tables(len(hashes))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power, dtype=np.uint64)))
    at = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(offsets[1:], np.diff(offsets)))
    return at, mix((total[at + size] - total[at]) * inverse[at] + np.uint64(size))


def space_characters(texts: Texts) -> Texts:
    """``texts`` with blanks around every character of scripts that don't part words: Chinese,
    Japanese, Thai, Lao, Khmer and Burmese.  Their punctuation becomes blank."""
    x = texts.data
    if not (x >= 0xE0).any():
        return texts
    second, third = np.append(x[1:], 0), np.append(x[2:], (0, 0))[:len(x)]
    mark = (x == 0xE3) & (second == 0x80) | (x == 0xEF) & (second == 0xBC) & ((third < 0x90) | (third > 0x99) & (third < 0xA1))
    single = ((x >= 0xE3) & (x <= 0xE9) | (x == 0xE0) & (second >= 0xB8) & (second <= 0xBB) | (x == 0xF0) & (second >= 0xA0) & (second <= 0xB3)
              | (x == 0xE1) & ((second == 0x9E) | (second == 0x9F) | (second >= 0x80) & (second <= 0x82))) & ~mark
    x = x.copy()
    for k in range(3):
        x[np.flatnonzero(mark) + k] = 32
    at = np.flatnonzero(single)
    places = np.unique(np.concatenate((at, at + np.where(x[at] >= 0xF0, 4, 3))))
    places = places[places < len(x)]
    return Texts(texts.first, np.insert(x, places, 32), texts.offsets + np.searchsorted(places, texts.offsets))
