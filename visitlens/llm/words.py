"""Words of UTF-8 texts as 64-bit names, read from Arrow buffers a batch at a time.

A word is a maximal run of bytes other than the six ASCII white-space
characters.  Its name depends on its bytes alone, so equal words have equal
names in every task.  No Python object is made per word, which keeps the cost
of a text near that of reading it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Longer words are named by a digest of their bytes.
LONG_WORD = 1 << 16
#: Bytes whose words are named in one pass of vector operations.
_PASS = 1 << 20

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _PASS + 2 * LONG_WORD)
_DOWN = _powers(_INVERSE, _PASS + 2 * LONG_WORD)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; one-to-one, so distinct stays distinct."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]


@dataclass(frozen=True)
class Texts:
    """The bytes of a batch of texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of a string column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # older releases keep an empty column chunked
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def pieces(texts: Texts, size: int = 4 * _PASS) -> Iterator[tuple[int, int, Texts]]:
    """Consecutive texts in pieces of about ``size`` bytes: first text, last text (exclusive), piece."""
    first, count = 0, len(texts)
    while first < count:
        last = int(np.searchsorted(texts.offsets, texts.offsets[first] + size, side="right")) - 1
        last = min(count, max(first + 1, last))
        start, end = texts.offsets[first], texts.offsets[last]
        yield first, last, Texts(texts.data[start:end], texts.offsets[first:last + 1] - start)
        first = last


@dataclass(frozen=True)
class Words:
    """Words of a batch in order: byte range, name, and ``bounds[i]:bounds[i + 1]`` for text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray
    bounds: np.ndarray


def word_ranges(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of all words, and where each text's words begin among them."""
    if not len(texts.data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(texts) + 1, np.int64)
    inside = ~_IS_SPACE[texts.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(inside))]
    begins[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets)


def names_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Names of ordered, non-overlapping byte ranges; ``lower`` ignores the case of A to Z."""
    names = np.empty(len(starts), dtype=np.uint64)
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    long_ones = np.flatnonzero(ends - starts > LONG_WORD)
    short_ends = np.minimum(ends, starts + LONG_WORD)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _PASS, side="left")))
        low, high = starts[first], short_ends[last - 1]
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * _UP[:high - low], out=sums[1:])
        begin = starts[first:last] - low
        names[first:last] = (sums[short_ends[first:last] - low] - sums[begin]) * _DOWN[begin]
        first = last
    for i in long_ones:
        word = data[starts[i]:ends[i]].tobytes()
        digest = hashlib.blake2b(word.lower() if lower else word, digest_size=8).digest()
        names[i] = np.frombuffer(digest, dtype=np.uint64)[0]
    return mix(names ^ (ends - starts).astype(np.uint64))


def words_of(texts: Texts, lower: bool = False) -> Words:
    """All words of a batch of texts with their names."""
    starts, ends, bounds = word_ranges(texts)
    return Words(starts, ends, names_of(texts.data, starts, ends, lower), bounds)


def window_names(names: np.ndarray, width: int, seed: int = 1) -> np.ndarray:
    """Names of all runs of ``width`` consecutive names, one for each start."""
    count = len(names) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    factor = np.uint64((_BASE * (2 * seed + 1)) % (1 << 64) | 1)
    out = names[:count].copy()
    for i in range(1, width):
        out *= factor
        out += names[i:i + count]
    return mix(out)


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item, the index of the text that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
