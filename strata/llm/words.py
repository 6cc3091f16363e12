"""Words and shingles of whole Arrow text columns, hashed in bulk.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; A to Z count as a to z.  Work goes on over the UTF-8 bytes of
many texts at once, so no Python object is made for a word.  A null text counts as
an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled in runs of about this many bytes, which bounds the working memory
#: (a single longer text makes a run of its own).
RUN_BYTES = 1 << 20

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
SHINGLE_WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=2)
def _byte_codes(cased: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if not cased:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_power_tables: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, length: int) -> np.ndarray:
    """base ** 0, 1, ... as 64-bit values; the longest table so far is kept."""
    table = _power_tables.get(int(base))
    if table is None or len(table) < length:
        table = np.full(max(length, RUN_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= 4 * RUN_BYTES:
            _power_tables[int(base)] = table
    return table[:length]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them."""
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    if column.null_count:
        column = column.fill_null("")
    buffers = column.buffers()
    bounds = np.frombuffer(buffers[1], dtype=kind)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.empty(0, np.uint8)
    return data, bounds.astype(np.int64)


def hashed_words(column: pa.Array, cased: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of texts: its first row, the 64-bit hashes of all its words in order,
    and the position of each text's first word among them (one more at the end).  With
    ``cased``, A to Z differ from a to z."""
    data, bounds = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        run = data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        yield (first, *_hash_run(*run, cased))
        first = last


def _hash_run(data: np.ndarray, bounds: np.ndarray, cased: bool) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    inside = ~_SPACES[data]
    starts_here, ends_here = inside.copy(), np.zeros(n + 1, dtype=bool)
    starts_here[1:] &= ~inside[:-1]
    ends_here[1:n] = inside[:-1] & ~inside[1:]
    if n:
        ends_here[n] = inside[-1]
    cuts = bounds[1:-1]  # a word ends where its text ends
    cuts = cuts[(cuts > 0) & (cuts < n)]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    starts_here[cuts] = True
    ends_here[cuts] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_byte_codes(cased)[data] * _powers(_BASE, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n)[starts])
    return hashes, np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's distinct shingles as sorted hashes: all runs of five words, or the whole
    text as one shingle if it has one to four words; empty for a text without words."""
    places = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
    for first, words, at in hashed_words(column):
        count = len(words) - SHINGLE_WORDS + 1
        if count > 0:
            grams = words[:count] * places[0]
            for j in range(1, SHINGLE_WORDS):
                grams += words[j : j + count] * places[j]
            grams = mix(grams)
        for row in range(len(at) - 1):
            a, b = int(at[row]), int(at[row + 1])
            if b - a >= SHINGLE_WORDS:
                own = np.sort(grams[a : b - SHINGLE_WORDS + 1])
                if len(own) > 1:
                    own = own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                own = mix(np.array([np.sum(words[a:b] * places[: b - a]) + np.uint64(b - a)], dtype=np.uint64))
            else:
                own = words[:0]
            yield first + row, own
