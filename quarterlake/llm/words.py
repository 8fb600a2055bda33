"""Hashes of the words of many texts at once, for operators that compare word sequences.

Texts arrive as Arrow string columns. A block of them is hashed with array operations:
a running sum of byte codes times powers of an odd number gives every word's polynomial
hash as a difference of two sums. Equal words have equal hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]

#: Bytes that belong to words, by kind: all but white space; ASCII letters, digits and all beyond ASCII.
NON_SPACE = np.ones(256, dtype=bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """Words of the rows first_row .. first_row + len(bounds) - 2 of a column."""
    first_row: int
    bounds: np.ndarray  # row i has the words bounds[i] .. bounds[i + 1] - 1
    hashes: np.ndarray
    starts: np.ndarray  # where each word lies in the column's bytes
    ends: np.ndarray


_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


def hash_words(column: pa.Array, word_bytes: np.ndarray, block_bytes: int = 1 << 20) -> Iterator[Words]:
    """Word hashes of a string column, A-Z taken as a-z; null counts as an empty text.

    Rows are taken in blocks of about ``block_bytes``; a longer text is a block of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        edges = offsets[row:last + 1] - offsets[row]
        bounds, hashes, starts, ends = _block(data[offsets[row]:offsets[last]], edges, word_bytes)
        yield Words(row, bounds, hashes, starts + offsets[row], ends + offsets[row])
        row = last


def _block(text: np.ndarray, edges: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, ...]:
    n = len(text)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = word_bytes[text]
    new_row = np.zeros(n + 1, dtype=bool)
    new_row[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_row))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_row))
    powers, inverses = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_CODES[text] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return np.searchsorted(starts, edges), hashes, starts, ends


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words."""
    n = len(words) - width + 1
    out = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(width if n > 0 else 0):
        out = mix(out + words[k:k + n] + np.uint64(k + 1))
    return out
