"""Hashes of the words and characters of a whole Arrow column at once.

The classifiers, the near-duplicate search and the benchmark search all start
from hashed words. Hashing word by word in Python would dominate their cost, so
the bytes of many texts are hashed together with NumPy: the polynomial hash of a
word is the difference of two prefix sums over its bytes, shifted back to the
start of the word.

A word is a run of letters and digits (any byte of a non-ASCII character counts
as a letter); texts are lower-cased first. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_powers = np.ones((2, 1), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> np.ndarray:
    """Powers of the base (row 0) and of its inverse (row 1), at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, CHUNK_BYTES + 1)), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _BASE_INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


@dataclass
class Words:
    """Words of rows ``first`` to ``last`` of a column, in reading order."""

    first: int
    last: int
    row: np.ndarray
    """Row of each word, counted from ``first``."""
    hash: np.ndarray
    stem: np.ndarray
    """Hash of each word's first bytes (the word's own hash where it is shorter)."""
    paragraph: np.ndarray
    """Number of each word's line, counted through all rows of the group."""

    @property
    def n_rows(self) -> int:
        return self.last - self.first

    def grams(self, *steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of each combination of a word with the words ``steps`` after it, within one text."""
        n = max(0, len(self.hash) - max(steps, default=0))
        out = self.hash[:n].copy()
        for k in steps:
            out = mix(out * np.uint64(0xD6E8FEB86659FD93) + self.hash[k : n + k])
        inside = self.row[:n] == self.row[len(self.row) - n :]
        return self.row[:n][inside], out[inside]


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, lower-cased bytes, row offsets into them) of consecutive rows of a text column."""
    column = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(column: pa.Array, stem: int = 4) -> Iterator[Words]:
    """The words of every text, in groups of about ``CHUNK_BYTES``."""
    for first, last, data, offsets in chunks(column):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _WORD_BYTE[data]
        joined = inside[1:] & inside[:-1]
        joined[offsets] = False
        start = np.flatnonzero(inside[1:-1] & ~joined[:-1])
        end = np.flatnonzero(inside[1:-1] & ~joined[1:]) + 1
        power, inverse = _power_tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=total[1:])
        own = mix((total[end] - total[start]) * inverse[start])
        cut = np.minimum(end, start + stem)
        row = np.searchsorted(offsets, start, "right") - 1
        line = row + np.cumsum(data == 10)[start]
        yield Words(first, last, row, own, mix((total[cut] - total[start]) * inverse[start]), line)


def char_grams(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, row and hash of every run of so many characters within one text.

    Everything but letters counts as a space, and several spaces as one.
    """
    code = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    letter = (code >= 0x80) | ((code >= ord("a")) & (code <= ord("z")))
    code = np.where(letter, code, np.uint32(32))
    keep = np.ones(len(code), bool)
    keep[1:] = letter[1:] | letter[:-1]
    keep[starts[:-1][np.diff(starts) > 0]] = True
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(starts))[keep]
    code = code[keep].astype(np.uint64)
    for n in sizes:
        m = max(0, len(code) - n + 1)
        out = np.full(m, n, np.uint64)
        for k in range(n):
            out = out * np.uint64(0x9E3779B97F4A7C15) + code[k : m + k]
        inside = row[:m] == row[len(row) - m :]
        yield row[:m][inside], out[inside] ^ (out[inside] >> np.uint64(32))
