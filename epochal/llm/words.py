"""Words, word hashes and shingles of whole texts, computed on Arrow buffers inside tasks.

A word is a maximal run of bytes other than ASCII white space (space and the control
characters 9 to 13). UTF-8 never uses those bytes inside a longer character, so splitting
bytes and splitting characters agree. All functions work on a whole chunk of texts at once:
no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in chunks of about this many bytes; a longer text forms its own chunk.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT_CODE = np.arange(1, 257, dtype=np.uint64)
_LOWER_CODE = _EXACT_CODE.copy()
_LOWER_CODE[ord("A") : ord("Z") + 1] += 32

#: Sums of powers can agree for long words of two letters in turn; longer words get a digest.
LONG_WORD = 256

#: Bytes hashed together: sums over so many stay in a processor's cache, however long the text is.
PIECE_BYTES = 1 << 15

_POWER, _INVERSE_POWER = (
    np.cumprod(np.where(np.arange(PIECE_BYTES + 1), np.uint64(base), np.uint64(1)), dtype=np.uint64) for base in (_BASE, _INVERSE)
)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class Words:
    """The words of a chunk of texts, in order.

    ``first_row`` and ``n_rows`` say which rows of the batch the chunk covers; ``row`` holds
    each word's text, counted from ``first_row``; ``start`` and ``end`` are byte positions in
    ``data``; ``bounds[i]:bounds[i + 1]`` are the words of text ``i``.
    """

    first_row: int
    n_rows: int
    data: np.ndarray
    text_start: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash per word, equal for equal words (A-Z and a-z alike if ``lower``)."""
        code = _LOWER_CODE if lower else _EXACT_CODE
        out = np.zeros(len(self.start), np.uint64)
        total = np.zeros(PIECE_BYTES + 1, np.uint64)
        for begin in range(0, len(self.data), PIECE_BYTES):
            data = self.data[begin : begin + PIECE_BYTES]
            np.cumsum(code[data] * _POWER[: len(data)], out=total[1 : len(data) + 1])
            first, last = np.searchsorted(self.end, begin, "right"), np.searchsorted(self.start, begin + len(data))
            if first == last:
                continue
            start = np.maximum(self.start[first:last] - begin, 0)
            value = (total[np.minimum(self.end[first:last] - begin, len(data))] - total[start]) * _INVERSE_POWER[start]
            if self.start[first] < begin:  # the rest of a word that began in an earlier piece
                value[:1] *= np.uint64(pow(_BASE, int(begin - self.start[first]), 1 << 64))
            out[first:last] += value
        for i in np.flatnonzero(self.end - self.start > LONG_WORD):
            digest = blake2b(digest_size=8)
            for begin in range(self.start[i], self.end[i], PIECE_BYTES):
                digest.update((code[self.data[begin : min(begin + PIECE_BYTES, self.end[i])]] - np.uint64(1)).astype(np.uint8))
            out[i] = int.from_bytes(digest.digest(), "little")
        return mix64(out)


def text_chunks(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """The words of every text of an Arrow string column, chunk by chunk; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1)
        last = min(last, n)
        yield _words(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _words(first_row: int, data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    start = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    bounds = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    return Words(first_row, len(offsets) - 1, data, offsets, row, start, end, bounds)


def shingles(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, with the position of their first word.

    A text with fewer words gives its whole sequence as one shingle; one without words gives none.
    """
    counts = np.diff(words.bounds)
    n = len(hashes)
    whole = max(n - size + 1, 0)
    value = np.full(whole, size, np.uint64)
    for k in range(size):
        value = mix64(value * np.uint64(31) + hashes[k : k + whole])
    at = np.flatnonzero(words.row[:whole] == words.row[size - 1 : size - 1 + whole]) if whole else np.zeros(0, np.int64)
    value = value[at]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.empty(len(short), np.uint64)
        for i, r in enumerate(short):
            v = np.full(1, counts[r], np.uint64)
            for h in hashes[words.bounds[r] : words.bounds[r + 1]]:
                v = mix64(v * np.uint64(31) + h)
            extra[i] = v[0]
        at = np.concatenate((at, words.bounds[short]))
        value = np.concatenate((value, extra))
        order = np.argsort(at, kind="stable")
        at, value = at[order], value[order]
    return value, at
