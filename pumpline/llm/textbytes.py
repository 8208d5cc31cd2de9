"""Word, shingle and window hashes taken from the byte buffers of Arrow text columns.

A column's texts lie one after another in one buffer, so prefix sums of a
polynomial hash give the hash of any word or window of any text without a
Python loop over characters.  Hashes have 64 bits and are the same in every
task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; for each of them a worker needs several numbers of 8 bytes.
PIECE_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, PIECE_BYTES)
            cls.up = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, BASE))))
            cls.down = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, BASE_INVERSE))))
        return cls.up, cls.down


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text, at least one row each."""
    _, offsets = buffers(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums and the factors that align them, for ``span_hashes``."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums, down


def span_hashes(sums: np.ndarray, down: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * down[start])


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and byte start of every lower-cased word, and the number of words of each row."""
    hashes, starts, at, n = [], [], 0, len(data)
    breaks = offsets[1:-1]
    while at < n:
        stop = min(n, at + PIECE_BYTES)
        if stop < n:
            # Cut where no word crosses: after a separator, or between two rows.
            before = np.flatnonzero(separators[data[at:stop]])
            row = int(np.searchsorted(breaks, stop, "right"))
            cut = max(at + int(before[-1]) + 1 if len(before) else at, int(breaks[row - 1]) if row else at)
            if cut <= at:
                after = np.flatnonzero(separators[data[stop:]])
                cut = min(stop + int(after[0]) if len(after) else n, int(breaks[row]) if row < len(breaks) else n)
            stop = cut
        piece = data[at:stop]
        inside = ~separators[piece]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = breaks[(breaks > at) & (breaks < stop)] - at
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes.append(span_hashes(*prefix_hashes(LOWER[piece]), first, last))
        starts.append(first + at)
        at = stop
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    value = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return value, start, np.diff(np.searchsorted(start, offsets))


def shingles(word_hashes: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, row after row, and the runs of each row.

    A row with fewer words has one shingle of all its words; one without
    words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    ends = np.cumsum(counts)
    row_end = np.repeat(ends, counts)
    position = np.arange(len(word_hashes))
    total = np.zeros(len(word_hashes), np.uint64)
    for j in range(size):
        have = row_end - position > j
        total[have] += word_hashes[position[have] + j] * factors[j]
    short = np.repeat(counts < size, counts)
    first = position == np.repeat(ends - counts, counts)
    keep = (row_end - position >= size) | (short & first)
    return mix(total[keep]), np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
