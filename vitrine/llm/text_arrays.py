"""Numpy views of text columns: bytes, words, and hashes of words and word runs.

Spark partitions the documents; inside a task these helpers work on whole Arrow
columns, so no Python code runs per word. Hashes are 64-bit and depend on the
content alone, so equal text gives equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 booleans, true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_WHITE = ~byte_set(WHITE_SPACE)


def lower_table() -> np.ndarray:
    """A table that maps the bytes A-Z to a-z and leaves all others."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def text_bytes(column) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and where each row's bytes start and end.

    A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_chunks(offsets: np.ndarray, limit: int, most_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive runs of up to ``limit`` bytes; a longer row is a run of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), row + most_rows, rows)
        yield row, end
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits."""
    x = x ^ (x >> U64(32))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(29)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(32)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0xA24BAED4963EE407))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    known = _POWERS.get(base)
    if known is None or len(known[0]) < n:
        size = max(1 << 16, n + n // 8)
        known = tuple(
            np.cumprod(np.concatenate((np.ones(1, U64), np.full(size - 1, b, U64))), dtype=U64)
            for b in (base, pow(base, -1, 1 << 64))
        )
        _POWERS[base] = known
    return known[0][:n], known[1][:n]


class SpanHash:
    """Hashes of any span of a sequence in constant time, from running sums."""

    def __init__(self, codes: np.ndarray, base: int):
        powers, self.inverse = _powers(base, len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, U64)
        np.cumsum(codes * powers[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` items from every place on."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length])


def byte_hash(data: np.ndarray) -> SpanHash:
    return SpanHash(_BYTE_CODES[data], _BYTE_BASE)


def word_run_hash(words: np.ndarray) -> SpanHash:
    return SpanHash(words, _WORD_BASE)


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
    """Words as maximal runs of bytes in ``inside`` that do not cross rows.

    Returns where words start and end, and for each row (and the end) its first word.
    """
    inner = inside[data]
    starts, ends = inner.copy(), inner.copy()
    starts[1:] &= ~inner[:-1]
    ends[:-1] &= ~inner[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inner[edges]
    ends[edges - 1] = inner[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def marked(places: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Booleans, true from ``before`` items ahead of each place to ``after`` behind it (exclusive)."""
    steps = np.bincount(np.maximum(places - before, 0), minlength=size + 1)[: size + 1].astype(np.int32)
    steps -= np.bincount(np.minimum(places + after, size), minlength=size + 1)[: size + 1].astype(np.int32)
    return np.cumsum(steps[:-1], dtype=np.int32) > 0
