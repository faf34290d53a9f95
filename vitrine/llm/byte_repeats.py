"""Removing byte strings that occur more than once in a corpus, by suffix arrays.

Most of a corpus is unique, and suffix arrays cost far more a byte than a scan. So a
first round finds the places where a repeat is possible at all: every window of
``length`` bytes names its anchor, the half-length string in it with the smallest hash.
Equal windows name equal anchors, so a window whose anchor occurs once is unique.

The rest goes into suffix arrays, one for each block of documents. Neighbours in it that
share ``length`` bytes repeat within the block. The arrays are then merged across blocks:
the distinct windows of an anchor meet in one task, which searches each in the sorted list
of all.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm import blocks as B
from vitrine.llm.suffix_arrays import common_prefixes, suffix_array
from vitrine.llm.text_arrays import U64, byte_hash, marked, row_chunks, text_bytes

_CHUNK = 1 << 20
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _room(offsets: np.ndarray) -> np.ndarray:
    """For each byte, how many bytes its document has from it on."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all windows, and the anchors' hashes."""
    half = length // 2
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    hashes = byte_hash(data).windows(half)
    least = (hashes & U64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=U64)
    span, width = length - half + 1, 1
    while width < span:  # the least of ever more places, by doubling
        step = min(width, span - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    chosen = (least & U64(0xFFFFFFFF)).astype(np.int64)[_room(offsets)[: len(least)] >= length]
    chosen = chosen[np.diff(chosen, prepend=-1) != 0]
    return chosen, hashes[chosen]


def _block_anchors(table: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(table["text"])
    found = []
    for a, b in row_chunks(offsets, _CHUNK):
        at, keys = _anchors(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], length)
        found.append((at + offsets[a], keys))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _repeated_in_block(data: np.ndarray, windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which ``windows`` (places in ``data``) equal another one, and which are the first of their kind.

    The suffix array covers the bytes of the windows, not those between them.
    """
    inner = np.flatnonzero(marked(windows, 0, length, len(data)))
    text = data[inner]
    at = np.searchsorted(inner, windows)
    wanted = np.zeros(len(text), bool)
    wanted[at] = True
    order = suffix_array(text, length)
    order = order[wanted[order]]
    same = common_prefixes(text, order, length) >= length  # as the one before it
    group = np.cumsum(~same)
    least = np.full(group[-1] + 1, len(text))
    np.minimum.at(least, group, order)
    more = same.copy()
    more[:-1] |= same[1:]
    repeats, first = np.zeros(len(text), bool), np.zeros(len(text), bool)
    repeats[order] = more
    first[least[1:]] = True
    return repeats[at], first[at]


def _owner(windows: np.ndarray, anchors: np.ndarray, keys: np.ndarray, reach: int) -> np.ndarray:
    """The anchor of each window: of those within ``reach`` bytes from its start, the one with the smallest hash."""
    first = np.searchsorted(anchors, windows)
    end = np.searchsorted(anchors, windows + reach, side="right")
    best, small = first.copy(), keys[np.minimum(first, len(keys) - 1)] >> U64(32)
    for k in range(1, int((end - first).max(initial=1))):
        other = np.minimum(first + k, len(keys) - 1)
        value = keys[other] >> U64(32)
        better = (first + k < end) & (value < small)
        best[better], small[better] = other[better], value[better]
    return best


def remove_repeated_bytes(docs: DataFrame, length: int = 400, block_bytes: int = B.BLOCK_BYTES, with_text: bool = True) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts count as UTF-8 bytes. Strings lie within one document and are judged on the
    input; overlapping occurrences count, those in the same document too.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes), ``kept_sha256`` (of the other bytes in a row) and, if ``with_text``,
    these bytes as ``kept``: a cut may fall within a character.

    A null or empty text has no bytes. Rows that repeat, or share a ``doc_id``, are
    documents of their own, so equal ones of ``length`` bytes or more lose all their text.
    A null ``doc_id`` is returned as it is, other columns are ignored, and an empty table
    gives an empty result.
    """
    n = B.count_blocks(docs, block_bytes)
    blocks = B.in_blocks(docs, n)
    reach = length - length // 2

    def anchors(block: int, table: pa.Table, _) -> pa.Table:
        at, keys = _block_anchors(table, length)
        first, more = B.first_places(keys)
        keys = keys[first]
        return B.messages(block, n, keys, keys, at[first], np.zeros(len(keys), np.int8), at[more])

    def windows(block: int, table: pa.Table, told: np.ndarray) -> pa.Table:
        data, offsets = text_bytes(table["text"])
        told = np.unique(told)
        at = np.flatnonzero(marked(told, reach, 1, len(data)) & (_room(offsets) >= length))
        if not len(at):
            return B.messages(block, n, at.astype(U64), at, at, at, at)
        repeats, first = _repeated_in_block(data, at, length)
        sent = at[first]
        keys = byte_hash(data)(told, told + length // 2)
        own = _owner(sent, told, keys, reach)
        # Consecutive windows of an anchor are sent as the text they cover.
        new = np.flatnonzero((np.diff(sent, prepend=-2) != 1) | (np.diff(own, prepend=-1) != 0))
        sizes = np.diff(np.append(new, len(sent))) + length - 1
        return B.messages(block, n, keys[own[new]], (data, sent[new]), sent[new], sizes, at[repeats])

    def elsewhere(texts: bytes, places: np.ndarray, sizes: bytes, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes, data = np.frombuffer(sizes, np.int64), np.frombuffer(texts, np.uint8)
        if not len(sizes):
            return places, own
        many = sizes - length + 1
        hashes = byte_hash(data).windows(length)[B.spread(np.cumsum(sizes) - sizes, many)]
        again = B.repeated(hashes)
        return B.spread(places, many)[again], np.repeat(own, many)[again]

    def strip(_, table: pa.Table, told: pa.Table) -> pa.Table:
        table = B.ordered(table)
        data, offsets = text_bytes(table["text"])
        gone = marked(B.answered(told), 0, length, len(data))
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = offsets[:-1][np.diff(offsets) > 0]
        begins[edges] = gone[edges]
        count = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[offsets])
        removed = count(gone)
        cuts = np.concatenate(([0], np.cumsum(np.diff(offsets) - removed))).tolist()
        packed = data[~gone].tobytes()
        kept = [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.table(
            {
                "doc_id": table["doc_id"].cast(pa.int64()),
                "n_bytes": np.diff(offsets),
                "n_removed": removed,
                "n_spans": count(begins),
                "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept],
                "kept": pa.array(kept if with_text else [None] * len(kept), pa.binary()),
            }
        )

    recurring = B.exchange(blocks, anchors, B.recurring)
    repeats = B.exchange(blocks, windows, elsewhere, recurring)
    result = B.both(blocks, repeats, strip, RESULT)
    return result if with_text else result.drop("kept")
