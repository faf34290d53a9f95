"""Removing word passages that repeat earlier text, found by difference-cover anchors.

A difference cover of a period is a set of residues such that any two numbers can be
moved by the same small step onto residues of the set. Word runs are hashed only at
places whose number lies in the cover, so less than a third of the places is announced,
and yet any two equal windows hold an equal anchor at the same distance. Only windows
with an anchor that recurs are then compared as a whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm import blocks as B
from vitrine.llm.text_arrays import NOT_WHITE, byte_hash, marked, row_chunks, text_bytes, word_bounds, word_run_hash

#: Any difference modulo PERIOD is one of two members of COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)
_CHUNK = 1 << 20

RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"


def _words(table: pa.Table):
    """Of a block: bytes, words' starts and ends, each document's first word, and each word's hash."""
    data, offsets = text_bytes(table["text"])
    starts, ends, first = word_bounds(data, offsets, NOT_WHITE)
    hashes = np.empty(len(starts), np.uint64)
    for a, b in row_chunks(offsets, _CHUNK):
        own = slice(first[a], first[b])
        hashes[own] = byte_hash(data[offsets[a] : offsets[b]])(starts[own] - offsets[a], ends[own] - offsets[a])
    return data, starts, ends, first, hashes


def _whole(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each word its number in its document, and whether ``length`` words from it on lie in it."""
    size = np.diff(first)
    number = np.arange(first[-1]) - np.repeat(first[:-1], size)
    return number, number + length <= np.repeat(size, size)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, keep: np.ndarray) -> list[bytes]:
    """Each document's kept words, joined by one space: the byte behind a word becomes that space."""
    own = np.repeat(np.arange(len(first) - 1), np.diff(first))[keep]
    starts, ends = starts[keep], ends[keep]
    follows = np.zeros(len(own), bool)
    follows[:-1] = own[1:] == own[:-1]
    data = data.copy()
    data[ends[follows]] = 32
    ends = ends + follows
    steps = np.zeros(len(data) + 1, np.int8)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    packed = data[np.cumsum(steps[:-1], dtype=np.int8) > 0].tobytes()
    cuts = np.concatenate(([0], np.cumsum(ends - starts)))[np.searchsorted(own, np.arange(len(first)))].tolist()
    return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def remove_repeated_passages(docs: DataFrame, window: int = 20, block_bytes: int = B.BLOCK_BYTES, with_text: bool = True) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same
    document; windows are judged on the input. Words are separated by ASCII white space.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``
    (of the kept words joined by one space) and, if ``with_text``, ``kept_text``.

    A null or empty text has no words. Documents with fewer words than a window stay
    whole. A null ``doc_id`` counts as smaller than all others. Rows that share a
    ``doc_id`` are documents of their own, in an order that reruns repeat. Other columns
    are ignored; an empty table gives an empty result.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words at least")
    anchor = window - PERIOD + 1
    n = B.count_blocks(docs, block_bytes)
    blocks = B.in_blocks(docs, n)

    def anchors(block: int, table: pa.Table, _) -> pa.Table:
        _, _, _, first, words = _words(table)
        number, whole = _whole(first, anchor)
        at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[number % PERIOD] & whole)
        keys = word_run_hash(words)(at, at + anchor)
        is_first, more = B.first_places(keys)
        keys = keys[is_first]
        return B.messages(block, n, keys, keys, at[is_first], np.zeros(len(keys), np.int8), at[more])

    def windows(block: int, table: pa.Table, told: np.ndarray) -> pa.Table:
        _, _, _, first, words = _words(table)
        _, whole = _whole(first, window)
        at = np.flatnonzero(marked(told, PERIOD - 1, 1, len(words)) & whole)
        runs = word_run_hash(words)
        keys = runs(at, at + window)
        is_first, _ = B.first_places(keys)
        ids = np.repeat(B.ids_of(table), np.diff(first))
        keys = keys[is_first]
        return B.messages(block, n, keys, keys, at[is_first], ids[at[is_first]], at[~is_first])

    def later(keys: bytes, places: np.ndarray, ids: bytes, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, ids = np.frombuffer(keys, np.uint64), np.frombuffer(ids, np.int64)
        again = B.repeated(keys)
        by = again[np.lexsort((own[again], ids[again], keys[again]))]
        chosen = np.sort(by[1:][keys[by][1:] == keys[by][:-1]])
        return places[chosen], own[chosen]

    def strip(_, table: pa.Table, told: pa.Table) -> pa.Table:
        table = B.ordered(table)
        data, starts, ends, first, _ = _words(table)
        gone = marked(B.answered(told), 0, window, int(first[-1]))
        total = np.concatenate(([0], np.cumsum(gone)))
        texts = _joined(data, starts, ends, first, ~gone)
        return pa.table(
            {
                "doc_id": table["doc_id"].cast(pa.int64()),
                "n_words": np.diff(first),
                "n_removed": np.diff(total[first]),
                "kept_sha256": [hashlib.sha256(x).hexdigest() for x in texts],
                "kept_text": pa.array([x.decode() if with_text else None for x in texts], pa.string()),
            }
        )

    recurring = B.exchange(blocks, anchors, B.recurring)
    repeats = B.exchange(blocks, windows, later, recurring)
    result = B.both(blocks, repeats, strip, RESULT)
    return result if with_text else result.drop("kept_text")
