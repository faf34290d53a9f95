"""Finding benchmark passages in documents by suffix arrays over the documents' words.

The benchmark goes to every task, in parts of bounded size. A task keeps only the
stretches of its documents that are made of word pairs known from the benchmark, since
nothing else can hold a passage of it, builds the suffix array of those stretches, and
searches the benchmark's windows in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.blocks import spread
from vitrine.llm.suffix_arrays import suffix_array
from vitrine.llm.text_arrays import U64, byte_hash, byte_set, lower_table, row_chunks, text_bytes, word_bounds
from vitrine.session import ensure_checkpoint_dir

#: Bytes of benchmark text that a task gets at once; a larger benchmark is matched part by part.
PART_BYTES = 32 << 20

_CHUNK = 1 << 20
_LOWER = lower_table()
#: Digits, letters a-z (after lower-casing) and everything beyond ASCII.
_WORD_BYTES = byte_set(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))
_FILTER_BITS = 20

REPORT = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>, spans array<struct<first_word:long,n_words:long>>"
_CARRIED = "doc_id long, text string, hit binary, items array<string>"


def _word_hashes(column):
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    starts, ends, first = word_bounds(data, offsets, _WORD_BYTES)
    return byte_hash(data)(starts, ends), first


class Windows:
    """All windows of a benchmark part as rows of word codes, and what they are found by."""

    def __init__(self, items: list[str], texts: list[str], window: int):
        words, first = _word_hashes(pa.array(texts, pa.string()))
        self.known = np.unique(words)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.known & U64((1 << _FILTER_BITS) - 1)] = True
        codes = np.searchsorted(self.known, words) + 1
        size = np.diff(first)
        pairs = codes[:-1] * (len(self.known) + 1) + codes[1:]
        self.pairs = np.unique(np.delete(pairs, np.unique(first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(codes))]) - 1))
        many = np.maximum(size - window + 1, np.minimum(size, 1))
        self.item = np.repeat(np.arange(len(items)), many)
        start = np.repeat(first[:-1], many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        self.length = np.minimum(np.repeat(size, many), window)
        inside = np.arange(window) < self.length[:, None]
        self.codes = np.where(inside, np.append(codes, 0)[np.minimum(start[:, None] + np.arange(window), len(codes))], 0)
        self.items, self.window, self.shortest = items, window, int(self.length.min(initial=window))
        # Windows in the order of what they begin with: a pair of words, or the word that is all of one.
        begin = len(self.pairs) + self.codes[:, 0]
        long = self.length > 1
        begin[long] = np.searchsorted(self.pairs, self.codes[long, 0] * (len(self.known) + 1) + self.codes[long, 1])
        by = np.argsort(begin, kind="stable")
        self.codes, self.item, self.length = self.codes[by], self.item[by], self.length[by]
        self.begin = np.searchsorted(begin[by], np.arange(len(self.pairs) + len(self.known) + 2))

    def _possible(self, text: np.ndarray) -> np.ndarray:
        """The windows whose beginning occurs in ``text``, so the rest of the benchmark costs no search."""
        pair = np.unique(text[:-1] * (len(self.known) + 1) + text[1:])
        at = np.searchsorted(self.pairs, pair)
        inside = at < len(self.pairs)
        at = at[inside][self.pairs[at[inside]] == pair[inside]]
        begin = np.concatenate((at, len(self.pairs) + np.unique(text[text > 0])))
        return spread(self.begin[begin], self.begin[begin + 1] - self.begin[begin])

    def _codes(self, words: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(words), np.int64)
        some = np.flatnonzero(self.maybe[words & U64((1 << _FILTER_BITS) - 1)])
        at = np.minimum(np.searchsorted(self.known, words[some]), len(self.known) - 1)
        codes[some] = np.where(self.known[at] == words[some], at + 1, 0)
        return codes

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in documents' words: the windows' numbers and the places."""
        nothing = np.zeros(0, np.int64)
        if not len(self.item) or not len(words):
            return nothing, nothing
        codes = self._codes(words)
        joined = np.zeros(len(words), bool)  # to the next word
        both = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
        if len(both) and len(self.pairs):
            pair = codes[both] * (len(self.known) + 1) + codes[both + 1]
            joined[both] = self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
        joined[first[1:][first[1:] > 0] - 1] = False
        begins = np.flatnonzero((codes > 0) & ~np.append(False, joined[:-1]))
        ends = np.flatnonzero((codes > 0) & ~joined) + 1
        long = ends - begins >= self.shortest
        begins, size = begins[long], (ends - begins)[long]
        if not len(begins):
            return nothing, nothing
        # One stretch after another, with a zero behind each.
        place = np.repeat(begins - np.append(0, np.cumsum(size + 1)[:-1]), size + 1) + np.arange((size + 1).sum())
        text = codes[np.minimum(place, len(codes) - 1)]
        text[np.cumsum(size + 1) - 1] = 0
        order = suffix_array(text, self.window)
        asked = self._possible(text)
        low, high = self._search(asked, text, order, False), self._search(asked, text, order, True)
        found = high - low
        number = np.repeat(asked, found)
        at = np.repeat(low, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        return number, place[order[at]]

    def _search(self, asked: np.ndarray, text: np.ndarray, order: np.ndarray, behind: bool) -> np.ndarray:
        """For each window ``asked`` the first suffix that isn't before it, or that is behind all that begin with it."""
        padded = np.append(text, np.zeros(self.window, text.dtype))
        codes, row = self.codes[asked], np.arange(len(asked))
        inside = np.arange(self.window) < self.length[asked, None]
        low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(order))
        while (open_ := low < high).any():
            middle = (low + high) // 2
            suffix = padded[order[np.minimum(middle, len(order) - 1)][:, None] + np.arange(self.window)]
            differs = (suffix != codes) & inside
            at = differs.argmax(axis=1)
            right = np.where(differs[row, at], suffix[row, at] < codes[row, at], behind) & open_
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low


def _count_parts(benchmark: DataFrame, part_bytes: int) -> int:
    return max(1, -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))


def _part(benchmark: DataFrame, window: int, k: int, parts: int) -> Broadcast[Windows]:
    """One of the ``parts`` of the benchmark, of bounded size, for all tasks."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text")).where("text IS NOT NULL")
    part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).orderBy("item_id", "text").toPandas()
    return rows.sparkSession.sparkContext.broadcast(Windows([x or "" for x in part["item_id"]], part["text"].tolist(), window))


def _documents(batch: pa.RecordBatch, windows: Windows) -> Iterator[tuple]:
    """For each document: number of words, a flag for each word that a window covers, and the items found."""
    text = batch.column("text")
    _, offsets = text_bytes(text)
    for a, b in row_chunks(offsets, _CHUNK):
        words, first = _word_hashes(text.slice(a, b - a))
        number, place = windows.find(words, first)
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, place, 1)
        np.add.at(steps, place + windows.length[number], -1)
        hit = np.cumsum(steps[:-1]) > 0
        found = np.unique(np.stack((np.searchsorted(first, place, side="right") - 1, windows.item[number])), axis=1)
        cuts = np.searchsorted(found[0], np.arange(b - a + 1))
        for k in range(b - a):
            yield hit[first[k] : first[k + 1]], [windows.items[i] for i in found[1, cuts[k] : cuts[k + 1]]]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """Report how much of each document's text comes from benchmark items.

    Texts are lower-cased (A-Z); words are runs of digits, letters and characters beyond
    ASCII. A window is ``window`` consecutive words of an item; an item with fewer words is
    one window. A document word within any occurrence of a window is hit.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` (of the sorted item ids, joined by commas), ``contaminated``, the
    ``items`` and the ``spans`` of hit words.

    Null and empty texts have no words, neither as documents nor as items; without any item
    nothing is hit. Items that share an ``item_id`` count once, a null one counts as an empty
    id. Rows that repeat are reported each. Other columns are ignored.
    """
    carried = docs.select(F.col("doc_id").cast("long"), "text", F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    ensure_checkpoint_dir(docs.sparkSession)
    parts = _count_parts(benchmark, part_bytes)
    for k in range(parts):
        part, last = _part(benchmark, window, k, parts), k == parts - 1

        def match(batches: Iterator[pa.RecordBatch], part=part, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits, items = [], []
                earlier = zip(batch.column("hit").to_pylist(), batch.column("items").to_pylist(), strict=True)
                for (hit, found), (old, known) in zip(_documents(batch, part.value), earlier, strict=True):
                    hits.append(hit | np.frombuffer(old, bool) if old else hit)
                    items.append(sorted({*found, *(known or ())}))
                if last:
                    yield _report(batch.column("doc_id"), hits, items)
                else:
                    columns = [batch.column("doc_id"), batch.column("text"), pa.array([x.tobytes() for x in hits], pa.binary()), pa.array(items, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "hit", "items"])

        carried = carried.mapInArrow(match, REPORT if last else _CARRIED)
        if not last:  # so that one part at a time is held
            carried = carried.checkpoint()
            part.unpersist()
    return carried


def _report(doc_id: pa.Array, hits: list[np.ndarray], items: list[list[str]]) -> pa.RecordBatch:
    spans = []
    for hit in hits:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))) if hit.any() else np.zeros(0, int)
        spans.append([{"first_word": a, "n_words": b - a} for a, b in edges.reshape(-1, 2).tolist()])
    columns = {
        "doc_id": doc_id,
        "n_words": pa.array([len(x) for x in hits], pa.int64()),
        "n_hit": pa.array([int(x.sum()) for x in hits], pa.int64()),
        "n_items": pa.array([len(x) for x in items], pa.int64()),
        "items_sha256": pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
        "contaminated": pa.array([bool(x.any()) for x in hits], pa.bool_()),
        "items": pa.array(items, pa.list_(pa.string())),
        "spans": pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))),
    }
    return pa.RecordBatch.from_pydict(columns)


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_bytes: int = PART_BYTES) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with all their columns.

    Words and windows are those of :func:`benchmark_overlap`; documents without words stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    parts = _count_parts(benchmark, part_bytes)
    for k in range(parts):
        part = _part(benchmark, window, k, parts)

        def keep(batches: Iterator[pa.RecordBatch], part=part) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not hit.any() for hit, _ in _documents(batch, part.value)], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
        if k < parts - 1:
            docs = docs.checkpoint()
            part.unpersist()
    return docs
