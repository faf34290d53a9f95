"""Token ids of a corpus as Parquet files that can be read selectively.

Documents are range-partitioned and sorted by id, so the files hold the whole corpus as
one stream of tokens. Every row has a document's ids and its place in that stream. Ids
are dictionary-encoded (a vocabulary has far fewer entries than a corpus has tokens),
numbers that rise from row to row are delta-encoded, and small row groups and pages with
indexes let a reader fetch some documents, or the metadata alone, without the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.blocks import spread
from vitrine.llm.text_arrays import NOT_WHITE, byte_hash, byte_set, lower_table, row_chunks, text_bytes

_CHUNK, _BATCH = 1 << 17, 1024
_TRANSFER = "spark.sql.execution.arrow.maxBytesPerBatch"
_LOWER = lower_table()
_STORED = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


class _Places:
    """A hash table from 64-bit hashes to numbers, used with whole arrays."""

    def __init__(self, bits: int):
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.numbers = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash is, or the free slot where it belongs."""
        slot = (hashes >> self.shift).astype(np.int64)
        open_ = np.flatnonzero((self.keys[slot] != hashes) & (self.keys[slot] != 0))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            there = self.keys[slot[open_]]
            open_ = open_[(there != hashes[open_]) & (there != 0)]
        return slot

    def add(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        """Store distinct new hashes."""
        while len(hashes):
            slot = self.slots(hashes)
            self.keys[slot] = hashes  # of those that want the same slot one stays
            won = self.keys[slot] == hashes
            self.numbers[slot[won]] = numbers[won]
            hashes, numbers = hashes[~won], numbers[~won]


#: Bytes of letters, and of punctuation that a word tokenizer keeps apart from them. Apostrophes
#: belong to contractions; <, | and > mark special tokens.
_LETTERS = byte_set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = byte_set(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")
#: Letters that most words consist of: ASCII and Latin-1.
_ALPHABET = "".join(x for x in map(chr, [*range(65, 123), *range(0xC0, 0x100)]) if x.isalpha())
_WORD = re.compile(f"[{_ALPHABET}]+").fullmatch
_ID = attrgetter("id")


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, cut between letters and punctuation; each row's first piece."""
    inner = NOT_WHITE[data]
    after = np.append(data[1:], 0).astype(np.uint8)
    accented = (data == 0xC3) & (after != 0x97) & (after != 0xB7)  # the first of two bytes of a Latin letter
    begins, ends = _LETTERS[data] | accented, _LETTERS[data]
    ends[1:] |= accented[:-1]
    mark = _MARKS[data]
    cut = np.zeros(len(data) + 1, bool)  # before each byte
    cut[1:-1] = (ends[:-1] & mark[1:]) | (mark[:-1] & begins[1:]) | (inner[1:] != inner[:-1])
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    starts = edges[:-1]
    word = inner[starts]
    starts, ends = starts[word], edges[1:][word]
    return starts, ends, np.searchsorted(starts, offsets)


def _with_room(array: np.ndarray, size: int) -> np.ndarray:
    """The array, or a copy with room for ``size`` values and as many again."""
    if len(array) >= size:
        return array
    longer = np.zeros(2 * size, array.dtype)
    longer[: len(array)] = array
    return longer


class _Encoder:
    """A tokenizer that encodes each distinct piece of a word once, for as long as they fit its store."""

    def __init__(self, model: str, words_apart: bool, bits: int = 21):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer, self.words_apart, self.bits = Tokenizer.from_str(model), words_apart, bits
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("ABC") == "abc"
        self.letters = self._plain_letters()
        self._forget()

    def _plain_letters(self) -> dict[int, str]:
        """What the tokenizer turns each letter into before its model splits a word.

        Empty if it cuts or changes words of letters in any other way than letter by letter.
        """
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def words(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [x for x, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

        letters = {x: "".join(words(x)) for x in _ALPHABET}
        sample = _ALPHABET + _ALPHABET[::-1]
        added = any(set(x.content) <= set(_ALPHABET) for x in self.tokenizer.get_added_tokens_decoder().values())
        return {} if added or words(sample) != ["".join(map(letters.get, sample))] else str.maketrans(letters)

    def _forget(self) -> None:
        self.places, self.count = _Places(self.bits), 0
        # Each piece's hash, where its ids start, and whether it came again; these have room to grow.
        self.hashes, self.starts, self.again = np.zeros(0, np.uint64), np.zeros(1, np.int32), np.zeros(0, bool)
        self.ids = np.zeros(0, np.int32)

    def _store(self, hashes: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        """Add distinct new pieces."""
        old, until = self.count, int(self.starts[self.count])
        self.count += len(hashes)
        self.places.add(hashes, np.arange(old, self.count))
        self.hashes, self.again = _with_room(self.hashes, self.count), _with_room(self.again, self.count)
        self.starts, self.ids = _with_room(self.starts, self.count + 1), _with_room(self.ids, until + len(ids))
        self.hashes[old : self.count], self.again[old : self.count] = hashes, False
        self.starts[old + 1 : self.count + 1] = until + np.cumsum(size)
        self.ids[until : until + len(ids)] = ids

    def _make_room(self) -> None:
        """Keep the pieces that came again, unless they alone fill half of the store."""
        kept = np.flatnonzero(self.again[: self.count])
        hashes, size = self.hashes[kept], self.starts[kept + 1] - self.starts[kept]
        ids = self.ids[spread(self.starts[kept], size)]
        self._forget()
        if len(kept) < 1 << (self.bits - 2):
            self._store(hashes, size, ids)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The tokenizer's results take far more memory than their ids, so there are never many.
        sizes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for k in range(0, len(texts), _BATCH):
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts[k : k + _BATCH], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            found.append(np.fromiter(chain.from_iterable(ids), np.int32))
        return np.concatenate(sizes), np.concatenate(found)

    def _encoded_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`_encoded`, for words of plain letters: normalizing and splitting them takes longer than the model."""
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        sizes, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        for k in range(0, len(words), _BATCH):
            tokens = [tokenize(x.translate(letters)) for x in words[k : k + _BATCH]]
            sizes.append(np.fromiter(map(len, tokens), np.int64, len(tokens)))
            found.append(np.fromiter(map(_ID, chain.from_iterable(tokens)), np.int32))
        return np.concatenate(sizes), np.concatenate(found)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids."""
        if not self.words_apart:
            return self._encoded(texts.fill_null("").to_pylist())
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.int64), self.ids[:0]
        raw = data.tobytes()
        # As the tokenizer does, but for special tokens and accents of their own: some join small letters only.
        if self.lowers and b"<" not in raw and b"\xcc" not in raw:
            data = _LOWER[data]
        starts, ends, first = _pieces(data, offsets)
        hashes = byte_hash(data)(starts, ends) | np.uint64(1)  # 0 marks a free slot
        if self.count > 1 << (self.bits - 1):
            self._make_room()
        slot = self.places.slots(hashes)
        missing = self.places.keys[slot] == 0
        self.again[self.places.numbers[slot[~missing]]] = True
        new, at = np.unique(hashes[missing], return_index=True)
        if len(new):
            at, raw = np.flatnonzero(missing)[at], data.tobytes()
            pieces = [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            plain = np.fromiter((bool(self.letters) and _WORD(x) is not None for x in pieces), bool, len(pieces))
            self._store(new[plain], *self._encoded_words(list(compress(pieces, plain))))
            self._store(new[~plain], *self._encoded(list(compress(pieces, ~plain))))
            slot[missing] = self.places.slots(hashes[missing])
        place = self.places.numbers[slot]
        start, size = self.starts[place], self.starts[place + 1] - self.starts[place]
        until = np.concatenate(([0], np.cumsum(size)))
        return np.diff(until[first]), self.ids[np.repeat(start - until[:-1], size) + np.arange(until[-1])]


_ENCODERS: dict[tuple, _Encoder] = {}


@contextmanager
def small_transfers(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Send rows to Python tasks in batches of about ``size`` bytes, as both sides hold several at
    once. It holds for jobs that run inside the block."""
    usual = spark.conf.get(_TRANSFER)
    spark.conf.set(_TRANSFER, str(size))
    try:
        yield
    finally:
        spark.conf.set(_TRANSFER, usual)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    words_apart: bool = False,
    row_group_bytes: int = 16 << 20,
    page_bytes: int = 256 << 10,
) -> None:
    """Encode every text of ``docs`` and write the ids to the new folder ``folder``.

    ``tokenizer`` is the content of a ``tokenizers`` JSON file. ``end_id`` follows the ids of
    each document. ``words_apart`` says that the tokenizer drops white space and keeps letters
    apart from punctuation; each distinct piece between is then encoded once in a task.

    A null text is an empty one and has the end id alone. Documents are in ascending order
    of ``doc_id``, null first; those that share one are ordered by text. Other columns are
    ignored; an empty table gives a table without rows.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (zlib.crc32(model.value.encode()), words_apart)
        encoder = _ENCODERS[key] = _ENCODERS.get(key) or _Encoder(model.value, words_apart)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for a, b in row_chunks(offsets, _CHUNK):
                size, ids = encoder(batch.column("text").slice(a, b - a))
                ends = np.cumsum(size + 1)
                stream = np.empty(ends[-1], np.int32)
                stream[np.arange(len(ids)) + np.repeat(np.arange(b - a), size)] = ids
                stream[ends - 1] = end_id
                starts = ends - size - 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(a, b - a),
                        "part": pa.array(np.full(b - a, part), pa.int32()),
                        "part_start": starts + before,
                        "n_tokens": size + 1,
                        "ids": pa.ListArray.from_arrays(pa.array(np.append(starts, ends[-1]), pa.int32()), pa.array(stream)),
                    }
                )
                before += int(ends[-1])
            pa.default_memory_pool().release_unused()  # else each worker keeps what its largest batch took

    with small_transfers(spark):
        (
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .repartitionByRange("doc_id", F.xxhash64("text"))
            .sortWithinPartitions("doc_id", F.xxhash64("text"))
            .mapInArrow(encode, _STORED)
            .write.option("parquet.writer.version", "v2")
            .option("parquet.enable.dictionary", "false")
            .option("parquet.enable.dictionary#ids.list.element", "true")
            .option("parquet.dictionary.page.size", str(4 << 20))
            .option("parquet.block.size", str(row_group_bytes))
            .option("parquet.page.size", str(page_bytes))
            .parquet(folder)
        )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: ``doc_id``, ``start`` (tokens of all before it), ``n_tokens``, ``ids``.

    Filters on ``doc_id`` skip row groups and pages; without ``ids`` only metadata is read.
    """
    stored = spark.read.schema(_STORED).parquet(folder)
    # One row for each written partition, so there are few enough for every task.
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return stored.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``: of the ids as little-endian 32-bit numbers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            offsets = lists.offsets.to_numpy().tolist()
            raw = memoryview(lists.values.to_numpy().astype("<u4", copy=False))
            crc = [zlib.crc32(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
