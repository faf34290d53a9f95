"""Document fingerprints: SimHash, and tables that find those a few bits apart.

Every distinct word of a text votes on each of 256 bits with the bits of its hash. Its
weight grows with its uses in the text and shrinks with the documents that have it, so
texts of one language do not look alike because of their common words. Two fingerprints
then differ in the more bits, the wider the angle between the weighted words of two texts.

Fingerprints that differ in up to seven bits agree in one of their eight blocks of 32
bits. There is a table for each block, ordered by that block first, and only fingerprints
that share an entry of a table are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.text_arrays import NOT_WHITE, U64, byte_hash, lower_table, mix, row_chunks, text_bytes, word_bounds

BITS, BLOCKS = 256, 8

#: Words are counted in this many bins, whatever the size of the vocabulary.
COUNT_BINS = 1 << 18

#: Fingerprints that one task compares with queries at once.
TASK_ENTRIES = 500_000

_CHUNK = 1 << 20
_SLICES = 256
_LOWER = lower_table()
_STEP = 0x9E3779B97F4A7C15
#: For each value of a byte, a vote of 1 or -1 on each of its bits.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1


def distinct_words(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of each text: its row, a hash of the word, and how often the text has it.

    Words lie between ASCII white space and are lower-cased (A-Z).
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    starts, ends, first = word_bounds(data, offsets, NOT_WHITE)
    rows, words = np.repeat(np.arange(len(first) - 1), np.diff(first)), byte_hash(data)(starts, ends)
    by = np.lexsort((words, rows))
    rows, words = rows[by], words[by]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (words[1:] != words[:-1])
    at = np.flatnonzero(new)
    return rows[at], words[at], np.diff(np.append(at, len(rows)))


def _bins(words: np.ndarray) -> np.ndarray:
    return (words >> U64(40)).astype(np.int64) % COUNT_BINS


def word_weights(docs: DataFrame) -> np.ndarray:
    """How much a word of each bin tells about a text, from the number of documents that have it.

    All documents are counted. The counts have a fixed size, so they fit into each task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(COUNT_BINS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            _, offsets = text_bytes(batch.column("text"))
            for a, b in row_chunks(offsets, _CHUNK):
                total += np.bincount(_bins(distinct_words(batch.column("text").slice(a, b - a))[1]), minlength=COUNT_BINS)
        if rows:
            parts = [x.tobytes() for x in np.split(total.astype(np.int32), _SLICES)]
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(_SLICES), pa.int32()), "counts": parts, "rows": pa.array([rows] * _SLICES, pa.int64())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = sums.setdefault(row["slice"], [np.zeros(COUNT_BINS // _SLICES, np.int64), 0])
                own[0] += np.frombuffer(row["counts"], np.int32)
                own[1] += row["rows"]
        if sums:
            yield pa.RecordBatch.from_pydict({"slice": pa.array(sums, pa.int32()), "counts": [x.tobytes() for x, _ in sums.values()], "rows": pa.array([n for _, n in sums.values()], pa.int64())})

    schema = "slice int, counts binary, rows long"
    counted = docs.select("text").mapInArrow(count, schema).repartition(_SLICES, "slice").mapInArrow(add, schema).collect()
    if not counted:
        return np.ones(COUNT_BINS, np.int64)
    counts = np.concatenate([np.frombuffer(x["counts"], np.int64) for x in sorted(counted, key=lambda x: x["slice"])])
    return np.rint(16 * np.log2((counted[0]["rows"] + 2) / (counts + 1))).astype(np.int64) + 1


def simhash(texts, weights: np.ndarray) -> np.ndarray:
    """Fingerprints of up to 4096 texts as rows of bytes. Weights are whole numbers, so sums do not depend on order."""
    n = len(texts)
    rows, words, uses = distinct_words(texts)
    weight = weights[_bins(words)] * np.rint(16 * (1 + np.log2(np.maximum(uses, 1)))).astype(np.int64)
    votes = np.zeros((n, BITS))
    for k in range(BITS // 8):
        if k % 8 == 0:
            hashed = mix(words + U64((k // 8 + 1) * _STEP % (1 << 64)))
        byte = (hashed >> U64(8 * (k % 8))) & U64(255)
        votes[:, 8 * k : 8 * k + 8] = np.bincount(rows * 256 + byte.astype(np.int64), weight, n * 256).reshape(n, 256) @ _VOTES
    return np.packbits(votes > 0, axis=1)


def add_fingerprints(docs: DataFrame, columns: dict[str, str], weights: np.ndarray) -> DataFrame:
    """``docs`` with a fingerprint (32 bytes) for each text column, which it replaces.

    ``columns`` maps text columns to names of fingerprints. Equal texts have equal
    fingerprints; null texts count as empty, and texts without words have all bits zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = T.StructType([T.StructField(columns[f.name], T.BinaryType()) if f.name in columns else f for f in docs.schema])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = {}
            for text, name in columns.items():
                _, offsets = text_bytes(batch.column(text))
                chunks = [simhash(batch.column(text).slice(a, b - a), shared.value) for a, b in row_chunks(offsets, _CHUNK)]
                made[name] = pa.array([x.tobytes() for chunk in chunks for x in chunk], pa.binary())
            own = [made[columns[x]] if x in columns else batch.column(k) for k, x in enumerate(batch.schema.names)]
            yield pa.RecordBatch.from_arrays(own, [columns.get(x, x) for x in batch.schema.names])

    return docs.mapInArrow(add, schema)


def likeness(a: str, b: str) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal ones, about a half for unrelated texts."""
    words = [(F.conv(F.hex(F.substring(a, k, 4)), 16, 10).cast("long"), F.conv(F.hex(F.substring(b, k, 4)), 16, 10).cast("long")) for k in range(1, BITS // 8, 4)]
    return 1 - sum((F.bit_count(x.bitwiseXOR(y)) for x, y in words), F.lit(0)) / BITS


def _near(entries: np.ndarray, sizes: np.ndarray, asked: np.ndarray, table: int, radius: int) -> np.ndarray:
    """For each asked fingerprint, how many documents lie within the radius.

    All share the block of ``table``. Pairs that share an earlier block too were counted there.
    """
    found = np.zeros(len(asked), np.int64)
    step = max(1, (1 << 20) // max(1, len(entries)))
    for k in range(0, len(asked), step):
        differ = asked[k : k + step, None, :] ^ entries[None]
        good = (np.bitwise_count(differ).sum(2, dtype=np.int64) <= radius) & (differ[:, :, :table] != 0).all(2)
        found[k : k + step] = good @ sizes
    return found


def count_near(prints: DataFrame, radius: int = 7) -> DataFrame:
    """For every asked fingerprint, how many documents have one within ``radius`` bits.

    ``prints`` has a row for each document: ``fingerprint`` and ``asked``, true if it is to
    be looked up. Returns ``fingerprint`` and ``n_near``, the number of documents within the
    radius, those with an equal fingerprint included. Documents with equal fingerprints are
    one entry of the tables. An entry that many fingerprints share is cut into parts; the
    asked ones visit all of them. A null ``asked`` is false, null fingerprints are left out.
    ``prints`` is read several times, so it should be a written table.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"the tables find fingerprints that differ in up to {BLOCKS - 1} bits")
    known = prints.where("fingerprint IS NOT NULL").groupBy("fingerprint").agg(F.count("*").alias("n"), F.coalesce(F.max("asked"), F.lit(False)).alias("asked"))
    block = F.struct("table", F.expr("substring(fingerprint, 4 * table + 1, 4)").alias("block"))
    entries = known.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).withColumn("at", block)
    # No more than 100,000 blocks can be this full.
    total, most = known.count() * BLOCKS, TASK_ENTRIES // 16
    full = entries.groupBy("at").agg(F.count("*").alias("many")).where(F.col("many") > max(most, total // 100_000))
    full = full.select("at", F.ceil(F.col("many") / most).cast("int").alias("parts"))
    dealt = entries.join(F.broadcast(full), "at", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    visits = F.when(F.col("asked"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
    dealt = dealt.withColumn("own", own).withColumn("part", F.explode(visits))
    buckets = max(1, -(-total // TASK_ENTRIES))
    cell = F.when(F.col("parts") > 1, F.xxhash64("at", "part")).otherwise(F.pmod(F.xxhash64("at"), F.lit(buckets)))
    sent = dealt.select(cell.alias("cell"), "table", "fingerprint", F.when(F.col("own") == F.col("part"), F.col("n")).otherwise(0).alias("n"), "asked")

    def compare(rows: pa.Table) -> pa.Table:
        prints = np.frombuffer(b"".join(rows["fingerprint"].to_pylist()), np.uint32).reshape(-1, BLOCKS)
        table, sizes = rows["table"].to_numpy(), rows["n"].to_numpy()
        asked = rows["asked"].to_numpy()
        key = prints[np.arange(len(prints)), table].astype(np.int64) << 3 | table
        by = np.argsort(key, kind="stable")
        cuts = np.flatnonzero(np.diff(key[by], prepend=-1, append=-1))
        names, found = [], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own = by[a:b]
            if (want := own[asked[own]]).size:
                names += [prints[x].tobytes() for x in want]
                found.append(_near(prints[own], sizes[own], prints[want], int(table[own[0]]), radius))
        return pa.table({"fingerprint": pa.array(names, pa.binary()), "n": pa.array(np.concatenate([np.zeros(0, np.int64), *found]))})

    return sent.groupBy("cell").applyInArrow(compare, "fingerprint binary, n long").groupBy("fingerprint").agg(F.sum("n").alias("n_near"))
