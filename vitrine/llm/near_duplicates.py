"""Near-duplicate documents: similarity sketches, banding, exact verification.

A sketch is filled in rounds. In each, every shingle of a document is thrown into a
hashed place of the sketch, and a place keeps the smallest value of the first round that
reaches it. Long documents fill it in a round or two, unlike MinHash with a pass over the
shingles for every coordinate. In the second half of the rounds each place in turn takes
the smallest of all shingles, so that no place stays empty, however short the text.

Documents that agree in a band of the sketch are candidates. Candidates that hang together
are brought into one task, or a grid of tasks if there are many, and compared by their full
sets of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.blocks import spread
from vitrine.llm.components import spanning_links
from vitrine.llm.text_arrays import NOT_WHITE, U64, byte_hash, lower_table, mix, row_chunks, text_bytes, word_bounds, word_run_hash
from vitrine.operators.components import connected_components
from vitrine.session import ensure_checkpoint_dir

#: A pair with a similarity of 0.75 shares no band with a probability of 4 in a million.
BANDS, BAND_SIZE = 64, 6

#: Shingles that a task compares at once, and announcements that a task matches at once.
TASK_SHINGLES, TASK_BANDS = 2_000_000, 1_000_000

_CHUNK = 1 << 20
_LOWER = lower_table()
_VALUE = U64((1 << 52) - 1)

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands binary"
_BANDS = "bucket int, keys binary, ids binary, pairs binary"
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_sets(texts, words_each: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to 4096 texts: their rows, ascending, and 52-bit hashes.

    Words lie between ASCII white space and are lower-cased (A-Z). A text with fewer words
    than a shingle is one shingle, a text without words has none.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    starts, ends, first = word_bounds(data, offsets, NOT_WHITE)
    runs, size = word_run_hash(byte_hash(data)(starts, ends)), np.diff(first)
    rows = np.repeat(np.arange(len(size)), size)
    whole = np.flatnonzero(np.arange(len(rows)) + words_each <= first[1:][rows])
    short = np.flatnonzero((size > 0) & (size < words_each))
    sets = np.concatenate(
        (
            (rows[whole].astype(U64) << U64(52)) | (runs(whole, whole + words_each) >> U64(12)),
            (short.astype(U64) << U64(52)) | (runs(first[short], first[short + 1]) >> U64(12)),
        )
    )
    sets = np.unique(sets)
    return (sets >> U64(52)).astype(np.int64), sets & _VALUE


def _step(k: int) -> np.uint64:
    """What to add to hashes to get the k-th of many independent ones."""
    return U64((k + 1 if k >= 0 else k) * 0x9E3779B97F4A7C15 % (1 << 64))


def sketches(rows: np.ndarray, shingles: np.ndarray, n_rows: int, size: int = BANDS * BAND_SIZE) -> np.ndarray:
    """One sketch of ``size`` values for each row; rows without shingles keep an empty one."""
    empty = U64(2**64 - 1)
    sketch = np.full(n_rows * size, empty)
    for turn in range(2 * size):
        hashed = mix(shingles + _step(turn))
        value = (U64(turn) << U64(32)) | (hashed & U64(0xFFFFFFFF))
        place = ((hashed >> U64(32)) * U64(size) >> U64(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(sketch, rows * size + place, value)
        open_ = (sketch.reshape(n_rows, size) == empty).any(axis=1)[rows]
        if not open_.all():
            rows, shingles = rows[open_], shingles[open_]
        if not len(rows):
            break
    return sketch.reshape(n_rows, size)


def _sketch_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        for a, b in row_chunks(offsets, _CHUNK):
            rows, shingles = shingle_sets(batch.column("text").slice(a, b - a))
            size = np.bincount(rows, minlength=b - a)
            bands = np.zeros((b - a, BANDS), U64) + np.arange(1, BANDS + 1, dtype=U64)
            for values in np.moveaxis(sketches(rows, shingles, b - a).reshape(b - a, BANDS, BAND_SIZE), 2, 0):
                bands = mix(bands * U64(0xD6E8FEB86659FD93) + values)
            total = [np.zeros(b - a, U64) for _ in range(2)]
            for k, sums in enumerate(total):  # the set as a whole, whatever its order
                np.add.at(sums, rows, mix(shingles + _step(-1 - k)))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").slice(a, b - a),
                    "n_shingles": size,
                    "set_a": total[0].view(np.int64),
                    "set_b": total[1].view(np.int64),
                    "bands": pa.array([x.tobytes() if n else None for x, n in zip(bands, size, strict=True)], pa.binary()),
                }
            )


def _pairs(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For equal keys, each id with the smallest one; and which entry is the first of its key."""
    by = np.lexsort((ids, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[by][1:] != keys[by][:-1]
    least = ids[by][new][np.cumsum(new) - 1]
    pairs = np.stack((ids[by], least), axis=1)[ids[by] != least]
    return np.unique(pairs, axis=0), by[new]


def _candidates(classes: DataFrame, buckets: int) -> DataFrame:
    """Links that connect classes of equal sets as shared bands do."""

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.frombuffer(b"".join(batch.column("bands").to_pylist()), U64)
            pairs, first = _pairs(keys, np.repeat(batch.column("id").to_numpy(), BANDS))
            keys, ids = keys[first], np.repeat(batch.column("id").to_numpy(), BANDS)[first]
            bucket = (keys >> U64(32)) % U64(buckets)
            by = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[by], np.arange(buckets + 1, dtype=U64))
            filled = np.flatnonzero(np.diff(cuts))
            cut = lambda x: pa.array([x[by[cuts[k] : cuts[k + 1]]].tobytes() for k in filled], pa.binary())
            own = [spanning_links(pairs).tobytes()] + [b""] * (len(filled) - 1)
            yield pa.RecordBatch.from_pydict({"bucket": filled.astype(np.int32), "keys": cut(keys), "ids": cut(ids), "pairs": pa.array(own, pa.binary())})

    def settle(table: pa.Table) -> pa.Table:
        keys, ids, pairs = (b"".join(table[x].to_pylist()) for x in ("keys", "ids", "pairs"))
        found, _ = _pairs(np.frombuffer(keys, U64), np.frombuffer(ids, np.int64))
        found = spanning_links(np.concatenate((found, np.frombuffer(pairs, np.int64).reshape(-1, 2))))
        return pa.table([found[:, 0], found[:, 1]], schema=_LINKS)

    return classes.select("id", "bands").mapInArrow(announce, _BANDS).groupBy("bucket").applyInArrow(settle, "a long, b long").distinct()


def link_sets(rows: np.ndarray, shingles: np.ndarray, n_rows: int, percent: int) -> np.ndarray:
    """A component number for each row: rows are linked if their sets' similarity is ``percent`` or more.

    Similar sets share at least one of their rarest shingles, if enough of these are taken
    that fewer than ``percent`` of the set are left. So a row is compared only with rows
    that have one of these among their own rarest, and that it is not connected with yet.
    The rows of the largest component need not ask: every other row has asked about them.
    """
    size = np.bincount(rows, minlength=n_rows)
    code = np.unique(shingles, return_inverse=True)[1]
    begin = np.searchsorted(rows, np.arange(n_rows + 1))
    by = np.lexsort((code, np.bincount(code)[code], rows))
    rare = np.arange(len(rows)) - begin[rows] < (size + (-percent * size) // 100 + 1)[rows]
    rare_rows, rare_code = rows[rare], code[by][rare]
    rare_begin = np.searchsorted(rare_rows, np.arange(n_rows + 1))
    holders = rare_rows[np.argsort(rare_code, kind="stable")]
    until = np.concatenate(([0], np.cumsum(np.bincount(rare_code, minlength=code.max(initial=-1) + 1))))
    part, asked, own = np.arange(n_rows), np.zeros(n_rows, bool), np.zeros(len(until), bool)
    while True:
        largest = np.bincount(part, minlength=n_rows).argmax()
        waiting = np.flatnonzero(~asked & (part != largest))
        if not len(waiting):
            return part
        for row in waiting[:256]:
            asked[row] = True
            wanted = rare_code[rare_begin[row] : rare_begin[row + 1]]
            others = np.unique(holders[spread(until[wanted], until[wanted + 1] - until[wanted])])
            others = others[part[others] != part[row]]
            if not len(others):
                continue
            own[code[begin[row] : begin[row + 1]]] = True
            shared = np.append(0, np.cumsum(own[code[spread(begin[others], size[others])]]))
            ends = np.cumsum(size[others])
            common = shared[ends] - shared[ends - size[others]]
            own[code[begin[row] : begin[row + 1]]] = False
            near = others[100 * common >= percent * (size[row] + size[others] - common)]
            if len(near):
                part[np.isin(part, part[near])] = part[row]


def _verified(docs: DataFrame, classes: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``root`` of the classes that are linked, by their full sets."""
    members = classes.join(groups, "id").select("id", "root", "set_a", "n_shingles")
    total = members.groupBy("root").agg(F.sum("n_shingles").alias("total")).checkpoint()
    every, most = total.agg(F.sum("total"), F.max("total")).first()
    if not every:
        return groups.limit(0)
    bins = -(-every // TASK_SHINGLES)
    # Small groups share a task. A large one is cut into parts, and each pair of parts is a task.
    parts = F.ceil(F.col("total") / TASK_SHINGLES).cast("int")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    cells = members.join(total, "root").withColumn("parts", parts).withColumn("part", part)
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "id",
        "set_a",
        F.when(F.col("parts") > 1, F.col("root")).otherwise(-1 - F.pmod(F.xxhash64("root"), F.lit(bins))).alias("cell"),
        F.least("part", "other").alias("i"),
        F.greatest("part", "other").alias("j"),
    )

    def compare(table: pa.Table) -> pa.Table:
        rows, shingles, ids, seen = [], [], [], set()
        texts, wanted = table["text"].combine_chunks(), table["set_a"].to_numpy()
        _, offsets = text_bytes(texts)
        doc_ids = table["id"].to_numpy()
        for a, b in row_chunks(offsets, _CHUNK):
            own, values = shingle_sets(texts.slice(a, b - a))
            sums = np.zeros(b - a, U64)
            np.add.at(sums, own, mix(values + _step(-1)))
            # Of rows that share an id, only those with the class's set count, and once.
            good = [k for k in np.flatnonzero(sums.view(np.int64) == wanted[a:b]) if not ((key := (doc_ids[a + k], wanted[a + k])) in seen or seen.add(key))]
            number = np.full(b - a, -1)
            number[good] = np.arange(len(good)) + len(ids)
            rows.append(number[own][number[own] >= 0])
            shingles.append(values[number[own] >= 0])
            ids.extend(doc_ids[a + k] for k in good)
        ids = np.array(ids, np.int64)
        part = link_sets(np.concatenate(rows), np.concatenate(shingles), len(ids), percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, part, ids)
        return pa.table([ids, least[part]], schema=_LINKS)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(cells, "id")
    links = texts.groupBy("cell", "i", "j").applyInArrow(compare, "a long, b long")
    if most > TASK_SHINGLES:
        return connected_components(links)
    return links.withColumnsRenamed({"a": "id", "b": "root"})


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose word shingles are similar.

    Two documents are linked if their sets of five-word shingles (see :func:`shingle_sets`)
    have a Jaccard similarity of ``percent`` or more. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that links lead to, the
    document included) and ``kept``, true for the document that gives its group the id.

    Null and empty texts are linked with nothing. Rows without ``doc_id`` are neither: they
    have no ``component_id`` and are kept. Rows that share an id count as one document for
    ``component_id`` if their texts do too. Other columns are ignored; an empty table gives
    an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_sketch_all, _SKETCH).checkpoint()
    classes = (
        sketched.where("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands"), F.min("n_shingles").alias("n_shingles"))
    )
    buckets = max(1, -(-sketched.count() * BANDS // TASK_BANDS))
    links = _candidates(classes, buckets)
    named = classes.drop("bands").checkpoint()
    roots = _verified(docs, named, connected_components(links), percent)
    named = named.join(roots, "id", "left").groupBy("set_a", "set_b").agg(F.min(F.coalesce("root", "id")).alias("root"))
    component = F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id"))
    result = sketched.drop("bands").join(named, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
