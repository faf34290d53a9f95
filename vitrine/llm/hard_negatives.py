"""Hard negatives for anchor vectors, by a vertical scan with branch and bound.

Rows are stored in blocks, dimension by dimension. For each anchor a block's dimensions are
read in the order of the anchor's largest components. After each few of them, the least and
most that the unread ones can still add bound every row's score, and rows that can no
longer belong to the result leave the candidates. The exact scores of those that remain
decide. The best rows of earlier blocks tighten the bounds for later ones.

Anchors are a stated set of rows. They are taken in portions of bounded size, and each
portion meets all blocks where these are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import new_run_dir

#: Rows in a block, and anchors that tasks hold at once.
BLOCK_ROWS, ANCHORS = 16384, 8192

#: Dimensions read between two looks at the bounds.
_STEP = 8

_LOWEST = np.iinfo(np.int64).min
_BLOCK = pa.schema([("n", pa.int32()), ("dims", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("columns", pa.binary())])
_BEST = pa.schema([("anchor", pa.int64()), ("slot", pa.int32()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows of each partition in blocks that hold one dimension after another."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                vectors = part.column("vector")
                size = np.diff(vectors.offsets.to_numpy())
                columns = np.zeros((size.max(initial=0), len(part)), np.int64)
                row = np.repeat(np.arange(len(part)), size)
                columns[np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size), row] = vectors.flatten().to_numpy()
                ids, labels = (part.column(x).to_numpy() for x in ("vec_id", "label"))
                yield pa.RecordBatch.from_pylist([{"n": len(part), "dims": len(columns), "ids": ids.tobytes(), "labels": labels.tobytes(), "columns": columns.tobytes()}], _BLOCK)

    return rows.mapInArrow(pack, "n int, dims int, ids binary, labels binary, columns binary")


class Best:
    """The first ``k`` rows in each of an anchor's slots: highest score first, ties by smaller id."""

    def __init__(self, slots: int, k: int):
        self.k, self.ids, self.scores = k, [np.zeros(0, np.int64)] * slots, [np.zeros(0, np.int64)] * slots

    def floor(self, slot: int) -> int:
        """The score that a row needs at least to be among them."""
        return self.scores[slot][-1] if len(self.scores[slot]) == self.k else _LOWEST

    def add(self, slot: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids[slot], ids)), np.concatenate((self.scores[slot], scores))
        first = np.lexsort((ids, -scores))[: self.k]
        self.ids[slot], self.scores[slot] = ids[first], scores[first]


def scan_block(columns: np.ndarray, least: np.ndarray, most: np.ndarray, anchor: np.ndarray, rows: np.ndarray, wanted: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Candidates among ``rows`` with their exact inner products with ``anchor``.

    ``least`` and ``most`` are the smallest and largest values of each dimension. ``wanted``
    gets a lower and an upper bound for each candidate's score and tells which may stay.
    """
    anchor = np.pad(anchor, (0, max(0, len(columns) - len(anchor))))[: len(columns)]
    order = np.argsort(-np.abs(anchor), kind="stable")
    order = order[anchor[order] != 0]
    ends = np.sort((anchor * least, anchor * most), axis=0)[:, order]
    left = np.pad(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], ((0, 0), (0, 1)))
    scores = np.zeros(len(rows), np.int64)
    for k in range(0, len(order), _STEP):
        for d in order[k : k + _STEP]:
            scores += columns[d][rows] * anchor[d]
        low, high = left[:, min(k + _STEP, len(order))]
        stay = wanted(scores + low, scores + high)
        if not stay.all():
            rows, scores = rows[stay], scores[stay]
        if not len(rows):
            break
    return rows, scores


def _scan(blocks: DataFrame, anchors: list[dict], slots: int, k: int, visit: Callable) -> DataFrame:
    """The first ``k`` rows for every anchor's slots, over all blocks, with their ``rank``.

    ``visit`` gets an anchor, its best rows so far, a block's ids and labels, and a function
    that scans some of the block's rows.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(slots, k) for _ in shared.value]
        for batch in batches:
            for block in batch.to_pylist():
                ids, labels = (np.frombuffer(block[x], np.int64) for x in ("ids", "labels"))
                columns = np.frombuffer(block["columns"], np.int64).reshape(block["dims"], block["n"])
                least, most = columns.min(1), columns.max(1)
                for anchor, own in zip(shared.value, best, strict=True):
                    visit(anchor, own, ids, labels, partial(scan_block, columns, least, most, anchor["vector"]))
        for anchor, own in zip(shared.value, best, strict=True):
            size = [len(x) for x in own.ids]
            flat = np.full(sum(size), anchor["vec_id"]), np.repeat(np.arange(slots), size), np.concatenate(own.ids), np.concatenate(own.scores)
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(flat, _BEST, strict=True)], schema=_BEST)

    found = blocks.mapInArrow(search, "anchor_id long, slot int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _kth_largest(values: np.ndarray, k: int) -> int:
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else _LOWEST


def _find_positives(anchor: dict, best: Best, ids: np.ndarray, labels: np.ndarray, scan: Callable) -> None:
    """Rows of the anchor's label: none is needed below the k-th best score that is certain."""

    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= max(best.floor(0), _kth_largest(low, best.k))

    rows, scores = scan(np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), wanted)
    best.add(0, ids[rows], scores)


def _find_negatives(anchor: dict, best: Best, ids: np.ndarray, labels: np.ndarray, scan: Callable) -> None:
    """Rows of other labels whose scores lie in one of the anchor's windows."""
    windows = anchor["windows"]

    def wanted(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for slot, (bottom, top) in enumerate(windows):
            within = low[(low >= bottom) & (high <= top)]
            stay |= (low <= top) & (high >= max(bottom, best.floor(slot), _kth_largest(within, best.k)))
        return stay

    rows, scores = scan(np.flatnonzero((labels != anchor["label"]) & (ids != anchor["vec_id"])), wanted)
    for slot, (bottom, top) in enumerate(windows):
        good = (scores >= bottom) & (scores <= top)
        best.add(slot, ids[rows[good]], scores[good])


def hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels.

    ``rows`` has ``vec_id``, ``label``, ``vector`` (whole numbers) and ``is_anchor``. Scores
    are inner products with the anchor. A negative's score lies between the two percentages
    of the positive's score that ``window`` names, both included. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Higher scores come first, then smaller ids; fewer rows are returned if there are no more.

    Rows without id, label or vector, or with a null component, take no part. Missing last
    components count as zero. Rows with the anchor's id are not its partners; of several
    anchors with one id the first by label and vector counts. Other columns are ignored.
    """
    spark, folder = rows.sparkSession, new_run_dir(rows.sparkSession, "negatives")
    whole = rows.select(*(F.col(x).cast("long").alias(x) for x in ("vec_id", "label")), F.col("vector").cast("array<long>").alias("vector"), "is_anchor")
    whole = whole.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    _blocks(whole.drop("is_anchor")).write.parquet(f"{folder}/blocks")
    whole.where("is_anchor").drop("is_anchor").write.parquet(f"{folder}/anchors")
    blocks, chosen = spark.read.parquet(f"{folder}/blocks"), spark.read.parquet(f"{folder}/anchors")
    portions = max(1, -(-chosen.count() // ANCHORS))
    for portion in range(portions):
        own = {}
        for row in chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).collect():
            own[row.vec_id] = min(own.get(row.vec_id, row), row)
        anchors = [{**row.asDict(), "vector": np.array(row.vector, np.int64)} for row in own.values()]
        near = _scan(blocks, anchors, 1, positives, _find_positives).collect()
        for anchor in anchors:
            anchor["windows"] = [(0, -1)] * positives
        by_id = {anchor["vec_id"]: anchor for anchor in anchors}
        for row in near:
            by_id[row.anchor_id]["windows"][row["rank"] - 1] = (-(-window[0] * row.score // 100), window[1] * row.score // 100)
        known = spark.createDataFrame([(r.anchor_id, r["rank"] - 1, r.vec_id, r.score) for r in near], "anchor_id long, slot int, positive_id long, positive_score long")
        found = _scan(blocks, anchors, positives, negatives, _find_negatives).join(F.broadcast(known), ["anchor_id", "slot"])
        found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/found/portion={portion}")
    return spark.read.parquet(f"{folder}/found").drop("portion")
