"""Nearest neighbours by inner product, with balanced posting lists.

Vectors are dealt to lists around centroids. A vector near a border is put into several
lists, so a query needs few of them. A vector finds its centroids by walking a graph of
neighbouring centroids, and joins those that are not much farther than the nearest one.
How many lists queries have to read depends on the table: it is measured on some of the
queries, whose true neighbours are found by comparing them with every vector. Long lists are cut into parts of even
size, and each query visits every part, so a dense region costs tasks, not memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Vectors in a part of a list.
PART_ROWS = 4096

_HITS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _matrix(column) -> np.ndarray:
    """A list column as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1)


@dataclass
class Centroids:
    """Centroids and, for each, its nearest others, by which they are searched.

    Vectors get one more component that brings them all to the length ``longest``; a query
    has zero there. The nearest vector is then the one with the largest inner product.
    """

    points: np.ndarray
    links: np.ndarray
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, longest: float, rounds: int = 12, degree: int = 16, seed: int = 1) -> Centroids:
        random = np.random.default_rng(seed)
        sample = cls._raised(sample, longest)
        points = sample[random.choice(len(sample), count, replace=False)]
        for _ in range(rounds):
            near = np.concatenate([_squared(sample[k : k + 4096], points).argmin(1) for k in range(0, len(sample), 4096)])
            size = np.bincount(near, minlength=count)
            sums = np.zeros_like(points)
            np.add.at(sums, near, sample)
            points = sums / np.maximum(size, 1)[:, None]
            # An empty list starts anew within the largest ones, which evens out their sizes.
            empty = np.flatnonzero(size == 0)
            crowded = np.flatnonzero(np.isin(near, np.argsort(-size)[: len(empty) + 1]))
            points[empty] = sample[random.choice(crowded, len(empty))]
        links = np.argsort(_squared(points, points), axis=1, kind="stable")[:, 1 : degree + 1]
        # A few far links, so that the walk gets from any region to any other.
        far = random.integers(0, count, (count, 4))
        return cls(points, np.concatenate((links, far), axis=1), longest)

    @staticmethod
    def _raised(vectors: np.ndarray, longest: float) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        return np.column_stack((vectors, rest))

    def join(self, vectors: np.ndarray, most: int, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Row and list of every vector with up to ``most`` lists, none farther than ``ratio`` times the nearest."""
        vectors = self._raised(vectors, self.longest)
        rows, lists = [np.zeros(0, int)], [np.zeros(0, int)]
        for k in range(0, len(vectors), 1024):
            near, distance = self._walk(vectors[k : k + 1024], max(2 * most, 16))
            good = distance[:, :most] <= ratio**2 * np.maximum(distance[:, :1], 1e-12)
            row, place = np.nonzero(good)
            rows.append(row + k)
            lists.append(near[row, place])
        return np.concatenate(rows), np.concatenate(lists)

    def order(self, queries: np.ndarray) -> np.ndarray:
        """All lists for each query, the nearest first."""
        return np.argsort(_squared(queries, self.points[:, :-1]) + self.points[:, -1] ** 2, axis=1, kind="stable")

    def _walk(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search: keep the ``width`` nearest centroids seen, look at the links of the nearest new one."""
        n, count = len(vectors), len(self.points)
        width = min(width, count)
        seen = np.zeros((n, count), bool)
        near = np.tile(np.linspace(0, count - 1, width).astype(int), (n, 1))
        distance = _squared(vectors, self.points[near[0]])
        np.put_along_axis(seen, near, True, 1)
        asked = np.zeros((n, width), bool)
        every = np.arange(n)
        while True:
            waiting = np.where(asked, np.inf, distance)
            best = waiting.argmin(1)
            going = np.isfinite(waiting[every, best])
            if not going.any():
                break
            row = np.flatnonzero(going)
            asked[row, best[row]] = True
            links = self.links[near[row, best[row]]]
            new = ((vectors[row, None] - self.points[links]) ** 2).sum(2)
            new[seen[row[:, None], links]] = np.inf
            seen[row[:, None], links] = True
            all_near, all_distance = np.concatenate((near[row], links), 1), np.concatenate((distance[row], new), 1)
            all_asked = np.concatenate((asked[row], np.zeros(links.shape, bool)), 1) | np.isinf(all_distance)
            by = np.argsort(all_distance, axis=1, kind="stable")[:, :width]
            near[row], distance[row] = np.take_along_axis(all_near, by, 1), np.take_along_axis(all_distance, by, 1)
            asked[row] = np.take_along_axis(all_asked, by, 1)
        by = np.argsort(distance, axis=1, kind="stable")
        return np.take_along_axis(near, by, 1), np.take_along_axis(distance, by, 1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that can be compared, one for each id."""
    known = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    number = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')"
    known = known.where(f"forall(embedding, x -> {number}) AND exists(embedding, x -> x <> 0)")
    return known.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _lists_to_read(
    index: Broadcast[Centroids], sample: np.ndarray, vectors: DataFrame, queries: DataFrame, neighbours: int, recall: float, trials: int, copies: int, copy_ratio: float
) -> int:
    """In how many lists ``trials`` of the queries find the share ``recall`` of their true neighbours."""
    asking = queries.orderBy(F.xxhash64("vec_id")).limit(trials).select("vec_id", "embedding").toArrow()
    if not asking.num_rows:
        return 0
    wanted = _matrix(asking["embedding"])
    # No neighbour scores less than the last one within the sample, where the query itself may be one more.
    last = min(neighbours + 1, len(sample))
    enough = np.partition(wanted @ sample.T, -last, axis=1)[:, -last] if last > neighbours else np.full(len(wanted), -np.inf)
    place = np.argsort(index.value.order(wanted), axis=1).astype(np.int32)
    sent = vectors.sparkSession.sparkContext.broadcast((asking["vec_id"].to_numpy(), wanted, enough - 1e-9 * np.abs(enough), place))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted, enough, place = sent.value
        for batch in batches:
            if not batch.num_rows:
                continue
            # Equal vectors are in the same lists, so they are counted together.
            points, group, size = np.unique(_matrix(batch.column("embedding")), axis=0, return_inverse=True, return_counts=True)
            size = np.tile(size, (len(ids), 1))
            query, own = np.nonzero(ids[:, None] == batch.column("vec_id").to_numpy())
            size[query, group.ravel()[own]] -= 1
            score = wanted @ points.T
            query, found = np.nonzero((score >= enough[:, None]) & (size > 0))
            near, at = np.unique(found, return_inverse=True)
            row, lists = index.value.join(points[near], copies, copy_ratio)
            starts = np.searchsorted(row, np.arange(len(near) + 1))
            needed = [place[q, lists[starts[v] : starts[v + 1]]].min() + 1 for q, v in zip(query, at.ravel(), strict=True)]
            yield pa.RecordBatch.from_pydict(
                {"query": pa.array(query, pa.int64()), "score": score[query, found], "size": pa.array(size[query, found], pa.int64()), "needed": pa.array(needed, pa.int32())}
            )

    hits = vectors.mapInArrow(compare, "query long, score double, size long, needed int")
    before = F.sum("size").over(Window.partitionBy("query").orderBy(F.desc("score"), "needed").rowsBetween(Window.unboundedPreceding, -1))
    true = hits.withColumn("size", F.least("size", neighbours - F.coalesce(before, F.lit(0)))).where("size > 0")
    true = true.groupBy("needed").agg(F.sum("size").alias("size")).toPandas().sort_values("needed")
    found = true["size"].cumsum().to_numpy()
    return int(true["needed"].iloc[np.searchsorted(found, recall * found[-1])]) if len(found) else 0


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    neighbours: int = 20,
    list_rows: int = 256,
    most_sample: int = 50_000,
    copies: int = 4,
    copy_ratio: float = 1.1,
    lists: int = 48,
    recall: float = 0.95,
    trials: int = 256,
) -> DataFrame:
    """The ``neighbours`` vectors with the largest inner product with each query.

    Both tables have ``vec_id`` and ``embedding``, all of one length. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the original vectors in
    double precision; ties go to the smaller id. A vector is no neighbour of a query with
    its own id. Vectors that are null or zero, or hold a null or non-finite component, take
    no part. Of vectors that share an id the smallest counts. Empty tables give an empty result.

    Centroids are fitted on ``most_sample`` vectors chosen by a hash of their ids; every
    vector is put into a list. There is a centroid for every ``list_rows`` vectors, but for
    no fewer than four of the sample. A vector joins up to ``copies`` lists. A query reads
    ``lists``, or as many more as ``trials`` of the queries need to find the share ``recall``
    of their true neighbours, so that share holds however large the table is.
    """
    spark = vectors.sparkSession
    vectors, queries = usable(vectors), usable(queries)
    length = F.expr("sqrt(aggregate(embedding, double(0), (s, x) -> s + double(x) * double(x)))")
    count, longest = vectors.agg(F.count("*"), F.max(length)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(most_sample).select("embedding").toArrow()
    sample = _matrix(sample["embedding"])
    number = max(1, min(-(-count // list_rows), len(sample) // 4))
    index = spark.sparkContext.broadcast(Centroids.fit(sample, number, longest))
    if lists < number:
        lists = max(lists, _lists_to_read(index, sample, vectors, queries, neighbours, recall, trials, copies, copy_ratio))

    def to_join(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return index.value.join(rows, copies, copy_ratio)

    def to_read(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = np.concatenate([index.value.order(rows[k : k + 256])[:, :lists] for k in range(0, len(rows), 256)])
        return np.repeat(np.arange(len(rows)), near.shape[1]), near.ravel()

    def listed(frame: DataFrame, find: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    rows, found = find(_matrix(batch.column("embedding")))
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, pa.array(found, pa.int32())], names=["vec_id", "embedding", "list"])

        return frame.mapInArrow(deal, T.StructType([*frame.schema.fields, T.StructField("list", T.IntegerType())]))

    entries = listed(vectors, to_join)
    parts = entries.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    entries = entries.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    asked = listed(queries, to_read).join(parts, "list")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def compare(own: pa.Table, those: pa.Table) -> pa.Table:
        if not own.num_rows or not those.num_rows:
            return _HITS.empty_table()
        those = those.sort_by("vec_id")  # so that ties stay in the order of ids
        ids, all_vectors = those["vec_id"].to_numpy(), _matrix(those["embedding"])
        asking, all_queries = own["vec_id"].to_numpy(), _matrix(own["embedding"])
        found = []
        for k in range(0, len(asking), 256):
            # einsum adds up every pair in the same order, so equal vectors have equal scores.
            score = np.einsum("qd,vd->qv", all_queries[k : k + 256], all_vectors)
            score[asking[k : k + 256, None] == ids] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, :neighbours]
            row = np.repeat(np.arange(len(score)), best.shape[1])
            found.append((asking[k + row], ids[best.ravel()], score[row, best.ravel()]))
        query, vector, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table([x[np.isfinite(score)] for x in (query, vector, score)], schema=_HITS)

    hits = asked.groupBy("list", "part").cogroup(entries.groupBy("list", "part")).applyInArrow(compare, "query_id long, vec_id long, score double")
    # At most ``neighbours`` hits for each list part that a query reads.
    once = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
