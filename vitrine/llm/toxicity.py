"""A toxicity classifier that does not hold the mention of a group against a text.

It is a logistic model on the presence of words and word beginnings (insults are inflected,
and other languages than English compound them). Which of them matter is counted on the
labelled texts. While its weights are fitted, every labelled text that names a group of
people is also read with that group swapped for another, and a difference between both
scores is penalised, so the weight moves from the group's name to what is said about it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text_arrays import U64, byte_hash, byte_set, lower_table, mix, row_chunks, text_bytes, word_bounds

#: Terms for groups of people; within a line, one can stand for another in a sentence.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "european", "latino"),
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("deaf", "blind", "disabled"),
    ("immigrant", "refugee", "citizen"),
    ("immigrants", "refugees", "citizens"),
)

_CHUNK = 1 << 20
_LOWER = lower_table()
_WORD_BYTES = byte_set(bytes([*range(48, 58), *range(97, 123), *range(128, 256)]))
_BEGINNINGS = (5, 6, 7, 8)
_TABLE_BITS = 20


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words and word beginnings, and the row of each."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data := _LOWER[data], offsets, _WORD_BYTES)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    spans = byte_hash(data)
    yield rows, (spans(starts, ends) >> U64(32)).astype(np.uint32)
    for length in _BEGINNINGS:
        long = np.flatnonzero(ends - starts > length)
        yield rows[long], (mix(spans(starts[long], starts[long] + length) + U64(length)) >> U64(32)).astype(np.uint32)


@dataclass
class ToxicityModel:
    """``terms`` (hashes, ascending) with their ``weights``, and the ``bias``."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def present(self, texts: pa.Array) -> np.ndarray:
        """Which of the terms each text has."""
        maybe = np.zeros(1 << _TABLE_BITS, bool)
        maybe[self.terms >> np.uint32(32 - _TABLE_BITS)] = True
        found = np.zeros((len(texts), len(self.terms)), bool)
        if len(self.terms):
            for rows, terms in _terms(texts):
                some = np.flatnonzero(maybe[terms >> np.uint32(32 - _TABLE_BITS)])
                at = np.minimum(np.searchsorted(self.terms, terms[some]), len(self.terms) - 1)
                same = self.terms[at] == terms[some]
                found[rows[some[same]], at[same]] = True
        return found

    def scores(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 for each text; a null or empty one gets that of a text without any term."""
        _, offsets = text_bytes(texts)
        sums = [self.present(texts.slice(a, b - a)) @ self.weights for a, b in row_chunks(offsets, _CHUNK)]
        return 1 / (1 + np.exp(-(np.concatenate([np.zeros(0), *sums]) + self.bias)))


def _swapped(text: str | None, pattern: re.Pattern, other: dict[str, str]) -> str | None:
    """The text with each term for a group replaced by the next of its line, or None if it has none."""
    new, n = pattern.subn(lambda m: other[m[0].lower()], text or "")
    return new if n else None


def _fit(x: np.ndarray, y: np.ndarray, differences: np.ndarray, ridge: float, fairness: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of least log loss, with penalties on weights and on counterfactual score changes."""
    weights, bias = np.zeros(x.shape[1], np.float32), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    pace, bias_pace = np.full(x.shape[1], 1e-6, np.float32), 1e-6
    for _ in range(steps):
        off = 1 / (1 + np.exp(-(x @ weights + bias))) - y
        slope = off @ x + ridge * weights + fairness * ((differences @ weights) @ differences)
        pace += slope**2
        weights -= 0.3 * slope / np.sqrt(pace)
        bias_pace += off.sum() ** 2
        bias -= 0.3 * off.sum() / np.sqrt(bias_pace)
    return weights, float(bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    most_rows: int = 20_000,
    most_terms: int = 512,
    ridge: float = 0.03,
    fairness: float = 1.0,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks with 0 or 1.

    At most ``most_rows`` labelled documents are used, chosen by a hash of their ids; ids
    and all columns but the text stay out of the model. The terms are the ``most_terms``
    whose share of toxic texts is least likely by chance. Only marks of presence for these
    terms reach the driver: ``most_rows`` times ``most_terms`` bits.

    Rows without id or label are left out; an id with several labels counts as toxic if one
    of them says so. Without any labelled text the model gives every text the same score.
    """
    spark = docs.sparkSession
    marks = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            toxic = batch.column("toxic").to_numpy()
            for a, b in row_chunks(offsets, _CHUNK):
                pairs = [np.unique((r.astype(U64) << U64(32)) | t) for r, t in _terms(batch.column("text").slice(a, b - a))]
                pairs = np.concatenate(pairs)
                terms, at, n = np.unique(pairs & U64(0xFFFFFFFF), return_inverse=True, return_counts=True)
                bad = np.bincount(at, toxic[a:b][(pairs >> U64(32)).astype(np.int64)], minlength=len(terms))
                yield pa.RecordBatch.from_pydict({"term": terms.astype(np.int64), "n": n.astype(np.int64), "toxic": bad.astype(np.int64)})

    totals = known.agg(F.count("*"), F.sum("toxic")).first()
    rows, toxic = totals[0], totals[1] or 0
    expected = F.col("n") * (toxic / max(1, rows))
    counted = known.mapInArrow(count, "term long, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)
    chosen = counted.where("n >= 4").orderBy(surprise.desc(), "term").limit(most_terms).select("term").toPandas()["term"]
    model = ToxicityModel(np.sort(chosen.to_numpy(np.uint32)), np.zeros(len(chosen)), 0.0)

    other = {a: b for line in identity_terms for a, b in zip(line, line[1:] + line[:1], strict=True)}
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, other)) or '(?!)'})\b", re.IGNORECASE)
    sent = spark.sparkContext.broadcast(model)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, offsets = text_bytes(batch.column("text"))
            for a, b in row_chunks(offsets, _CHUNK):
                texts = batch.column("text").slice(a, b - a)
                swapped = [_swapped(x, pattern, other) for x in texts.to_pylist()]
                own = np.packbits(sent.value.present(texts), axis=1)
                new = np.packbits(sent.value.present(pa.array(swapped, pa.string())), axis=1)
                bits = lambda x, is_there: pa.array([r.tobytes() if k else None for r, k in zip(x, is_there, strict=True)], pa.binary())
                yield pa.RecordBatch.from_pydict(
                    {"toxic": batch.column("toxic").slice(a, b - a), "own": bits(own, [True] * len(own)), "swapped": bits(new, [x is not None for x in swapped])}
                )

    seen = known.mapInArrow(observe, "toxic int, own binary, swapped binary").toPandas()
    unpack = lambda x: np.unpackbits(np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1), axis=1, count=len(model.terms)).astype(np.float32) if len(x) else np.zeros((0, len(model.terms)), np.float32)
    pairs = seen[seen["swapped"].notna()]
    weights, bias = _fit(unpack(seen["own"]), seen["toxic"].to_numpy(np.float32), unpack(pairs["own"]) - unpack(pairs["swapped"]), ridge, fairness)
    return ToxicityModel(model.terms, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row, from 0 to 1; higher is more likely toxic.

    Whole texts are scored. Null and empty ones get the score of a text without any known
    term. Repeated rows are scored each, other columns ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": sent.value.scores(batch.column("text"))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.scores(batch.column("text")) < threshold))

    return docs.mapInArrow(keep, docs.schema)
