"""Fingerprints against their definition in plain Python, on small made-up texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitrine.llm import fingerprints as prints

TEXTS = [None, "", " \t\n", "one", "One  one\ttwo", "two one one", "é" * 3000, " ".join(f"w{k % 700}" for k in range(30000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "same", b"x") for k, t in enumerate(TEXTS)] + [(3, "one", "same", b"x"), (None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, note string, counts binary")


def test_fingerprints_follow_words(docs):
    weights = prints.word_weights(docs)
    made = prints.add_fingerprints(docs, {"text": "a", "note": "b"}, weights).withColumn("like", prints.likeness("a", "b"))
    assert made.columns == ["doc_id", "a", "b", "counts", "like"]
    rows = made.collect()
    by_id = {r.doc_id: bytes(r.a) for r in rows}
    assert by_id[0] == by_id[1] == by_id[2] == by_id[None] == bytes(32)
    assert by_id[4] == by_id[5] != by_id[7]
    for row in rows:
        differ = sum((x ^ y).bit_count() for x, y in zip(row.a, row.b, strict=True))
        assert row.like == pytest.approx(1 - differ / 256)


def test_common_words_weigh_less(spark):
    docs = spark.createDataFrame([(f"the word{k}",) for k in range(200)], "text string").repartition(5)
    weights = prints.word_weights(docs)
    _, words, _ = prints.distinct_words(pa.array(["the", "word7"]))
    common, rare = weights[prints._bins(words)]
    assert rare > 20 * common
    assert prints.word_weights(docs.limit(0)).shape == weights.shape


@pytest.mark.parametrize("task_entries", [prints.TASK_ENTRIES, 320])
def test_near_fingerprints_are_all_found(spark, monkeypatch, task_entries):
    monkeypatch.setattr(prints, "TASK_ENTRIES", task_entries)  # the smaller one cuts full entries into parts
    random = np.random.default_rng(3)
    base = random.integers(0, 256, (6, 32), dtype=np.uint8)
    made = []
    for k in range(400):
        bits = np.unpackbits(base[k % 6 if k % 3 else 0])
        bits[random.choice(256, random.integers(0, 9), replace=False)] ^= 1
        made.append(np.packbits(bits).tobytes())
    made += made[:50]
    rows = [(x, None if k % 7 else True) for k, x in enumerate(made)] + [(None, True)]
    table = spark.createDataFrame(rows, "fingerprint binary, asked boolean")
    values = np.frombuffer(b"".join(made), np.uint8).reshape(-1, 32)
    for radius in (0, 3, 7):
        found = {bytes(r.fingerprint): r.n_near for r in prints.count_near(table, radius).collect()}
        want = {made[k]: int((np.bitwise_count(values ^ values[k]).sum(1) <= radius).sum()) for k in range(0, len(made), 7)}
        assert found == want
    assert prints.count_near(table.where(F.lit(False))).count() == 0
    with pytest.raises(ValueError):
        prints.count_near(table, 8)
