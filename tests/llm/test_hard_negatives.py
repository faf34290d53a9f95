"""The vertical scan against comparing everything with everything, on made-up vectors."""

import numpy as np
import pytest

from vitrine.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, vector array<long>, is_anchor boolean, rank int, anchor_id long"


def brute_force(rows, positives, negatives, window):
    rows = [r for r in rows if None not in r[:3] and None not in r[2]]
    found = set()
    for anchor in {r[0]: r for r in sorted(rows, reverse=True) if r[3]}.values():
        score = lambda r, a=anchor[2]: sum(x * y for x, y in zip(a, r[2], strict=False))
        others = sorted(((-score(r), r[0], r[1]) for r in rows if r[0] != anchor[0]))
        for down, positive, _ in [x for x in others if x[2] == anchor[1]][:positives]:
            fits = [x for x in others if x[2] != anchor[1] and window[0] * -down <= 100 * -x[0] <= window[1] * -down]
            found |= {(anchor[0], positive, k, x[1], -down, -x[0]) for k, x in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize(("block_rows", "portion"), [(mining.BLOCK_ROWS, mining.ANCHORS), (50, 7)])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows, portion):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(mining, "ANCHORS", portion)
    random = np.random.default_rng(5)
    vectors = random.integers(-60, 60, (600, 21)) + 20 * random.integers(-2, 3, (5, 21))[random.integers(0, 5, 600)]
    vectors[100:160] = vectors[100]  # ties
    rows = [(k, int(random.integers(0, 4)), v.tolist(), k % 25 == 0) for k, v in enumerate(vectors)]
    rows += [(700, None, [1] * 21, True), (701, 1, None, True), (702, 1, [None] * 21, True), (None, 1, [1] * 21, True), (703, 1, [], True), (704, 2, [90] * 4, True), (705, 9, [5] * 21, True)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA).repartition(3)
    for window in ((30, 90), (50, 100)):
        found = mining.hard_negatives(table, 3, 4, window)
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        got = [tuple(r) for r in found.collect()]
        assert len(got) == len(set(got))
        assert set(got) == brute_force(rows, 3, 4, window)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, [3, 4], True), (1, 0, [3, 4], True), (2, 0, [3, 4], False), (2, 0, [3, 4], False), (3, 1, [1, 4], False)]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)
    assert sorted(tuple(r) for r in mining.hard_negatives(table).collect()) == [(1, 2, 1, 3, 25, 19)] * 2
    assert mining.hard_negatives(table.limit(0)).count() == 0
    assert mining.hard_negatives(table.where("NOT is_anchor")).count() == 0
