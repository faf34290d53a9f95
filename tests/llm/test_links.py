"""Linking similar sets and connecting links, against plain Python."""

import time

import numpy as np
import pytest

from vitrine.llm.components import spanning_links
from vitrine.llm.near_duplicates import link_sets
from vitrine.operators.components import connected_components


def roots(pairs):
    """The smallest id that each id is connected with, by merging groups one pair at a time."""
    group = {x: {x} for pair in pairs for x in pair}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for x in group[b]:
                group[x] = group[a]
    return {x: min(own) for x, own in group.items()}


def chains(random):
    """Pairs of ids: a long way in mixed order, one in ascending order, a star, loops and random links."""
    way = random.permutation(150) + 1000
    pairs = [*zip(way, way[1:], strict=False), *((k, k + 1) for k in range(200, 290)), *((400, k) for k in range(401, 450)), (7, 7)]
    return [(int(a), int(b)) for a, b in [*pairs, *random.integers(0, 180, (100, 2))]]


def test_connected_components(spark):
    pairs = chains(np.random.default_rng(1))
    found = {r.id: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == roots(pairs)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_spanning_links():
    for seed in range(30):
        pairs = chains(np.random.default_rng(seed))
        assert dict(spanning_links(np.array(pairs)).tolist()) == {a: b for a, b in roots(pairs).items() if a != b}
    assert len(spanning_links(np.zeros((0, 2), np.int64))) == 0


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_similar_sets_are_linked(percent):
    for seed in range(60):
        random = np.random.default_rng(seed)
        sets = [set(random.choice(30, random.integers(1, 25), replace=False).tolist()) for _ in range(40)]
        sets += [own ^ set(random.integers(0, 30, 2).tolist()) or {1} for own in sets[:30]]
        rows, values = np.array([(k, x) for k, own in enumerate(sets) for x in sorted(own)]).T
        part = link_sets(rows, values.astype(np.uint64), len(sets), percent)
        pairs = [(a, b) for a in range(len(sets)) for b in range(a, len(sets)) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = roots(pairs)
        assert len(set(zip(part.tolist(), (want[k] for k in range(len(sets))), strict=True))) == len(set(part.tolist())) == len(set(want.values()))


def test_texts_from_one_template_are_compared_quickly():
    took = []
    for n in (2000, 4000):
        values = np.concatenate([np.append(np.arange(195), 1000 + 105 * k + np.arange(105)) for k in range(n)])
        start = time.process_time()
        assert len(set(link_sets(np.repeat(np.arange(n), 300), values.astype(np.uint64), n, 75))) == n
        took.append(time.process_time() - start)
    assert took[1] < 4 * took[0] + 1
