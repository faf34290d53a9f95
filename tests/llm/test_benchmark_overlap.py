"""Benchmark passages in documents, against a plain comparison of all windows. All texts are made up."""

import re
import time

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm.benchmark_overlap import Windows, _word_hashes, benchmark_overlap, without_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(docs, items, window):
    windows = {}
    for item, text in items:
        own = plain_words(text)
        for k in range(max(len(own) - window + 1, min(len(own), 1))):
            windows.setdefault(tuple(own[k : k + window]), set()).add(str(item) if item is not None else "")
    report = []
    for doc_id, text in docs:
        own, hit, found = plain_words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        report.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(report)


@pytest.mark.parametrize("vocabulary,window,part_bytes", [(3, 4, 1 << 20), (12, 3, 1 << 20), (3, 4, 300), (2, 10, 1 << 20)])
def test_equals_plain_comparison(spark, vocabulary, window, part_bytes):
    random = np.random.default_rng(vocabulary)
    text = lambda most: "".join(("aé", "B", "c9", "D-", "ü,", "f.", "g", "H", "i", "j", "k", "l")[x] + " " for x in random.integers(0, vocabulary, random.integers(0, most)))
    docs = [(k, text(60)) for k in range(60)] + [(60, None), (61, ""), (62, "... --"), (63, "b " * 500)]
    items = [(k % 25, text(16)) for k in range(30)] + [(40, None), (None, "b C9 unknown"), (41, "-"), (42, "zz"), (43, "b")][: 4 if window == 4 else 5]
    docs_df, items_df = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    expected = plain_overlap(docs, items, window)
    rows = benchmark_overlap(docs_df, items_df, window, part_bytes).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.items) for r in rows) == expected
    assert all(sum(s.n_words for s in r.spans) == r.n_hit and r.contaminated == (r.n_hit > 0) for r in rows)
    clean = without_benchmark_text(docs_df, items_df, window, part_bytes)
    assert sorted(r.doc_id for r in clean.collect()) == [d for d, _, n, _ in expected if not n]


def test_time_hardly_depends_on_the_benchmark():
    random = np.random.default_rng(5)
    text = lambda n: " ".join(f"w{x}" for x in random.integers(0, 30000, n))
    words, first = _word_hashes(pa.array([text(2000) for _ in range(80)]))

    def seconds(items):
        windows = Windows([str(k) for k in range(items)], [text(100) for _ in range(items)], 10)
        begin = time.process_time()
        windows.find(words, first)
        return time.process_time() - begin

    assert seconds(8000) < 10 * seconds(80) + 0.5
