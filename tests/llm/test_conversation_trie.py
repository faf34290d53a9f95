"""The tree of beginnings against one built turn by turn, on made-up chats."""

import hashlib
import re

import numpy as np
import pytest

from vitrine.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(chats):
    """``chats`` maps ids to lists of turns."""
    nodes = {tuple(turns[:d]) for turns in chats.values() for d in range(len(turns) + 1)}
    members = {n: sorted(c for c, turns in chats.items() if tuple(turns[: len(n)]) == n) for n in nodes}
    found = []
    for node, ids in members.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in ids if len(chats[c]) == len(node))
        found.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("piece", [trie.PIECE_IDS, 3])
def test_tree_equals_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(trie, "PIECE_IDS", piece)
    random = np.random.default_rng(8)
    texts = ["", "yes", "no  thanks", "é x\ttwo", "one two three four"]
    chats = {c: [(["user", "bot", ""][random.integers(0, 3)], texts[random.integers(0, 5)]) for _ in range(random.integers(0, 5))] for c in range(-5, 60)}
    chats |= {100 + c: [("user", "hello there"), ("bot", "hello")] for c in range(30)}
    chats[200] = [("user", f"turn {k}") for k in range(300)]
    rows = [(c, None if d == 0 and c % 2 else d, role or None, text or None, "k", 1) for c, turns in chats.items() for d, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody", "k", 1)], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in chats] + [(None,), (3,)], "conv_id long")
    found = trie.conversation_trie(turns, ids)
    assert found.columns == COLUMNS
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(chats)


def test_repeated_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a b", "k", 1)] * 2 + [(2, 0, "user", "a b", "k", 1)], SCHEMA)
    found = sorted(trie.conversation_trie(turns).drop("ends_sha256").collect())
    assert [tuple(r) for r in found] == [(1, 0, None, 2, 1, 1, 2), (1, 1, 1, 2, 1, 1, 2), (1, 2, 1, 1, 0, 1, 0)]
    assert trie.conversation_trie(turns.limit(0)).count() == 0
    only = trie.conversation_trie(turns.limit(0), turns.select("conv_id")).drop("ends_sha256").collect()
    assert [tuple(r) for r in only] == [(1, 0, None, 2, 0, 1, 0)]
