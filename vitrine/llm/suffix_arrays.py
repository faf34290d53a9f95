"""Suffix arrays in numpy: Larsson-Sadakane refinement and Kasai's common prefixes."""

from __future__ import annotations

import numpy as np

U64 = np.uint64


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``symbols`` in the order of the text from there on.

    Suffixes are first sorted by as many symbols as fit into 64 bits. Each further
    round sorts only the groups that are still tied, by the group of the suffix that
    starts where the known prefix ends, which doubles the sorted length. It stops when
    all ties are broken or ``depth`` symbols are sorted; later ties stay in place order.
    """
    n = len(symbols)
    bits = max(1, int(symbols.max(initial=0) + 1).bit_length())
    known = max(1, 64 // bits)
    key = np.zeros(n, U64)
    for k in range(known):  # the end of the text sorts first: symbols count from 1
        key <<= U64(bits)
        key[: max(0, n - k)] |= symbols[k:].astype(U64) + U64(1)
    order = np.argsort(key, kind="stable")
    tied, group = _regroup(key[order], np.arange(n))
    rank = np.empty(n, np.int64)
    rank[order] = group
    while known < depth and len(tied):
        at = order[tied]
        after = at + known
        key = (rank[at].astype(U64) << U64(32)) | np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0).astype(U64)
        by = np.argsort(key, kind="stable")
        order[tied] = at[by]
        still, group = _regroup(key[by], tied)
        rank[order[tied]] = group
        tied = still
        known *= 2
    return order


def _regroup(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted ``keys`` at ``places`` of the suffix array: the places still tied, and each one's group."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(keys)))
    return places[np.repeat(size > 1, size)], np.repeat(places[first], size)


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix in ``order``, the bytes it shares with the one before it, up to ``limit``.

    ``order`` may hold a part of all suffixes. Kasai's rule: if the suffix at p follows
    that at q, and the one at p + 1 follows that at q + 1, the second pair shares one
    byte less than the first. So bytes are compared only where a chain of such pairs
    begins, for all chains at once, and the rest of each chain counts down from there.
    """
    n = len(data)
    before = np.full(n + 1, -2, np.int64)
    before[order[1:]] = order[:-1]
    places = np.flatnonzero(before >= 0)
    chained = np.zeros(len(places), bool)
    chained[1:] = (np.diff(places) == 1) & (np.diff(before[places]) == 1)
    heads = np.flatnonzero(~chained)
    run = np.diff(np.append(heads, len(places)))
    since = np.arange(len(places)) - np.repeat(heads, run)
    # Chains are cut every ``limit`` places, so no comparison is longer than twice that.
    heads = np.flatnonzero(since % limit == 0)
    run = np.diff(np.append(heads, len(places)))
    length = _matching(data, places[heads], before[places[heads]], 2 * limit)
    shared = np.zeros(n, np.int64)
    shared[places] = np.clip(np.repeat(length, run) - since % limit, 0, limit)
    return shared[order]


def _matching(data: np.ndarray, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes are the same from ``a`` and from ``b`` on, up to ``limit``."""
    n, step = len(data), 8
    padded = np.concatenate((data, np.zeros(step, np.uint8)))
    eight = np.lib.stride_tricks.sliding_window_view(padded, step)
    length = np.zeros(len(a), np.int64)
    active = np.arange(len(a))
    while len(active):
        at_a, at_b = a[active] + length[active], b[active] + length[active]
        room = n - np.maximum(at_a, at_b)
        same = eight[np.minimum(at_a, n)] == eight[np.minimum(at_b, n)]
        equal = np.minimum(np.where(same.all(axis=1), step, same.argmin(axis=1)), room)
        length[active] += equal
        active = active[(equal == step) & (length[active] < limit)]
    return np.minimum(length, limit)
