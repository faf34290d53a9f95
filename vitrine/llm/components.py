"""Thinning out links within a task before their components are searched."""

from __future__ import annotations

import numpy as np


def spanning_links(links: np.ndarray) -> np.ndarray:
    """One link for each id, to the smallest id that ``links`` (pairs) connect it with; none for that one."""
    ids, ends = np.unique(links, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        for end in (root[a], root[b]):  # the larger root gets the smaller one above it
            np.minimum.at(root, end, least)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    return np.stack((ids[moved], ids[root[moved]]), axis=1)
