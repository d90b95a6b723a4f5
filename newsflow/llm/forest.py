"""Links between blocks of rows, reduced to what keeps their components."""

from __future__ import annotations

import numpy as np


def square(linked: np.ndarray) -> np.ndarray:
    """One symmetric matrix over the rows and the columns of ``linked``."""
    n, m = linked.shape
    whole = np.zeros((n + m, n + m), bool)
    whole[:n, n:], whole[n:, :n] = linked, linked.T
    return whole


def spanning_edges(linked: np.ndarray, ids: np.ndarray) -> list[tuple[int, int]]:
    """Edges, fewer than rows, that connect the same rows as a symmetric matrix."""
    edges, new = [], np.ones(len(ids), bool)
    for root in range(len(ids)):
        if new[root]:
            new[root], ahead = False, [root]
            while ahead:
                reached = np.flatnonzero(linked[ahead.pop()] & new)
                new[reached] = False
                ahead += reached.tolist()
                edges += [(int(ids[root]), int(ids[m])) for m in reached]
    return edges
