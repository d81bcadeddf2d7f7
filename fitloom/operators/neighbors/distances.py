"""Exact nearest-neighbour search between the bounded-size query and corpus matrices of one tile."""

from __future__ import annotations

import numpy as np

from fitloom.operators.neighbors.boxes import KDTree
from fitloom.operators.neighbors.products import DotProductDistances

# Up to this width a k-d tree can prune most rows. In higher dimensions nearly every node could contain a
# nearer row, and large matrix products are faster.
MAX_PRUNED_WIDTH = 8


def nearest_rows(
    queries: np.ndarray, corpus: np.ndarray, k: int, decimals: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each query's ``k`` nearest corpus rows, nearest first.

    Ties are broken by lowest row index. If ``decimals`` is set, squared distances are rounded before comparison.
    """
    k = min(k, len(corpus))
    indices = np.empty((len(queries), k), np.intp)
    sq_dists = np.empty((len(queries), k))
    if indices.size == 0:
        return indices, sq_dists
    eligible_idx = _limit_duplicates(corpus, k)
    tolerance = rounding_tolerance(decimals)
    if corpus.shape[1] <= MAX_PRUNED_WIDTH:
        candidates = KDTree(corpus[eligible_idx], k).shortlists(queries, tolerance)
    else:
        candidates = DotProductDistances(queries, corpus[eligible_idx]).shortlists(
            k, tolerance
        )
    for query_idx, corpus_idx, exact_sq_dists in candidates:
        ranking_sq_dists = (
            exact_sq_dists if decimals is None else exact_sq_dists.round(decimals)
        )
        starts = np.flatnonzero(np.diff(query_idx, prepend=-1))
        top_k = np.lexsort((corpus_idx, ranking_sq_dists, query_idx))[
            starts[:, None] + np.arange(k)
        ]
        indices[query_idx[starts]], sq_dists[query_idx[starts]] = (
            eligible_idx[corpus_idx[top_k]],
            ranking_sq_dists[top_k],
        )
    return indices, sq_dists


def rounding_tolerance(decimals: int | None) -> float:
    """Return the maximum difference between two squared distances that can still tie after rounding."""
    return 0.0 if decimals is None else 10.0**-decimals


def _limit_duplicates(corpus: np.ndarray, k: int) -> np.ndarray:
    """Return the row indices of each vector's first ``k`` occurrences. Later ones can never rank in the top ``k``."""
    keys = np.ascontiguousarray(corpus).view(f"V{corpus[0].nbytes}").ravel()
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    return np.delete(
        np.arange(len(corpus)), order[k:][sorted_keys[k:] == sorted_keys[:-k]]
    )
