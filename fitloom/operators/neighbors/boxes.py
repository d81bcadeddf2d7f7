"""A k-d tree over one tile's low-dimensional vectors, so that each query is compared only with nearby rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fitloom.operators.matrices import chunk_slices

ROWS_PER_BOX = 64
QUERIES_PER_CHUNK = 256
MAX_VISITS = 1 << 16  # Maximum (query, node) pairs held in memory at once.


class KDTree:
    """A k-d tree that recursively halves the corpus along its widest dimension (Friedman, Bentley and Finkel, 1977)."""

    def __init__(self, corpus: np.ndarray, k: int):
        self._k = k
        self._levels = []
        order = np.arange(len(corpus))
        depth = max(1, len(corpus) // max(2 * k, ROWS_PER_BOX)).bit_length()
        for level in range(depth):
            points, offsets = (
                corpus[order].astype(np.float64),
                np.arange(2**level + 1) * len(corpus) // 2**level,
            )
            mins, maxes = (
                ufunc.reduceat(points, offsets[:-1])
                for ufunc in (np.minimum, np.maximum)
            )
            self._levels.append((mins, maxes))
            if level < depth - 1:
                nodes = np.arange(2**level).repeat(np.diff(offsets))
                order = order[
                    np.lexsort(
                        (
                            points[
                                np.arange(len(nodes)),
                                (maxes - mins).argmax(axis=1)[nodes],
                            ],
                            nodes,
                        )
                    )
                ]
        positions = offsets[:-1, None] + np.arange(np.diff(offsets).max())
        self._members = order.take(positions, mode="clip")
        # Indexed by (dimension, leaf, member). Leaves that are one row short are padded with NaN.
        self._values = np.where(
            positions < offsets[1:, None],
            points.T.take(positions, axis=1, mode="clip"),
            np.nan,
        )

    def shortlists(
        self, queries: np.ndarray, tolerance: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate pairs (query indices, corpus indices, squared distances) covering each query's ``k`` nearest.

        A query's own leaf gives an upper bound on its k-th squared distance. Nodes beyond that bound plus
        ``tolerance`` are pruned.
        """
        pending = [
            np.arange(len(queries))[rows]
            for rows in chunk_slices(len(queries), 1, QUERIES_PER_CHUNK)
        ]
        while pending:
            chunk = pending.pop()
            points = queries[chunk].astype(np.float64)
            bounds = (self._kth_in_own_box(points) + tolerance) * (1 + 1e-9)
            query_idx = np.arange(len(chunk))
            nodes = np.zeros(len(chunk), np.intp)
            for level in self._levels[1:]:
                query_idx = query_idx.repeat(2)
                nodes = (2 * nodes[:, None] + [0, 1]).ravel()
                within_bound = (
                    _gaps(points.take(query_idx, axis=0), level, nodes)
                    <= bounds[query_idx]
                )
                query_idx = query_idx[within_bound]
                nodes = nodes[within_bound]
                if len(query_idx) > MAX_VISITS and len(chunk) > 1:
                    pending += np.array_split(chunk, 2)
                    break
            else:
                sq_dists = self._to_members(points[query_idx], nodes)
                pair_idx, member_idx = np.nonzero(sq_dists <= bounds[query_idx, None])
                yield chunk[query_idx[pair_idx]], self._members[
                    nodes[pair_idx], member_idx
                ], sq_dists[pair_idx, member_idx]

    def _kth_in_own_box(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.intp)
        for level in self._levels[1:]:
            nodes = 2 * nodes + (
                _gaps(points, level, 2 * nodes + 1) < _gaps(points, level, 2 * nodes)
            )
        return np.sort(self._to_members(points, nodes), axis=1)[:, self._k - 1]

    def _to_members(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the squared distances from each point to the rows in its corresponding leaf."""
        return sum(
            (values[leaves] - coords[:, None]) ** 2
            for values, coords in zip(self._values, points.T, strict=True)
        )


def _gaps(
    points: np.ndarray, level: tuple[np.ndarray, np.ndarray], nodes: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to the bounding box of its corresponding node."""
    diffs = points - np.minimum(
        np.maximum(points, level[0].take(nodes, axis=0)), level[1].take(nodes, axis=0)
    )
    return np.einsum("ij,ij->i", diffs, diffs)
