"""Low-dimensional vector sketches that prune most pairs at a tenth of the cost of computing exact distances."""

from __future__ import annotations

import numpy as np

from fitloom.operators.matrices import chunk_slices

DIRECTIONS = 78
SAMPLED_ROWS = 1024
FITTING_PASSES = 3
# Safety margins for float32, so that borderline pairs get an exact distance instead of being pruned.
RELATIVE_SLACK = 1e-4
LEAST_SQUARE = 1e-30
GREATEST_SQUARE = 1e30


class Sketcher:
    """Projects vectors onto the principal directions of a sample and appends the residual norm.

    The distance between two sketches is a lower bound on the true distance for any basis. A better one prunes more.
    """

    def __init__(self, vectors: np.ndarray):
        sample = vectors[:: 1 + len(vectors) // SAMPLED_ROWS].astype(np.float64)
        self._origin = sample.mean(axis=0)
        sample -= self._origin
        self._basis = np.random.default_rng(0).normal(
            size=(sample.shape[1], min(DIRECTIONS, sample.shape[1]))
        )
        for _ in range(FITTING_PASSES):
            self._basis = np.linalg.qr(sample.T @ (sample @ self._basis))[0]

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Return each sketch followed by a slight underestimate of its squared norm, or NaN if that could overflow."""
        sketches = np.empty((len(vectors), self._basis.shape[1] + 2), np.float32)
        for chunk in chunk_slices(*vectors.shape):
            points = vectors[chunk].astype(np.float64)
            points -= self._origin
            projected = points @ self._basis
            sq_norms = np.vecdot(points, points)
            residual_norms = np.sqrt(
                np.maximum(sq_norms - np.vecdot(projected, projected), 0)
            )
            chunk_sketches = np.column_stack(
                [projected, residual_norms, sq_norms * (1 - RELATIVE_SLACK)]
            )
            sketches[chunk] = np.where(
                sq_norms[:, None] <= GREATEST_SQUARE, chunk_sketches, np.nan
            )
        return sketches


def pruning_mask(
    queries: np.ndarray, corpus: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Given two sketch matrices, flag the pairs whose squared distance is guaranteed to exceed the query's limit."""
    factors = -2 * queries
    factors[:, -1] = 1
    cutoffs = (
        np.where(
            limits <= GREATEST_SQUARE,
            limits * (1 + RELATIVE_SLACK) + LEAST_SQUARE,
            np.inf,
        )
        - queries[:, -1]
    )
    return factors @ corpus.T > cutoffs.astype(np.float32)[:, None]
