"""Distances between one tile's high-dimensional vectors, computed by matrix multiplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from fitloom.operators.matrices import BLOCK_VALUES, chunk_slices

FLOAT32_EXACT_LIMIT = 1 << 24
FLOAT64_EXACT_LIMIT = 1 << 50
MAX_PRODUCTS = 1 << 21  # Maximum dot products held in memory at once.

CandidatePairs = tuple[
    np.ndarray, np.ndarray, np.ndarray
]  # Sorted query indices, corpus indices, squared distances.


class DotProductDistances:
    """Distances between centred queries and corpus rows, computed as |q - c|^2 = |q|^2 + |c|^2 - 2 q.c.

    Small integers such as pixels give exact products even in single precision. For other values the products are only
    used to prune pairs, and the remaining distances are recomputed from element-wise differences. Set ``exact_float32``
    if both inputs satisfy :func:`has_exact_float32_products`; this skips centring and so preserves sparsity.
    """

    def __init__(
        self, queries: np.ndarray, corpus: np.ndarray, exact_float32: bool = False
    ):
        if exact_float32:
            origin, max_magnitude = 0, FLOAT32_EXACT_LIMIT
        elif queries.dtype.kind == corpus.dtype.kind == "i":
            low = int(min(queries.min(), corpus.min()))
            high = int(max(queries.max(), corpus.max()))
            origin = (low + high + 1) // 2
            max_magnitude = max(corpus.shape[1] * (origin - low) ** 2, -low, high)
        else:
            origin, max_magnitude = corpus.mean(axis=0, dtype=np.float64), np.inf
        dtype = np.float32 if max_magnitude <= FLOAT32_EXACT_LIMIT else np.float64
        self._is_exact = max_magnitude <= FLOAT64_EXACT_LIMIT
        self._given = (queries, corpus)
        self._queries, self._corpus = (
            np.subtract(matrix, origin, dtype=dtype) for matrix in self._given
        )
        self._query_squares, self._corpus_squares = _squared_norms(
            self._queries
        ).astype(np.float64), _squared_norms(self._corpus)
        error_factor = 4 if self._is_exact else 4 * (corpus.shape[1] + 4)
        self._slack = (
            error_factor
            * float(np.finfo(dtype).eps)
            * (self._query_squares + self._corpus_squares.max())
        )

    def distances(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield query slices with their Euclidean distances to every corpus row. Identical vectors give exactly 0."""
        corpus_t = np.ascontiguousarray(self._corpus.T)
        corpus_sq_norms = self._corpus_squares.astype(np.float64)

        def compute_cross_terms(queries: np.ndarray) -> np.ndarray:
            """Compute -2 q.c, skipping dimensions that are zero in all of these queries."""
            is_nonzero = queries.any(axis=0)
            return (-2 * queries.compress(is_nonzero, axis=1)) @ (
                corpus_t if is_nonzero.all() else corpus_t[is_nonzero]
            )

        for rows, cross_terms in self._runs(compute_cross_terms, BLOCK_VALUES // 2):
            sq_dists = cross_terms.astype(np.float64)
            sq_dists += corpus_sq_norms
            sq_dists += self._query_squares[rows, None]
            if not self._is_exact:
                query_idx, corpus_idx = _indices_within_limits(
                    sq_dists, 1e9 * self._slack[rows]
                )
                sq_dists[query_idx, corpus_idx] = pair_squared_distances(
                    *self._given, rows.start + query_idx, corpus_idx
                )
            yield rows, np.sqrt(sq_dists, out=sq_dists)

    def shortlists(self, k: int, tolerance: float) -> Iterator[CandidatePairs]:
        """Yield candidate pairs covering each query's ``k`` nearest rows.

        All rows within ``tolerance`` of a query's k-th squared distance are also included.
        """
        half_sq_norms = self._corpus_squares / 2
        for rows, dots in self._runs(
            lambda queries: queries @ self._corpus.T, 2 * BLOCK_VALUES
        ):
            scores = half_sq_norms - dots
            query_idx, corpus_idx = _indices_within_limits(
                scores,
                _kth_smallest_upper_bound(scores, k) + self._slack[rows] + tolerance,
            )
            if self._is_exact:
                sq_dists = (
                    self._query_squares[rows][query_idx]
                    + self._corpus_squares[corpus_idx]
                    - 2 * dots[query_idx, corpus_idx]
                )
            else:
                sq_dists = pair_squared_distances(
                    *self._given, rows.start + query_idx, corpus_idx
                )
            yield rows.start + query_idx, corpus_idx, sq_dists

    def _runs(
        self, multiply_fn: Callable[[np.ndarray], np.ndarray], n_pairs: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield query slices with their products, computed in large batches and split into chunks of ``n_pairs``."""
        batch_size = max(
            min(self._queries.shape[1], 512, MAX_PRODUCTS // len(self._corpus)), 32
        )
        for offset in range(0, len(self._queries), batch_size):
            dots = multiply_fn(self._queries[offset : offset + batch_size])
            for chunk in chunk_slices(*dots.shape, n_pairs):
                yield slice(
                    offset + chunk.start, offset + min(chunk.stop, len(dots))
                ), dots[chunk]


def has_exact_float32_products(vectors: np.ndarray) -> bool:
    """Return whether these are integer vectors with norms small enough for dot products to be exact in float32."""
    return vectors.dtype.kind == "i" and all(
        _squared_norms(vectors[rows].astype(np.float64)).max() <= FLOAT32_EXACT_LIMIT
        for rows in chunk_slices(*vectors.shape)
    )


def pair_squared_distances(
    queries: np.ndarray,
    corpus: np.ndarray,
    query_idx: np.ndarray,
    corpus_idx: np.ndarray,
) -> np.ndarray:
    """Compute the squared distances of the given (query, corpus row) pairs from element-wise differences."""
    sq_dists = np.full(len(query_idx), np.inf)
    if (
        len(query_idx)
        and queries.dtype == corpus.dtype == np.int16
        and min(queries.min(), corpus.min()) >= 0
    ):
        # These differences cannot overflow, and a small enough sum of their squares is exact in single precision.
        for pairs in chunk_slices(len(query_idx), queries.shape[1], BLOCK_VALUES // 2):
            diffs = queries.take(query_idx[pairs], axis=0)
            diffs -= corpus.take(corpus_idx[pairs], axis=0)
            diffs = diffs.astype(np.float32)
            sq_dists[pairs] = np.vecdot(diffs, diffs)
    fallback_idx = np.flatnonzero(sq_dists >= FLOAT32_EXACT_LIMIT)
    for pairs in (
        fallback_idx[chunk]
        for chunk in chunk_slices(len(fallback_idx), queries.shape[1])
    ):
        sq_dists[pairs] = (
            np.subtract(
                queries[query_idx[pairs]], corpus[corpus_idx[pairs]], dtype=np.float64
            )
            ** 2
        ).sum(axis=1)
    return sq_dists


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _kth_smallest_upper_bound(values: np.ndarray, k: int) -> np.ndarray:
    """Return a close upper bound on each row's k-th smallest value: the k-th smallest of its column-group minima."""
    n_groups = min(values.shape[1], max(1024, 8 * k))
    minima = (
        values[:, values.shape[1] % n_groups :]
        .reshape(len(values), -1, n_groups)
        .min(axis=1)
    )
    return np.partition(minima, k - 1, axis=1)[:, k - 1]


def _indices_within_limits(
    values: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the values that do not exceed their row's limit."""
    return np.divmod(
        np.flatnonzero(~(values > limits.astype(values.dtype)[:, None])),
        values.shape[1],
    )
