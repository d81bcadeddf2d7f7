"""Incremental top-k nearest neighbour search over the batches of a corpus partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.operators.matrices import chunk_slices
from fitloom.operators.neighbors.distances import nearest_rows, rounding_tolerance
from fitloom.operators.neighbors.products import CandidatePairs, pair_squared_distances
from fitloom.operators.neighbors.sketches import pruning_mask

PAIRS_PER_CHUNK = 1 << 19
VALUES_PER_SEARCH = (
    1 << 21
)  # Query matrix elements compared against a corpus batch at a time.
SINGLE_PAIR_COST = 16  # Cost of computing one distance individually, relative to one pair in a matrix product.


class RunningNearest:
    """Tracks each query's top ``k`` rows within a squared distance limit that tightens as closer rows are found."""

    def __init__(
        self,
        vectors: np.ndarray,
        sketches: np.ndarray,
        limits: np.ndarray,
        k: int,
        decimals: int | None,
    ):
        self._vectors = vectors
        self._sketches = sketches
        self._limits = limits.copy()
        self._k, self._decimals = k, decimals
        self._pairs: list[pa.Table] = []
        self._n_unsorted = 0

    def meet(self, rows: pa.Table, vectors: np.ndarray, sketches: np.ndarray) -> None:
        """Update the candidates from a batch of corpus rows, vectors and sketches. ``rows`` must have an ``id``."""
        q_idx, c_idx, sq_dists = map(
            np.concatenate, zip(*self._within_limits(vectors, sketches), strict=True)
        )
        pairs = rows.take(c_idx).add_column(0, "sq_distance", [sq_dists])
        self._pairs.append(pairs.append_column("query", [q_idx.astype(np.int32)]))
        self._n_unsorted += len(pairs)
        if 2 * self._n_unsorted >= self._k * len(self._vectors):
            self._keep_best()

    def result(self) -> tuple[np.ndarray, pa.Table]:
        """Return the neighbour count per query and the neighbour rows, sorted by query and then ``sq_distance``."""
        self._keep_best()
        (pairs,) = self._pairs
        return np.bincount(
            pairs["query"].to_numpy(), minlength=len(self._vectors)
        ), pairs.drop_columns("query")

    def _within_limits(
        self, corpus: np.ndarray, sketches: np.ndarray
    ) -> Iterator[CandidatePairs]:
        for batch in chunk_slices(*self._vectors.shape, VALUES_PER_SEARCH):
            for q_idx, c_idx, sq_dists in self._shortlists(batch, corpus, sketches):
                within_limit = sq_dists <= self._limits[batch][q_idx]
                yield batch.start + q_idx[within_limit], c_idx[within_limit], sq_dists[
                    within_limit
                ]

    def _shortlists(
        self, batch: slice, corpus: np.ndarray, sketches: np.ndarray
    ) -> Iterator[CandidatePairs]:
        """Compute distances for pairs left after sketch pruning: individually if sparse, by matrix product if dense."""
        queries = self._vectors[batch]
        limits = self._limits[batch] + rounding_tolerance(self._decimals)
        is_dense = np.zeros(len(queries), bool)
        sparse_pairs = [np.empty(0, np.intp)]
        for chunk in chunk_slices(len(queries), len(corpus), PAIRS_PER_CHUNK):
            is_candidate = ~pruning_mask(
                self._sketches[batch][chunk], sketches, limits[chunk]
            )
            if np.count_nonzero(is_candidate) * SINGLE_PAIR_COST > is_candidate.size:
                is_dense[chunk] = True
            else:
                sparse_pairs.append(
                    chunk.start * len(corpus) + np.flatnonzero(is_candidate)
                )
        q_idx, c_idx = np.divmod(np.concatenate(sparse_pairs), len(corpus))
        sq_dists = pair_squared_distances(queries, corpus, q_idx, c_idx)
        yield q_idx, c_idx, (
            sq_dists if self._decimals is None else sq_dists.round(self._decimals)
        )
        indices, sq_dists = nearest_rows(
            queries[is_dense], corpus, self._k, self._decimals
        )
        yield np.flatnonzero(is_dense).repeat(
            indices.shape[1]
        ), indices.ravel(), sq_dists.ravel()

    def _keep_best(self) -> None:
        pairs = pa.concat_tables(self._pairs).combine_chunks()
        if self._n_unsorted:
            order = pc.sort_indices(
                pairs, [(name, "ascending") for name in ("query", "sq_distance", "id")]
            ).to_numpy()
            q_idx = pairs["query"].to_numpy()[order]
            counts = np.bincount(q_idx)
            ranks = np.arange(1, len(q_idx) + 1) - (counts.cumsum() - counts)[q_idx]
            self._limits[q_idx[ranks == self._k]] = pairs["sq_distance"].to_numpy()[
                order[ranks == self._k]
            ]
            pairs = pairs.take(order[ranks <= self._k])
        self._pairs, self._n_unsorted = [pairs], 0
