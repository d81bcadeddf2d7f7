"""BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity for multisets of word shingles."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fitloom.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    mix64,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
)

_HASH_BITS = 48
_SHINGLE_ID_BITS = 28  # Each point is packed into one integer: the high bits of its arrival time, then a random id.
_POINTS_PER_BATCH = 1 << 15
_CELLS_PER_BATCH = 1 << 21
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_UNSET = np.uint64((1 << 64) - 1)


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingles for up to 65,536 texts, sorted by ``rows`` and weighted by occurrence count."""

    n_rows: int
    rows: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleBags:
        """Build bags from lowercased words without punctuation. A text with too few words (at least one) is one shingle."""
        tokens = TokenizedTexts.split(texts, ALPHANUMERIC, lower=True)
        rows, starts, lengths = tokens.windows(shingle_words, keep_short=True)
        hashes = rolling_hashes(tokens.hashes()[0], starts, lengths) >> 64 - _HASH_BITS
        keys = np.sort(rows.astype(np.uint64) << _HASH_BITS | hashes)
        run_starts = np.flatnonzero(run_start_mask(keys))
        keys, weights = keys[run_starts], np.diff(run_starts, append=len(keys))
        return cls(
            len(texts),
            (keys >> _HASH_BITS).astype(np.int64),
            keys & (1 << _HASH_BITS) - 1,
            weights,
        )

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return np.bincount(self.rows, self.weights, self.n_rows)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a row index and a separate hash per shingle occurrence, so that set overlap equals multiset overlap."""
        occurrence_indices = concat_ranges(
            np.zeros_like(self.weights), self.weights
        ).astype(np.uint64)
        return (
            np.repeat(self.rows, self.weights),
            np.repeat(self.shingles, self.weights)
            + occurrence_indices * _SPLITMIX_INCREMENT,
        )


def compute_minhash_signatures(bags: ShingleBags, n_hashes: int) -> np.ndarray:
    """Compute ``n_hashes`` values per bag. Two bags match on each with probability equal to their weighted Jaccard similarity.

    Each integer level 1, 2, 3, ... of a shingle's weight drives a unit-rate Poisson process. Each point is assigned to a
    random signature component, which keeps its earliest point. Levels are grouped into power-of-two ranges: one process
    covers (1, 2], the next (2, 4], and so on. A point's low bits select its level within the range, and the point is
    accepted only if the weight reaches that level, so the cost is logarithmic in the weight. Processes stop once every
    component is set, which takes less than one point for most shingles.
    """
    n_processes = np.frexp(bags.weights - 1)[1] + 1
    max_levels = 1 << concat_ranges(np.zeros_like(n_processes), n_processes)
    rows = np.repeat(bags.rows, n_processes)
    rates = (max_levels + 1) // 2
    n_levels_reached = (
        np.repeat(bags.weights, n_processes) - (max_levels - rates)
    ).astype(np.uint64)
    rng_states = mix64(
        np.repeat(bags.shingles, n_processes)
        ^ max_levels.astype(np.uint64) * _SPLITMIX_INCREMENT
    )
    times = _to_exponential(mix64(rng_states)) / rates

    min_points = np.full(bags.n_rows * n_hashes, _UNSET)
    mean_wait = n_hashes / np.maximum(bags.sizes, 1)
    time_limits = mean_wait * math.log(n_hashes)
    pending = np.arange(len(rows))
    while len(pending):
        time_limits += mean_wait
        active = pending[times[pending] <= time_limits[rows[pending]]]
        while len(active):
            active_rows = rows[active]
            active_rates = rates[active]
            active_times = times[active]
            # Short texts have few processes that each need many points, so sample several per iteration.
            n_points = min(
                np.mean((time_limits[active_rows] - active_times) * active_rates),
                _POINTS_PER_BATCH / len(active),
            )
            next_states = (
                rng_states[active]
                + np.arange(1, max(1, int(n_points)) + 1, dtype=np.uint64)[:, None]
                * _SPLITMIX_INCREMENT
            )
            random_bits = mix64(next_states)
            points = mix64(random_bits)
            arrivals = np.vstack(
                [active_times, _to_exponential(random_bits) / active_rates]
            )
            for step in range(len(next_states)):
                arrivals[step + 1] += arrivals[step]
            levels = points & (active_rates - 1).view(np.uint64)
            packed_points = (
                arrivals[:-1].view(np.uint64) >> _SHINGLE_ID_BITS << _SHINGLE_ID_BITS
                | points & (1 << _SHINGLE_ID_BITS) - 1
            )
            packed_points[levels >= n_levels_reached[active]] = _UNSET
            slots = active_rows * n_hashes + (
                (points >> 32) * np.uint64(n_hashes) >> 32
            ).view(np.int64)
            np.minimum.at(min_points, slots.ravel(), packed_points.ravel())
            rng_states[active], times[active] = next_states[-1], arrivals[-1]
            active = active[arrivals[-1] <= time_limits[active_rows]]
        is_incomplete = (
            min_points.reshape(-1, n_hashes).max(axis=1) >> _SHINGLE_ID_BITS
            >= time_limits.view(np.uint64) >> _SHINGLE_ID_BITS
        )
        pending = pending[is_incomplete[rows[pending]]]
    return min_points.reshape(-1, n_hashes) & (1 << _SHINGLE_ID_BITS) - 1


def weighted_jaccard_matrix(
    bags: ShingleBags, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity, sum(min counts) / sum(max counts), for two arrays of row indices."""
    rows, hashes = bags.occurrences()
    order = np.argsort(hashes)
    is_first = run_start_mask(hashes[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = rows[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    batch_width = _CELLS_PER_BATCH // bags.n_rows
    for start in range(0, columns.max(initial=-1) + 1, batch_width):
        batch = slice(*np.searchsorted(columns, [start, start + batch_width]))
        incidence = np.zeros((bags.n_rows, columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    sizes = bags.sizes
    return intersections / np.maximum(
        sizes[left, None] + sizes[right] - intersections, 1
    )


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert random 64-bit integers to exponentially distributed waiting times with mean 1."""
    return -np.log(((random_bits >> 11).view(np.int64) + 0.5) * 2.0**-53)
