"""Plan sequence packing from a length histogram (Krell et al., 2021).

The cost depends on the number of histogram bins, not on the corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = tuple[int, ...]


def plan_patterns(histogram: np.ndarray, max_depth: int) -> dict[Pattern, int]:
    """Return the number of windows to fill with each packing pattern, using every sequence exactly once.

    ``histogram[size]`` counts the sequences of each size from 1 to the window capacity. The repeat counts of all
    patterns of up to ``max_depth`` sizes that exactly fill a window are fitted to the histogram by non-negative least
    squares, then rounded. Remaining sequences are packed greedily, with no depth limit.
    """
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    plan = Counter()
    patterns = list(
        _enumerate_full_patterns(
            capacity, capacity, max_depth, (histogram > 0).tolist()
        )
    )
    padded_patterns = np.array(
        [pattern + (0,) * (max_depth - len(pattern)) for pattern in patterns], np.int64
    )
    for index, count in solve_repeats(
        padded_patterns.reshape(-1, max_depth), histogram
    ):
        sizes, size_counts = np.unique(patterns[index], return_counts=True)
        plan[patterns[index]] = min(
            round(count), int((remaining[sizes] // size_counts).min())
        )
        remaining[sizes] -= size_counts * plan[patterns[index]]
    return dict(plan + _best_fit_decreasing(remaining))


def solve_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> list[tuple[int, float]]:
    """Return ``(pattern index, repeat count)`` for the patterns in the least-squares fit, by descending count.

    ``patterns`` has one zero-padded row of sizes per pattern. Uses the Lawson-Hanson active-set method, which keeps
    counts non-negative and selects at most one pattern per bin, so rounding introduces little error.
    """
    scale = max(1, histogram.max())
    target = residual = histogram / scale
    selected = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    columns = np.zeros((0, len(target)))
    sizes_by_slot = np.ascontiguousarray(patterns.T)
    while len(patterns) and (gains := residual[sizes_by_slot].sum(axis=0)).max() > 1e-9:
        column = np.bincount(patterns[gains.argmax()], minlength=len(target)) * (
            np.arange(len(target)) > 0
        )
        selected = np.append(selected, gains.argmax())
        repeats = np.append(repeats, 0)
        columns = np.vstack([columns, column])
        while (
            (unconstrained := np.linalg.solve(columns @ columns.T, columns @ target))
            < 0
        ).any():
            # Step towards the unconstrained solution until a count reaches zero, then drop that pattern.
            step_sizes = np.where(
                unconstrained < 0,
                repeats / np.maximum(repeats - unconstrained, 1e-300),
                np.inf,
            )
            repeats = repeats + step_sizes.min() * (unconstrained - repeats)
            keep_mask = step_sizes > step_sizes.min()
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
            columns = columns[keep_mask]
        repeats = unconstrained
        previous_error = residual @ residual
        residual = target - repeats @ columns
        if residual @ residual >= previous_error:
            break
    return sorted(
        zip(selected.tolist(), (repeats * scale).tolist(), strict=True),
        key=lambda pair: -pair[1],
    )


def _enumerate_full_patterns(
    capacity: int, max_size: int, depth: int, has_size: list[bool]
) -> Iterator[Pattern]:
    """Yield non-increasing tuples of up to ``depth`` available sizes, each <= ``max_size``, summing to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), (capacity - 1) // depth, -1):
            if has_size[size]:
                yield from (
                    (size, *rest)
                    for rest in _enumerate_full_patterns(
                        capacity - size, size, depth - 1, has_size
                    )
                )


def _best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack sequences longest first into the tightest-fitting window, filling identical windows in bulk."""
    capacity = len(histogram) - 1
    by_free_space: list[Counter[Pattern]] = [Counter() for _ in histogram]
    by_free_space[capacity][()] = int(histogram.sum())
    for size in range(capacity, 0, -1):
        n_remaining = int(histogram[size])
        while n_remaining:
            free_space = next(
                free_space
                for free_space in range(size, capacity + 1)
                if by_free_space[free_space]
            )
            pattern, n_windows = by_free_space[free_space].popitem()
            n_per_window = min(free_space // size, n_remaining)
            n_filled = min(n_windows, n_remaining // n_per_window)
            by_free_space[free_space - n_per_window * size][
                pattern + (size,) * n_per_window
            ] += n_filled
            if n_filled < n_windows:
                by_free_space[free_space][pattern] = n_windows - n_filled
            n_remaining -= n_per_window * n_filled
    return sum(by_free_space[:capacity], Counter())
