"""Tests that sequence packing is lossless and adds little padding."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from fitloom.llm.packing_plan import plan_patterns, solve_repeats
from tests.llm.corpus import table

TEXT_FRAGMENTS = [
    *"aZé ß\t\n\x0b\x1c\x85 ́İΣ.,!'<>7я😀\0",
    "'s",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def get_validated_sequence_lengths(placements, context_length: int) -> list[int]:
    """Return sequence lengths, asserting that sequences are numbered from 0, have no gaps and fit the context length."""
    lengths = defaultdict(int)
    for placement in sorted(placements, key=lambda placement: placement.offset):
        assert placement.offset == lengths[placement.sequence_id]
        lengths[placement.sequence_id] += placement.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= context_length
    )
    return list(lengths.values())


@settings(deadline=None, max_examples=200, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24),
    st.integers(1, 4),
)
def test_plan_packs_each_chunk_once_without_overflow(counts, max_depth):
    packed_counts = Counter()
    for pattern, n_sequences in plan_patterns(
        np.array([0, *counts]), max_depth
    ).items():
        assert 0 < sum(pattern) <= len(counts) and n_sequences > 0
        packed_counts.update(
            {size: count * n_sequences for size, count in Counter(pattern).items()}
        )
    assert packed_counts == +Counter(dict(enumerate(counts, 1)))


def test_least_squares_finds_optimal_packing_missed_by_greedy():
    histogram = np.bincount([3] * 200 + [2] * 400, minlength=8)
    assert plan_patterns(histogram, 3) == {(3, 2, 2): 200}
    assert sum(plan_patterns(histogram, 1).values()) > 230


def test_repeat_counts_are_optimal():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 30, (400, 3))
    histogram = np.append(0, rng.integers(0, 30, 29) ** 3)
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=30)[1:] for pattern in patterns[:60]]
    )
    selected, repeats = map(
        list, zip(*solve_repeats(patterns[:60], histogram), strict=True)
    )
    negative_gradient = pattern_matrix @ (
        histogram[1:] - repeats @ pattern_matrix[selected]
    )
    assert (
        min(repeats) >= 0
        and negative_gradient.max() < 1e-4
        and np.abs(negative_gradient[selected]).max() < 1e-4
    )
