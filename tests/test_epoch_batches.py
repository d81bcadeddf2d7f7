"""Tests for per-epoch shuffling and mini-batch assignment."""

from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from fitloom.operators.sampling import epoch_batches
from tests.support import collect_sorted_rows, with_settings


def test_epochs_are_independent_permutations(spark):
    n = 500
    batches_df = epoch_batches(spark.range(n), "id", range(1, 76), 32, 42).select(
        "epoch", "id", "pos", "batch"
    )
    positions, batches = np.array(collect_sorted_rows(batches_df))[:, 2:].T.reshape(
        2, 75, n
    )
    assert (np.sort(positions) == np.arange(n)).all() and (
        batches == positions // 32
    ).all()
    assert np.abs(np.corrcoef(positions) - np.eye(75)).max() < 6 / np.sqrt(n)

    def count_pairs(group_ids: np.ndarray) -> int:
        sizes = np.bincount(group_ids)
        return sizes @ (sizes - 1) // 2

    assert (
        max(
            count_pairs(left * n + right) / count_pairs(left)
            for left, right in combinations(batches, 2)
        )
        <= 45 / n
    )


def test_epoch_depends_on_seed_but_not_partitioning_or_other_epochs(spark):
    second_epoch_rows = collect_sorted_rows(
        epoch_batches(spark.range(100), "id", [1, 2, 3], 8, 1).filter("epoch = 2")
    )
    with with_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                epoch_batches(spark.range(100).repartition(7), "id", [2], 8, 1)
            )
            == second_epoch_rows
        )
    assert (
        collect_sorted_rows(epoch_batches(spark.range(100), "id", [2], 8, 2))
        != second_epoch_rows
    )
