"""Regression tests for the physical plan properties that scalability depends on."""

import io
from contextlib import redirect_stdout

import numpy as np
import pytest

from fitloom.cli import JOBS
from fitloom.operators.neighbors.cells import VoronoiIndex, limit_duplicates
from tests.support import create_features_df

SHUFFLE_FREE_JVM_JOBS = [
    "sheet_derived_columns",
    "sheet_mask_any",
    "number_lists_map_filter",
    "flower_to_matrix",
    "points_standardize",
    "kmeans_assign",
    "points_center_distances",
    "scan_list_images",
]


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_operator_tree(df) -> str:
    return get_query_plan(df).partition("\n\n")[0]


def test_excess_duplicates_are_dropped_before_shuffle(spark):
    points = np.random.default_rng(0).normal(size=(900, 2))
    points[::3] = 0
    assert (
        get_operator_tree(limit_duplicates(create_features_df(spark, points), 5)).count(
            "WindowGroupLimit"
        )
        == 2
    )
    assert (
        VoronoiIndex(create_features_df(spark, points), 900, 2, 30, fitted=True)
        .thin_out(5)
        .corpus.sizes.sum()
        == 605
    )
