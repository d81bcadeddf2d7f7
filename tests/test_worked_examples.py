"""Tests for reports on small tables, with expected values computed by hand or with NumPy."""

from datetime import datetime
from math import nan

import numpy as np
import pytest

from fitloom.plans import flowers, points, scans
from tests.support import assert_rows_equal, collect_sorted_rows, write_tables


@pytest.fixture
def shades(spark, tmp_path) -> str:
    """Write 24 dark and light training images and four test images, and return the data directory.

    The test set has two dark images, a light image mislabeled as dark, and an image from an unseen grey class.
    """
    samples = [(0, "dark"), (200, "light")] * 12 + [
        (10, "dark"),
        (20, "dark"),
        (190, "dark"),
        (90, "grey"),
    ]
    return write_tables(
        tmp_path,
        digit_images=[
            (i, 1, [intensity] * 784, label)
            for i, (intensity, label) in enumerate(samples)
        ],
    )


def test_label_file_schemas(spark, tmp_path):
    file_metadata = ("a.csv", datetime(2025, 3, 1))
    lines = ["IC, Score,Note,Spare", '1,2,"x, y"', "", "02,.5e1,7,", "3"]
    rows = [
        (line_no, *file_metadata, line_no, line)
        for line_no, line in enumerate(lines, 1)
    ]
    columns = [
        ("IC", "bigint", 0),
        ("Score", "double", 1),
        ("Note", "string", 1),
        ("Spare", None, 3),
    ]
    expected = [
        (*file_metadata, i, name, dtype, 3, n_missing)
        for i, (name, dtype, n_missing) in enumerate(columns)
    ]
    assert_rows_equal(
        scans.label_csv_schemas(spark, write_tables(tmp_path, label_lines=rows)),
        expected,
    )


def test_scatter_matrix(spark, tmp_path):
    measurements = [(0.0, 1.0), (10.0, 2.0), (10.0, 2.0), (3.0, 1.55), (4.0, nan)]
    data_dir = write_tables(
        tmp_path,
        flowers=[(i, *values, 7.0, None, "a") for i, values in enumerate(measurements)],
    )
    actual_df = (
        flowers.flower_scatter_matrix(spark, data_dir)
        .filter("x_measure = 'sepal_length'")
        .drop("x_measure")
    )
    histogram = [(0, 1), (3, 1), (4, 1), (9, 2)]
    expected = [
        ("sepal_width", 0, 0, 1),
        ("sepal_width", 3, 5, 1),
        ("sepal_width", 9, 9, 2),
    ]
    expected += [("sepal_length", x, x, n) for x, n in histogram] + [
        ("petal_length", x, 5, n) for x, n in histogram
    ]
    assert_rows_equal(actual_df, expected)


def test_covariance_by_source_is_numerically_stable_with_large_offset(spark, tmp_path):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 2)) + [0, 1e7]
    weights = rng.uniform(0.1, 5, 60)
    rows = [(i, i % 2, None, weights[i], features[i].tolist()) for i in range(60)] + [
        (60, 2, None, 2.0, [1.0, 2.0])
    ]
    rows += [
        (61, 0, None, -1.0, [0.0, 0.0]),
        (62, 1, None, 1.0, [nan, 0.0]),
        (63, None, None, 1.0, [0.0, 0.0]),
    ]
    expected = [(2, i, j, 2.0, 0.0) for i, j in np.ndindex(2, 2)]
    for source in (0, 1):
        covariance = np.cov(
            features[source::2].T, aweights=weights[source::2], bias=True
        )
        expected += [
            (source, i, j, weights[source::2].sum(), covariance[i, j])
            for i, j in np.ndindex(2, 2)
        ]
    assert_rows_equal(
        points.points_covariance_by_source(
            spark, write_tables(tmp_path, points=rows), width=2
        ),
        expected,
    )


@pytest.mark.parametrize("width", [3, 14])
def test_source_covariance_is_exactly_symmetric_and_zero_for_one_point(
    spark, tmp_path, width
):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(40, width)) + 1e6
    weights = rng.uniform(0.1, 5, 40)
    rows = [(i, 1, None, weights[i], features[i].tolist()) for i in range(40)] + [
        (40, 2, None, 0.3, [1e15] * width)
    ]
    actual_rows = collect_sorted_rows(
        points.points_source_covariance(
            spark, write_tables(tmp_path, points=rows), width=width
        )
    )
    counts, _, (multi_point_cov, single_point_cov) = np.array(actual_rows)[
        :, 3:
    ].T.reshape(3, 2, width, width)
    assert (
        (counts.T == [40, 1]).all()
        and np.array_equal(multi_point_cov, multi_point_cov.T)
        and not single_point_cov.any()
    )
    np.testing.assert_allclose(
        multi_point_cov, np.cov(features.T, aweights=weights, bias=True), atol=1e-12
    )
