"""Tests for clustering with an inferred vector width, checked against a NumPy reference."""

from math import inf, nan

import numpy as np
import pytest

from fitloom.errors import ModelError
from fitloom.execution import create_small_df
from fitloom.operators.centers import take_distinct_vectors
from fitloom.plans.any_width import cluster_any_width, cluster_vectors
from fitloom.sources.outputs import OutputFolder, read_table
from tests import brute_force
from tests.support import assert_rows_equal


def expected_rows(rows: list[tuple], k: int = 2, iterations: int = 10) -> list[tuple]:
    finite_rows = [
        (i, vector)
        for i, vector in sorted(rows)
        if vector and np.isfinite(np.array(vector, float)).all()
    ]
    width = np.bincount([len(vector) for _, vector in finite_rows]).argmax()
    ids, points = map(
        np.array,
        zip(*(row for row in finite_rows if len(row[1]) == width), strict=True),
    )
    centers, clusters, *_ = brute_force.lloyd(
        points, np.array(list(dict.fromkeys(map(tuple, points)))[:k])
    )
    covariances = np.array(
        [np.diag(points[clusters == i].var(axis=0, ddof=1)) for i in range(k)]
    )
    model = brute_force.em(
        points, (np.bincount(clusters) / len(points), centers, covariances), iterations
    )
    responsibilities = brute_force.responsibilities(points, model)[0]
    return list(
        zip(
            ids,
            [width] * len(ids),
            clusters,
            responsibilities.argmax(axis=1),
            responsibilities.max(axis=1),
            strict=True,
        )
    )


def table(spark, vectors: list):
    return create_small_df(
        spark, enumerate(vectors), "row_id bigint, features array<double>"
    ).repartition(3)


def test_csv_width_inference_prefers_smaller_width_on_tie(spark, tmp_path):
    points = (
        np.random.default_rng(0).normal(size=(60, 2)) + 6 * (np.arange(60) % 3)[:, None]
    ).tolist()
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/a.csv").write_text(
        "\n".join(["x,y", *(f"{x},{y}" for x, y in points), *["1,2,3"] * 60])
    )
    result_df = cluster_any_width(
        spark, str(tmp_path), csv_dir=f"{tmp_path}/raw", k=3, iterations=1
    )
    assert_rows_equal(
        result_df.drop("table_name"),
        expected_rows(list(enumerate(points, 1)), 3, 1),
        rel=1e-7,
    )


def test_initial_centers_skip_duplicate_vectors(spark):
    vectors_df = table(
        spark,
        [[0.0, 1.0], [-0.0, 1.0]] * 5 + [[0.1, 1.0]] * 5 + [[3.0, 1.0], [4.0, 1.0]],
    )
    assert take_distinct_vectors(vectors_df, "row_id", 3).tolist() == [
        [0.0, 1.0],
        [0.1, 1.0],
        [3.0, 1.0],
    ]


@pytest.mark.parametrize(
    ("vectors", "width", "n_usable"),
    [([], None, 0), ([None, [], [nan], [inf, 1.0]], None, 0), ([[1.0]] * 4, 1, 4)],
)
def test_too_few_vectors_are_reported(spark, vectors, width, n_usable):
    output = OutputFolder(spark, None, "few")
    assert cluster_vectors(table(spark, vectors), output, 2, 10).isEmpty()
    assert_rows_equal(output.read("summary"), [(width, n_usable, "too_few_vectors")])
    assert output.read("quarantine").count() == len(vectors) - n_usable


@pytest.mark.parametrize(
    ("values", "message"),
    [([0.0, 9.0, 1.0], "fewer than two members"), ([0.0, 9.0, 1.0, 9.0], "singular")],
)
def test_degenerate_cluster_fails_gmm_initialization(spark, values, message):
    with pytest.raises(ModelError, match=message):
        cluster_vectors(
            table(spark, [[value] for value in values]),
            OutputFolder(spark, None, "thin"),
            2,
            10,
        )
