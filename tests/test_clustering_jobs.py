"""Tests for the k-means and Gaussian mixture jobs."""

import numpy as np
import pytest

from fitloom.errors import DataError, ModelError
from fitloom.plans import clustering, mixtures
from fitloom.sources.outputs import read_table
from tests.brute_force import em, lloyd, responsibilities
from tests.support import assert_rows_equal, write_tables


def get_initial_point_ids(assignments_df) -> list[int]:
    return [
        row.line_id
        for row in assignments_df.dropna(subset="start_of")
        .orderBy("start_of")
        .collect()
    ]


def flatten_model(model) -> list[tuple]:
    weights, means, covariances = model
    return [
        (c, i, j, weights[c], means[c, i], value)
        for (c, i, j), value in np.ndenumerate(covariances)
    ]


def test_kmeans_jobs_handle_small_input_with_non_default_width(spark, tmp_path):
    rows = [(i, "a.csv", i, line) for i, line in enumerate(["0,0", "0,2", "9,9"], 1)]
    data_dir = write_tables(
        tmp_path / "in", point_lines=rows, points=[(1, None, None, None, [0.0, 4.0])]
    )
    elbow_df = clustering.kmeans_csv_elbow(spark, data_dir, str(tmp_path), width=2)
    assert_rows_equal(elbow_df.groupBy("k").sum("n_rows"), [(2, 3), (3, 3)])
    scored_df = clustering.kmeans_assign(
        spark, data_dir, k=3, model_path=f"{tmp_path}/centers", width=2
    )
    assert_rows_equal(scored_df.drop("cluster"), [(1, 4.0)])
    with pytest.raises(ModelError, match="must hold 8 numbers"):
        clustering.kmeans_assign(spark, data_dir, k=3, model_path=f"{tmp_path}/centers")
    assert clustering.kmeans_csv_clusters(spark, data_dir, k=4, width=2).isEmpty()
    assert clustering.kmeans_best_of_restarts(spark, data_dir, width=2).isEmpty()
    with pytest.raises(DataError, match="most have 2 cells"):
        clustering.kmeans_csv_elbow(spark, data_dir)
    assert_rows_equal(
        clustering.kmeans_csv_elbow(spark, data_dir, infer_width=True),
        elbow_df.collect(),
    )
    assert (
        clustering.kmeans_csv_clusters(spark, data_dir, infer_width=True).count() == 3
    )


def test_gmm_infers_most_common_width(spark, tmp_path):
    valid_lines = [
        ",".join(map(str, row)) + "\r"
        for row in np.random.default_rng(0).normal(size=(200, 3))
    ]
    lines = ["a,b,c", *valid_lines, "1,2", "1,2,3,4", *[None, "", "\r"] * 201]
    data_dir = write_tables(
        tmp_path,
        point_lines=[(i, "a.csv", i + 1, line) for i, line in enumerate(lines)],
    )
    assignments_df = mixtures.gmm_csv_clusters(
        spark, data_dir, iterations=1, infer_width=True
    )
    assert_rows_equal(assignments_df.select("line_id"), [(i,) for i in range(1, 201)])
