"""Tests for k-means, Gaussian mixtures and classifiers: edge cases, failures, recovery and large-table code paths."""

from math import nan

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from fitloom.errors import ConvergenceWarning, ModelError
from fitloom.execution import create_small_df
from fitloom.operators import classifiers, kmeans, matrices, mixture
from fitloom.operators.centers import centers_to_df, load_centers
from fitloom.operators.classifiers import linear
from fitloom.operators.grouped_kmeans import kmeans_by_group
from fitloom.operators.matrices import CachedBlocks, packed
from fitloom.operators.metrics import binary_metrics
from fitloom.operators.mixture import Mixture
from tests import brute_force
from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    stop_after,
    create_features_df,
)

BLOBS = np.array(
    [(0, 0), (0, 2), (2, 0), (2, 2), (10, 10), (10, 12), (12, 10), (12, 12)], float
)
GAUSSIAN_POINTS = np.random.default_rng(3).normal(size=(400, 3))
IDENTITY_MATRIX = [[1.0, 0.0], [0.0, 1.0]]


def test_kmeans_on_two_blobs(spark):
    with packed(create_features_df(spark, BLOBS), 2) as blocks:
        (single_pass_fit,), (fit,) = (
            kmeans.kmeans_fit(blocks, [BLOBS[:2]], max_passes)
            for max_passes in (1, 300)
        )
        assert kmeans.kmeans_sse(blocks, [fit.centers])[0].sse == 16
    np.testing.assert_allclose(single_pass_fit.centers, [(1, 0), (23 / 3, 8)])
    assert (single_pass_fit.passes, single_pass_fit.converged) == (1, False)
    assert (fit.centers.tolist(), fit.passes, fit.converged) == (
        [[1, 1], [11, 11]],
        3,
        True,
    )


def test_empty_cluster_center_is_unchanged(spark):
    points = np.array([[0.1], [0.1], [5.0], [0.1]])
    with packed(create_features_df(spark, points), 1) as blocks:
        (fit,) = kmeans.kmeans_fit(blocks, [points[:3]])
        assert kmeans.kmeans_sse(blocks, [fit.centers])[0].sizes.tolist() == [3, 0, 1]
    assert (fit.centers.tolist(), fit.passes) == (points[:3].tolist(), 2)


@pytest.mark.parametrize(
    "start", [[[1e30], [0.0]], [[0.0], [2.1e30]]], ids=["starts at one", "loses one"]
)
def test_extreme_outliers_cause_no_precision_loss_in_other_cluster(spark, start):
    with packed(
        create_features_df(spark, np.array([[1.0], [2.0], [4.5], [1e30], [1.1e30]])), 1
    ) as blocks:
        (fit,) = kmeans.kmeans_fit(blocks, [np.array(start)])
    assert sorted(fit.centers.ravel()) == pytest.approx([2.5, 1.05e30])


@pytest.mark.parametrize("width", [2, 300])
def test_assignment_breaks_ties_by_lowest_index_and_propagates_nulls(spark, width):
    centers = 1e9 + np.array([[2.0], [0.0], [0.0]]).repeat(width, axis=1)
    rows = [(0, [1e9 + 1] * width), (1, [1e9] * width), (2, None)]
    assignments_df = kmeans.kmeans_assign(
        create_small_df(spark, rows, "id int, features array<double>").coalesce(1),
        centers,
    )
    assert_rows_equal(
        assignments_df.drop("features"), [(0, 0, width), (1, 1, 0), (2, None, None)]
    )


def test_large_partial_sums_are_merged_on_executors(spark, monkeypatch):
    monkeypatch.setattr(matrices, "MAX_COLLECTED_BYTES", 0)
    with packed(create_features_df(spark, GAUSSIAN_POINTS), 3) as blocks:
        column_sums, gram_matrix = blocks.sum(
            lambda points: (points.sum(axis=0), points.T @ points), [(3,), (3, 3)]
        )
    np.testing.assert_allclose(column_sums, GAUSSIAN_POINTS.sum(axis=0))
    np.testing.assert_allclose(gram_matrix, GAUSSIAN_POINTS.T @ GAUSSIAN_POINTS)


@pytest.mark.parametrize("vector", [None, [1.0], [1.0, None], [1.0, nan]])
def test_packing_rejects_malformed_vector(spark, vector):
    df = create_small_df(spark, [(vector,)], "features array<double>")
    with pytest.raises(PySparkException, match="exactly 2 finite numbers"), packed(
        df, 2
    ):
        pass


def test_kmeans_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(kmeans, "PASSES_PER_SAVE", 3)
    initializations = [GAUSSIAN_POINTS[:1], GAUSSIAN_POINTS[:4]]
    with packed(create_features_df(spark, GAUSSIAN_POINTS), 3) as blocks:
        baseline_fits = kmeans.kmeans_fit(blocks, initializations)
        with pytest.raises(SimulatedJobFailure), stop_after(CachedBlocks, "sum", 7):
            kmeans.kmeans_fit(blocks, initializations, progress_dir=str(tmp_path))
        with stop_after(CachedBlocks, "sum", baseline_fits[1].passes - 6):
            resumed_fits = kmeans.kmeans_fit(
                blocks, initializations, progress_dir=str(tmp_path)
            )
    np.testing.assert_equal(resumed_fits, baseline_fits)
    with packed(create_features_df(spark, GAUSSIAN_POINTS + 1), 3) as shifted_blocks:
        shifted_fits = kmeans.kmeans_fit(
            shifted_blocks, initializations, progress_dir=str(tmp_path)
        )
    np.testing.assert_allclose(shifted_fits[0].centers, baseline_fits[0].centers + 1)


def test_scanning_only_boundary_rows_matches_full_scan(spark, monkeypatch):
    points = np.random.default_rng(8).normal(size=(3000, 2)) + [0, 1e4]
    initializations = [points[:1], points[[0, 0, 1]], points[:2]]
    scanned_counts = []
    original_pass = kmeans._one_pass

    def count_rows_and_run_pass(blocks, *args, **kwargs):
        scanned_counts.append(blocks.sum(lambda block: [len(block)], [()])[0])
        return original_pass(blocks, *args, **kwargs)

    monkeypatch.setattr(kmeans, "MIN_BORDER_WORK", 0)
    monkeypatch.setattr(kmeans, "_one_pass", count_rows_and_run_pass)
    with packed(create_features_df(spark, points), 2) as blocks:
        fits = kmeans.kmeans_fit(blocks, initializations)
    for fit, initial_centers in zip(fits, initializations, strict=True):
        centers, _, _, passes = brute_force.lloyd(points, initial_centers)
        assert fit.passes == passes
        np.testing.assert_allclose(fit.centers, centers, rtol=1e-12, atol=1e-12)
    assert np.mean(scanned_counts) < len(points) / 2


@pytest.mark.parametrize(
    ("max_broadcast_values", "max_passes"), [(10_000, 300), (0, 2)]
)
def test_grouped_kmeans_matches_reference_for_oversized_groups(
    spark, max_broadcast_values, max_passes
):
    groups = {
        "big": np.vstack([BLOBS] * 8),
        "equal": np.full((30, 2), 0.1),
        "small": GAUSSIAN_POINTS[:5, :2],
        "one": BLOBS[:1],
    }
    labels = [name for name, points in groups.items() for _ in points]
    df = create_features_df(spark, np.vstack(list(groups.values())), labels)
    expected = []
    for name in ("big", "equal", "small"):
        centers, clusters, sq_distances, _ = brute_force.lloyd(
            groups[name], groups[name][:2], max_passes
        )
        expected.append(
            (name, centers, np.bincount(clusters, minlength=2), sq_distances.sum())
        )
    assert_rows_equal(
        kmeans_by_group(df, "label", 2, 2, max_passes, 20, max_broadcast_values),
        expected,
    )


def test_kmeans_recovers_from_cache_eviction(spark, monkeypatch):
    original_pass = kmeans._one_pass

    def clear_cache_and_run_pass(*args, **kwargs):
        spark.catalog.clearCache()
        return original_pass(*args, **kwargs)

    monkeypatch.setattr(kmeans, "_one_pass", clear_cache_and_run_pass)
    with packed(create_features_df(spark, BLOBS), 2) as blocks:
        (fit,) = kmeans.kmeans_fit(blocks, [BLOBS[:2]])
    assert (fit.centers.tolist(), fit.passes) == ([[1, 1], [11, 11]], 3)


def test_gmm_on_two_blobs(spark):
    with packed(create_features_df(spark, BLOBS), 2) as blocks:
        initial_model = mixture.gmm_init(blocks, BLOBS[[0, 7]])
        one_step_model = mixture.gmm_fit(blocks, [initial_model], 1)[0].model
        model, history = mixture.gmm_fit(blocks, [initial_model], 10)[0]
        assert mixture.gmm_log_likelihood(blocks, [model]) == pytest.approx(
            [-28.248194]
        )
    np.testing.assert_allclose(
        one_step_model.means[:, 0], [2.122671, 9.877329], atol=1e-6
    )
    np.testing.assert_allclose(
        one_step_model.covariances[0, 0], [10.966318, 9.966318], atol=1e-6
    )
    np.testing.assert_allclose(model.covariances, [IDENTITY_MATRIX] * 2, atol=1e-9)
    assert (np.diff(history) > -1e-9).all()
    scored_outliers_df = mixture.gmm_predict(
        create_features_df(spark, np.array([[1e3, 1e3], [-1e3, -1e3]])), model
    )
    assert_rows_equal(
        scored_outliers_df.drop("features"), [(0, [0.0, 1.0], 1), (1, [1.0, 0.0], 0)]
    )


def test_gmm_resumes_from_last_checkpoint(spark, tmp_path):
    with packed(create_features_df(spark, GAUSSIAN_POINTS), 3) as blocks:
        initial_model = mixture.gmm_init(blocks, GAUSSIAN_POINTS[:2])
        with pytest.raises(SimulatedJobFailure), stop_after(CachedBlocks, "sum", 3):
            mixture.gmm_fit(blocks, [initial_model], 5, progress_dir=str(tmp_path))
        with stop_after(CachedBlocks, "sum", 2):
            resumed_fits = mixture.gmm_fit(
                blocks, [initial_model], 5, progress_dir=str(tmp_path)
            )
        np.testing.assert_equal(
            resumed_fits, mixture.gmm_fit(blocks, [initial_model], 5)
        )


def test_degenerate_gmm_raises_model_error(spark):
    with packed(
        create_features_df(spark, BLOBS[:, [0, 0]] / 3), 2
    ) as collinear_blocks, pytest.raises(ModelError, match="singular"):
        mixture.gmm_init(collinear_blocks, BLOBS[:2])
    empty_component_model = Mixture(
        np.full(2, 0.5),
        np.array([[5.0, 5.0], [1e6, 1e6]]),
        np.array([IDENTITY_MATRIX] * 2),
    )
    with packed(create_features_df(spark, BLOBS), 2) as blocks, pytest.raises(
        ModelError, match="component 1 of 2 is responsible"
    ):
        mixture.gmm_fit(blocks, [empty_component_model], 1)


@pytest.mark.parametrize(
    ("second_row", "message"),
    [
        ((2, 0, 0.5, [1.0, 1.0], IDENTITY_MATRIX), "exactly once"),
        ((2, 1, 0.6, [1.0, 1.0], IDENTITY_MATRIX), "sum to 1"),
        ((2, 1, 0.5, [1.0], IDENTITY_MATRIX), "differ in length"),
        ((2, 1, 0.5, [1.0, None], IDENTITY_MATRIX), "finite"),
        ((2, 1, 0.5, [1.0, 1.0], [[1.0, 0.5], [0.0, 1.0]]), "symmetric"),
        ((2, 1, 0.5, [1.0, 1.0], [[1.0, 1.0], [1.0, 1.0]]), "singular"),
    ],
)
def test_load_mixtures_rejects_malformed_model(spark, second_row, message):
    with pytest.raises(ModelError, match=message):
        mixture.load_mixtures(
            create_small_df(
                spark,
                [(2, 0, 0.5, [0.0, 0.0], IDENTITY_MATRIX), second_row],
                mixture.MIXTURE_SCHEMA,
            ),
            2,
        )


def test_load_centers_raises_for_missing_k(spark):
    with pytest.raises(ModelError, match="k = 3"):
        load_centers(centers_to_df(spark, [BLOBS[:2]]), 3)


@pytest.mark.parametrize(
    "learner",
    [
        classifiers.linear_discriminant,
        classifiers.gaussian_naive_bayes,
        classifiers.logistic_regression,
        classifiers.decision_tree,
        classifiers.linear_svm,
    ],
)
def test_classifiers_separate_three_collinear_classes(spark, learner):
    labels = np.arange(len(GAUSSIAN_POINTS)) % 3
    df = create_features_df(
        spark, GAUSSIAN_POINTS + [30, 0, 0] * labels[:, None], list(map(str, labels))
    )
    df = df.withColumn("label", col("label").cast("int"))
    assert learner(df, 3).predict(df).filter(
        "prediction = label"
    ).count() >= 0.98 * len(GAUSSIAN_POINTS)
    single_class_df = df.filter("label = 2")
    assert_rows_equal(
        learner(single_class_df, 3).predict(df).select("prediction").distinct(), [(2,)]
    )


@pytest.mark.parametrize(
    "learner", [classifiers.logistic_regression, classifiers.linear_svm]
)
def test_both_solvers_converge_to_same_linear_model(spark, monkeypatch, learner):
    labels = np.arange(len(GAUSSIAN_POINTS)) % 3
    df = create_features_df(
        spark, GAUSSIAN_POINTS + 3 * np.eye(3)[labels], list(map(str, labels))
    ).coalesce(1)
    monkeypatch.setattr(linear, "TOLERANCE", 1e-7)
    newton_model = learner(df, 3, penalty=0.01)
    monkeypatch.setattr(linear, "MAX_HESSIAN_WEIGHTS", 0)
    gradient_model = learner(df, 3, penalty=0.01)
    np.testing.assert_allclose(newton_model.weights, gradient_model.weights, atol=0.002)
    np.testing.assert_allclose(
        newton_model.intercept, gradient_model.intercept, atol=0.005
    )
    with pytest.warns(ConvergenceWarning, match="2 scans"):
        learner(df, 3, max_scans=2)


def test_high_dimensional_svm_separates_five_collinear_classes(spark):
    labels = np.arange(len(GAUSSIAN_POINTS)) % 5
    collinear_points = (GAUSSIAN_POINTS[:, :1] + 12 * labels[:, None]).repeat(
        110, axis=1
    )
    df = create_features_df(spark, collinear_points, list(map(str, labels))).coalesce(1)
    model = classifiers.linear_svm(df, 110)
    assert model.weights.size > linear.MAX_HESSIAN_WEIGHTS
    assert model.predict(df).filter("prediction = label").count() == len(
        GAUSSIAN_POINTS
    )


def test_degenerate_training_data_raises_model_error(spark):
    with pytest.raises(ModelError, match="singular"):
        classifiers.linear_discriminant(
            create_features_df(spark, BLOBS[:, [0, 0]] / 3, list("aaaabbbb")), 2
        )
    with pytest.raises(ModelError, match="no feature varies"):
        classifiers.gaussian_naive_bayes(
            create_features_df(spark, np.full((21, 2), 0.1), list("abc") * 7), 2
        )


def test_binary_metrics(spark):
    rows = [("p", 1, 0.9), ("p", 0, 0.2), ("p", 1, 0.5), ("p", 1, 0.4)]
    scored_df = create_small_df(
        spark, rows, "patient string, label int, probability double"
    )
    assert_rows_equal(
        binary_metrics(scored_df, "patient"),
        [(name, 4, 0.484485, 2, 0.5) for name in ("p", "all")],
        near=1e-6,
    )
    assert_rows_equal(
        binary_metrics(scored_df.limit(0), "patient"), [("all", 0, None, 0, None)]
    )
