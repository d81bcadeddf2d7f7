"""Tests for selecting, saving and loading flower classifiers, and scoring with saved models."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from fitloom.errors import ModelError
from fitloom.execution import create_small_df
from fitloom.operators.classifiers import NeighborModel, load_classifier
from fitloom.plans import flower_models
from fitloom.plans.inputs import MEASURES
from fitloom.sources.outputs import read_table, write_table
from tests import brute_force
from tests.support import assert_rows_equal, create_features_df, write_tables

FINITE_MEASURES_PREDICATE = " AND ".join(f"isfinite({name})" for name in MEASURES)


def compute_reference_predictions(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> dict[str, np.ndarray]:
    neighbor_labels = labels[
        brute_force.nearest(test, train, 5, decimals=6)[0]
    ].tolist()
    scorers = {
        "linear_discriminant": brute_force.discriminant_scores,
        "naive_bayes": brute_force.naive_bayes_scores,
    }
    scores_by_model = {
        name: scorer(train, labels, test) for name, scorer in scorers.items()
    }
    predictions = {
        name: np.array(classes)[scores.argmax(axis=1)]
        for name, (classes, scores) in scores_by_model.items()
    }
    return predictions | {
        "knn_classify": np.array(
            [brute_force.majority_vote(votes) for votes in neighbor_labels]
        )
    }


def test_load_and_fit_errors_include_model_name(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, flowers=[(i, float(i), 1.0, 1.0, 1.0, "ab"[i % 2]) for i in range(10)]
    )
    with pytest.raises(ModelError, match="no classifier at .*linear_discriminant"):
        flower_models.flower_classify_unlabelled(
            spark, data_dir, models_dir=f"{tmp_path}/nothing"
        )
    with pytest.raises(ModelError, match="linear_discriminant cannot be fitted"):
        flower_models.flower_classify_unlabelled(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out/models").exists()


@pytest.mark.parametrize(
    ("column", "value"),
    [
        ("label", "'a'"),
        ("intercept", "NULL"),
        ("means", "array(1D)"),
        ("means", "array(1D, double('NaN'))"),
        ("variances", "array(1D, 0D)"),
    ],
)
def test_load_classifier_rejects_malformed_model(spark, tmp_path, column, value):
    schema = (
        "label string, intercept double, means array<double>, variances array<double>"
    )
    model_df = create_small_df(
        spark, [(label, 0.0, [0.0, 1.0], [1.0, 1.0]) for label in "ab"], schema
    )
    write_table(
        model_df.withColumn(column, expr(f"if(label = 'b', {value}, {column})")),
        f"{tmp_path}/model",
    )
    with pytest.raises(ModelError, match="malformed"):
        load_classifier(spark, f"{tmp_path}/model")


def test_load_classifier_raises_for_missing_tree(spark, tmp_path):
    write_table(create_small_df(spark, zip("ab"), "label string"), f"{tmp_path}/model")
    with pytest.raises(ModelError, match="tree cannot be read"):
        load_classifier(spark, f"{tmp_path}/model")


def test_knn_model_round_trips_and_validates_feature_count(spark, tmp_path):
    points = np.random.default_rng(0).integers(0, 6, (90, 2)) / 10
    labels = np.array(list("abc") * 20)
    NeighborModel(
        create_features_df(spark, points[:60], labels.tolist()), 2, 5, 6, True
    ).save(spark, f"{tmp_path}/model")
    predictions_df = load_classifier(spark, f"{tmp_path}/model", 2).predict(
        create_features_df(spark, points[60:])
    )
    expected = compute_reference_predictions(points[:60], labels, points[60:])[
        "knn_classify"
    ]
    assert_rows_equal(predictions_df.select("id", "prediction"), enumerate(expected))
    with pytest.raises(ModelError, match="takes 2 features, not 4"):
        load_classifier(spark, f"{tmp_path}/model", 4)


def test_csv_job_selects_saves_and_evaluates_best_classifier(spark, tmp_path):
    # The classes form diagonal stripes, which only k-NN can fit well.
    points = np.random.default_rng(1).uniform(0, 3, (500, 2)).round(2)
    labels = np.array(["a", "a "])[points.sum(axis=1).astype(int) % 2]
    lines = [
        f"{x},{y},{label}"
        for (x, y), label in zip(points.tolist(), labels, strict=True)
    ]
    lines += ["1,,a", "1,2,", "1,x,a", "1,2,a,b", ""]
    data_dir = write_tables(
        tmp_path,
        flower_lines=[(i, "a.csv", i + 1, line) for i, line in enumerate(lines)],
    )
    result_df = flower_models.flower_csv_best_model(
        spark, data_dir, f"{tmp_path}/out", names=["x", "y-axis", "class"]
    )

    train = points[:400]
    train_labels = labels[:400]
    correct_counts = {}
    for held_out in (np.arange(400) % 5 == fold for fold in range(5)):
        for name, fold_predictions in compute_reference_predictions(
            train[~held_out], train_labels[~held_out], train[held_out]
        ).items():
            correct_counts[name] = (
                correct_counts.get(name, 0)
                + (fold_predictions == train_labels[held_out]).sum()
            )
    scores = dict(
        read_table(spark, f"{tmp_path}/out/scores")
        .select("model", "n_correct")
        .collect()
    )
    assert (
        len(scores) == 6
        and correct_counts.items() <= scores.items()
        and max(scores.values()) == correct_counts["knn_classify"]
    )

    cv_accuracy = correct_counts["knn_classify"] / 400
    predictions = compute_reference_predictions(train, train_labels, points)[
        "knn_classify"
    ]
    assert result_df.columns == [
        "line_id",
        "species",
        "model",
        "cv_accuracy",
        "prediction",
    ]
    assert_rows_equal(
        result_df,
        [
            (i, labels[i], "knn_classify", cv_accuracy, predictions[i])
            for i in range(400, 500)
        ],
    )
    rescored_df = load_classifier(spark, f"{tmp_path}/out/model").predict(
        create_features_df(spark, points[400:])
    )
    assert_rows_equal(
        rescored_df.select("id", "prediction"), enumerate(predictions[400:])
    )

    n_correct = (predictions == labels)[400:].sum()
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out/accuracy"),
        [(100, n_correct, n_correct / 100)],
    )
    assert (
        sum(
            row.n_rows
            for row in read_table(spark, f"{tmp_path}/out/confusion_matrix").collect()
        )
        == 100
    )
    report_df = read_table(spark, f"{tmp_path}/out/report").filter("kind = 'class'")
    assert_rows_equal(
        report_df.select("label", "support"),
        zip(*np.unique(labels[400:], return_counts=True), strict=True),
    )
    quarantined_df = (
        read_table(spark, f"{tmp_path}/out/lines")
        .filter("status = 'quarantined'")
        .select("line_no", "reason")
    )
    assert_rows_equal(
        quarantined_df,
        enumerate(["incomplete", "incomplete", "not_numeric", "wrong_width"], 501),
    )
