"""Jobs that classify flowers by species.

The dataset is the deduplicated flowers with four finite measurements and a species. The first 80% by id form the
training set and the rest form the test set. Fitted models are written to ``model`` and read with ``load_classifier``.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from fractions import Fraction
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, isnull, lit, when
from pyspark.sql.types import StructType

from fitloom.errors import ModelError
from fitloom.execution import create_small_df, repartition_if_needed, run_concurrently
from fitloom.functions.scalars import named
from fitloom.operators import classifiers
from fitloom.operators.classifiers import MAX_CLASSES
from fitloom.operators.csv_lines import (
    BLANK,
    INCOMPLETE,
    filter_loaded_lines,
    parse_named_lines,
)
from fitloom.operators.frames import tag_source, union_all
from fitloom.operators.metrics import accuracy, classification_report, confusion_matrix
from fitloom.operators.neighbors import knn_classify
from fitloom.operators.sampling import train_test, with_fold
from fitloom.plans.flowers import COLUMN_NAMES
from fitloom.plans.inputs import (
    MEASURES,
    deduplicate_labelled_flowers,
    flower_vectors,
    validate_flowers,
    write_parsed_lines,
    deduplicate_unlabelled_flowers,
)
from fitloom.sources.outputs import OutputFolder, materialize
from fitloom.sources.storage import checkpoint
from fitloom.sources.tables import load_table

log = logging.getLogger(__name__)

TRAIN_FRACTION = Fraction(4, 5)
WIDTH = len(MEASURES)
N_NEIGHBORS = 5

# Measurements have one decimal place, so duplicate vectors are common and many distances differ only by rounding error.
KNN_SEARCH_OPTIONS = {"decimals": 6, "collapse_copies": True}

LEARNERS = {
    "logistic_regression": classifiers.logistic_regression,
    "linear_svm": classifiers.linear_svm,
    "decision_tree": classifiers.decision_tree,
    "linear_discriminant": classifiers.linear_discriminant,
    "naive_bayes": classifiers.gaussian_naive_bayes,
}
KNN_MODEL_NAME = "knn_classify"

# Output column prefix for each saved model.
_COLUMN_PREFIXES = {
    "linear_discriminant": "discriminant",
    "naive_bayes": "bayes",
    "logistic_regression": "logistic",
    "decision_tree": "tree",
    "linear_svm": "svm",
}
_PREDICTIONS_SCHEMA = (
    "flower_id bigint, discriminant_prediction string, discriminant_probability double, bayes_prediction string, "
    "bayes_probability double, logistic_prediction string, tree_prediction string, svm_prediction string"
)
_BEST_MODEL_SCHEMA = "line_id bigint, species string, model string, cv_accuracy double, prediction string"


def flower_linear_discriminant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify the held-out flowers by linear discriminant analysis."""
    return _fit_and_classify(
        spark, data_dir, output_dir, "linear_discriminant", max_classes
    )


def flower_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify the held-out flowers by Gaussian naive Bayes."""
    return _fit_and_classify(spark, data_dir, output_dir, "naive_bayes", max_classes)


def flower_logistic_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify the held-out flowers by multinomial logistic regression."""
    return _fit_and_classify(
        spark, data_dir, output_dir, "logistic_regression", max_classes
    )


def flower_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify the held-out flowers with a decision tree."""
    return _fit_and_classify(
        spark, data_dir, output_dir, "decision_tree", max_classes
    ).drop("probability")


def flower_linear_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Classify the held-out flowers with a linear SVM. Its scores are not probabilities, so they are omitted."""
    return _fit_and_classify(
        spark, data_dir, output_dir, "linear_svm", max_classes
    ).drop("probability")


def flower_knn_classify(
    spark: SparkSession, data_dir: str, *, k: int = N_NEIGHBORS
) -> DataFrame:
    """Classify the held-out flowers by majority vote of their exact ``k`` nearest neighbors in the training set."""
    train, test, *_ = train_test(
        _materialize_flowers(spark, data_dir), "id", TRAIN_FRACTION
    )
    return _to_flower_columns(
        knn_classify(test, train, k, WIDTH, **KNN_SEARCH_OPTIONS).drop("nearest_id")
    )


def flower_model_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Cross-validate all six classifiers on the same folds and return their per-fold accuracy."""
    return _cross_validate_models(
        _materialize_flowers(spark, data_dir), WIDTH, folds, max_classes
    )


def flower_csv_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    lines_path: str | None = None,
    names: Sequence[str] = COLUMN_NAMES,
    folds: int = 5,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Select the best of the six classifiers for CSV lines, refit it, and classify the held-out lines with it.

    ``names`` lists the CSV columns: any number of features, then the label. The first 80% of complete lines form the
    training set. Model selection cross-validates on that set only and breaks ties alphabetically by model name.
    Writes ``lines`` (loaded and quarantined), every classifier's ``scores``, the best ``model``, and its
    ``predictions``, ``accuracy``, ``confusion_matrix`` and ``report``.
    """
    output = OutputFolder(spark, output_dir, "flower_csv_best_model")
    width = len(names) - 1
    rows = _ingest_labelled_lines(
        load_table(spark, data_dir, "flower_lines", lines_path), names, output
    )
    train, test, n_train, n_test = train_test(rows, "id", TRAIN_FRACTION)
    if n_train + n_test == 0:
        log.warning("there is no complete line, so no model is written")
        return create_small_df(spark, [], _BEST_MODEL_SCHEMA)
    if n_train == 0:
        raise ModelError("a single complete line leaves none to train on")

    correct_counts = (
        _cross_validate_models(train, width, folds, max_classes)
        .groupBy("model")
        .agg(F.sum("n_correct").alias("n_correct"))
    )
    scores = output.write(
        "scores", correct_counts.withColumn("cv_accuracy", col("n_correct") / n_train)
    )
    best_row = scores.orderBy(desc("n_correct"), "model").first()
    model = _fit_classifier(best_row.model, train, width, max_classes)
    model.save(spark, output.path("model"))

    model_columns = [
        lit(best_row[name]).alias(name) for name in ("model", "cv_accuracy")
    ]
    input_columns = col("id").alias("line_id"), col("label").alias("species")
    predictions = output.write(
        "predictions",
        model.predict(test).select(*input_columns, *model_columns, "prediction"),
    )
    scored = predictions.withColumnRenamed("species", "label")
    output.write_all(
        accuracy=accuracy(scored),
        confusion_matrix=confusion_matrix(scored),
        report=classification_report(scored),
    )
    return predictions


def flower_classify_unlabelled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    flowers_path: str | None = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Predict the species of unlabelled flowers with each of five saved classifiers.

    With ``models_dir``, the job only scores and needs no labelled data. Otherwise it first fits the five classifiers
    on all labelled flowers and saves them under ``models``; without labelled flowers, the result is empty. Writes
    ``predictions``, and writes flowers without four finite measurements to ``quarantine``.
    """
    output = OutputFolder(spark, output_dir, "flower_classify_unlabelled")
    flowers = load_table(spark, data_dir, "flowers", flowers_path)
    if models_dir or _fit_and_save_models(flowers, output.path("models"), max_classes):
        predictions = score_flowers(
            deduplicate_unlabelled_flowers(flowers), models_dir or output.path("models")
        )
    else:
        log.warning("there is no labelled flower, so no model is written")
        predictions = create_small_df(spark, [], _PREDICTIONS_SCHEMA)
    return output.write_all(
        predictions=predictions, quarantine=validate_flowers(flowers).rejected
    )["predictions"]


def score_flowers(flowers: DataFrame, models_dir: str) -> DataFrame:
    """Score flowers in one scan with the five models under ``models_dir``. Expects complete measurements."""
    spark = flowers.sparkSession
    loaders = (
        partial(classifiers.load_classifier, spark, f"{models_dir}/{name}", WIDTH)
        for name in _COLUMN_PREFIXES
    )
    scored = flower_vectors(flowers)
    for prefix, model in zip(
        _COLUMN_PREFIXES.values(), run_concurrently(spark, *loaders), strict=True
    ):
        prefixed_names = {
            name: f"{prefix}_{name}" for name in ("prediction", "probability")
        }
        scored = model.predict(scored).withColumnsRenamed(prefixed_names)
    return _to_flower_columns(scored).select(
        *StructType.fromDDL(_PREDICTIONS_SCHEMA).names
    )


def flower_classify_stored(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    classifier_path: str | None = None,
) -> DataFrame:
    """Predict the species of unlabelled flowers with a ``model`` saved by another job.

    Without ``classifier_path``, first fits a logistic regression on all labelled flowers and saves it as ``model``.
    Writes ``predictions``.
    """
    output = OutputFolder(spark, output_dir, "flower_classify_unlabelled")
    if classifier_path is None:
        classifiers.logistic_regression(
            _materialize_flowers(spark, data_dir), WIDTH
        ).save(spark, output.path("model"))
    model = classifiers.load_classifier(
        spark, classifier_path or output.path("model"), WIDTH
    )
    unlabelled = flower_vectors(
        deduplicate_unlabelled_flowers(load_table(spark, data_dir, "flowers"))
    )
    return output.write(
        "predictions",
        _to_flower_columns(model.predict(unlabelled)).select("flower_id", "prediction"),
    )


def _materialize_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled flower vectors, materialized so that later scans do not repeat the deduplication shuffle."""
    return flower_vectors(
        materialize(
            deduplicate_labelled_flowers(load_table(spark, data_dir, "flowers"))
        )
    )


def _ingest_labelled_lines(
    lines: DataFrame, names: Sequence[str], output: OutputFolder
) -> DataFrame:
    """Write the parsed ``lines``, and return those with all features and a label as ``(id, features, label)``."""
    *feature_columns, label = columns = [named(name) for name in names]
    parsed = parse_named_lines(repartition_if_needed(lines, "line_id"), names).filter(
        ~col("reason").eqNullSafe(BLANK)
    )
    reason = coalesce("reason", when(reduce(or_, map(isnull, columns)), INCOMPLETE))
    return filter_loaded_lines(
        write_parsed_lines(parsed.withColumn("reason", reason), output)
    ).select(
        col("line_id").alias("id"),
        array(*feature_columns).alias("features"),
        label.alias("label"),
    )


def _fit_classifier(
    name: str, train: DataFrame, width: int, max_classes: int
) -> classifiers.Classifier:
    if name == KNN_MODEL_NAME:
        return classifiers.NeighborModel(
            train, width, N_NEIGHBORS, **KNN_SEARCH_OPTIONS
        )
    try:
        return LEARNERS[name](train, width, max_classes)
    except ModelError as error:
        raise ModelError(f"{name} cannot be fitted: {error}") from error


def _cross_validate_models(
    rows: DataFrame, width: int, folds: int, max_classes: int
) -> DataFrame:
    """Compute each classifier's per-fold accuracy. KNN uses a single neighbor search for all folds."""
    folds_df = materialize(with_fold(rows, "id", folds))

    def cross_validate_knn() -> DataFrame:
        predictions = knn_classify(
            folds_df,
            folds_df,
            N_NEIGHBORS,
            width,
            across_folds=True,
            **KNN_SEARCH_OPTIONS,
        )
        return checkpoint(
            tag_source(accuracy(predictions, ["fold"]), "model", KNN_MODEL_NAME)
        )

    learners = {
        name: partial(_fit_classifier, name, max_classes=max_classes)
        for name in LEARNERS
    }
    cross_validate_learners = partial(
        classifiers.cross_validate, folds_df, width, learners
    )
    return union_all(
        run_concurrently(rows.sparkSession, cross_validate_learners, cross_validate_knn)
    )


def _fit_and_save_models(flowers: DataFrame, models_dir: str, max_classes: int) -> bool:
    """Fit the five models concurrently and save them once all succeed. Return False if there is no labelled data."""
    spark = flowers.sparkSession
    train = flower_vectors(materialize(deduplicate_labelled_flowers(flowers)))
    if train.isEmpty():
        return False
    models = run_concurrently(
        spark,
        *(
            partial(_fit_classifier, name, train, WIDTH, max_classes)
            for name in LEARNERS
        ),
    )
    paths = (f"{models_dir}/{name}" for name in LEARNERS)
    run_concurrently(
        spark,
        *(
            partial(model.save, spark, path)
            for model, path in zip(models, paths, strict=True)
        ),
    )
    return True


def _fit_and_classify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    learner: str,
    max_classes: int,
) -> DataFrame:
    train, test, n_train, n_test = train_test(
        _materialize_flowers(spark, data_dir), "id", TRAIN_FRACTION
    )
    if n_train + n_test == 0:
        log.warning("there is no usable flower, so no model is written")
        return create_small_df(
            spark,
            [],
            "flower_id bigint, species string, prediction string, probability double",
        )
    model = _fit_classifier(learner, train, WIDTH, max_classes)
    model.save(
        spark, OutputFolder(spark, output_dir, f"flower_{learner}").path("model")
    )
    return _to_flower_columns(model.predict(test))


def _to_flower_columns(scored: DataFrame) -> DataFrame:
    return scored.drop("features").withColumnsRenamed(
        {"id": "flower_id", "label": "species"}
    )


JOBS = (
    flower_linear_discriminant,
    flower_naive_bayes,
    flower_logistic_regression,
    flower_decision_tree,
    flower_linear_svm,
    flower_knn_classify,
    flower_model_comparison,
    flower_csv_best_model,
    flower_classify_unlabelled,
    flower_classify_stored,
)
