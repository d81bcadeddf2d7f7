"""Classification metrics that compare the ``prediction`` or ``probability`` column with ``label``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from fitloom.functions.scalars import named

PROBABILITY_FLOOR = (
    1e-7  # Probabilities are clipped to [floor, 1 - floor] to avoid log(0).
)


def accuracy(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``(*group_cols, n_test, n_correct, accuracy)``. Null predictions count as incorrect."""
    counts = predictions.groupBy(*map(named, group_cols)).agg(
        count("*").alias("n_test"),
        count_if(col("prediction") == col("label")).alias("n_correct"),
    )
    return counts.withColumn("accuracy", try_divide("n_correct", "n_test"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return ``(label, prediction, n_rows)`` for each observed pair, excluding null predictions."""
    return (
        predictions.dropna(subset="prediction")
        .groupBy("label", "prediction")
        .agg(count("*").alias("n_rows"))
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support for each class, with macro and support-weighted averages.

    ``kind`` is 'class', 'macro' or 'weighted', and the averages have an empty label. Division by zero returns 0.
    """
    label = col("label")
    prediction = col("prediction")
    n_rows = col("n_rows")
    class_label = col("side")
    exploded_counts = confusion_matrix(predictions).withColumn(
        "side", explode(array_distinct(array(label, prediction)))
    )
    support, n_predicted, true_positives = (
        F.sum(when(condition, n_rows).otherwise(0))
        for condition in (
            class_label == label,
            class_label == prediction,
            label == prediction,
        )
    )
    metrics = {
        "precision": _safe_divide(true_positives, n_predicted),
        "recall": _safe_divide(true_positives, support),
        "f1": _safe_divide(2 * true_positives, n_predicted + support),
    }
    class_metrics = exploded_counts.groupBy("side").agg(
        *(value.alias(name) for name, value in metrics.items()),
        support.alias("support"),
    )
    # Each class contributes to its own row and both averages, so the predictions are scanned only once.
    report_entries = array(
        _weighted_report_entry("class", class_label.cast("string"), lit(1)),
        _weighted_report_entry("macro", lit(""), lit(1)),
        _weighted_report_entry("weighted", lit(""), col("support")),
    )
    averages = [
        _safe_divide(F.sum(col(name) * col("weight")), F.sum("weight")).alias(name)
        for name in metrics
    ]
    report = class_metrics.select("*", inline(report_entries)).groupBy("kind", "label")
    return report.agg(*averages, F.sum("support").alias("support"))


def binary_metrics(
    predictions: DataFrame, group_col: str, total_label: str = "all"
) -> DataFrame:
    """Compute mean cross-entropy and accuracy at a 0.5 threshold per group, always including an overall total row."""
    label = col("label")
    probability = col("probability")
    clipped = least(
        greatest(probability, lit(PROBABILITY_FLOOR)), lit(1 - PROBABILITY_FLOOR)
    )
    row_metrics = predictions.select(
        explode(array(named(group_col).cast("string"), lit(total_label))).alias(
            group_col
        ),
        (-label * log(clipped) - (1 - label) * log(1 - clipped)).alias("loss"),
        ((probability > 0.5) == (label == 1)).alias("is_correct"),
    )
    total_placeholder = predictions.sparkSession.range(1, numPartitions=1).select(
        lit(total_label).alias(group_col)
    )
    groups = row_metrics.unionByName(
        total_placeholder, allowMissingColumns=True
    ).groupBy(named(group_col))
    totals = groups.agg(
        count("loss").alias("n_rows"),
        avg("loss").alias("loss"),
        count_if("is_correct").alias("n_correct"),
    )
    return totals.withColumn("accuracy", try_divide("n_correct", "n_rows"))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _weighted_report_entry(kind: str, label: Column, weight: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        label.alias("label"),
        weight.cast("double").alias("weight"),
    )
