"""Parametric models that compute a score for each class and are persisted as a table with one row per class."""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from dataclasses import dataclass, fields
from typing import NamedTuple, Self

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    exp,
    get,
    greatest,
    lit,
)

from fitloom.errors import DataError, ModelError
from fitloom.execution import create_small_df
from fitloom.functions.arrays import Coordinates, argmax
from fitloom.sources.outputs import read_table, write_table

MAX_CLASSES = 1_000  # Default ``max_classes``. Guards against using an ID column as the label by mistake.


class Classes(NamedTuple):
    """A model's class labels, in ascending order, and their SQL type."""

    labels: list
    data_type: str

    @classmethod
    def of(cls, train: DataFrame, max_classes: int) -> Classes:
        """Collect the distinct labels from the training data."""
        return collect_class_rows(train.select("label").distinct(), max_classes)[0]

    def index(self, label: Column) -> Column:
        """Encode a label as its zero-based class index."""
        return (array_position(self._array(), label) - 1).cast("int")

    def label(self, index: Column) -> Column:
        """Decode a class index to its label."""
        return get(self._array(), index)

    def _array(self) -> Column:
        return lit(self.labels).cast(f"array<{self.data_type}>")


def collect_class_rows(
    per_class_df: DataFrame, max_classes: int
) -> tuple[Classes, dict[str, np.ndarray]]:
    """Collect a DataFrame with one row per ``label`` as its classes and label-sorted arrays of its other columns."""
    rows = per_class_df.orderBy("label").limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise DataError(
            f"there are more than {max_classes} classes; clean the labels or raise max_classes"
        )
    if not rows or rows[0].label is None:
        raise ModelError("a classifier needs training rows, each with a label")
    classes = Classes(
        [row.label for row in rows],
        per_class_df.schema["label"].dataType.simpleString(),
    )
    return classes, {
        name: np.array([row[name] for row in rows])
        for name in per_class_df.columns
        if name != "label"
    }


def load_class_rows(
    spark: SparkSession, path: str
) -> tuple[Classes, dict[str, np.ndarray]]:
    """Load and validate a model table using :func:`collect_class_rows`. The class limit was checked at fit time."""
    model_df = read_table(spark, path)
    if model_df is None:
        raise ModelError(f"there is no model at {path}")
    try:
        classes, params = collect_class_rows(model_df, model_df.count())
    except (AnalysisException, ValueError) as error:
        raise ModelError(
            f"the model at {path} is malformed: it needs labelled rows of equal length"
        ) from error
    if len(set(classes.labels)) < len(classes.labels):
        raise ModelError(f"the model at {path} is malformed: a class occurs twice")
    if not all(
        values.dtype.kind == "f" and np.isfinite(values).all()
        for values in params.values()
    ):
        raise ModelError(
            f"the model at {path} is malformed: it must hold finite numbers only"
        )
    return classes, params


@dataclass(frozen=True)
class ScoringModel(ABC):
    """Base model that predicts the highest-scoring class (the first on ties). Subclasses add per-class vectors."""

    classes: Classes
    intercept: np.ndarray

    @property
    def width(self) -> int:
        """The number of input features."""
        return getattr(self, fields(self)[-1].name).shape[1]

    @abstractmethod
    def scores(self, features: Coordinates) -> list[Column]:
        """Return one score expression per class."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column and its softmax ``probability``."""
        features = Coordinates(self.width)
        temp_cols = features.columns
        scores = col("_scores")
        # Clamp to a finite minimum so the softmax stays defined when an extreme outlier overflows every score.
        clamped = array(
            *(
                greatest(score, lit(-sys.float_info.max))
                for score in self.scores(features)
            )
        )
        scored_df = (
            df.withColumns(temp_cols)
            .withColumn("_scores", clamped)
            .withColumn("_best", array_max(scores))
        )
        sum_exp = aggregate(
            scores, lit(0.0), lambda acc, score: acc + exp(score - col("_best"))
        )
        output_cols = {
            "prediction": self.classes.label(argmax(scores)),
            "probability": 1 / sum_exp,
        }
        return scored_df.withColumns(output_cols).drop(*temp_cols, "_scores", "_best")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with one row per class."""
        vectors = {
            field.name: getattr(self, field.name).tolist() for field in fields(self)[2:]
        }
        ddl_fields = [
            f"label {self.classes.data_type}",
            "intercept double",
            *(f"{v} array<double>" for v in vectors),
        ]
        rows = zip(
            self.classes.labels, self.intercept.tolist(), *vectors.values(), strict=True
        )
        write_table(create_small_df(spark, rows, ", ".join(ddl_fields)), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        classes, params = load_class_rows(spark, path)
        if set(params) != {field.name for field in fields(cls)[1:]}:
            raise ModelError(f"{path} does not hold a {cls.__name__}")
        model = cls(classes, **params)
        if not model.is_sound():
            raise ModelError(
                f"the model at {path} is malformed: its numbers do not form a {cls.__name__}"
            )
        return model

    def is_sound(self) -> bool:
        """Check that each class has a scalar intercept and that all parameter vectors have the same length."""
        shapes = {getattr(self, field.name).shape for field in fields(self)[2:]}
        return self.intercept.ndim == 1 and [len(shape) for shape in shapes] == [2]


@dataclass(frozen=True)
class LinearModel(ScoringModel):
    """Scores each class as its intercept plus the dot product of its weights and the features."""

    weights: np.ndarray

    def scores(self, features: Coordinates) -> list[Column]:
        return [
            features.dot(coef) + bias
            for coef, bias in zip(self.weights, self.intercept.tolist(), strict=True)
        ]


@dataclass(frozen=True)
class NaiveBayesModel(ScoringModel):
    """Scores each class as its log prior plus the Gaussian log-likelihood, assuming independent features."""

    means: np.ndarray
    variances: np.ndarray

    def is_sound(self) -> bool:
        return super().is_sound() and bool((self.variances > 0).all())

    def scores(self, features: Coordinates) -> list[Column]:
        class_params = zip(
            self.intercept.tolist(), self.means, self.variances, strict=True
        )
        return [
            bias - features.squared_distance(mean, 0.5 / variance)
            for bias, mean, variance in class_params
        ]
