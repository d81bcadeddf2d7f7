"""Classifiers that fit a small model on ``(features, label)`` rows.

Every model provides ``save``, ``load`` and ``predict(df)``, which adds a ``prediction`` column. Only the
nearest-neighbour model, which stores its training rows, requires a shuffle for prediction.
"""

from fitloom.operators.classifiers.gaussian import (
    class_moments,
    gaussian_naive_bayes,
    linear_discriminant,
    naive_bayes_from_moments,
)
from fitloom.operators.classifiers.linear import linear_svm, logistic_regression
from fitloom.operators.classifiers.models import (
    MAX_CLASSES,
    Classes,
    LinearModel,
    NaiveBayesModel,
)
from fitloom.operators.classifiers.nearest import NeighborModel
from fitloom.operators.classifiers.stored import Classifier, load_classifier
from fitloom.operators.classifiers.trees import TreeModel, decision_tree
from fitloom.operators.classifiers.validation import cross_validate

__all__ = [
    "MAX_CLASSES",
    "Classes",
    "Classifier",
    "LinearModel",
    "NaiveBayesModel",
    "NeighborModel",
    "TreeModel",
    "class_moments",
    "cross_validate",
    "decision_tree",
    "gaussian_naive_bayes",
    "linear_discriminant",
    "linear_svm",
    "load_classifier",
    "logistic_regression",
    "naive_bayes_from_moments",
]
