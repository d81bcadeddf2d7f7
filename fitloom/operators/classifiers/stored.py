"""Load a saved classifier of any supported type."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fitloom.errors import ModelError
from fitloom.operators.classifiers.models import (
    LinearModel,
    NaiveBayesModel,
    ScoringModel,
)
from fitloom.operators.classifiers.nearest import NeighborModel
from fitloom.operators.classifiers.trees import TreeModel
from fitloom.sources.outputs import read_table

Classifier = ScoringModel | TreeModel | NeighborModel

_MODEL_TYPES_BY_LAST_COLUMN = {
    "weights": LinearModel,
    "variances": NaiveBayesModel,
    "label": TreeModel,
    "k": NeighborModel,
}


def load_classifier(
    spark: SparkSession, path: str, width: int | None = None
) -> Classifier:
    """Load the classifier at ``path``. Raises if it is missing, is malformed or does not take ``width`` features."""
    model_df = read_table(spark, path)
    if model_df is None or model_df.columns[-1] not in _MODEL_TYPES_BY_LAST_COLUMN:
        raise ModelError(f"there is no classifier at {path}")
    model = _MODEL_TYPES_BY_LAST_COLUMN[model_df.columns[-1]].load(spark, path)
    if width not in (None, model.width):
        raise ModelError(
            f"the classifier at {path} takes {model.width} features, not {width}"
        )
    return model
