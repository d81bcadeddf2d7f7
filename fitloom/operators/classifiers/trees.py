"""An MLlib decision tree wrapper that supports array features and labels of any type."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.errors import ModelError
from fitloom.execution import create_small_df
from fitloom.operators.classifiers.models import MAX_CLASSES, Classes, load_class_rows
from fitloom.sources.outputs import write_table

_MLLIB_COLUMN_PARAMS = {"featuresCol": "_vector", "labelCol": "_class"}
_TREE_FOLDER = "_tree"


@dataclass(frozen=True)
class TreeModel:
    """A fitted decision tree and its mapping from class indices to labels."""

    classes: Classes
    tree: DecisionTreeClassificationModel

    @property
    def width(self) -> int:
        """The number of input features."""
        return self.tree.numFeatures

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the majority training label of each row's leaf node."""
        scored_df = self.tree.transform(
            df.withColumn("_vector", array_to_vector(col("features")))
        )
        return scored_df.withColumn(
            "prediction", self.classes.label(col("prediction").cast("int"))
        ).drop("_vector")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the class labels as a table, with the tree in MLlib format in a subdirectory."""
        write_table(
            create_small_df(
                spark, zip(self.classes.labels), f"label {self.classes.data_type}"
            ),
            path,
        )
        self.tree.save(f"{path}/{_TREE_FOLDER}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeModel:
        """Load a model written by :meth:`save`."""
        classes = load_class_rows(spark, path)[0]
        try:
            tree = DecisionTreeClassificationModel.load(f"{path}/{_TREE_FOLDER}")
        except (PySparkException, Py4JJavaError) as error:
            raise ModelError(
                f"the model at {path} is malformed: its tree cannot be read"
            ) from error
        if tree.numClasses != max(2, len(classes.labels)):
            raise ModelError(
                f"the model at {path} is malformed: its tree is for {tree.numClasses} classes"
            )
        return cls(classes, tree)


def decision_tree(
    train: DataFrame,
    width: int,
    max_classes: int = MAX_CLASSES,
    max_depth: int = 8,
    max_bins: int = 64,
    seed: int = 42,
) -> TreeModel:
    """Fit a decision tree classifier using Gini impurity, with one scan per tree level."""
    classes = Classes.of(train, max_classes)
    estimator = DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        rawPredictionCol="",
        probabilityCol="",
        **_MLLIB_COLUMN_PARAMS,
    )
    return TreeModel(classes, estimator.fit(_to_mllib_input(train, classes, width)))


def _to_mllib_input(train: DataFrame, classes: Classes, width: int) -> DataFrame:
    """Convert training data to MLlib format. The column metadata avoids extra scans to count classes and features."""
    label_index = classes.index(col("label")).cast("double")
    return train.select(
        array_to_vector(col("features")).alias(
            "_vector", metadata={"ml_attr": {"num_attrs": width}}
        ),
        label_index.alias(
            "_class",
            metadata={
                "ml_attr": {"type": "nominal", "num_vals": max(2, len(classes.labels))}
            },
        ),
    )
