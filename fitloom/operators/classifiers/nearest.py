"""A k-nearest-neighbours classifier with the same save/load interface as the fitted models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fitloom.errors import ModelError
from fitloom.execution import create_small_df
from fitloom.operators.neighbors import knn_classify
from fitloom.sources.outputs import read_table, write_table

_PARAMS_SCHEMA = "width int, decimals int, collapse_copies boolean, k int"
_EXAMPLES_FOLDER = "_rows/examples"


@dataclass(frozen=True)
class NeighborModel:
    """Holds the k-NN search parameters and the ``(id, features, label)`` examples, which stay distributed."""

    examples: DataFrame
    width: int
    k: int
    decimals: int | None = None
    collapse_copies: bool = False

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with the ``prediction`` and its ``votes``. Each row must have a unique ``id``."""
        search_options = {
            "decimals": self.decimals,
            "collapse_copies": self.collapse_copies,
        }
        return knn_classify(
            df, self.examples, self.k, self.width, **search_options
        ).drop("nearest_id")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as a single-row table, with the training examples in a subdirectory."""
        write_table(
            create_small_df(
                spark,
                [(self.width, self.decimals, self.collapse_copies, self.k)],
                _PARAMS_SCHEMA,
            ),
            path,
        )
        write_table(
            self.examples.select("id", "features", "label"),
            f"{path}/{_EXAMPLES_FOLDER}",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighborModel:
        """Load a model written by :meth:`save`."""
        params_df = read_table(spark, path)
        examples_df = read_table(spark, f"{path}/{_EXAMPLES_FOLDER}")
        if (
            params_df is None
            or examples_df is None
            or len(param_rows := params_df.take(2)) != 1
        ):
            raise ModelError(f"{path} does not hold a {cls.__name__}")
        return cls(examples_df, **param_rows[0].asDict())
