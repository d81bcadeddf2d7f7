"""Cross-validation of classifiers on preassigned folds."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fitloom.execution import collect_at_most, create_small_df, run_concurrently
from fitloom.operators.classifiers.models import ScoringModel
from fitloom.operators.classifiers.trees import TreeModel
from fitloom.operators.metrics import accuracy

MAX_FOLDS = 100
MIN_ROWS_PER_TASK = 200_000

Learner = Callable[[DataFrame, int], ScoringModel | TreeModel]


def cross_validate(
    folded: DataFrame, width: int, learners: Mapping[str, Learner]
) -> DataFrame:
    """Return ``(model, fold, n_test, n_correct, accuracy)`` for each learner, holding out each ``fold`` in turn.

    The fits run concurrently and each scans ``folded`` several times, so pass a cached or materialised DataFrame.
    """
    spark = folded.sparkSession
    fold_sizes = dict(
        collect_at_most(folded.groupBy("fold").count(), MAX_FOLDS, "folds")
    )
    # Concurrent fits already saturate the cores, so over-partitioning a small table only adds overhead to each scan.
    coalesced_df = folded.coalesce(1 + sum(fold_sizes.values()) // MIN_ROWS_PER_TASK)

    def score_fold(name: str, fold: int) -> tuple:
        model = learners[name](coalesced_df.filter(col("fold") != fold), width)
        return (
            name,
            fold,
            *accuracy(model.predict(coalesced_df.filter(col("fold") == fold))).first(),
        )

    scores = run_concurrently(
        spark,
        *(
            partial(score_fold, name, fold)
            for name in learners
            for fold in sorted(fold_sizes)
        ),
    )
    return create_small_df(
        spark,
        scores,
        "model string, fold int, n_test bigint, n_correct bigint, accuracy double",
    )
