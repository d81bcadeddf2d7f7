"""k-NN classification by unweighted majority vote (Cover and Hart, 1967)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_remove,
    col,
    count,
    expr,
    get,
    inline,
    size,
    struct,
    transform,
    try_divide,
)

from fitloom.functions.scalars import array_literal, named
from fitloom.operators.frames import with_column_evaluated_once
from fitloom.operators.neighbors.search import nearest_neighbors


def majority_vote(labels: Column) -> Column:
    """Return a ``(prediction, votes)`` struct for an array of labels sorted nearest first, or null if it is empty.

    Ties go to the label that appears first, which ``mode`` does not guarantee.
    """

    def build_sort_key(label: Column, index: Column) -> Column:
        return struct(
            size(array_remove(labels, label)).alias("against"),
            index,
            label.alias("label"),
        )

    def to_prediction(winner: Column) -> Column:
        return struct(
            winner["label"].alias("prediction"),
            (size(labels) - winner["against"]).alias("votes"),
        )

    winner = array_min(transform(array_distinct(labels), build_sort_key))
    return transform(array(winner), to_prediction)[0]


def knn_classify(
    queries: DataFrame, corpus: DataFrame, k: int, width: int, **search_options
) -> DataFrame:
    """Replace ``features`` with ``prediction``, ``votes`` and ``nearest_id``, all null if there are no neighbours.

    ``search_options`` are passed to :func:`nearest_neighbors`. Corpus rows without a label are ignored.
    """
    knn_df = nearest_neighbors(
        queries, corpus.dropna(subset="label"), k, width, **search_options
    )
    labels_df = knn_df.withColumns(
        {"nearest_id": get("neighbors", 0)["id"], "_labels": col("neighbors.label")}
    )
    return labels_df.select("*", inline(array(majority_vote(col("_labels"))))).drop(
        "neighbors", "_labels"
    )


def knn_accuracy_sweep(
    queries: DataFrame,
    corpus: DataFrame,
    ks: Sequence[int],
    width: int,
    by: Sequence[str] = (),
    **search_options,
) -> DataFrame:
    """Return ``(k, *by, n_test, n_correct, accuracy)`` for each ``k``, using a single search at the largest ``k``."""
    ks = sorted(set(ks))
    knn_df = nearest_neighbors(
        queries, corpus.dropna(subset="label"), ks[-1], width, **search_options
    )
    group_cols = [named(name) for name in by]
    labels_per_k = transform(
        array_literal(ks, "array<int>"), lambda k: F.slice("neighbors.label", 1, k)
    )
    hits = transform(
        labels_per_k, lambda labels: majority_vote(labels)["prediction"] == col("label")
    )
    hits_df = with_column_evaluated_once(knn_df, "_hits", hits)
    scores = [
        expr(f"struct({k:d} AS k, count_if(_hits[{i}]) AS n_correct)")
        for i, k in enumerate(ks)
    ]
    totals = hits_df.groupBy(*group_cols).agg(
        count("*").alias("n_test"), array(*scores).alias("scores")
    )
    accuracy = try_divide("n_correct", "n_test").alias("accuracy")
    return totals.select("*", inline("scores")).select(
        "k", *group_cols, "n_test", "n_correct", accuracy
    )
