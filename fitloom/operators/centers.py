"""Utilities for storing and loading cluster centres and for executor-side computations on batches of points."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_contains, col

from fitloom.errors import ModelError
from fitloom.execution import collect_at_most, create_small_df
from fitloom.functions.scalars import array_literal, named
from fitloom.operators.matrices import chunk_slices

MAX_CLUSTERS = 65_536
TIE_TOLERANCE = 1e-12  # Relative difference below which a matrix product cannot reliably order two distances.


def collect_model_rows(
    model_df: DataFrame, k: int | None = None
) -> dict[int, list[Row]]:
    """Collect the rows of a ``(k, component, ...)`` table in component order, for all models or only for ``k``."""
    filtered_df = model_df if k is None else model_df.filter(col("k") == k)
    models: dict[int, list[Row]] = {} if k is None else {k: []}
    for row in collect_at_most(
        filtered_df.orderBy("k", "component"), MAX_CLUSTERS, "model components"
    ):
        models.setdefault(row.k, []).append(row)
    for size, rows in models.items():
        if len(rows) != size or [row.component for row in rows] != list(range(size)):
            raise ModelError(
                f"the model for k = {size} must hold each of its components, from 0, exactly once"
            )
    return models


def to_finite_array(values: list, ndim: int, description: str) -> np.ndarray:
    """Convert nested lists from a model table to an array. Raise ``ModelError`` with ``description`` if malformed."""
    try:
        array = np.array(values, dtype=np.float64)
    except ValueError as error:
        raise ModelError(f"{description} differ in length") from error
    if array.ndim != ndim or array.size == 0 or not np.isfinite(array).all():
        raise ModelError(f"{description} must hold finite numbers only")
    return array


def load_centers(model_df: DataFrame, k: int | None = None) -> dict[int, np.ndarray]:
    """Load and validate the centres in a ``(k, component, center)`` table, for all models or only for ``k``."""
    return {
        size: to_finite_array(
            [row.center for row in rows], 2, f"the centres for k = {size}"
        )
        for size, rows in collect_model_rows(
            model_df.select("k", "component", "center"), k
        ).items()
    }


def centers_to_df(spark: SparkSession, models: Sequence[np.ndarray]) -> DataFrame:
    """Convert centre matrices to a DataFrame with the schema that :func:`load_centers` expects."""
    rows = [
        (len(centers), i, center.tolist())
        for centers in models
        for i, center in enumerate(centers)
    ]
    return create_small_df(spark, rows, "k int, component int, center array<double>")


def take_distinct_vectors(vectors_df: DataFrame, order_col: str, k: int) -> np.ndarray:
    """Return the first ``k`` distinct ``features`` vectors ordered by ``order_col``, or all if there are fewer.

    Each scan takes the first ``k`` rows with unseen vectors, without a shuffle. One scan is enough unless those rows
    contain duplicates.
    """
    if not 1 <= k <= MAX_CLUSTERS:
        raise ModelError(f"a model has from 1 to {MAX_CLUSTERS} clusters, not {k}")
    seen: list[tuple] = []
    while len(seen) < k:
        unseen_df = vectors_df.filter(
            ~array_contains(
                array_literal(seen, "array<array<double>>"), col("features")
            )
        )
        rows = unseen_df.orderBy(named(order_col)).select("features").take(k)
        seen += dict.fromkeys(tuple(row.features) for row in rows)
        if len(rows) < k:
            break
    return np.array(seen[:k], dtype=np.float64)


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index.

    Centres are ranked with a single matrix product. The few near ties are resolved by computing distances directly.
    """
    center_sq_norms = (centers**2).sum(axis=1)
    ones_and_indices = np.stack(
        [np.ones(len(centers)), np.arange(len(centers))]
    ).astype(np.float32)
    assignments = np.empty(len(points), np.intp)
    for rows in chunk_slices(len(points), min(len(centers), 512)):
        scores = (-2 * centers) @ points[rows].T
        scores += center_sq_norms[:, None]
        tolerance = TIE_TOLERANCE * (
            np.einsum("ij,ij->i", points[rows], points[rows]) + center_sq_norms.max()
        )
        is_candidate = ~(scores > scores.min(axis=0) + tolerance)
        n_candidates, assignments[rows] = ones_and_indices @ is_candidate.astype(
            np.float32
        )
        near_ties = np.flatnonzero(n_candidates > 1)
        if near_ties.size:
            assignments[rows.start + near_ties] = _nearest_center_exact(
                points[rows][near_ties], centers, is_candidate[:, near_ties]
            )
    return assignments


def choose_origin(centers: np.ndarray) -> np.ndarray:
    """Return the centre with the smallest max norm, to use as the origin for sums.

    This centre shares any large offset in the data and is not a distant outlier.
    """
    return centers[np.abs(centers).max(axis=1).argmin()]


def cluster_counts_and_sums(
    points: np.ndarray, assignments: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the points in each of the ``k`` clusters."""
    sums = np.zeros((k, points.shape[1]))
    for rows in chunk_slices(len(points), min(k, 512)):
        sums += (assignments[rows] == np.arange(k)[:, None]).astype(
            np.float64
        ) @ points[rows]
    return np.bincount(assignments, minlength=k), sums


def distance_margins(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return a lower bound on the gap between each point's distances to its nearest and second-nearest centres."""
    center_sq_norms = (centers**2).sum(axis=1)
    margins = np.empty(len(points))
    for rows in chunk_slices(len(points), min(len(centers), 512)):
        point_sq_norms = np.einsum("ij,ij->i", points[rows], points[rows])
        sq_dists = (
            (-2 * centers) @ points[rows].T + center_sq_norms[:, None] + point_sq_norms
        )
        nearest = second_nearest = np.full(len(point_sq_norms), np.inf)
        for sq_dist in sq_dists:
            nearest, second_nearest = np.minimum(nearest, sq_dist), np.minimum(
                second_nearest, np.maximum(nearest, sq_dist)
            )
        tolerance = TIE_TOLERANCE * (point_sq_norms + center_sq_norms.max())
        margins[rows] = np.sqrt(np.maximum(second_nearest - tolerance, 0)) - np.sqrt(
            nearest + tolerance
        )
    return margins


def _nearest_center_exact(
    points: np.ndarray, centers: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    sq_dists = np.full(is_candidate.shape, np.inf)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        sq_dists[i, is_candidate[i]] = (
            (points[is_candidate[i]] - centers[i]) ** 2
        ).sum(axis=1)
    return sq_dists.argmin(axis=0)
