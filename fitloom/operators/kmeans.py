"""Lloyd's k-means with given or sampled initial centres.

MLlib's ``KMeans`` does not accept initial centres and stops on a tolerance, so its fits cannot be reproduced. Here
each iteration assigns every row to its nearest centre, breaking ties by lowest index, and moves the centre of each
non-empty cluster to its mean. A fit converges on the first iteration that changes no assignment. One scan of the
cached rows runs one iteration of every active fit, and only per-cluster sums leave the executors.

In a long fit, most iterations move the centres only slightly, so only rows near a cluster boundary can be
reassigned. For large tables, those rows are cached separately and the rest are skipped, with identical assignments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    isnotnull,
    posexplode_outer,
    sqrt,
    when,
)

from fitloom.execution import get_parallelism
from fitloom.functions.arrays import MAX_UNROLLED_WIDTH, Coordinates, argmin
from fitloom.operators.centers import (
    distance_margins,
    nearest_center,
    choose_origin,
    cluster_counts_and_sums,
)
from fitloom.operators.matrices import (
    CachedBlocks,
    VectorScan,
    chunk_slices,
    to_matrix,
    restore_nulls,
)
from fitloom.sources.progress import FitCheckpoint

MAX_ITERATIONS = 300
PASSES_PER_SAVE = 10
MAX_COMPILED_TERMS = 256  # Centres times dimensions. Larger models are scored by matrix multiplication instead.

MIN_BORDER_WORK = (
    1 << 23
)  # Multiplications per core per iteration. Below this, job startup dominates the scan cost.
BOUNDARY_ITERATIONS = 6  # The boundary region is sized for this many iterations at the current rate of centre drift.
MAX_BOUNDARY_WIDTH = 0.3  # Relative to the typical distance between neighbouring centres. Wider regions hold most rows.


class KMeansFit(NamedTuple):
    """The state of one fit after ``passes`` iterations."""

    centers: np.ndarray
    last_assigned: np.ndarray  # Centres used in the last assignment step.
    sizes: np.ndarray  # Row count per cluster from that step.
    sums: np.ndarray  # Vector sum per cluster, relative to a fixed origin.
    passes: int = 0
    converged: bool = False


class ClusterDispersion(NamedTuple):
    """The row count and per-dimension sum of squared deviations from the centre for each cluster."""

    sizes: np.ndarray
    squares: np.ndarray

    @property
    def sse(self) -> float:
        """The sum of squared errors, which is the k-means objective."""
        return float(self.squares.sum())


def kmeans_fit(
    blocks: CachedBlocks,
    initial_centers: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
    progress_dir: str | None = None,
) -> list[KMeansFit]:
    """Run one independent fit per matrix of initial centres. The first iteration never counts as converged.

    If ``progress_dir`` is set, state is checkpointed every few iterations and whenever a fit finishes. A later call
    with the same rows and initial centres resumes from that checkpoint.
    """
    checkpoint = FitCheckpoint(
        blocks.table.sparkSession,
        progress_dir,
        blocks.checksum,
        max_iterations,
        *initial_centers,
    )
    saved_state = checkpoint.load()
    fits = (
        _deserialize_fits(saved_state, len(initial_centers))
        if saved_state
        else [KMeansFit(c, c, np.zeros(len(c)), 0 * c) for c in initial_centers]
    )
    with closing(_BoundaryRowFilter(blocks)) as boundary_filter:
        while active_fits := {
            i: fit
            for i, fit in enumerate(fits)
            if not fit.converged and fit.passes < max_iterations
        }:
            candidates = boundary_filter.rows_that_may_move(active_fits)
            updated_fits = _one_pass(
                candidates,
                list(active_fits.values()),
                choose_origin(np.vstack(initial_centers)),
                is_whole=candidates is blocks,
            )
            for i, fit in zip(active_fits, updated_fits, strict=True):
                fits[i] = fit
            iteration = updated_fits[0].passes
            if (
                iteration % PASSES_PER_SAVE == 0
                or iteration == max_iterations
                or any(fit.converged for fit in updated_fits)
            ):
                checkpoint.save(iteration, _serialize_fits(fits))
    return fits


def compute_cluster_sums(blocks: VectorScan, centers: np.ndarray) -> list[np.ndarray]:
    """Return the count and sum of the rows nearest each centre."""

    def aggregate_block(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return cluster_counts_and_sums(
            points, nearest_center(points, centers), len(centers)
        )

    return blocks.sum(aggregate_block, [centers.shape[:1], centers.shape])


def kmeans_sse(
    blocks: CachedBlocks, models: Sequence[np.ndarray]
) -> list[ClusterDispersion]:
    """Compute cluster sizes and squared errors for each matrix of centres in a single scan."""

    def aggregate_block(points: np.ndarray) -> Iterator[np.ndarray]:
        for centers in models:
            clusters = nearest_center(points, centers)
            yield from cluster_counts_and_sums(
                (points - centers[clusters]) ** 2, clusters, len(centers)
            )

    totals = iter(
        blocks.sum(
            aggregate_block,
            [
                shape
                for centers in models
                for shape in (centers.shape[:1], centers.shape)
            ],
        )
    )
    return [
        ClusterDispersion(next(totals).astype(np.int64), next(totals)) for _ in models
    ]


def kmeans_assign(df: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add the nearest ``cluster`` and the ``sq_distance`` to it, without a shuffle. Both are null for null vectors."""
    if centers.size <= MAX_COMPILED_TERMS and centers.shape[1] <= MAX_UNROLLED_WIDTH:
        sq_distances = when(isnotnull("features"), col("_squares"))
        assignment_columns = {
            "cluster": argmin(sq_distances),
            "sq_distance": array_min(sq_distances),
        }
        return (
            _with_squared_distances(df, centers)
            .withColumns(assignment_columns)
            .drop("_squares")
        )

    @arrow_udf("cluster int, sq_distance double")
    def score(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors.drop_null(), centers.shape[1])
        clusters = np.empty(len(points), np.int32)
        sq_distances = np.empty(len(points))
        for row_slice in chunk_slices(*points.shape):
            clusters[row_slice] = nearest_center(
                points[row_slice].astype(np.float64), centers
            )
            sq_distances[row_slice] = (
                (points[row_slice] - centers[clusters[row_slice]]) ** 2
            ).sum(axis=1)
        return restore_nulls(
            vectors,
            pa.StructArray.from_arrays(
                [clusters, sq_distances], ["cluster", "sq_distance"]
            ),
        )

    return (
        df.withColumn("_nearest", score("features"))
        .select("*", "_nearest.*")
        .drop("_nearest")
    )


def center_distances(df: DataFrame, centers: np.ndarray) -> DataFrame:
    """Explode each row into one row per centre, with its ``cluster`` index and Euclidean ``distance``."""
    pairs = _with_squared_distances(df, centers).select(
        "*", posexplode_outer("_squares").alias("cluster", "distance")
    )
    return pairs.withColumn("distance", sqrt("distance")).drop("_squares")


def cluster_members(
    assignments: DataFrame, dimensions: Sequence[int] = (0, 1)
) -> DataFrame:
    """Replace ``features`` with one ``x<d>`` column per selected dimension, for a cluster scatter plot."""
    return assignments.withColumns(
        {f"x{d}": col("features")[d] for d in dimensions}
    ).drop("features")


def _with_squared_distances(df: DataFrame, centers: np.ndarray) -> DataFrame:
    vector_exprs = Coordinates(centers.shape[1])
    temp_columns = vector_exprs.columns
    return (
        df.withColumns(temp_columns)
        .withColumn("_squares", array(*map(vector_exprs.squared_distance, centers)))
        .drop(*temp_columns)
    )


class _BoundaryRowFilter:
    """Selects the rows that an iteration must scan.

    By the triangle inequality, a row keeps its cluster unless the combined drift of two centres exceeds its margin.
    The subset of rows with a margin up to a threshold can therefore be reused until the drift exceeds that threshold.
    """

    def __init__(self, blocks: CachedBlocks):
        self._all = self._chosen = blocks
        self._limits: dict[int, tuple[np.ndarray, float]] = (
            {}
        )  # Per fit: centres at selection time, margin threshold.
        self._cache = ExitStack()

    def rows_that_may_move(self, fits: dict[int, KMeansFit]) -> CachedBlocks:
        """Return a superset of the rows that the next iteration of any fit will reassign."""
        active_limits = [
            (*limit, fits[i].centers) for i, limit in self._limits.items() if i in fits
        ]
        if active_limits and all(
            _max_center_drift(reference_centers, centers) <= threshold
            for reference_centers, threshold, centers in active_limits
        ):
            return self._chosen
        self.close()
        limits = {
            i: (
                fit.last_assigned,
                BOUNDARY_ITERATIONS * _max_center_drift(fit.last_assigned, fit.centers),
            )
            for i, fit in fits.items()
        }
        if all(fit.passes for fit in fits.values()) and self._pays_off(
            list(limits.values())
        ):

            def is_near_boundary(points: np.ndarray) -> np.ndarray:
                stable_masks = [
                    distance_margins(points - centers[0], centers - centers[0])
                    > threshold
                    for centers, threshold in limits.values()
                ]
                return ~np.all(stable_masks, axis=0)

            self._chosen, self._limits = (
                self._cache.enter_context(self._all.subset(is_near_boundary)),
                limits,
            )
        return self._chosen

    def close(self) -> None:
        """Unpersist the cached boundary rows."""
        self._cache.close()
        self._chosen, self._limits = self._all, {}

    def _pays_off(self, limits: list[tuple[np.ndarray, float]]) -> bool:
        scan_cost = self._all.n_rows * sum(centers.size for centers, _ in limits)
        is_large = scan_cost >= MIN_BORDER_WORK * get_parallelism(
            self._all.table.sparkSession
        )
        return is_large and all(
            threshold <= MAX_BOUNDARY_WIDTH * distance_margins(centers, centers).mean()
            for centers, threshold in limits
        )


def _max_center_drift(before: np.ndarray, after: np.ndarray) -> float:
    """Return the sum of the two largest centre displacements."""
    return float(np.sort(np.linalg.norm(after - before, axis=1))[-2:].sum())


def _one_pass(
    blocks: CachedBlocks, fits: list[KMeansFit], origin: np.ndarray, is_whole: bool
) -> list[KMeansFit]:
    """Run one iteration of each fit, computing sums relative to ``origin``.

    Reassigned rows are detected by recomputing the previous iteration's assignments, which avoids per-row state.
    A full scan recomputes the sums; a boundary scan updates them incrementally from the reassigned rows.
    """

    def compute_fit_stats(
        points: np.ndarray, fit: KMeansFit
    ) -> tuple[np.ndarray, np.ndarray, int]:
        k = len(fit.centers)
        current_clusters = nearest_center(points, fit.centers - origin)
        previous_clusters = (
            nearest_center(points, fit.last_assigned - origin)
            if fit.passes
            else current_clusters
        )
        reassigned = np.flatnonzero(current_clusters != previous_clusters)
        if is_whole:
            return *cluster_counts_and_sums(points, current_clusters, k), len(
                reassigned
            )
        added, removed = (
            cluster_counts_and_sums(points[reassigned], clusters[reassigned], k)
            for clusters in (current_clusters, previous_clusters)
        )
        return added[0] - removed[0], added[1] - removed[1], len(reassigned)

    def aggregate_block(points: np.ndarray) -> list:
        points = points - origin
        return [stat for fit in fits for stat in compute_fit_stats(points, fit)]

    totals = iter(
        blocks.sum(
            aggregate_block,
            [shape for fit in fits for shape in (fit.sizes.shape, fit.sums.shape, ())],
        )
    )
    updated_fits = []
    for fit in fits:
        sizes = next(totals)
        sums = next(totals)
        n_reassigned = next(totals)
        if not is_whole:
            sizes, sums = fit.sizes + sizes, fit.sums + sums
        means = np.where(
            sizes[:, None] > 0,
            origin + sums / np.maximum(sizes, 1)[:, None],
            fit.centers,
        )
        updated_fits.append(
            KMeansFit(
                means,
                fit.centers,
                sizes,
                sums,
                fit.passes + 1,
                fit.passes > 0 and not n_reassigned,
            )
        )
    return updated_fits


def _serialize_fits(fits: list[KMeansFit]) -> dict[str, np.ndarray]:
    return {
        f"{name}_{i}": value
        for i, fit in enumerate(fits)
        for name, value in fit._asdict().items()
    }


def _deserialize_fits(state: dict[str, np.ndarray], n_fits: int) -> list[KMeansFit]:
    saved_fields = (
        [state[f"{name}_{i}"] for name in KMeansFit._fields] for i in range(n_fits)
    )
    return [
        KMeansFit(*arrays, int(n_iterations), bool(converged))
        for *arrays, n_iterations, converged in saved_fields
    ]
