"""Partition a corpus into Voronoi cells around pivot points, so that each query searches only nearby cells."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, explode, lit, row_number, xxhash64

from fitloom.functions.scalars import seeded_index
from fitloom.operators.centers import nearest_center
from fitloom.operators.kmeans import kmeans_fit
from fitloom.operators.matrices import (
    packed,
    chunk_slices,
    to_lists,
    to_matrix,
    to_vectors,
)
from fitloom.operators.neighbors.tiles import CellPartitionedRows
from fitloom.operators.sampling import sample_rows
from fitloom.sources.storage import checkpoint

N_PRINCIPAL_COMPONENTS = 32
PCA_SAMPLE_SIZE = 1024
SAMPLED_ROWS_PER_CELL = 64
FITTING_PASSES = 2
CELL_SKEW_FACTOR = 4  # A cell is skewed above this multiple of the average row count.
BOUND_TOLERANCE = 1e-9  # Relative tolerance for rounding error, so borderline cells are searched rather than pruned.


class VoronoiIndex:
    """An index that assigns each corpus row to the cell of its nearest pivot.

    The pivots are randomly sampled rows. With ``fitted``, which is suitable only for approximate search, vectors are
    projected onto a sample's top 32 principal components and a few k-means iterations refine the pivots. With at least
    sqrt(n) rows per cell, the pivots sent to every task then take 256 MB for a trillion rows of any width.
    """

    def __init__(
        self,
        corpus_df: DataFrame,
        n_rows: int,
        width: int,
        rows_per_cell: float,
        fitted: bool = False,
        seed: int = 0,
    ):
        n_cells = math.ceil(n_rows / max(rows_per_cell, math.sqrt(n_rows)))
        self._rows_per_cell = n_rows / n_cells
        stride = max(1, n_rows // (n_cells * SAMPLED_ROWS_PER_CELL))
        sample_df = corpus_df.select("id", "features").filter(
            seeded_index(seed, stride, col("id")) == 0
        )
        if fitted:
            sample_df = checkpoint(sample_df)

        def sample_features(rows: DataFrame, n: int) -> pa.ChunkedArray:
            return (
                sample_rows(rows, "id", n, seed + 1)
                .select("features")
                .toArrow()["features"]
            )

        basis = np.eye(width)
        if fitted and width > N_PRINCIPAL_COMPONENTS:
            pca_sample = to_matrix(sample_features(sample_df, PCA_SAMPLE_SIZE), width)
            basis = np.linalg.eigh(np.cov(pca_sample.T, bias=True))[1][
                :, -N_PRINCIPAL_COMPONENTS:
            ].copy()
        self._locate = project = partial(_locate, basis=basis)

        @arrow_udf("array<double>")
        def project_batch(vectors: pa.Array) -> pa.Array:
            return to_vectors(project(vectors))

        projected_df = sample_df.withColumn("features", project_batch("features"))
        if fitted:
            projected_df = checkpoint(
                projected_df
            )  # Avoids a second Python worker in each task that packs the rows.
        pivots = np.unique(
            to_matrix(sample_features(projected_df, n_cells), basis.shape[1]), axis=0
        )
        if fitted:
            with packed(projected_df, basis.shape[1]) as blocks:
                pivots = np.unique(
                    kmeans_fit(blocks, [pivots], FITTING_PASSES)[0].centers, axis=0
                )

        @arrow_udf("int")
        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(nearest_center(project(vectors), pivots), pa.int32())

        self.pivots = pivots
        self.corpus = _with_cell_counts(
            checkpoint(corpus_df.withColumn("cell", assign_cell("features"))),
            len(pivots),
        )

    def thin_out(self, k: int) -> VoronoiIndex:
        """Apply :func:`limit_duplicates` to skewed cells, which is where heavily duplicated vectors end up."""
        corpus_df, sizes = self.corpus
        skewed_cells = np.flatnonzero(
            sizes > CELL_SKEW_FACTOR * self._rows_per_cell
        ).tolist()
        if skewed_cells:
            is_skewed = col("cell").isin(skewed_cells)
            capped_df = limit_duplicates(corpus_df.filter(is_skewed), k)
            self.corpus = _with_cell_counts(
                checkpoint(corpus_df.filter(~is_skewed).unionByName(capped_df)),
                len(sizes),
            )
        return self

    def nearest(self, n_cells: int, min_rows: int) -> Column:
        """Return each query's ``n_cells`` nearest cells in order, adding more if needed to reach ``min_rows`` rows."""
        sizes = self.corpus.sizes

        def select_nearest(sq_dists: np.ndarray, *_) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(sq_dists, axis=1)
            ordered_sizes = sizes[order]
            is_selected = (np.arange(len(sizes)) < n_cells) | (
                ordered_sizes.cumsum(axis=1) - ordered_sizes < min_rows
            )
            return order[is_selected], is_selected.sum(axis=1)

        return self._choose_cells(select_nearest, lit(0.0))

    def within(self, radius: Column) -> Column:
        """Return every cell that may contain a row within ``radius`` of the query.

        A cell's rows lie beyond the hyperplane halfway between its pivot and the query's nearest pivot, so the distance
        to that hyperplane is a lower bound on the distance to those rows (Lu, Shen, Chen and Ooi, 2012).
        """
        is_nonempty = self.corpus.sizes > 0

        def select_in_radius(
            sq_dists: np.ndarray, pivots: np.ndarray, radii: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            pivot_sq_dists = _squared_distances(pivots[sq_dists.argmin(axis=1)], pivots)
            tolerance = BOUND_TOLERANCE * (
                sq_dists.max(axis=1, keepdims=True)
                + pivot_sq_dists.max(axis=1, keepdims=True)
            )
            excess = sq_dists - sq_dists.min(axis=1, keepdims=True) - tolerance
            is_selected = is_nonempty & ~(
                excess > 2 * np.sqrt(pivot_sq_dists + tolerance) * radii[:, None]
            )
            return np.nonzero(is_selected)[1], is_selected.sum(axis=1)

        return self._choose_cells(select_in_radius, radius)

    def route(self, queries_df: DataFrame) -> CellPartitionedRows:
        """Explode ``cells`` into one row per (query, cell). The input is read twice, so checkpoint it first."""
        return _with_cell_counts(
            queries_df.withColumn("cell", explode("cells")).drop("cells"),
            len(self.pivots),
        )

    def _choose_cells(
        self, select_fn: Callable[..., tuple[np.ndarray, np.ndarray]], radius: Column
    ) -> Column:
        origin = self.pivots.mean(axis=0)
        pivots = self.pivots - origin
        project = self._locate

        @arrow_udf("array<int>")
        def select_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            points = project(vectors)
            radius_values = radii.to_numpy()
            selections = [
                select_fn(
                    _squared_distances(points[rows] - origin, pivots),
                    pivots,
                    radius_values[rows],
                )
                for rows in chunk_slices(len(points), min(max(pivots.shape), 2048))
            ]
            cell_ids, lengths = (
                np.concatenate(parts) for parts in zip(*selections, strict=True)
            )
            return to_lists(cell_ids.astype(np.int32), lengths)

        return select_cells("features", radius)


def limit_duplicates(corpus_df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids for each distinct vector, per ``fold`` if that column exists.

    Ties are broken by id, so further duplicates can never rank in the top ``k``. Spark drops them in each task before
    the shuffle, so a vector may have any number of duplicates.
    """
    partition_keys = [
        xxhash64("features"),
        *(name for name in ("fold", "features") if name in corpus_df.columns),
    ]
    ranked_df = corpus_df.withColumn(
        "_copy", row_number().over(Window.partitionBy(*partition_keys).orderBy("id"))
    )
    return ranked_df.filter(col("_copy") <= k).drop("_copy")


def _with_cell_counts(rows: DataFrame, n_cells: int) -> CellPartitionedRows:
    counts = dict(rows.groupBy("cell").count().collect())
    return CellPartitionedRows(
        rows, np.array([counts.get(cell, 0) for cell in range(n_cells)])
    )


def _locate(vectors: pa.Array, basis: np.ndarray) -> np.ndarray:
    """Project the vectors onto the columns of ``basis``."""
    points = to_matrix(vectors, len(basis))
    return np.concatenate(
        [
            points[rows].astype(np.float64) @ basis
            for rows in chunk_slices(*points.shape)
        ]
    )


def _squared_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T,
        0,
    )
