"""Mean vectors and covariance matrices of the ``features`` column, numerically stable under large offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zip_with,
)

from fitloom.execution import get_parallelism
from fitloom.functions.arrays import MAX_UNROLLED_WIDTH
from fitloom.functions.scalars import is_finite, named
from fitloom.operators.matrices import to_matrix, to_vectors

BAND_ROWS = 16  # Rows of a partial scatter matrix that are shuffled as one record and share one copy of its mean.
MAX_UNROLLED_PAIRS_WIDTH = (
    12  # Gives 78 pairs, below Spark's 100-field limit for whole-stage codegen.
)

_BAND_MOMENTS_SCHEMA = (
    "first int, n_rows bigint, total_weight double, origin array<double>, shift array<double>, "
    "scatter array<array<double>>"
)


def group_means(df: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Return the mean vector of each group as ``(*keys, dim, n_rows, mean)``."""
    return _compute_means(df.withColumn("_weight", lit(1.0)), keys, width).drop(
        "total_weight"
    )


def weighted_mean(
    df: DataFrame, keys: Sequence[str], width: int, weight_col: str
) -> DataFrame:
    """Return weighted means as ``(*keys, dim, n_rows, total_weight, mean)``, using only finite, positive weights."""
    return _compute_means(_filter_valid_weights(df, weight_col), keys, width)


def covariance(df: DataFrame, width: int) -> DataFrame:
    """Return the sample covariance matrix as ``(i, j, n_rows, cov)``. With fewer than two rows, ``cov`` is null."""
    scatter_df = _scatter_rows(df.withColumn("_weight", lit(1.0)), width)
    dimensions_df = df.sparkSession.range(width).select(
        col("id").cast("int").alias("i")
    )
    entries_df = dimensions_df.join(scatter_df, "i", "left").select(
        "i",
        coalesce("n_rows", lit(0)).alias("n_rows"),
        posexplode(coalesce("scatter", array_repeat(lit(0.0), width))).alias(
            "j", "scatter"
        ),
    )
    n_rows = col("n_rows")
    return entries_df.select(
        "i", "j", "n_rows", when(n_rows > 1, col("scatter") / (n_rows - 1)).alias("cov")
    )


def weighted_covariance(
    df: DataFrame, width: int, weight_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's weighted covariance as ``(*by, i, j, total_weight, cov)``, without bias correction.

    Only rows with a finite, positive weight are used; if there are none, the result is empty. Grouped results also
    include ``n_rows``.
    """
    if by:
        return _group_covariance(_filter_valid_weights(df, weight_col), width, by)
    scatter_df = _scatter_rows(_filter_valid_weights(df, weight_col), width)
    entries_df = scatter_df.select(
        "i", "total_weight", posexplode("scatter").alias("j", "scatter")
    )
    return entries_df.select(
        "i", "j", "total_weight", (col("scatter") / col("total_weight")).alias("cov")
    )


def _group_covariance(df: DataFrame, width: int, by: Sequence[str]) -> DataFrame:
    """Compute per-group covariance in two scans: means, then centred products. The join is salted to handle skew."""
    salt = pmod(xxhash64("features", "_weight"), lit(get_parallelism(df.sparkSession)))
    salted_df = df.select(
        struct(*map(named, by)).alias("_group"),
        salt.alias("_salt"),
        "features",
        "_weight",
    )
    means_df = salted_df.groupBy("_group").agg(
        _mean_vector(width).alias("_means"), collect_set("_salt").alias("_salt")
    )
    joined_df = salted_df.join(
        means_df.withColumn("_salt", explode("_salt")), ["_group", "_salt"]
    )
    centered_df = joined_df.select(
        "_group",
        "_weight",
        zip_with("features", "_means", lambda x, m: x - m).alias("_gaps"),
    )
    i, j = col("i"), col("j")
    symmetric_pairs = array_distinct(
        array(struct(i, j), struct(j.alias("i"), i.alias("j")))
    )
    cov = (
        when(col("n_rows") > 1, col("scatter") / col("total_weight"))
        .otherwise(0.0)
        .alias("cov")
    )
    return _upper_scatter(centered_df, width).select(
        "_group.*", inline(symmetric_pairs), "n_rows", "total_weight", cov
    )


def _upper_scatter(centered_df: DataFrame, width: int) -> DataFrame:
    """Compute each group's weighted scatter matrix for ``i <= j``. Narrow vectors are aggregated before exploding."""
    totals = count("*").alias("n_rows"), F.sum("_weight").alias("total_weight")
    if width <= MAX_UNROLLED_PAIRS_WIDTH:
        pairs = combinations_with_replacement(range(width), 2)
        entries = [
            expr(
                f"struct({i} i, {j} j, sum(_weight * _gaps[{i}] * _gaps[{j}]) scatter)"
            )
            for i, j in pairs
        ]
        aggregated_df = centered_df.groupBy("_group").agg(
            *totals, array(*entries).alias("_cells")
        )
        return aggregated_df.select(
            "_group", "n_rows", "total_weight", inline("_cells")
        )
    exploded_df = centered_df.select("*", posexplode("_gaps").alias("i", "_left"))
    pairs_df = exploded_df.select(
        "_group", "_weight", "i", "_left", posexplode("_gaps").alias("j", "_right")
    )
    scatter = F.sum(col("_weight") * col("_left") * col("_right")).alias("scatter")
    return (
        pairs_df.filter(col("i") <= col("j"))
        .groupBy("_group", "i", "j")
        .agg(*totals, scatter)
    )


def _filter_valid_weights(df: DataFrame, weight_col: str) -> DataFrame:
    weight = named(weight_col).cast("double")
    return df.filter((weight > 0) & is_finite(weight)).withColumn("_weight", weight)


def _compute_means(df: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    group_cols = [named(key) for key in keys]
    aggregated_df = df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"),
        F.sum("_weight").alias("total_weight"),
        _mean_vector(width).alias("_means"),
    )
    entries_df = aggregated_df.select("*", posexplode("_means").alias("dim", "mean"))
    return entries_df.select(*group_cols, "dim", "n_rows", "total_weight", "mean")


def _mean_vector(width: int) -> Column:
    features = col("features")
    weight = col("_weight")
    if width <= MAX_UNROLLED_WIDTH:
        return array(
            *(F.sum(weight * features[i]) / F.sum(weight) for i in range(width))
        )
    return vector_to_array(
        Summarizer.mean(array_to_vector(features.cast("array<double>")), weight)
    )


def _scatter_rows(df: DataFrame, width: int) -> DataFrame:
    """Compute the scatter matrix, the weighted sum of (x - mean)(x - mean)', with one row per dimension ``i``.

    Each task reduces its rows to one matrix centred on their local mean, and the matrices are merged band by band on
    the executors (Chan, Golub and LeVeque, 1983). Only centred values are multiplied, so offsets cost no precision.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = _RunningMoments(np.arange(width), width)
        for batch in filter(len, batches):
            points = to_matrix(batch["features"], width).astype(np.float64)
            weights = batch["_weight"].to_numpy()
            origin = points[0].copy()
            points -= origin
            shift = weights @ points / weights.sum()
            points -= shift
            points *= np.sqrt(weights)[:, None]
            moments.add(len(points), weights.sum(), origin, shift, points.T @ points)
        if moments.n_rows:
            yield moments.to_batch()

    def merge_moments(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = _RunningMoments(np.arange(key[0].as_py(), width)[:BAND_ROWS], width)
        for batch in batches:
            totals = [batch[name].to_numpy() for name in ("n_rows", "total_weight")]
            mean_terms = [
                batch[name].flatten().to_numpy().reshape(-1, width)
                for name in ("origin", "shift")
            ]
            bands = (
                batch["scatter"]
                .flatten()
                .flatten()
                .to_numpy()
                .reshape(-1, *moments.scatter.shape)
            )
            for partial_moments in zip(*totals, *mean_terms, bands, strict=True):
                moments.add(*partial_moments)
        yield moments.to_batch()

    partials_df = df.select("features", "_weight").mapInArrow(
        compute_partial_moments, _BAND_MOMENTS_SCHEMA
    )
    merged_df = partials_df.groupBy("first").applyInArrow(
        merge_moments, _BAND_MOMENTS_SCHEMA
    )
    scatter_df = merged_df.select(
        "first",
        "n_rows",
        "total_weight",
        posexplode("scatter").alias("place", "scatter"),
    )
    return scatter_df.select(
        (col("first") + col("place")).alias("i"), "n_rows", "total_weight", "scatter"
    )


class _RunningMoments:
    """Accumulator for the count, total weight, mean and the given rows of the scatter matrix.

    The mean is stored as an input vector plus a separate shift, since summing them would lose precision needed for
    merging.
    """

    def __init__(self, rows: np.ndarray, width: int):
        self.rows, self.n_rows, self.weight = rows, 0, 0.0
        self.origin = np.zeros(width)
        self.shift = np.zeros(width)
        self.scatter = np.zeros((len(rows), width))

    def add(
        self,
        n_rows: int,
        weight: float,
        origin: np.ndarray,
        shift: np.ndarray,
        scatter: np.ndarray,
    ) -> None:
        if self.n_rows == 0:
            self.origin = origin
        delta = (origin - self.origin) + (shift - self.shift)
        weight_fraction = weight / (self.weight + weight)
        self.scatter += scatter + self.weight * weight_fraction * np.outer(
            delta[self.rows], delta
        )
        self.shift += weight_fraction * delta
        self.n_rows += n_rows
        self.weight += weight

    def to_batch(self) -> pa.RecordBatch:
        """Serialise to one record per band of rows, keyed by the index of its ``first`` row."""
        offsets = np.append(
            np.arange(0, len(self.rows), BAND_ROWS), len(self.rows)
        ).astype(np.int32)
        n_bands = len(offsets) - 1
        return pa.record_batch(
            {
                "first": self.rows[offsets[:-1]].astype(np.int32),
                "n_rows": np.full(n_bands, self.n_rows),
                "total_weight": np.full(n_bands, self.weight),
                "origin": to_vectors(np.tile(self.origin, (n_bands, 1))),
                "shift": to_vectors(np.tile(self.shift, (n_bands, 1))),
                "scatter": pa.ListArray.from_arrays(offsets, to_vectors(self.scatter)),
            }
        )
