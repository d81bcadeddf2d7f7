"""Aggregations for box plots, histograms and scatter plots. Only finite values are included.

Broadcast tables have one row per column, or per column and bin, regardless of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from fitloom.execution import create_small_df
from fitloom.functions.scalars import bin_index, finite_or_null, is_finite, named
from fitloom.operators.ordering import Ordering
from fitloom.sources.storage import checkpoint

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR_MULTIPLIER = (
    1.5  # Maximum whisker length, as a multiple of the interquartile range.
)
FENCE_TOLERANCE = 1e-9


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(*id_cols, measure, value)`` rows, keeping only finite values."""
    structs = [
        struct(lit(name).alias("measure"), named(name).cast("double").alias("value"))
        for name in columns
    ]
    return df.select(*map(named, id_cols), inline(array(*structs))).filter(
        is_finite(col("value"))
    )


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact interpolated quartiles, whiskers and outlier counts, with one row per non-empty column.

    Quartiles are looked up by rank in pre-aggregated value counts, so no task has to hold an entire column in
    memory.
    """
    counts_df = checkpoint(
        unpivot_finite_values(df, columns)
        .groupBy("measure", "value")
        .agg(count("*").alias("n"))
    )
    value, n = col("value"), col("n")
    is_low_outlier, is_high_outlier = _outlier_conditions()
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    return (
        counts_df.join(broadcast(_compute_quartiles(counts_df)), "measure")
        .groupBy("measure", "n_values", "q1", "median", "q3")
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(when(is_low_outlier, n).otherwise(0)).alias("n_low"),
            F.sum(when(is_high_outlier, n).otherwise(0)).alias("n_high"),
        )
    )


def box_outliers(
    df: DataFrame, columns: Sequence[str], key_col: str, stats_df: DataFrame
) -> DataFrame:
    """Return ``(key_col, measure, value)`` for values outside the IQR fences, given :func:`box_stats` output."""
    is_low_outlier, is_high_outlier = _outlier_conditions()
    values_df = unpivot_finite_values(df, columns, [key_col]).join(
        broadcast(stats_df), "measure"
    )
    return values_df.filter(is_low_outlier | is_high_outlier).select(
        named(key_col), "measure", "value"
    )


def approximate_box_stats(
    df: DataFrame, features_col: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each vector dimension in one scan.

    A quartile's rank is off by at most ``rank_error`` times the count.
    """
    accuracy = math.ceil(
        2 / rank_error
    )  # Reserve half of the error budget for merging the per-task sketches.
    summary_df = (
        df.select(posexplode(named(features_col)).alias("dim", "value"))
        .groupBy("dim")
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("minimum"),
            percentile_approx("value", list(QUARTILES), accuracy).alias("quartiles"),
            F.max("value").alias("maximum"),
        )
    )
    quartiles = [
        col("quartiles")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))
    ]
    return summary_df.select("dim", "n_values", "minimum", *quartiles, "maximum")


def value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return ``(min, max)`` for each non-empty column. A constant column's range is padded by 0.5 on each side."""
    values = [finite_or_null(named(name).cast("double")) for name in columns]
    bounds = df.agg(*(array(F.min(value), F.max(value)) for value in values)).first()
    return {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in zip(columns, bounds, strict=True)
        if low is not None
    }


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Count values in ``bins`` equal-width bins between each column's min and max, including empty bins."""
    ranges = value_ranges(df, columns)
    edges = [
        (name, i, low + i * (high - low) / bins, low + (i + 1) * (high - low) / bins)
        for name, (low, high) in ranges.items()
        for i in range(bins)
    ]
    structs = [
        struct(lit(name).alias("measure"), _bin_column(name, ranges, bins).alias("bin"))
        for name in columns
    ]
    counts_df = (
        df.select(inline(array(*structs)))
        .groupBy("measure", "bin")
        .agg(count("*").alias("n_values"))
    )
    all_bins_df = create_small_df(
        df.sparkSession, edges, "measure string, bin int, low double, high double"
    )
    return all_bins_df.join(broadcast(counts_df), ["measure", "bin"], "left").fillna(
        0, ["n_values"]
    )


def scatter_bins(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram of ``x`` and ``y`` for each ``by`` group on a shared grid. Empty bins are omitted."""
    ranges = value_ranges(df, [x, y])
    binned_df = df.select(
        *map(named, by),
        _bin_column(x, ranges, bins).alias("x_bin"),
        _bin_column(y, ranges, bins).alias("y_bin"),
    )
    counts_df = binned_df.groupBy(*map(named, binned_df.columns)).agg(
        count("*").alias("n_rows")
    )
    return counts_df.dropna(subset=["x_bin", "y_bin"])


def scatter_matrix_bins(
    df: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram for each ordered pair of columns. A column paired with itself gives its 1D histogram.

    Rows are pre-aggregated by bin combination before being exploded into column pairs.
    """
    ranges = value_ranges(df, columns)
    counts_df = df.groupBy(
        *(_bin_column(name, ranges, bins).alias(name) for name in columns)
    ).agg(count("*").alias("_n"))
    axes = array(
        *(
            struct(lit(name).alias("measure"), named(name).alias("bin"))
            for name in columns
        )
    )
    pairs_df = (
        counts_df.select("_n", axes.alias("axes"))
        .select("*", inline("axes").alias("x_measure", "x_bin"))
        .select("*", inline("axes").alias("y_measure", "y_bin"))
        .dropna(subset=["x_bin", "y_bin"])
    )
    return pairs_df.groupBy("x_measure", "y_measure", "x_bin", "y_bin").agg(
        F.sum("_n").alias("n_rows")
    )


def _bin_column(name: str, ranges: dict[str, tuple[float, float]], bins: int) -> Column:
    return (
        bin_index(named(name), *ranges[name], bins)
        if name in ranges
        else lit(None).cast("int")
    )


def _outlier_conditions() -> tuple[Column, Column]:
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    return value < q1 - fence_offset, value > q3 + fence_offset


def _compute_quartiles(counts_df: DataFrame) -> DataFrame:
    """Compute quartiles per measure from ``(measure, value, n)``, using one global ordering by measure and value."""
    sizes = sorted(counts_df.groupBy("measure").agg(F.sum("n")).collect())
    quartile_ranks, offset = {}, 0
    for measure, size in sizes:
        quartile_ranks[measure] = [
            offset + quantile * (size - 1) for quantile in QUARTILES
        ]
        offset += size
    positions = [
        fn(rank)
        for ranks in quartile_ranks.values()
        for rank in ranks
        for fn in (math.floor, math.ceil)
    ]
    rows = Ordering(counts_df, ["measure", "value"], weight="n").rows_at(positions)

    def interpolate(rank: float) -> float:
        lower = rows[math.floor(rank)].value
        upper = rows[math.ceil(rank)].value
        return lower + (upper - lower) * (rank % 1)

    quartile_rows = [
        (measure, size, *map(interpolate, quartile_ranks[measure]))
        for measure, size in sizes
    ]
    schema = "measure string, n_values bigint, q1 double, median double, q3 double"
    return create_small_df(counts_df.sparkSession, quartile_rows, schema)
