"""Shapes, column statistics, z-scores and pivot tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from fitloom.functions.arrays import has_non_finite, has_null
from fitloom.functions.scalars import finite_or_null, named, nan_to_null
from fitloom.sources.storage import checkpoint


def table_shape(df: DataFrame, features_col: str) -> DataFrame:
    """Count rows per array length (-1 for a null array), and how many contain a null, NaN or infinite element."""
    values = named(features_col)
    return df.groupBy(coalesce(array_size(values), lit(-1)).alias("width")).agg(
        count("*").alias("n_rows"),
        count_if(has_null(values) | has_non_finite(values)).alias("n_incomplete"),
    )


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's counts, mean and sample standard deviation, treating non-finite values as missing."""

    def describe(name: str) -> Column:
        value = finite_or_null(named(name).cast("double"))
        return struct(
            lit(name).alias("measure"),
            count(value).alias("n_values"),
            (count("*") - count(value)).alias("n_missing"),
            avg(value).alias("mean"),
            _sample_stddev(value).alias("std"),
        )

    return df.agg(array(*map(describe, columns)).alias("stats")).select(inline("stats"))


def standardize(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add a z-score column, computed over the whole table, for each named expression in ``values``.

    Uses the sample standard deviation. Constant columns get null scores. The statistics are computed eagerly,
    so later filters on the scores neither change them nor trigger another scan.
    """
    exprs = {
        name: finite_or_null(value.cast("double")) for name, value in values.items()
    }
    moments = df.agg(
        *(array(avg(expr), _sample_stddev(expr)) for expr in exprs.values())
    ).first()
    return df.withColumns(
        {
            name: try_divide(expr - lit(mean), lit(stddev).cast("double"))
            for (name, expr), (mean, stddev) in zip(exprs.items(), moments, strict=True)
        }
    )


def pivot_summary(df: DataFrame, index: Sequence[str], value_col: str) -> DataFrame:
    """Group by the ``index`` columns and return the mean of ``value_col`` and the row count per group."""
    return df.groupBy(*map(named, index)).agg(
        avg(nan_to_null(named(value_col))).alias(f"mean_{value_col}"),
        count("*").alias("n_rows"),
    )


def pivot_margins(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    aliases: Mapping[Any, str],
    total_label: str = "All",
) -> DataFrame:
    """Build a pivot table of means, with row margins in ``mean_all`` and column margins in a total row.

    ``aliases`` maps each value of ``pivot_col`` to its output column name. ``is_total`` distinguishes the total row
    from a data row with the same label. Margins average the input rows, not the cell means.
    """
    value = nan_to_null(named(value_col).cast("double"))
    cells = {
        name: when(named(pivot_col) == key, value) for key, name in aliases.items()
    } | {"mean_all": value}
    aggs = [
        struct(F.sum(cell).alias("sum"), count(cell).alias("n")).alias(name)
        for name, cell in cells.items()
    ]
    agg_df = checkpoint(
        df.groupBy(named(index_col).cast("string").alias(index_col)).agg(*aggs)
    )
    means = [
        try_divide(named(name)["sum"], named(name)["n"]).alias(name) for name in cells
    ]
    margins = [
        try_divide(F.sum(named(name)["sum"]), F.sum(named(name)["n"])) for name in cells
    ]
    means_df = agg_df.select(lit(False).alias("is_total"), named(index_col), *means)
    return means_df.union(agg_df.agg(lit(True), lit(total_label), *margins))


def _sample_stddev(value: Column) -> Column:
    """Return the sample stddev, forced to 0 if min equals max, as merging partial aggregates can add rounding error."""
    return when(F.min(value) < F.max(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )
