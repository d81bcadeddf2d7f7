"""Column expressions for scalar values. NaN is treated as a missing value throughout."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    from_json,
    isnan,
    least,
    lit,
    log,
    pmod,
    try_add,
    try_divide,
    udf,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

# Values just below a bin edge due to floating-point error are assigned to the upper bin.
BIN_EDGE_TOLERANCE = 1e-9


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, so that it can contain hyphens, dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col(quote_identifier(name))


def array_literal(value: Any, data_type: str | DataType) -> Column:
    """Build a single literal from a nested list. ``lit`` would create one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value.cast("double")) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return when(~isnan(value), value)


def pair_count(n: Column) -> Column:
    """Return the number of unordered pairs, n(n - 1)/2, as a double to avoid overflow."""
    n_double = n.cast("double")
    return (
        n_double * (n_double - 1) / 2 + 0.0
    )  # Adding zero normalises -0.0 to 0.0 when n = 0.


def add_columns(left: Column, right: Column) -> Column:
    """Add two columns, returning null on overflow."""
    return try_add(left, right)


def natural_log(value: Column) -> Column:
    """Return the natural logarithm, with negative infinity for zero and null for negative values."""
    return when(value == 0, -math.inf).otherwise(log(nan_to_null(value)))


def flag_threshold(value: Column, threshold: float) -> Column:
    """Return 1 if the value exceeds the threshold, otherwise 0 (including for missing values)."""
    return when(nan_to_null(value) > threshold, 1).otherwise(0)


def binarize_label(label: Column) -> Column:
    """Map labels of 1 or more to 1. Other labels, including null, are unchanged."""
    return when(nan_to_null(label) >= 1, 1).otherwise(label)


def build_filename(prefix: str, number: Column, suffix: str) -> Column:
    """Concatenate a prefix, a number and a suffix into a filename."""
    return concat(lit(prefix), number.cast("string"), lit(suffix))


def seeded_hash(seed: int, *values: Column) -> Column:
    """Return a deterministic 64-bit hash of the seed and values, independent of partitioning and task retries."""
    return xxhash64(lit(seed).cast("bigint"), *values)


def seeded_index(seed: int, size: int | Column, *values: Column) -> Column:
    """Return a uniformly distributed index from 0 to ``size - 1``, deterministic like :func:`seeded_hash`."""
    return pmod(seeded_hash(seed, *values), lit(size))


def bin_index(value: Column, low: float, high: float, n_bins: int) -> Column:
    """Return the index of the equal-width bin for a finite value. Bins are right-open, except the last is closed."""
    index = floor(
        try_divide(n_bins * (value - low), lit(high - low)) + BIN_EDGE_TOLERANCE
    )
    return when(is_finite(value), least(index, lit(n_bins - 1)).cast("int"))


def apply_function(
    value: Column, func: Callable[[Any], Any], return_type: str | DataType
) -> Column:
    """Apply a Python function to each value as an Arrow-optimised UDF. Nulls are passed as ``None``."""
    return udf(func, return_type, useArrow=True)(value)
