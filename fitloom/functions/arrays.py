"""Column expressions for arrays and feature vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    expr,
    flatten,
    format_string,
    lit,
    raise_error,
    transform,
    when,
    zip_with,
)

from fitloom.functions.scalars import array_literal

# Vector arithmetic is unrolled up to this width so that Spark can use codegen. Higher-order functions are interpreted.
MAX_UNROLLED_WIDTH = 32


def array_map(values: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to each element, preserving order."""
    return transform(values, lambda value: func(value))


def array_filter(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the elements that satisfy ``predicate``, preserving order."""
    return F.filter(values, lambda value: predicate(value))


def array_reshape(values: Column, n_rows: int, n_cols: int) -> Column:
    """Reshape a flat array to ``n_rows`` x ``n_cols`` in row-major order. A length mismatch fails the job."""
    matrix = array(
        *(F.slice(values, row * n_cols + 1, n_cols) for row in range(n_rows))
    )
    length = array_size(values)
    error_message = format_string(
        f"cannot reshape %d elements to {n_rows} x {n_cols}", length
    )
    return when(length == n_rows * n_cols, matrix).when(
        values.isNotNull(), raise_error(error_message)
    )


def array_flatten(matrix: Column) -> Column:
    """Flatten an array of arrays in row-major order."""
    return flatten(matrix)


def has_null(values: Column) -> Column:
    """Check whether a numeric array contains a null.

    ``array_contains`` returns null for an absent value only if the array has a null. Unlike ``exists``, it uses codegen.
    """
    return (
        values.isNotNull()
        & array_contains(
            array_remove(values, _zero_literal()), _zero_literal()
        ).isNull()
    )


def has_non_finite(values: Column) -> Column:
    """Check whether a numeric array contains NaN or an infinity. Spark sorts NaN above positive infinity."""
    return coalesce(
        (array_max(values) >= math.inf) | (array_min(values) == -math.inf), lit(False)
    )


def validate_size(values: Column, length: int) -> Column:
    """Return an error code if the array is null or does not have ``length`` elements, otherwise null."""
    return when(values.isNull(), "missing").when(
        array_size(values) != length, "wrong_length"
    )


def validate_vector(values: Column, width: int) -> Column:
    """Return an error code if the array is not a vector of ``width`` finite numbers, otherwise null."""
    size_error = validate_size(values, width)
    return size_error.when(has_null(values), "null_element").when(
        has_non_finite(values), "not_finite"
    )


class Coordinates:
    """Builds arithmetic expressions between the ``features`` column and any number of constant vectors.

    Low-dimensional vectors are first unpacked into the non-null :attr:`columns`. This keeps Spark's generated code
    small enough for JIT compilation, whereas indexing the array in every term would make it too large.
    """

    def __init__(self, width: int):
        self._names = (
            [f"_x{i}" for i in range(width)] if width <= MAX_UNROLLED_WIDTH else []
        )

    @property
    def columns(self) -> dict[str, Column]:
        """Temporary columns to add before using the expressions and drop afterwards."""
        return {
            name: expr(f"coalesce(features[{i}], double('NaN'))")
            for i, name in enumerate(self._names)
        }

    def dot(self, weights: Sequence[float]) -> Column:
        """Return the dot product of ``features`` and constant weights."""
        if self._names:
            return expr(
                " + ".join(
                    f"{x} * {_double_literal_sql(w)}"
                    for x, w in zip(self._names, weights, strict=True)
                )
            )
        return dot(col("features"), weights)

    def squared_distance(
        self, center: Sequence[float], weights: Sequence[float] | None = None
    ) -> Column:
        """Return the squared Euclidean distance to ``center``, optionally weighted per dimension."""
        if self._names:
            terms = [
                _square_sql(f"{x} - {_double_literal_sql(value)}")
                for x, value in zip(self._names, center, strict=True)
            ]
            if weights is not None:
                terms = [
                    f"{term} * {_double_literal_sql(weight)}"
                    for term, weight in zip(terms, weights, strict=True)
                ]
            return expr(" + ".join(terms))
        squared_diffs = zip_with(
            "features", _vector_literal(center), lambda x, y: F.pow(x - y, 2)
        )
        return (
            array_sum(squared_diffs) if weights is None else dot(squared_diffs, weights)
        )


def dot(values: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of an array and constant weights."""
    return array_sum(
        zip_with(values, _vector_literal(weights), lambda value, weight: value * weight)
    )


def squared_euclidean_distance(left: str, right: str, width: int) -> Column:
    """Return the squared Euclidean distance between two vectors in the same row, given as SQL expressions."""
    if width <= MAX_UNROLLED_WIDTH:
        return expr(
            " + ".join(_square_sql(f"{left}[{i}] - {right}[{i}]") for i in range(width))
        )
    return array_sum(zip_with(expr(left), expr(right), lambda x, y: F.pow(x - y, 2)))


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def argmax(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def argmin(values: Column) -> Column:
    """Return the zero-based index of the first occurrence of the minimum."""
    return (array_position(values, array_min(values)) - 1).cast("int")


def _zero_literal() -> Column:
    """Return a tinyint zero, so that comparing an array with it never upcasts the elements."""
    return lit(0).cast("tinyint")


def _square_sql(term: str) -> str:
    return f"({term}) * ({term})"


def _double_literal_sql(value: float) -> str:
    return f"({float(value)!r}D)"


def _vector_literal(values: Sequence[float]) -> Column:
    return array_literal([float(value) for value in values], "array<double>")
