"""Helpers for selecting, filtering, combining and reshaping DataFrames with row labels."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import and_, or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode

from fitloom.errors import DataError
from fitloom.execution import run_concurrently
from fitloom.functions.scalars import named, nan_to_null
from fitloom.operators.ordering import Ordering

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The accepted and rejected rows of a validation step. Rejected rows include a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


class PositionalJoinResult(NamedTuple):
    """The output of a positional join and the row count of each input."""

    table: DataFrame
    n_left: int
    n_right: int


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``KeyError`` if any of ``columns`` is missing. Matching is case-sensitive."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise KeyError(f"unknown columns {missing_cols}; the table has {df.columns}")


def select_columns(
    df: DataFrame, key_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select the key columns followed by ``columns``."""
    require_columns(df, [*key_cols, *columns])
    return df.select(*map(named, [*key_cols, *columns]))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    require_columns(df, columns)
    return df.drop(*columns)


def lookup_row(df: DataFrame, key_col: str, label: Any) -> DataFrame:
    """Return all rows where ``key_col`` equals ``label``. There may be zero or several matches."""
    require_columns(df, [key_col])
    return df.filter(named(key_col) == label)


def lookup_cell(
    df: DataFrame, key_col: str, label: Any, column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by ``column`` from the rows where ``key_col`` equals ``label``."""
    return select_columns(lookup_row(df, key_col, label), keep, [column])


def slice_labels(
    df: DataFrame,
    key_col: str,
    order_col: str,
    rows: Sequence[Any],
    columns: Sequence[str],
) -> DataFrame:
    """Slice by ``(first, last)`` pairs of row labels and column names. All bounds are inclusive.

    The row range follows ``order_col``, from the first match of the first label to the last match of the last label.
    """
    require_columns(df, [key_col, order_col, *columns])
    (first_label, last_label), (first_column, last_column) = rows, columns
    start = lookup_row(df, key_col, first_label).agg(F.min(named(order_col))).scalar()
    end = lookup_row(df, key_col, last_label).agg(F.max(named(order_col))).scalar()
    selected_cols = df.columns[
        df.columns.index(first_column) : df.columns.index(last_column) + 1
    ]
    return select_columns(
        df.filter(named(order_col).between(start, end)),
        [order_col, key_col],
        selected_cols,
    )


def filter_threshold(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Return the rows where ``column`` is strictly greater than ``threshold``."""
    return df.filter(nan_to_null(named(column)) > threshold)


def filter_any(df: DataFrame, *conditions: Column) -> DataFrame:
    """Return the rows that match at least one condition. Null conditions are treated as false."""
    return df.filter(reduce(or_, conditions))


def filter_all(df: DataFrame, *conditions: Column) -> DataFrame:
    """Return the rows that match every condition. Null conditions are treated as false."""
    return df.filter(reduce(and_, conditions))


def split_valid_invalid(df: DataFrame, reason: Column) -> ValidationResult:
    """Split rows into accepted (``reason`` is null) and rejected (``reason`` is not null)."""
    return ValidationResult(
        df.filter(reason.isNull()),
        df.filter(reason.isNotNull()).withColumn("reason", reason),
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    With ``withColumn``, predicate pushdown inlines the whole expression into every filter that references the column.
    Spark does not inline the output of a generator such as ``explode``.
    """
    return df.select("*", explode(array(expr)).alias(name))


def tag_source(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Prepend a literal column that identifies the source of the rows."""
    return df.select(lit(value).alias(name), "*")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_by_position(
    left_df: DataFrame,
    left_order_col: str,
    right_df: DataFrame,
    right_order_col: str,
    strict: bool = False,
) -> PositionalJoinResult:
    """Full outer join two DataFrames on row position, which is returned in ``pos``.

    The shorter side is padded with nulls. A row count mismatch logs a warning, or raises ``DataError`` if ``strict``.
    """
    left, right = run_concurrently(
        left_df.sparkSession,
        partial(Ordering, left_df, [left_order_col]),
        partial(Ordering, right_df, [right_order_col]),
    )
    if left.size != right.size:
        message = f"attaching {right.size} values to {left.size} rows"
        if strict:
            raise DataError(f"lengths differ: {message}")
        log.warning("lengths differ: %s", message)
    return PositionalJoinResult(
        left.with_position().join(right.with_position(), "pos", "full"),
        left.size,
        right.size,
    )


def table_to_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace numeric columns with a single ``features`` array of doubles. NaN values become null elements."""
    features = array(*(nan_to_null(named(name).cast("double")) for name in columns))
    return drop_columns(df.withColumn("features", features), columns)


def matrix_to_table(
    df: DataFrame, matrix_col: str, row_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Explode ``matrix_col`` into one row per matrix row, replacing it with a ``row_key`` and the given ``columns``."""
    exploded_df = df.select("*", posexplode(named(matrix_col)).alias("_row", "_cells"))
    value_cols = [col("_cells")[i].alias(name) for i, name in enumerate(columns)]
    row_key = lit(list(row_keys))[col("_row")]
    return exploded_df.select("*", row_key.alias("row_key"), *value_cols).drop(
        matrix_col, "_row", "_cells"
    )
