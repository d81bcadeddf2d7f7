"""Test helpers for writing small input tables and comparing results."""

import math
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.execution import create_small_df
from fitloom.sources.tables import SCHEMAS


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_after(owner, name: str, n_calls: int):
    """Patch a function to raise :class:`SimulatedJobFailure` once it has already run ``n_calls`` times."""
    original = getattr(owner, name)
    call_counter = count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= n_calls:
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        yield


@contextmanager
def with_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def write_parquet_file(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        write_parquet_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def assert_rows_equal(
    actual: DataFrame,
    expected: Iterable[Sequence] | pa.Table,
    rel: float = 1e-9,
    near: float = 1e-10,
):
    """Assert that rows match in any order, with floats within relative tolerance ``rel`` or absolute tolerance ``near``."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, pa.Table)
        else sorted(map(_normalize_value, expected), key=_sort_key)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            actual_row, expected_row, rel, near
        ), f"{actual_row} instead of {expected_row}"


def create_features_df(
    spark, matrix: np.ndarray, labels: Sequence[str] | None = None
) -> DataFrame:
    """Convert a matrix to a multi-partition DataFrame of ``(id, features[, label])`` rows."""
    schema = f"id bigint, features array<{'smallint' if matrix.dtype.kind == 'i' else 'double'}>"
    columns = [range(len(matrix)), matrix.tolist()]
    if labels is not None:
        schema = f"{schema}, label string"
        columns = [*columns, labels]
    return create_small_df(spark, zip(*columns, strict=True), schema).repartition(
        5, "id"
    )


def _normalize_value(value):
    if isinstance(value, np.ndarray | np.generic):
        return value.tolist()
    return (
        [_normalize_value(item) for item in value]
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 2, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.6g}"))
    return (0,) if value is None else (2, value)


def _is_close(actual, expected, rel: float, near: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=True)
        return len(actual) == len(expected) and all(
            _is_close(*pair, rel, near) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=near) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return False
