"""Jobs that map, filter, reshape and profile array columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.arrays import (
    array_filter,
    array_flatten,
    array_map,
    array_reshape,
    validate_size,
)
from fitloom.functions.scalars import pair_count
from fitloom.operators.frames import (
    matrix_to_table,
    split_valid_invalid,
    tag_source,
    union_all,
)
from fitloom.operators.summaries import table_shape
from fitloom.plans.inputs import DIGIT_SIDE
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import load_table

LIST_COLUMNS = {
    "points": "features",
    "digit_images": "pixels",
    "number_lists": "numbers",
}


def number_lists_map_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each array's element-wise pair counts n(n - 1)/2 and its values above 25, preserving element order."""
    numbers = col("numbers")
    return load_table(spark, data_dir, "number_lists").select(
        "list_id",
        array_map(numbers, pair_count).alias("pair_counts"),
        array_filter(numbers, lambda number: number > 25).alias("above_25"),
    )


def number_lists_to_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows: int = 5,
    columns: int = 7,
) -> DataFrame:
    """Reshape each flat array into rows s1, s2, ... and columns f1, f2, .... Wrong-length arrays are quarantined."""
    output = OutputFolder(spark, output_dir, "number_lists_to_table")
    grids = _reshape(
        load_table(spark, data_dir, "number_lists"),
        "list_id",
        "numbers",
        rows,
        columns,
        output,
    )
    row_keys = [f"s{i + 1}" for i in range(rows)]
    column_names = [f"f{i + 1}" for i in range(columns)]
    return matrix_to_table(grids, "grid", row_keys, column_names)


def digit_reshape_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshape pixels into a 28 x 28 ``grid`` and flatten it back into ``flat``. Wrong-length arrays are quarantined."""
    output = OutputFolder(spark, output_dir, "digit_reshape_flatten")
    grids = _reshape(
        load_table(spark, data_dir, "digit_images"),
        "digit_id",
        "pixels",
        DIGIT_SIDE,
        DIGIT_SIDE,
        output,
    )
    return grids.withColumn("flat", array_flatten(col("grid")))


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by array length for each table with an array column, to detect ragged or incomplete vectors."""
    return union_all(
        tag_source(
            table_shape(load_table(spark, data_dir, name), column), "table_name", name
        )
        for name, column in LIST_COLUMNS.items()
    )


def _reshape(
    table: DataFrame,
    key: str,
    array_col: str,
    rows: int,
    columns: int,
    output: OutputFolder,
) -> DataFrame:
    accepted, rejected = split_valid_invalid(
        table, validate_size(col(array_col), rows * columns)
    )
    output.write("quarantine", rejected)
    return accepted.select(
        key, array_reshape(col(array_col), rows, columns).alias("grid")
    )


JOBS = (
    number_lists_map_filter,
    number_lists_to_table,
    digit_reshape_flatten,
    table_shapes,
)
