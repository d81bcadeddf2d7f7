"""Readers for well-formed CSV files. For files with malformed lines, see ``fitloom.operators.csv_lines``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    format_string,
    lit,
    raise_error,
    transform,
)
from pyspark.sql.types import StringType, StructField, StructType

from fitloom.errors import DataError
from fitloom.execution import create_small_df
from fitloom.functions.csv_cells import to_decimal

Paths = str | list[str]

_STRICT_CSV_OPTIONS = {"escape": '"', "mode": "FAILFAST"}


def read_csv_table(
    spark: SparkSession, paths: Paths, schema: str | StructType | None = None
) -> DataFrame:
    """Read CSV files with a header row. If no schema is given, it is inferred with an extra scan.

    A header mismatch fails the job, whereas Spark's default would silently map the columns by position.
    """
    return spark.read.csv(
        paths,
        schema,
        header=True,
        inferSchema=schema is None,
        enforceSchema=False,
        **_STRICT_CSV_OPTIONS,
    )


def read_csv_named(
    spark: SparkSession, paths: Paths, names: Sequence[str]
) -> DataFrame:
    """Read headerless CSV files with the given column names and inferred types."""
    df = spark.read.csv(paths, inferSchema=True, **_STRICT_CSV_OPTIONS)
    if not df.columns:
        return create_small_df(
            spark, [], StructType([StructField(name, StringType()) for name in names])
        )
    if len(df.columns) != len(names):
        raise DataError(f"{len(names)} names were given for {len(df.columns)} columns")
    return df.toDF(*names)


def read_csv_matrix(
    spark: SparkSession, paths: Paths, width: int | None = None
) -> DataFrame:
    """Read headerless numeric CSV files as one ``features`` vector per line. A non-numeric cell fails the job.

    ``width`` defaults to the number of columns in the first line.
    """
    width = width or len(spark.read.csv(paths, **_STRICT_CSV_OPTIONS).columns) or 1
    # Read as strings because Spark's numeric parser would accept an empty cell, "4.2d" and "0x1p3".
    raw_df = spark.read.csv(
        paths,
        StructType([StructField(f"x{i}", StringType()) for i in range(width)]),
        **_STRICT_CSV_OPTIONS,
    )

    def parse_number(cell: Column) -> Column:
        error_message = format_string(
            "the cell '%s' is not a number", coalesce(cell, lit(""))
        )
        return coalesce(to_decimal(cell), raise_error(error_message))

    return raw_df.select(
        transform(array(*raw_df.columns), parse_number).alias("features")
    )
