"""Parse raw CSV lines into typed rows, recording a reason for each rejected line.

The input has one row per line, with the raw text in ``line_text``. Lines are parsed within their partitions, without
a shuffle, so even a single very large file is processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    isnull,
    lit,
    mode,
    nullif,
    size,
    struct,
    when,
)

from fitloom.functions.arrays import has_non_finite, has_null
from fitloom.functions.csv_cells import (
    is_blank,
    split_cells,
    to_decimal,
    parse_doubles,
    strip_carriage_return,
)
from fitloom.operators.frames import with_column_evaluated_once

BLANK = "blank"
HEADER = "header"
WRONG_WIDTH = "wrong_width"
NOT_NUMERIC = "not_numeric"
INCOMPLETE = "incomplete"

LOADED = "loaded"
QUARANTINED = "quarantined"

LINES_PER_CHUNK = (
    100_000  # Maximum number of lines from one file that share a join key.
)


def parse_matrix_lines(
    lines_df: DataFrame, width: int, header: bool = False
) -> DataFrame:
    """Parse lines of exactly ``width`` finite numbers into ``features``, and set a rejection ``reason`` on the rest.

    If ``header`` is true, the first line of each file is rejected regardless of its content.
    """
    line = strip_carriage_return(col("line_text"))
    parsed_df = with_column_evaluated_once(lines_df, "features", parse_doubles(line))
    features = col("features")
    reason = (
        when(lit(header) & (col("line_no") == 1), HEADER)
        .when(is_blank(line), BLANK)
        .when(array_size(features) != width, WRONG_WIDTH)
        .when(has_null(features) | has_non_finite(features), NOT_NUMERIC)
    )
    return parsed_df.withColumn("reason", reason).withColumn(
        "features", when(isnull("reason"), features)
    )


def infer_width(lines_df: DataFrame) -> int | None:
    """Return the most common number of cells per line (the smallest on ties), or None if all lines are blank."""
    line = strip_carriage_return(col("line_text"))
    return (
        lines_df.filter(~is_blank(line))
        .agg(mode(size(split_cells(line)), deterministic=True))
        .first()[0]
    )


def parse_named_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse lines into ``columns``, all numeric except the last, and set a ``reason`` on rejected lines.

    Empty and missing cells become null. A line is rejected if it is blank, has extra cells or has a value in a
    numeric column that is not a finite number.
    """
    if conflicts := set(columns) & {*lines_df.columns, "reason", "status"}:
        raise ValueError(f"the column names {sorted(conflicts)} are taken")
    *numeric_cols, text_col = columns
    line = strip_carriage_return(col("line_text"))
    cells = [get("_cells", position) for position in range(len(columns))]
    fields = [
        to_decimal(cell).alias(name)
        for cell, name in zip(cells, numeric_cols, strict=False)
    ]
    split_df = with_column_evaluated_once(lines_df, "_cells", split_cells(line))
    parsed_df = with_column_evaluated_once(
        split_df, "record", struct(*fields, nullif(cells[-1], lit("")).alias(text_col))
    )
    reason = when(is_blank(line), BLANK).when(
        array_size("_cells") > len(columns), WRONG_WIDTH
    )
    for cell, name in zip(cells, numeric_cols, strict=False):
        reason = reason.when(
            col("record")[name].isNull() & ~is_blank(cell), NOT_NUMERIC
        )
    return parsed_df.select(*lines_df.columns, "record.*", reason.alias("reason"))


def with_status(parsed_df: DataFrame) -> DataFrame:
    """Add the ``status`` partition column so that a single write stores both loaded and quarantined rows.

    ``line_text`` is set to null for loaded rows.
    """
    is_loaded = isnull("reason")
    status = when(is_loaded, LOADED).otherwise(QUARANTINED)
    return parsed_df.withColumns(
        {"line_text": when(~is_loaded, col("line_text")), "status": status}
    )


def filter_loaded_lines(df: DataFrame) -> DataFrame:
    """Return the successfully loaded rows from stored :func:`with_status` output."""
    return df.filter(col("status") == LOADED).drop(
        "line_no", "line_text", "reason", "status"
    )
