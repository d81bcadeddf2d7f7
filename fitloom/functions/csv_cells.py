"""Column expressions that split CSV lines into cells and parse them as numbers.

``from_csv`` and a plain cast are too lenient for rejecting malformed lines: they do not expose a line's cell
count, and they accept ``4.2d``, ``0x1p3``, ``NaN`` and ``1e999`` as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from fitloom.functions.scalars import finite_or_null

# A string limited to these characters casts to a double only if it is a plain decimal number.
DECIMAL_CHARACTERS = "-+0-9.eE "
INTEGER_PATTERN = r" *+[+-]?+[0-9]++ *+"
CSV_CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
BYTE_ORDER_MARK = "\ufeff"


def strip_carriage_return(line: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte order mark, if present."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or all spaces."""
    return text.isNull() | (trim(text) == "")


def split_cells(record: Column) -> Column:
    """Split a CSV record into an array of cells.

    A cell enclosed in double quotes may contain commas and escapes a quote by doubling it.
    Any other quote is treated as a literal character.
    """
    raw_cells = regexp_extract_all(concat(record, lit(",")), lit(CSV_CELL_PATTERN), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def to_decimal(cell: Column) -> Column:
    """Parse a finite decimal number as a double, allowing surrounding spaces. Return null if invalid."""
    return when(
        cell.rlike(rf"\A[{DECIMAL_CHARACTERS}]++\z"),
        finite_or_null(cell.try_cast("double")),
    )


def parse_doubles(record: Column) -> Column:
    """Parse a record's cells as doubles. Cells that are not finite decimal numbers become null or infinite.

    Nearly all lines contain only numbers and commas, so a fast path casts the whole array instead of each cell.
    """
    is_plain_numeric = record.rlike(rf"\A[{DECIMAL_CHARACTERS},]++\z")
    parsed_cells = transform(split_cells(record), lambda cell: to_decimal(cell))
    return when(
        is_plain_numeric, split(record, ",").try_cast("array<double>")
    ).otherwise(parsed_cells)


def to_integer(cell: Column) -> Column:
    """Parse a cell as a 64-bit integer, allowing surrounding spaces. Return null if invalid."""
    return when(cell.rlike(rf"\A{INTEGER_PATTERN}\z"), cell.try_cast("bigint"))


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (length(cell) >= 2)
    unquoted = substr(cell, lit(2), length(cell) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(cell)
