"""Shared DuckDB SQL expressions and CTEs that parse and validate input rows for the other SQL modules."""


def csv_cells(record: str) -> str:
    """Return SQL that splits a CSV record into fields and unquotes them."""
    return f"""list_transform(
        regexp_extract_all({record} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:length(c) - 1], '""', '"') ELSE c END)"""


def parse_double(field: str) -> str:
    """Return SQL that parses a field as a finite double, or yields null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({field}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(TRY_CAST({field} AS DOUBLE)) THEN TRY_CAST({field} AS DOUBLE) END"""


def parse_bigint(field: str) -> str:
    """Return SQL that parses a field as a 64-bit integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN TRY_CAST({field} AS BIGINT) END"


def squared_distance(left: str, right: str) -> str:
    """Return SQL for the squared Euclidean distance between two lists."""
    return f"list_sum(list_transform(list_zip({left}, {right}), lambda p: (p[1] - p[2]) * (p[1] - p[2])))"


_RECORD_EXPR = r"regexp_replace(line_text, '\r\z', '')"

USABLE_POINTS_CTE = """usable_points AS (
    SELECT * FROM points WHERE len(features) = 8 AND len(list_filter(features, lambda x: isfinite(x))) = 8)"""

PARSED_POINT_LINES_CTE = f"""parsed_point_lines AS (
    SELECT *, CASE WHEN coalesce(trim({_RECORD_EXPR}, ' '), '') = '' THEN 'blank'
                   WHEN len(numbers) <> 8 THEN 'wrong_width'
                   WHEN list_count(numbers) < 8 THEN 'not_numeric'
                   ELSE 'loaded' END AS outcome
    FROM (SELECT *, list_transform({csv_cells(_RECORD_EXPR)}, lambda cell: {parse_double("cell")}) AS numbers
          FROM point_lines))"""

LOADED_FLOWERS_CTE = f"""loaded_flowers AS (
    SELECT line_id, file_name, {parse_double("cells[1]")} AS sepal_length, {parse_double("cells[2]")} AS sepal_width,
           {parse_double("cells[3]")} AS petal_length, {parse_double("cells[4]")} AS petal_width, nullif(cells[5], '') AS species
    FROM (SELECT *, {csv_cells(_RECORD_EXPR)} AS cells FROM flower_lines WHERE trim({_RECORD_EXPR}, ' ') <> '')
    WHERE len(cells) <= 5
      AND len(list_filter(cells[1:4], lambda cell: trim(cell, ' ') <> '' AND {parse_double("cell")} IS NULL)) = 0)"""

LABELLED_FLOWERS_CTE = """labelled_flowers AS (
    SELECT *, row_number() OVER (ORDER BY flower_id) <= 4 * count(*) OVER () // 5 AS is_train
    FROM (SELECT DISTINCT flower_id, species, [sepal_length, sepal_width, petal_length, petal_width] AS features
          FROM flowers WHERE species IS NOT NULL AND len(list_filter(features, lambda x: isfinite(x))) = 4))"""

COMPLETE_DIGITS_CTE = "complete_digits AS (SELECT * FROM digit_images WHERE len(pixels) = 784 AND list_count(pixels) = 784)"

LABELLED_DIGITS_CTE = f"""{COMPLETE_DIGITS_CTE},
labelled_digits AS (
    SELECT *, row_number() OVER (ORDER BY digit_id) - 1 AS pos, pos < 6 * count(*) OVER () // 7 AS is_train
    FROM complete_digits WHERE label IS NOT NULL)"""
