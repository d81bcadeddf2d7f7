"""Tests for column expressions, checked against manually computed values."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from fitloom.execution import create_small_df
from fitloom.functions import arrays, csv_cells, scalars
from tests.support import assert_rows_equal, create_features_df


def assert_column_function(spark, data_type: str, function, cases: list[tuple]) -> None:
    df = create_small_df(
        spark,
        [(i, value) for i, (value, _) in enumerate(cases)],
        f"i int, x {data_type}",
    )
    assert_rows_equal(
        df.select("i", function(col("x"))),
        [(i, expected) for i, (_, expected) in enumerate(cases)],
    )


def test_pair_count_never_overflows(spark):
    assert_column_function(
        spark,
        "bigint",
        scalars.pair_count,
        [(10, 45), (0, 0), (-3, 6), (None, None), (2**62, 2.0**123)],
    )


def test_natural_log(spark):
    assert_column_function(
        spark,
        "double",
        scalars.natural_log,
        [(1.0, 0.0), (0.0, -inf), (-1.0, None), (nan, None), (None, None)],
    )


def test_flag_threshold_returns_zero_for_null_and_nan(spark):
    assert_column_function(
        spark,
        "double",
        lambda x: scalars.flag_threshold(x, 50),
        [(50.0, 0), (51.0, 1), (None, 0), (nan, 0)],
    )


def test_binarize_preserves_labels_below_one(spark):
    assert_column_function(
        spark,
        "int",
        scalars.binarize_label,
        [(-1, -1), (0, 0), (1, 1), (3, 1), (None, None)],
    )


def test_bins_are_left_closed_and_last_bin_includes_upper_bound(spark):
    cases = [
        (0.1, 0),
        (0.3, 2),
        (0.7, 6),
        (1.1, 9),
        (nan, None),
        (inf, None),
        (None, None),
    ]
    assert_column_function(
        spark, "double", lambda x: scalars.bin_index(x, 0.1, 1.1, 10), cases
    )


def test_udf_receives_nulls_and_large_integers_unchanged(spark):
    cases = [(None, "None"), (2**63 - 1, str(2**63 - 1))]
    assert_column_function(
        spark,
        "bigint",
        lambda x: scalars.apply_function(x, lambda value: f"{value}", "string"),
        cases,
    )


def test_validate_vector_returns_rejection_reason(spark):
    cases = [
        ([0.0, -0.0], None),
        (None, "missing"),
        ([], "wrong_length"),
        ([0.0, None], "null_element"),
    ]
    cases += [([1.0, non_finite], "not_finite") for non_finite in (nan, inf, -inf)]
    assert_column_function(
        spark, "array<double>", lambda x: arrays.validate_vector(x, 2), cases
    )


def test_reshape_is_row_major_and_rejects_length_mismatch(spark):
    cases = [([1, 2, 3, 4, None, 6], [[1, 2, 3], [4, None, 6]]), (None, None)]
    assert_column_function(
        spark, "array<int>", lambda x: arrays.array_reshape(x, 2, 3), cases
    )
    with pytest.raises(PySparkException, match="cannot reshape 6 elements to 2 x 2"):
        assert_column_function(
            spark, "array<int>", lambda x: arrays.array_reshape(x, 2, 2), cases
        )


@pytest.mark.parametrize("width", [3, 40])
def test_arithmetic_with_constant_vectors(spark, width):
    points, center, weights = np.split(
        np.random.default_rng(0).normal(size=(6, width)), [4, 5]
    )
    vector = arrays.Coordinates(width)
    result_cols = [
        vector.dot(weights[0]),
        vector.squared_distance(center[0]),
        vector.squared_distance(center[0], weights[0]),
    ]
    expected = [
        points @ weights[0],
        ((points - center) ** 2).sum(axis=1),
        (points - center) ** 2 @ weights[0],
    ]
    assert_rows_equal(
        create_features_df(spark, points)
        .withColumns(vector.columns)
        .select(*result_cols),
        np.transpose(expected),
    )


def test_split_cells_handles_csv_quoting(spark):
    cases = [
        ("a,,b,", ["a", "", "b", ""]),
        ('"a,b","say ""hi""",""', ["a,b", 'say "hi"', ""]),
        ('in"side, "padded","open', ['in"side', ' "padded"', '"open']),
        ('"a"b,",', ['"a"b', '"', ""]),
    ]
    assert_column_function(spark, "string", csv_cells.split_cells, cases)


def test_parses_only_finite_decimal_numbers(spark):
    invalid_inputs = [
        "",
        " ",
        ".",
        "+",
        "1e",
        "e1",
        "1 1",
        "--1",
        "1e999",
        "nan",
        "Infinity",
        "4.2d",
        "0x10",
        "1\n",
        "\u0663",
    ]
    valid_cases = [(" -1.5 ", -1.5), (".5", 0.5), ("5.", 5.0), ("+1E+2", 100.0)]
    assert_column_function(
        spark,
        "string",
        csv_cells.to_decimal,
        valid_cases + [(text, None) for text in invalid_inputs],
    )
    assert_column_function(
        spark,
        "string",
        csv_cells.to_integer,
        [("+007", 7), ("1.0", None), (str(2**63), None), ("", None)],
    )
