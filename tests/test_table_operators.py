"""Tests for table operators against hand-computed results."""

import logging
from datetime import datetime, timedelta
from math import log, nan

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from fitloom.errors import DataError
from fitloom.execution import create_small_df
from fitloom.operators import (
    distributions,
    frames,
    moments,
    ordering,
    sampling,
    summaries,
)
from fitloom.plans import sheets
from fitloom.sources.outputs import read_table
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    create_features_df,
    write_tables,
)

SHEET_ROWS = [
    (1, "s1", 10, 1, 1, 10, 60, 5, 9),
    (2, "s2", 20, 2, 2, 20, 50, 9, 5),
    (4, "s3", 36, 3, 4, 30, 70, 7, 7),
    (8, "s4", 40, 4, 8, 40, 10, 8, 2),
    (9, "s5", 50, 5, 10, 50, 20, 1, 3),
]


@pytest.fixture
def sheet_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "in", sheet_rows=SHEET_ROWS, sheet_tags=enumerate("XXXYY")
    )


def test_sheet_report_writes_output_tables(spark, sheet_dir, tmp_path):
    summary_df = sheets.sheet_report(spark, sheet_dir, str(tmp_path))
    assert_rows_equal(
        summary_df, [("X", 0, 22.0, 1), ("X", 1, 25.0, 2), ("Y", 0, 49.5, 2)]
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/mask_all"),
        [(8, "s4", 8, 2, "Y", 44, log(8), 0.4**0.5, 0)],
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/mask_any").select("row_key"),
        [("s1",), ("s4",), ("s5",)],
    )
    assert_rows_equal(read_table(spark, f"{tmp_path}/lengths"), [(5, 5)])
    assert read_table(spark, f"{tmp_path}/derived").count() == 5


def test_pivot_margins_average_source_rows_not_cell_means(spark, sheet_dir):
    expected = [
        (False, "X", 22.0, 25.0, 24.0),
        (False, "Y", 49.5, None, 49.5),
        (True, "All", 121 / 3, 25.0, 34.2),
    ]
    assert_rows_equal(sheets.sheet_pivot_margins(spark, sheet_dir), expected)


@pytest.mark.parametrize("labels", [("s3", "s2"), ("s2", "absent")])
def test_slice_is_empty_for_reversed_or_missing_labels(spark, sheet_dir, labels):
    assert sheets.sheet_slice_labels(spark, sheet_dir, rows=labels).isEmpty()


def test_unknown_columns_raise_key_error(spark):
    df = create_small_df(spark, [(1, 2)], "`a.b` int, `c-d` int")
    assert frames.select_columns(df, ["c-d"], ["a.b"]).first() == (2, 1)
    assert frames.drop_columns(df, ["a.b"]).columns == ["c-d"]
    with pytest.raises(KeyError, match="A.B"):
        frames.select_columns(df, [], ["A.B"])
    with pytest.raises(KeyError, match="missing"):
        frames.drop_columns(df, ["missing"])


def test_join_by_position_reports_row_count_mismatch(spark, caplog):
    left_df = spark.range(2)
    right_df = spark.range(10, 13).toDF("other")
    with caplog.at_level(logging.WARNING):
        join_result = frames.join_by_position(left_df, "id", right_df, "other")
    assert_rows_equal(join_result.table, [(0, 0, 10), (1, 1, 11), (2, None, 12)])
    assert "3 values to 2 rows" in caplog.text
    with pytest.raises(DataError, match="3 values to 2 rows"):
        frames.join_by_position(left_df, "id", right_df, "other", strict=True)


def test_with_position_orders_mixed_type_keys_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_ROWS_PER_RANGE", 25)
    rng = np.random.default_rng(1)
    texts = [None, "", "a", 'quote"\\', "é", "\U0001f600", "\uffff"]
    timestamps = [
        datetime(2025, 3, 9, 2, 30) + timedelta(microseconds=300 * i) for i in range(9)
    ]
    rows = [
        (texts[rng.integers(7)], timestamps[rng.integers(9)], i) for i in range(600)
    ]
    expected = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or "", *row[1:])
    )
    df = create_small_df(spark, rows, "text string, time timestamp_ntz, id int")
    assert_rows_equal(
        ordering.with_position(df, df.columns),
        [(*row, i) for i, row in enumerate(expected)],
    )


def test_with_position_splits_skewed_leading_key_across_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    n_rows = parallelism * ordering.MIN_ROWS_PER_RANGE
    df = spark.range(n_rows).withColumn(
        "key", when(col("id") % 2 == 0, 7).otherwise(col("id"))
    )
    indexed_df = ordering.with_position(df, ["key", "id"]).withColumn(
        "task", spark_partition_id()
    )
    partition_stats = (
        indexed_df.groupBy("task").agg(count("*").alias("n"), F.max("pos")).collect()
    )
    assert max(row.n for row in partition_stats) < 2 * n_rows / parallelism


def test_samples_and_splits_match_above_and_below_top_k_threshold(spark, monkeypatch):
    df = spark.range(0, 3000, 3)

    def collect_sample_and_split():
        return collect_sorted_rows(
            sampling.sample_rows(df, "id", 40, 5)
        ), collect_sorted_rows(sampling.train_test(df, "id", 0.7).test)

    top_k_results = collect_sample_and_split()
    monkeypatch.setattr(sampling, "MAX_TOP_K", 10)
    assert collect_sample_and_split() == top_k_results
    assert top_k_results[1] == [(i,) for i in range(2100, 3000, 3)]


def test_sampling_when_sample_size_exceeds_row_count(spark):
    assert sorted(
        row.id for row in sampling.sample_rows(spark.range(3), "id", 10, 1).collect()
    ) == [0, 1, 2]
    assert_rows_equal(
        sampling.sample_with_replacement(spark.range(1), "id", 1, n=3),
        [(0, 0), (0, 1), (0, 2)],
    )
    assert sampling.sample_with_replacement(spark.range(0), "id", 1, n=3).isEmpty()


@pytest.mark.parametrize(
    ("n_rows", "fraction", "n_train"), [(11, 0.2, 8), (10, 0.9, 1), (1, 0.2, 0)]
)
def test_split_tail_floors_train_size_without_float_error(
    spark, n_rows, fraction, n_train
):
    assert (
        sampling.split_tail(spark.range(n_rows), "id", fraction)
        .filter("split = 'train'")
        .count()
        == n_train
    )


def test_box_stats_and_histogram_with_outlier(spark):
    rows = [(x, 0.1, None) for x in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0, nan)]
    df = create_small_df(spark, rows, "x double, c double, e int")
    box_stats_df = distributions.box_stats(df, df.columns)
    assert_rows_equal(
        box_stats_df,
        [("x", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 0, 1), ("c", 7, *[0.1] * 5, 0, 0)],
    )
    assert_rows_equal(
        distributions.box_outliers(df, ["x"], "c", box_stats_df), [(0.1, "x", 100.0)]
    )
    expected_bins = [
        ("x", 0, 1.0, 10.9, 5),
        ("x", 9, 90.1, 100.0, 1),
        ("c", 5, 0.1, 0.2, 7),
    ]
    assert_rows_equal(
        distributions.histogram(df, df.columns).filter("n_values > 0"), expected_bins
    )


def test_standardize_returns_null_for_constant_column(spark):
    z_scores_df = summaries.standardize(
        spark.range(0, 21, 1, 7), {"z": lit(0.1), "none": lit(None)}
    )
    assert_rows_equal(z_scores_df.select("z", "none").distinct(), [(None, None)])


def test_weighted_moments(spark):
    rows = [
        ([0.0], 1.0),
        ([2.0], 1.0),
        ([4.0], 2.0),
        ([9.0], 0.0),
        ([9.0], nan),
        ([9.0], None),
    ]
    df = create_small_df(spark, rows, "features array<double>, w double")
    assert_rows_equal(moments.weighted_mean(df, [], 1, "w"), [(0, 3, 4.0, 2.5)])
    assert_rows_equal(moments.weighted_covariance(df, 1, "w"), [(0, 0, 4.0, 2.75)])


def test_covariance_is_numerically_stable_with_large_offset(spark):
    points = np.random.default_rng(2).integers(0, 50, (500, 3)).astype(float)
    expected = [
        (i, j, 500, value) for (i, j), value in np.ndenumerate(np.cov(points.T))
    ]
    assert_rows_equal(
        moments.covariance(create_features_df(spark, points + 1e15), 3), expected
    )


def test_covariance_with_partial_last_band(spark):
    width = 2 * moments.BAND_ROWS + 3
    points = np.random.default_rng(1).normal(size=(200, width))
    expected = [
        (i, j, len(points), value) for (i, j), value in np.ndenumerate(np.cov(points.T))
    ]
    assert_rows_equal(
        moments.covariance(create_features_df(spark, points), width), expected
    )


def test_covariance_of_one_row_is_null(spark):
    assert_rows_equal(
        moments.covariance(create_features_df(spark, np.ones((1, 2))), 2),
        [(i, j, 1, None) for i, j in np.ndindex(2, 2)],
    )
