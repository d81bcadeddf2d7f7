"""Jobs that load, summarize, sample and write points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, isnotnull, isnull

from fitloom.errors import DataError
from fitloom.execution import repartition_if_needed, run_concurrently
from fitloom.functions.arrays import array_filter, array_map, array_sum
from fitloom.functions.scalars import is_finite, named
from fitloom.operators import moments, sampling
from fitloom.operators.csv_lines import (
    BLANK,
    NOT_NUMERIC,
    WRONG_WIDTH,
    parse_matrix_lines,
)
from fitloom.operators.distributions import approximate_box_stats
from fitloom.operators.ordering import Ordering, with_position
from fitloom.operators.summaries import standardize
from fitloom.plans.inputs import POINT_WIDTH, write_parsed_lines, load_valid_points
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import load_table


def point_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    width: int = POINT_WIDTH,
    strict: bool = False,
) -> DataFrame:
    """Load headerless numeric CSV lines as vectors and report loaded and rejected line counts per file.

    Writes ``lines`` (loaded and quarantined). With ``strict``, any rejected line fails the job before the write.
    """
    parsed = parse_matrix_lines(
        repartition_if_needed(load_table(spark, data_dir, "point_lines"), "line_id"),
        width,
    )
    reason = col("reason")
    if strict and (rejected_row := parsed.filter(reason.isNotNull()).first()):
        raise DataError(
            f"line {rejected_row.line_no} of {rejected_row.file_name} is refused: {rejected_row.reason}"
        )
    stored = write_parsed_lines(
        parsed, OutputFolder(spark, output_dir, "point_csv_load")
    )
    return stored.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(
            count_if(reason == reason_code).alias(f"n_{reason_code}")
            for reason_code in (BLANK, WRONG_WIDTH, NOT_NUMERIC)
        ),
        count_if(reason.isNull()).alias("n_loaded"),
        F.sum(array_sum(array_map(col("features"), F.abs))).alias("sum_abs"),
    )


def points_write_partitioned(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_format: str = "parquet",
    partition_by: Sequence[str] = ("observed_day",),
) -> DataFrame:
    """Write all points, partitioned by day by default, then read them back and summarize each row."""
    output = OutputFolder(spark, output_dir, "points_write_partitioned")
    points = load_table(spark, data_dir, "points").withColumn(
        "observed_day", col("observed_at").cast("date")
    )
    # Rebalance so that small partitions produce a single file while skewed partitions are split across tasks.
    rebalanced = points.hint("rebalance", *map(named, partition_by))
    stored = output.write(
        "points", rebalanced, file_format=file_format, partition_by=partition_by
    )
    return stored.select(
        "point_id",
        "observed_day",
        "source_id",
        "observed_at",
        "weight",
        array_size("features").alias("n_features"),
        array_size(array_filter(col("features"), is_finite)).alias("n_finite"),
    )


def points_box_stats_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    rank_error: float = 0.001,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Compute the exact min and max and the approximate quartiles of each dimension in a single scan."""
    return approximate_box_stats(
        load_valid_points(spark, data_dir, width), "features", rank_error
    )


def points_standardize(
    spark: SparkSession, data_dir: str, *, width: int = POINT_WIDTH
) -> DataFrame:
    """Compute per-dimension z-scores for every valid point."""
    feature_cols = {f"z{i}": col("features")[i] for i in range(width)}
    return standardize(load_valid_points(spark, data_dir, width), feature_cols).select(
        "point_id", *feature_cols
    )


def points_covariance(
    spark: SparkSession, data_dir: str, *, width: int = POINT_WIDTH
) -> DataFrame:
    """Compute the sample covariance of every pair of dimensions."""
    return moments.covariance(
        load_valid_points(spark, data_dir, width), width
    ).withColumnRenamed("n_rows", "n_points")


def points_weighted_mean(
    spark: SparkSession, data_dir: str, *, width: int = POINT_WIDTH
) -> DataFrame:
    """Compute the weighted mean vector per source, using only rows with a positive weight."""
    points = load_valid_points(spark, data_dir, width).filter(isnotnull("source_id"))
    return moments.weighted_mean(
        points, ["source_id"], width, "weight"
    ).withColumnRenamed("n_rows", "n_points")


def points_weighted_covariance(
    spark: SparkSession, data_dir: str, *, width: int = POINT_WIDTH
) -> DataFrame:
    """Compute the weighted covariance about the weighted mean, using only rows with a positive weight."""
    return moments.weighted_covariance(
        load_valid_points(spark, data_dir, width), width, "weight"
    )


def points_source_covariance(
    spark: SparkSession, data_dir: str, *, width: int = POINT_WIDTH
) -> DataFrame:
    """Compute the point count and weighted covariance within each source, using only rows with a positive weight."""
    points = load_valid_points(spark, data_dir, width).filter(isnotnull("source_id"))
    covariances = moments.weighted_covariance(points, width, "weight", by=["source_id"])
    return covariances.withColumnRenamed("n_rows", "n_points")


def points_covariance_by_source(
    spark: SparkSession, data_dir: str, *, width: int = POINT_WIDTH
) -> DataFrame:
    """Return the covariance matrices from :func:`points_source_covariance` without the point counts."""
    return points_source_covariance(spark, data_dir, width=width).drop("n_points")


def points_sample_rows(
    spark: SparkSession, data_dir: str, *, n: int = 500, seed: int = 42
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer."""
    return sampling.sample_rows(
        _load_point_sources(spark, data_dir), "point_id", n, seed
    ).select("draw", "point_id", "source_id")


def points_sample_with_replacement(
    spark: SparkSession, data_dir: str, *, n: int | None = None, seed: int = 42
) -> DataFrame:
    """Sample ``n`` rows with replacement. ``n`` defaults to the input row count."""
    sample = sampling.sample_with_replacement(
        _load_point_sources(spark, data_dir), "point_id", seed, n
    )
    return sample.select("draw", "point_id", "source_id")


def points_shuffle(spark: SparkSession, data_dir: str, *, seed: int = 42) -> DataFrame:
    """Return each row's position in ``point_id`` order and in a seeded random order."""
    points = _load_point_sources(spark, data_dir)
    id_order, shuffled_order = run_concurrently(
        spark,
        lambda: Ordering(points, ["point_id"]),
        lambda: sampling.random_order(points, "point_id", seed),
    )
    return shuffled_order.with_position("new_pos", id_order.with_position("old_pos"))


def points_with_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign zero-based row numbers ordered by ``observed_at`` (nulls last), breaking ties by ``point_id``."""
    points = load_table(spark, data_dir, "points").select("point_id", "observed_at")
    return with_position(points, [isnull("observed_at"), "observed_at", "point_id"])


def _load_point_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "points").select("point_id", "source_id")


JOBS = (
    point_csv_load,
    points_write_partitioned,
    points_box_stats_approx,
    points_standardize,
    points_covariance,
    points_weighted_mean,
    points_weighted_covariance,
    points_source_covariance,
    points_covariance_by_source,
    points_sample_rows,
    points_sample_with_replacement,
    points_shuffle,
    points_with_position,
)
