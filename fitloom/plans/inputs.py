"""Shared input steps: validate the rows of an input table and convert them to the schema a model expects."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager
from fractions import Fraction
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    isnotnull,
    isnull,
    lit,
    when,
)

from fitloom.errors import DataError, ModelError
from fitloom.execution import repartition_if_needed
from fitloom.functions.arrays import has_null, validate_size, validate_vector
from fitloom.functions.scalars import is_finite
from fitloom.operators.centers import MAX_CLUSTERS
from fitloom.operators.csv_lines import (
    infer_width,
    filter_loaded_lines,
    parse_matrix_lines,
    with_status,
)
from fitloom.operators.frames import (
    ValidationResult,
    split_valid_invalid,
    table_to_matrix,
)
from fitloom.operators.matrices import CachedBlocks, packed
from fitloom.operators.sampling import (
    Split,
    sample_rows,
    sample_with_replacement,
    train_test,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import load_table

POINT_WIDTH = (
    8  # Default for the ``width`` option: the expected length of a feature vector.
)
DIGIT_SIDE = 28
DIGIT_WIDTH = DIGIT_SIDE * DIGIT_SIDE
DIGIT_TRAIN_FRACTION = Fraction(6, 7)
MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def validate_points(points: DataFrame, width: int) -> ValidationResult:
    """Split points into valid and invalid rows. Valid ``features`` contain exactly ``width`` finite values."""
    return split_valid_invalid(points, validate_vector(col("features"), width))


def load_valid_points(spark: SparkSession, data_dir: str, width: int) -> DataFrame:
    """Load the valid rows of ``points``."""
    return validate_points(load_table(spark, data_dir, "points"), width).accepted


def infer_csv_width(spark: SparkSession, data_dir: str, default: int) -> int:
    """Return the most common field count in ``point_lines``, or ``default`` if all lines are blank."""
    return infer_width(load_table(spark, data_dir, "point_lines")) or default


def ingest_csv_vectors(
    spark: SparkSession, data_dir: str, output: OutputFolder, width: int, header: bool
) -> DataFrame:
    """Parse ``point_lines`` into the ``lines`` table and return the loaded rows as ``(line_id, features)``.

    Raises ``DataError`` if no line loads and the most common field count differs from ``width``, which indicates
    that ``width`` is misconfigured.
    """
    parsed = parse_matrix_lines(
        repartition_if_needed(load_table(spark, data_dir, "point_lines"), "line_id"),
        width,
        header,
    )
    stored = write_parsed_lines(parsed, output)
    if filter_loaded_lines(stored).isEmpty() and (
        inferred_width := infer_width(stored)
    ) not in (None, width):
        raise DataError(
            f"no line holds {width} numbers, and most have {inferred_width} cells; set or infer the width"
        )
    return filter_loaded_lines(stored).drop("file_name")


def write_parsed_lines(parsed: DataFrame, output: OutputFolder) -> DataFrame:
    """Write parsed lines to ``lines``, partitioned into ``status=loaded`` and ``status=quarantined``."""
    return output.write("lines", with_status(parsed), partition_by=["status"])


def cache_point_blocks(
    spark: SparkSession, data_dir: str, width: int
) -> AbstractContextManager[CachedBlocks]:
    """Return a context manager that caches the valid vectors of ``points`` as blocks for model fitting."""
    return packed(
        validate_points(
            repartition_if_needed(load_table(spark, data_dir, "points"), "point_id"),
            width,
        ).accepted,
        width,
    )


def sample_initial_centers(
    vectors: DataFrame, key: str, n: int, seed: int, replace: bool = False
) -> tuple[list[int], np.ndarray]:
    """Sample ``n`` rows and return their keys and vectors.

    Without ``replace``, each row is sampled at most once, and all rows are returned if there are fewer than ``n``.
    """
    if not 1 <= n <= MAX_CLUSTERS:
        raise ModelError(f"a model has from 1 to {MAX_CLUSTERS} clusters, not {n}")
    sample = (sample_with_replacement if replace else sample_rows)(
        vectors.select(key, "features"), key, n=n, seed=seed
    )
    rows = sorted(sample.collect(), key=lambda row: row.draw)
    return [row[key] for row in rows], np.array(
        [row.features for row in rows], dtype=np.float64
    )


def with_start_of(df: DataFrame, key: str, center_ids: Sequence[int]) -> DataFrame:
    """Add ``start_of``: the index of the cluster initialized from this row, or null if there is none."""
    position = array_position(lit(list(center_ids)).cast("array<bigint>"), col(key))
    return df.withColumn("start_of", when(position > 0, position - 1).cast("int"))


def validate_digits(images: DataFrame, need_label: bool = True) -> ValidationResult:
    """Split digit images into valid and invalid rows.

    Valid rows are returned as ``(id, writer_id, features, label)``. Invalid rows keep their original column names.
    """
    pixels = col("pixels")
    reason = validate_size(pixels, DIGIT_WIDTH).when(has_null(pixels), "null_element")
    accepted, rejected = split_valid_invalid(
        images, reason.when(isnull("label"), "unlabelled") if need_label else reason
    )
    return ValidationResult(
        accepted.withColumnsRenamed({"digit_id": "id", "pixels": "features"}), rejected
    )


def load_valid_digits(
    spark: SparkSession, data_dir: str, need_label: bool = True
) -> DataFrame:
    """Load the valid rows of ``digit_images``, excluding unlabelled rows by default."""
    return validate_digits(
        load_table(spark, data_dir, "digit_images"), need_label
    ).accepted


def digit_train_test(spark: SparkSession, data_dir: str) -> Split:
    """Split the labelled digits in id order, using the first 6/7 for training and the rest for testing."""
    return train_test(load_valid_digits(spark, data_dir), "id", DIGIT_TRAIN_FRACTION)


def deduplicate_labelled_flowers(flowers: DataFrame) -> DataFrame:
    """Return deduplicated flowers that have four finite measurements and a species.

    Rows with the same id are assumed to be exact duplicates.
    """
    labelled = _filter_finite_measures(flowers).filter(isnotnull("species"))
    # In streaming, deduplicate by id to keep the state small. In batch, distinct() is faster because it uses a hash
    # aggregate instead of a sort.
    return (
        labelled.dropDuplicates(["flower_id"])
        if labelled.isStreaming
        else labelled.distinct()
    )


def deduplicate_unlabelled_flowers(flowers: DataFrame) -> DataFrame:
    """Return deduplicated flowers that have four finite measurements and a null species."""
    return _filter_finite_measures(flowers).filter(isnull("species")).distinct()


def flower_vectors(flowers: DataFrame) -> DataFrame:
    """Convert flowers to ``(id, features, label)`` rows."""
    return table_to_matrix(flowers, MEASURES).withColumnsRenamed(
        {"flower_id": "id", "species": "label"}
    )


def validate_flowers(flowers: DataFrame) -> ValidationResult:
    """Split flowers into valid and invalid rows. Valid rows have four finite measurements."""
    return split_valid_invalid(
        flowers, validate_vector(array(*MEASURES), len(MEASURES))
    )


def _filter_finite_measures(flowers: DataFrame) -> DataFrame:
    return flowers.filter(reduce(and_, (is_finite(col(name)) for name in MEASURES)))
