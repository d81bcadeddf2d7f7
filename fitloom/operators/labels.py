"""Parse CSV label files, which record whether each of a patient's component images shows a network.

A delivery is identified by ``(file_name, sent_at)`` and parsed using its own header. The header is joined to each
chunk of lines separately, so a very large delivery is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    floor,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    struct,
    transform,
    trim,
    when,
)

from fitloom.errors import DataError
from fitloom.functions.csv_cells import (
    is_blank,
    split_cells,
    to_decimal,
    to_integer,
    strip_byte_order_mark,
    strip_carriage_return,
)
from fitloom.functions.scalars import binarize_label, build_filename
from fitloom.operators.csv_lines import BLANK, HEADER, LINES_PER_CHUNK, WRONG_WIDTH
from fitloom.operators.frames import with_column_evaluated_once

# Naming conventions for label files and images, and the two required label file columns.
LABEL_FILE_PATTERN = r"\A(Patient_[0-9]+)_Labels\.csv\z"
PICTURE_PREFIX = "IC_"
PICTURE_SUFFIX = "_thresh.png"
COMPONENT_COLUMN, LABEL_COLUMN = "IC", "Label"

DELIVERY_KEYS = ["file_name", "sent_at"]
IMAGE_JOIN_KEYS = ["patient", "image_name"]


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per delivery and header column, with its narrowest compatible type and missing value count."""
    records = _with_cells(lines)
    headers = _extract_headers(records)
    data_rows = records.filter((col("line_no") > 1) & col("cells").isNotNull())
    cell = col("cell")
    type_rank = (
        when(to_integer(cell).isNotNull(), 0)
        .when(to_decimal(cell).isNotNull(), 1)
        .when(cell != "", 2)
    )
    cells = data_rows.select(
        *DELIVERY_KEYS, posexplode("cells").alias("column_no", "cell")
    )
    column_stats = cells.groupBy(*DELIVERY_KEYS, "column_no").agg(
        F.max(type_rank).alias("rank"),
        count(type_rank).alias("n_filled"),
        count("*").alias("n_cells"),
    )
    columns = headers.select(
        *DELIVERY_KEYS, posexplode("header").alias("column_no", "column_name")
    )
    return (
        columns.join(column_stats, [*DELIVERY_KEYS, "column_no"], "left")
        .fillna(0, ["n_cells", "n_filled"])
        .withColumn(
            "n_rows", F.max("n_cells").over(Window.partitionBy(*DELIVERY_KEYS))
        )  # Every line has a first cell.
        .select(
            *DELIVERY_KEYS,
            "column_no",
            "column_name",
            get(lit(["bigint", "double", "string"]), "rank").alias("inferred_type"),
            "n_rows",
            (col("n_rows") - col("n_filled")).alias("n_missing"),
        )
    )


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """Add ``patient``, ``ic``, ``image_name`` and the binary ``label``, with a ``reason`` for rejected lines.

    A non-integer label becomes null, but its line is still accepted.
    """
    header = col("header")
    header_layouts = _extract_headers(_with_cells(lines)).select(
        *DELIVERY_KEYS,
        size(header).alias("n_cells"),
        _unique_column_position(header, COMPONENT_COLUMN).alias("ic_place"),
        _unique_column_position(header, LABEL_COLUMN).alias("label_place"),
    )
    chunk_id = floor(col("line_no") / LINES_PER_CHUNK)
    chunk_layouts = (
        lines.select(*DELIVERY_KEYS, chunk_id.alias("stretch"))
        .distinct()
        .join(header_layouts, DELIVERY_KEYS)
    )
    joined = (
        _with_cells(lines)
        .withColumn("stretch", chunk_id)
        .join(chunk_layouts, [*DELIVERY_KEYS, "stretch"], "left")
    )
    ic = to_integer(get("cells", "ic_place"))
    rejection_reason = (
        when(~col("file_name").rlike(LABEL_FILE_PATTERN), "not_a_label_file")
        .when(isnull("ic_place") | isnull("label_place"), "unusable_header")
        .when(col("line_no") <= 1, HEADER)
        .when(isnull("cells"), BLANK)
        .when(size("cells") != col("n_cells"), WRONG_WIDTH)
        .when(ic.isNull(), "component_not_an_integer")
    )
    return joined.select(
        *lines.columns,
        regexp_extract("file_name", LABEL_FILE_PATTERN, 1).alias("patient"),
        ic.alias("ic"),
        build_filename(PICTURE_PREFIX, ic, PICTURE_SUFFIX).alias("image_name"),
        binarize_label(to_integer(get("cells", "label_place"))).alias("label"),
        rejection_reason.alias("reason"),
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the most recently sent non-null label for each ``(patient, ic)``.

    The result retains the ordering columns, so it can be unioned with further deliveries and deduplicated again.
    Out-of-order or duplicate deliveries do not change the result.
    """
    latest_record = F.max(
        struct("sent_at", "line_no", "line_id", "image_name", "label")
    ).alias("newest")
    return (
        labels.dropna(subset="label")
        .groupBy("patient", "ic")
        .agg(latest_record)
        .select("patient", "ic", "newest.*")
    )


def join_labels(
    images: DataFrame, labels: DataFrame, keep_orphans: bool = False
) -> DataFrame:
    """Join images to their 0/1 labels on ``(patient, image_name)``, adding ``n_labels`` and ``status``.

    If an image's labels agree, ``label`` is set and the status is 'ok'; otherwise it is 'no_label' or 'conflict'.
    ``keep_orphans`` also keeps labels with no matching image, as 'no_picture'. Labels are aggregated before the
    join, so multiple labels never duplicate an image's row.
    """
    label = col("label")
    label_stats = (
        labels.filter(label.isin(0, 1))
        .groupBy(*IMAGE_JOIN_KEYS)
        .agg(
            count("*").alias("n_labels"),
            when(F.min(label) == F.max(label), F.min(label)).alias("label"),
        )
    )
    joined = images.withColumn("_seen", lit(True)).join(
        label_stats, IMAGE_JOIN_KEYS, "full" if keep_orphans else "left"
    )
    status = (
        when(isnull("_seen"), "no_picture")
        .when(isnull("n_labels"), "no_label")
        .when(label.isNull(), "conflict")
        .otherwise("ok")
    )
    return joined.select(
        *images.columns,
        coalesce("n_labels", lit(0)).alias("n_labels"),
        status.alias("status"),
        when(col("_seen"), label.cast("int")).alias("label"),
    )


def validate_one_label_per_image(joined: DataFrame) -> None:
    """Raise ``DataError`` unless every image in the output of :func:`join_labels` has exactly one label row."""
    invalid_row = joined.filter(
        (col("status") != "no_picture") & (col("n_labels") != 1)
    ).first()
    if invalid_row:
        raise DataError(
            f"{invalid_row.patient}/{invalid_row.image_name} has {invalid_row.n_labels} labels instead of one"
        )


def _with_cells(lines: DataFrame) -> DataFrame:
    """Add the trimmed ``cells`` of each line, or null for blank lines."""
    record = col("_record")
    records = with_column_evaluated_once(
        lines, "_record", strip_carriage_return(strip_byte_order_mark(col("line_text")))
    )
    cells = when(
        ~is_blank(record), transform(split_cells(record), lambda cell: trim(cell))
    )
    return with_column_evaluated_once(records, "cells", cells).drop("_record")


def _extract_headers(records: DataFrame) -> DataFrame:
    first_lines = records.filter((col("line_no") == 1) & col("cells").isNotNull())
    return first_lines.groupBy(*DELIVERY_KEYS).agg(
        min_by("cells", "line_id").alias("header")
    )


def _unique_column_position(header: Column, name: str) -> Column:
    """Return the zero-based index of ``name`` in the header, or null if it is missing or duplicated."""
    is_unique = size(array_remove(header, name)) == size(header) - 1
    return when(is_unique, (array_position(header, name) - 1).cast("int"))
