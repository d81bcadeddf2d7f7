"""Schemas and readers for the jobs' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.scalars import named
from fitloom.sources.outputs import read_table
from fitloom.sources.storage import escape_glob

_LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "points": "point_id bigint, source_id bigint, observed_at timestamp_ntz, weight double, features array<double>",
    "point_lines": _LINES_SCHEMA,
    "cluster_starts": "k int, component int, weight double, center array<double>, cov array<array<double>>",
    "digit_images": "digit_id bigint, writer_id bigint, pixels array<smallint>, label string",
    "flowers": (
        "flower_id bigint, sepal_length double, sepal_width double, petal_length double, petal_width double, "
        "species string"
    ),
    "flower_lines": _LINES_SCHEMA,
    "sheet_rows": (
        "row_id bigint, row_key string, f1 bigint, f2 bigint, f3 bigint, f4 bigint, f5 bigint, f6 bigint, f7 bigint"
    ),
    "sheet_tags": "tag_id bigint, f8 string",
    "number_lists": "list_id bigint, numbers array<bigint>",
    "scan_files": "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary",
    "label_lines": "line_id bigint, file_name string, sent_at timestamp_ntz, line_no bigint, line_text string",
    "net_weights": "layer int, shape array<int>, kernel array<float>, bias array<float>",
}


def load_table(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> DataFrame:
    """Load a table from ``path`` if given, otherwise from ``<data_dir>/<name>.parquet``.

    The source may be a single Parquet file, a directory of Parquet files, or a job's output table.
    """
    table_path = path or f"{data_dir}/{name}.parquet"
    stored_df = read_table(spark, table_path)
    return (
        spark.read.schema(SCHEMAS[name]).parquet(escape_glob(table_path))
        if stored_df is None
        else stored_df
    )


def load_any_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a table like :func:`load_table`, but infer the schema from its files."""
    stored_df = read_table(spark, path)
    return spark.read.parquet(escape_glob(path)) if stored_df is None else stored_df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet`` as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A streaming file source accepts a single file only as a glob pattern, so wrap the name in braces.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def read_labeled_vectors(
    spark: SparkSession,
    path: str,
    id_col: str,
    features_col: str,
    label_col: str,
    file_format: str = "parquet",
    schema: str | None = None,
) -> DataFrame:
    """Read any table as the ``(id, features, label)`` columns that the classifiers expect."""
    df = spark.read.load(path, file_format, schema)
    return df.select(
        named(id_col).alias("id"),
        named(features_col).alias("features"),
        named(label_col).alias("label"),
    )
