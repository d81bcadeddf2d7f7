"""Table writers that overwrite on rerun without corrupting existing data if a write fails.

A table is a plain directory of Spark output files that any reader can open. It is written to a sibling staging
directory and renamed once complete. Nothing is deleted: the previous table is archived under ``_replaced`` in the
same parent directory.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.execution import run_concurrently
from fitloom.functions.scalars import named
from fitloom.sources.storage import (
    create_file,
    escape_glob,
    find_files,
    move,
    new_shared_folder,
    qualify_path,
    read_file,
)

log = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.json"
REPLACED_FOLDER = "_replaced"

# By default, text formats truncate timestamps to milliseconds, and CSV trims values and splits them at line breaks.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMAT_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": _TIMESTAMP_OPTIONS | _LOSSLESS_CSV_OPTIONS,
}


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create or overwrite a table, partitioned by the ``partition_by`` columns, and read it back.

    ``df`` may be derived from the table being overwritten. Raises ``FileExistsError`` if ``path`` is a non-empty
    directory that does not contain a previously written table.
    """
    spark = df.sparkSession
    path = qualify_path(spark, path)
    (parent, _, name), run_id = path.rpartition("/"), uuid.uuid4().hex
    if find_files(spark, path, "*") and not find_files(spark, path, SCHEMA_FILE):
        raise FileExistsError(f"{path} holds files that are no table of an earlier run")
    write_folder(df, f"{parent}/_draft-{run_id}", file_format, partition_by)
    if find_files(spark, parent, escape_glob(name)):
        move(spark, path, f"{parent}/{REPLACED_FOLDER}/{name}-{run_id}")
    move(spark, f"{parent}/_draft-{run_id}", path)
    return _read_files(spark, [path], file_format, df.schema)


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a :func:`write_table` table with its original types and column order, or return None if none exists."""
    return read_folders(spark, [path]) if find_files(spark, path, SCHEMA_FILE) else None


def write_folder(
    df: DataFrame,
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write to a new directory, then record the format and schema, which text files and partition paths lack."""
    df.write.save(
        folder,
        file_format,
        partitionBy=list(partition_by),
        **FORMAT_OPTIONS.get(file_format, {}),
    )
    metadata = {"format": file_format, "schema": df.schema.jsonValue()}
    create_file(
        df.sparkSession, f"{folder}/{SCHEMA_FILE}", json.dumps(metadata).encode()
    )


def read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read directories written by :func:`write_folder`. They must share the same format and schema."""
    metadata = json.loads(read_file(spark, f"{folders[-1]}/{SCHEMA_FILE}"))
    return _read_files(
        spark, folders, metadata["format"], StructType.fromJson(metadata["schema"])
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` as Parquet files in the shared directory.

    Unlike a checkpoint, the result supports column pruning and predicate pushdown, and provides size statistics for
    downstream joins.
    """
    folder = new_shared_folder(df.sparkSession, "staged")
    df.write.parquet(folder, partitionBy=list(partition_by))
    return _read_files(df.sparkSession, [folder], "parquet", df.schema)


class OutputFolder:
    """A job's output directory: ``path`` if given, otherwise a new subdirectory of the shared directory."""

    def __init__(self, spark: SparkSession, path: str | None, job_name: str):
        self.spark = spark
        self.root = path.rstrip("/") if path else new_shared_folder(spark, job_name)
        log.info("%s writes to %s", job_name, self.root)

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, **options) -> DataFrame:
        """Write a table and read it back. ``options`` are passed to :func:`write_table`."""
        return write_table(df, self.path(name), **options)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the stored tables, keyed by name."""
        stored_dfs = run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, stored_dfs, strict=True))

    def read(self, name: str) -> DataFrame | None:
        """Read a previously written table, or return None if it does not exist."""
        return read_table(self.spark, self.path(name))


def _read_files(
    spark: SparkSession, folders: list[str], file_format: str, schema: StructType
) -> DataFrame:
    paths = [escape_glob(folder) for folder in folders]
    df = spark.read.load(
        paths, file_format, schema, **FORMAT_OPTIONS.get(file_format, {})
    )
    # Spark moves partition columns to the end, so restore the original column order.
    return df if df.columns == schema.names else df.select(*map(named, schema.names))
