"""Versioned tables that support concurrent reads during streaming writes and upserts.

Each update is a regular Spark write to a new version directory, committed once its schema file exists. An interrupted
write therefore leaves the previous version readable, and a replayed batch is detected by its version number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fitloom.sources.outputs import SCHEMA_FILE, read_folders, write_folder
from fitloom.sources.storage import find_files


def write_version(df: DataFrame, path: str, version: int | None = None) -> DataFrame:
    """Write a table version (the next by default) and read it back. Idempotent when ``version`` is given."""
    spark = df.sparkSession
    if version is None:
        version = max(_list_versions(spark, path), default=-1) + 1
    if (existing_df := read_version(spark, path, version)) is not None:
        return existing_df
    folder = f"{path}/v{version:09d}-{uuid.uuid4().hex[:8]}"
    write_folder(df, folder)
    return read_folders(spark, [folder])


def read_version(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame | None:
    """Read a table version (the latest by default), or return None if it does not exist."""
    folders = list(_list_versions(spark, path, version).values())
    return read_folders(spark, folders[-1:]) if folders else None


def read_all_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the union of all versions of an append-only table, or return None if it has no versions."""
    folders = list(_list_versions(spark, path).values())
    return read_folders(spark, folders) if folders else None


def _list_versions(
    spark: SparkSession, path: str, version: int | None = None
) -> dict[int, str]:
    pattern = "v[0-9]*" if version is None else f"v{version:09d}"
    folders = [
        marker.rpartition("/")[0]
        for marker in find_files(spark, path, f"{pattern}-*/{SCHEMA_FILE}")
    ]
    return {
        int(folder.rpartition("/v")[2].partition("-")[0]): folder for folder in folders
    }
