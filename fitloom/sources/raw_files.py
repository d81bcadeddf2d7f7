"""Readers that load raw files as DataFrames, with one row per file or per line of text."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    parse_url,
    replace,
    size,
    split,
    struct,
    timestamp_add,
    timestamp_millis,
    unix_micros,
    url_decode,
    xxhash64,
)

from fitloom.execution import create_small_df
from fitloom.sources.storage import escape_glob, modification_millis, path_depth


def scan_image_files(
    spark: SparkSession,
    root: str,
    folders: Sequence[str] | None = None,
    glob: str = "*",
) -> DataFrame:
    """Read files under ``root`` whose names match ``glob``, including empty files, using the ``scan_files`` schema.

    If ``folders`` is given, only files directly inside them are returned. Names are filtered before any file is opened.
    ``file_id`` is a hash of the path and modification time, so it is stable across scans for an unchanged file.
    """
    paths = [root] if folders is None else [f"{root}/{folder}" for folder in folders]
    files_df = spark.read.load(
        [escape_glob(path) for path in paths],
        "binaryFile",
        pathGlobFilter=glob,
        recursiveFileLookup=True,
    )
    non_empty_df = files_df.select(
        col("_metadata.file_path").alias("uri"), "modificationTime", "content"
    )
    segments = _relative_path_segments(col("uri"), path_depth(spark, root))
    folder = array_join(F.slice(segments, 1, size(segments) - 1), "/")
    all_files_df = non_empty_df.union(_empty_files(files_df)).select(
        xxhash64(segments, "modificationTime").alias("file_id"),
        folder.alias("folder"),
        element_at(segments, -1).alias("file_name"),
        _to_utc(col("modificationTime")).alias("modified_at"),
        "content",
    )
    return (
        all_files_df
        if folders is None
        else all_files_df.filter(col("folder").isin(list(folders)))
    )


def scan_text_lines(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """Read each line of the files under ``root`` that match ``glob`` as ``(file_name, sent_at, place, line_text)``.

    ``file_name`` is relative to the root and ``sent_at`` is the modification time. ``place`` is a sort key that gives
    the line order within a file, even when the file is split across tasks; its values are not stable across reads.
    """
    lines_df = spark.read.text(
        escape_glob(root), lineSep="\n", pathGlobFilter=glob, recursiveFileLookup=True
    )
    sort_key = struct(
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
    )
    return lines_df.select(
        array_join(
            _relative_path_segments(
                col("_metadata.file_path"), path_depth(spark, root)
            ),
            "/",
        ).alias("file_name"),
        _to_utc(col("_metadata.file_modification_time")).alias("sent_at"),
        sort_key.alias("place"),
        col("value").alias("line_text"),
    )


def _empty_files(files_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but produces no rows for.

    Reuses the file listing that Spark caches for every file source, to avoid listing the directories again.
    """
    spark = files_df.sparkSession
    listed_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    non_empty_df = files_df.select(_uri_path(col("_metadata.file_path")).alias("path"))
    empty_uris = (
        listed_df.join(non_empty_df, _uri_path(col("uri")) == col("path"), "left_anti")
        .toArrow()["uri"]
        .to_pylist()
    )
    rows = [(uri, modification_millis(spark, unquote(uri))) for uri in empty_uris]
    return create_small_df(spark, rows, "uri string, millis bigint").select(
        "uri", timestamp_millis("millis"), lit(b"")
    )


def _uri_path(uri: Column) -> Column:
    return parse_url(uri, lit("PATH"))


def _relative_path_segments(uri: Column, root_depth: int) -> Column:
    """Return a file's path segments relative to the root, including the file name."""
    segments = split(url_decode(replace(_uri_path(uri), lit("+"), lit("%2B"))), "/")
    return F.slice(segments, root_depth + 2, size(segments))


def _to_utc(timestamp: Column) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("microsecond", unix_micros(timestamp), epoch)
