"""Jobs that ingest raw files into input tables.

Here ``data_dir`` is a folder of raw files, and ``output_dir`` becomes the ``data_dir`` of downstream jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence
from pyspark.sql.types import StructType

from fitloom.operators.csv_lines import LINES_PER_CHUNK
from fitloom.operators.ordering import with_position
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.raw_files import scan_image_files, scan_text_lines
from fitloom.sources.storage import checkpoint
from fitloom.sources.tables import SCHEMAS

LINE_TABLES = ("point_lines", "flower_lines", "label_lines")


def import_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "point_lines",
    glob: str = "*",
) -> DataFrame:
    """Ingest text files into ``point_lines``, ``flower_lines`` or ``label_lines``, numbering every line."""
    if table not in LINE_TABLES:
        raise ValueError(f"table must be one of {LINE_TABLES}")
    numbered_lines = with_position(
        checkpoint(scan_text_lines(spark, data_dir, glob)),
        ["file_name", "place"],
        "line_id",
    )
    # Salt the join key with a chunk index so that a very large file does not skew the join that adds its first line id.
    numbered_lines = numbered_lines.withColumn(
        "stretch", floor(col("line_id") / LINES_PER_CHUNK)
    )
    file_offsets = numbered_lines.groupBy("file_name").agg(
        F.min("line_id").alias("first_id"),
        sequence(F.min("stretch"), F.max("stretch")).alias("stretch"),
    )
    lines = numbered_lines.join(
        file_offsets.withColumn("stretch", explode("stretch")), ["file_name", "stretch"]
    )
    lines = lines.withColumn("line_no", col("line_id") - col("first_id") + 1)
    columns = StructType.fromDDL(SCHEMAS[table]).names
    return OutputFolder(spark, output_dir, "import_csv_files").write(
        f"{table}.parquet", lines.select(*columns)
    )


def import_scan_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    glob: str = "*",
) -> DataFrame:
    """Ingest image files from per-patient subfolders into ``scan_files``."""
    files = scan_image_files(spark, data_dir, glob=glob)
    return OutputFolder(spark, output_dir, "import_scan_files").write(
        "scan_files.parquet", files
    )


JOBS = (import_csv_files, import_scan_files)
