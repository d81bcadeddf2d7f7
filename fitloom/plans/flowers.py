"""Jobs that load, union, split and summarize flower measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from fitloom.execution import repartition_if_needed
from fitloom.operators import distributions
from fitloom.operators.csv_lines import BLANK, filter_loaded_lines, parse_named_lines
from fitloom.operators.frames import table_to_matrix, tag_source, union_all
from fitloom.operators.sampling import split_tail
from fitloom.operators.summaries import column_stats
from fitloom.plans.inputs import MEASURES, write_parsed_lines
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import load_table

COLUMN_NAMES = (*MEASURES, "species")


def flower_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    names: Sequence[str] = COLUMN_NAMES,
) -> DataFrame:
    """Parse headerless CSV lines into a typed table with the given columns, all numeric except the last.

    Writes ``lines``. Blank lines are skipped, and lines with extra fields or invalid measurements are quarantined.
    """
    parsed = _parse_flower_lines(spark, data_dir, names).filter(
        ~col("reason").eqNullSafe(BLANK)
    )
    return filter_loaded_lines(
        write_parsed_lines(parsed, OutputFolder(spark, output_dir, "flower_csv_load"))
    )


def flower_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ``flowers`` table and valid CSV rows by column name, tagging each row with its ``origin``."""
    table_df = load_table(spark, data_dir, "flowers")
    csv_df = _parse_flower_lines(spark, data_dir, COLUMN_NAMES).filter(isnull("reason"))
    combined_df = union_all(
        [tag_source(table_df, "origin", "table"), tag_source(csv_df, "origin", "csv")]
    )
    return combined_df.select(
        "origin", "flower_id", "line_id", "file_name", *COLUMN_NAMES
    )


def flower_to_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row's four measurements into a feature vector, with the species as its label."""
    matrix = table_to_matrix(load_table(spark, data_dir, "flowers"), MEASURES)
    return matrix.select("flower_id", "features", col("species").alias("label"))


def flower_split_tail(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.2
) -> DataFrame:
    """Hold out the last flowers by id for validation. Rows are deduplicated first to prevent leakage across splits."""
    flowers = (
        load_table(spark, data_dir, "flowers").select("flower_id", "species").distinct()
    )
    return split_tail(flowers, "flower_id", fraction).select(
        "flower_id", "pos", "species", "split"
    )


def flower_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each measurement's finite values."""
    return column_stats(load_table(spark, data_dir, "flowers"), MEASURES)


def flower_box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per measurement. Writes ``boxes`` and ``outliers``."""
    output = OutputFolder(spark, output_dir, "flower_box_stats")
    flowers = load_table(spark, data_dir, "flowers")
    box_stats = output.write("boxes", distributions.box_stats(flowers, MEASURES))
    output.write(
        "outliers",
        distributions.box_outliers(flowers, MEASURES, "flower_id", box_stats),
    )
    return box_stats


def flower_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram over each measurement's range, including empty bins."""
    return distributions.histogram(
        load_table(spark, data_dir, "flowers"), MEASURES, bins
    )


def flower_scatter_matrix(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute two-dimensional bin counts for every ordered pair of measurements."""
    return distributions.scatter_matrix_bins(
        load_table(spark, data_dir, "flowers"), MEASURES, bins
    )


def _parse_flower_lines(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    return parse_named_lines(
        repartition_if_needed(load_table(spark, data_dir, "flower_lines"), "line_id"),
        names,
    )


JOBS = (
    flower_csv_load,
    flower_union_sources,
    flower_to_matrix,
    flower_split_tail,
    flower_column_stats,
    flower_box_stats,
    flower_histograms,
    flower_scatter_matrix,
)
