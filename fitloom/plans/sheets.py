"""Jobs on a labelled table: lookups, derived columns, boolean masks and pivot tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, lit

from fitloom.execution import create_small_df
from fitloom.functions.scalars import (
    add_columns,
    apply_function,
    flag_threshold,
    named,
    natural_log,
)
from fitloom.operators import frames, sampling, summaries
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import load_table

KEYS = ("row_id", "row_key")
VALUE_COLUMNS = ("f1", "f2", "f3", "f4", "f5", "f6", "f7")
FLAG_THRESHOLD = 50


class ColumnRule(NamedTuple):
    """A user-defined scalar function with its input column and SQL return type."""

    column: str
    function: Callable[[Any], Any]
    result_type: str


EXAMPLE_RULES = {
    "pair_count": ColumnRule(
        "f7", lambda n: None if n is None else n * (n - 1) / 2, "double"
    ),
    "flag": ColumnRule(
        "f5", lambda value: int(value is not None and value > FLAG_THRESHOLD), "int"
    ),
}


def sheet_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_path: str | None = None,
    tags_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join tags to rows by position, derive four columns, and summarise f1 + f2 by tag and flag.

    Writes the ``derived`` table, two filtered subsets of it, the input row counts (``lengths``) and the ``summary``.
    """
    output = OutputFolder(spark, output_dir, "sheet_report")
    rows = derive_columns(load_table(spark, data_dir, "sheet_rows", rows_path))
    tags = load_table(spark, data_dir, "sheet_tags", tags_path)
    joined_df, n_rows, n_tags = frames.join_by_position(
        rows, "row_id", tags, "tag_id", strict
    )
    columns = [*KEYS, *(f"f{i}" for i in range(6, 13))]
    derived_df = output.write(
        "derived", joined_df.dropna(subset="row_id").select(*columns)
    )
    return output.write_all(
        mask_any=_filter_any_condition(derived_df),
        mask_all=_filter_all_conditions(derived_df),
        lengths=create_small_df(
            spark, [(n_rows, n_tags)], "n_rows bigint, n_tags bigint"
        ),
        summary=summaries.pivot_summary(
            derived_df.dropna(subset="f8"), ["f8", "f12"], "f9"
        ),
    )["summary"]


def sheet_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with derived sum, logarithm, z-score and flag columns replacing their source columns."""
    return derive_columns(load_table(spark, data_dir, "sheet_rows"))


def sheet_mask_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where f6 < f7 or the z-score of f4 over the whole table is positive."""
    return _filter_any_condition(sheet_derived_columns(spark, data_dir)).select(
        *KEYS, "f6", "f7", "f11"
    )


def sheet_mask_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where f6 > f7 and the z-score of f4 over the whole table is positive."""
    return _filter_all_conditions(sheet_derived_columns(spark, data_dir)).select(
        *KEYS, "f6", "f7", "f11"
    )


def sheet_pivot_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean of f1 + f2 with one row per tag and one column per flag, plus row, column and overall means."""
    rows = _with_sum_and_flag(load_table(spark, data_dir, "sheet_rows"))
    tagged_df = frames.join_by_position(
        rows, "row_id", load_table(spark, data_dir, "sheet_tags"), "tag_id"
    ).table
    aliases = {0: "mean_flag_0", 1: "mean_flag_1"}
    return summaries.pivot_margins(
        tagged_df.filter(isnotnull("row_id") & isnotnull("f8")),
        "f8",
        "f12",
        "f9",
        aliases,
    )


def sheet_select_column(
    spark: SparkSession, data_dir: str, *, column: str = "f1"
) -> DataFrame:
    """Select one column along with the key columns. Raises an error if the column does not exist."""
    return frames.select_columns(
        load_table(spark, data_dir, "sheet_rows"), KEYS, [column]
    )


def sheet_lookup_row(
    spark: SparkSession, data_dir: str, *, label: str = "s3"
) -> DataFrame:
    """Return rows whose ``row_key`` equals ``label``."""
    return frames.lookup_row(
        load_table(spark, data_dir, "sheet_rows"), "row_key", label
    )


def sheet_lookup_cell(
    spark: SparkSession, data_dir: str, *, label: str = "s4", column: str = "f6"
) -> DataFrame:
    """Return the value of ``column`` for rows whose ``row_key`` equals ``label``."""
    return frames.lookup_cell(
        load_table(spark, data_dir, "sheet_rows"),
        "row_key",
        label,
        column,
        keep=["row_id"],
    )


def sheet_slice_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    rows: Sequence[str] = ("s2", "s3"),
    columns: Sequence[str] = ("f5", "f6"),
) -> DataFrame:
    """Slice the table between two row labels and two columns, in stored order and with inclusive bounds."""
    return frames.slice_labels(
        load_table(spark, data_dir, "sheet_rows"), "row_key", "row_id", rows, columns
    )


def sheet_filter_threshold(
    spark: SparkSession, data_dir: str, *, column: str = "f1", threshold: float = 25
) -> DataFrame:
    """Return rows where ``column`` is strictly greater than ``threshold``."""
    return frames.filter_threshold(
        load_table(spark, data_dir, "sheet_rows"), column, threshold
    )


def sheet_attach_by_position(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Join tags to rows by position. A row count mismatch is logged, or fails the job if ``strict``."""
    rows, tags = (
        load_table(spark, data_dir, name) for name in ("sheet_rows", "sheet_tags")
    )
    return frames.join_by_position(
        rows.select(*KEYS), "row_id", tags, "tag_id", strict
    ).table


def sheet_apply_function(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Mapping[str, ColumnRule] = EXAMPLE_RULES,
) -> DataFrame:
    """Apply each rule's Python function element-wise to its input column, producing one output column per rule."""
    result_columns = [
        apply_function(named(rule.column), rule.function, rule.result_type).alias(name)
        for name, rule in rules.items()
    ]
    return load_table(spark, data_dir, "sheet_rows").select("row_id", *result_columns)


def random_int_table(
    spark: SparkSession, data_dir: str, *, low: int = 1, high: int = 100, seed: int = 10
) -> DataFrame:
    """Generate a labelled table of seeded random integers in ``[low, high)`` with as many rows as ``sheet_rows``."""
    n_rows = load_table(spark, data_dir, "sheet_rows").count()
    df = sampling.random_int_table(spark, n_rows, VALUE_COLUMNS, low, high, seed)
    return df.select(
        "pos", concat(lit("s"), col("pos") + 1).alias("row_key"), *VALUE_COLUMNS
    )


def derive_columns(rows: DataFrame) -> DataFrame:
    """Replace f1 to f5 with f9 = f1 + f2, f10 = ln(f3), f11 = the z-score of f4, and f12 = a flag for f5 > 50."""
    derived_df = _with_sum_and_flag(rows).withColumn("f10", natural_log(col("f3")))
    derived_df = summaries.standardize(derived_df, {"f11": col("f4")})
    return frames.drop_columns(
        derived_df.select(*rows.columns, "f9", "f10", "f11", "f12"), VALUE_COLUMNS[:5]
    )


def _with_sum_and_flag(rows: DataFrame) -> DataFrame:
    total = add_columns(col("f1"), col("f2"))
    flag = flag_threshold(col("f5"), FLAG_THRESHOLD)
    return rows.withColumns({"f9": total, "f12": flag})


def _filter_any_condition(derived_df: DataFrame) -> DataFrame:
    return frames.filter_any(derived_df, col("f6") < col("f7"), col("f11") > 0)


def _filter_all_conditions(derived_df: DataFrame) -> DataFrame:
    return frames.filter_all(derived_df, col("f6") > col("f7"), col("f11") > 0)


JOBS = (
    sheet_report,
    sheet_derived_columns,
    sheet_mask_any,
    sheet_mask_all,
    sheet_pivot_margins,
    sheet_select_column,
    sheet_lookup_row,
    sheet_lookup_cell,
    sheet_slice_labels,
    sheet_filter_threshold,
    sheet_attach_by_position,
    sheet_apply_function,
    random_int_table,
)
