"""Helpers for running streams with the available-now trigger, without double-counting replayed micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fitloom.execution import create_small_df
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.versions import read_version, write_version

FILES_PER_BATCH = 1_000


def run_available_now(writer: DataStreamWriter, output: OutputFolder) -> None:
    """Process all available files, then stop. Offsets and state are checkpointed in the output directory."""
    query = (
        writer.option("checkpointLocation", output.path("stream"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def write_aggregate_snapshots(
    aggregate_df: DataFrame,
    output: OutputFolder,
    name: str,
    then: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Write a full snapshot of a small streaming aggregate after each batch, and return the latest snapshot.

    The optional ``then`` callback receives each snapshot after it is written.
    """

    def write_snapshot(snapshot_df: DataFrame, _: int) -> None:
        # Write a replayed batch again as a new version, because Spark commits its state only if the batch is executed.
        stored_df = write_version(snapshot_df, output.path(name))
        if then:
            then(stored_df)

    run_available_now(
        aggregate_df.writeStream.outputMode("complete").foreachBatch(write_snapshot),
        output,
    )
    return read_latest_version(output, name, aggregate_df.schema)


def update_running_totals(
    output: OutputFolder,
    name: str,
    batch_id: int,
    batch_totals_df: DataFrame,
    merge_totals: Callable[[DataFrame], DataFrame],
) -> None:
    """Union the batch and previous totals, apply ``merge_totals``, and write the result as version ``batch_id``."""
    previous_df = read_version(output.spark, output.path(name), batch_id - 1)
    union_df = (
        batch_totals_df
        if previous_df is None
        else batch_totals_df.unionByName(previous_df.select(*batch_totals_df.columns))
    )
    write_version(merge_totals(union_df), output.path(name), batch_id)


def read_latest_version(
    output: OutputFolder, name: str, schema: str | StructType
) -> DataFrame:
    """Read the latest version of a stream's output table, or return an empty DataFrame if none exists yet."""
    stored_df = read_version(output.spark, output.path(name))
    return create_small_df(output.spark, [], schema) if stored_df is None else stored_df
