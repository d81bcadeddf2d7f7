"""Streaming jobs for point data: CSV ingestion, windowed cluster metrics and online k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from fitloom.execution import create_small_df
from fitloom.operators.centers import collect_model_rows
from fitloom.operators.csv_lines import (
    filter_loaded_lines,
    parse_matrix_lines,
    with_status,
)
from fitloom.operators.kmeans import compute_cluster_sums, kmeans_assign
from fitloom.operators.matrices import VectorScan
from fitloom.plans.clustering import load_stored_centers
from fitloom.plans.inputs import POINT_WIDTH, validate_points
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import stream_table
from fitloom.sources.versions import read_version, write_version
from fitloom.streaming.batches import (
    FILES_PER_BATCH,
    write_aggregate_snapshots,
    run_available_now,
)

_ONLINE_CENTERS_SCHEMA = (
    "k int, component int, n_points bigint, weight double, center array<double>"
)


def stream_point_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    width: int = POINT_WIDTH,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest numeric CSV lines into typed columns exactly once, and return all rows loaded so far.

    A single file sink commits both partitions of ``lines`` atomically: ``status=loaded``, and ``status=quarantined``,
    which holds the text and rejection reason of each invalid line.
    """
    output = OutputFolder(spark, output_dir, "stream_point_csv_ingest")
    parsed_df = parse_matrix_lines(
        stream_table(spark, data_dir, "point_lines", files_per_batch), width
    )
    lines_df = (
        with_status(parsed_df)
        .withColumns({f"x{i}": col("features")[i] for i in range(width)})
        .drop("features")
    )
    sink_path = output.path("lines")
    run_available_now(
        lines_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", sink_path),
        output,
    )
    return filter_loaded_lines(spark.read.schema(lines_df.schema).parquet(sink_path))


def stream_cluster_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 2,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Assign incoming points to saved centres, and compute each cluster's size and SSE per hourly tumbling window.

    There is no watermark, so late rows always count towards their event-time window. The state holds one row per
    window and cluster, so it grows with time but not with the number of points. Results are written to ``hourly``.
    """
    output = OutputFolder(spark, output_dir, "stream_cluster_windows")
    points_df = validate_points(
        stream_table(spark, data_dir, "points", files_per_batch), width
    ).accepted
    assigned_df = kmeans_assign(
        points_df, load_stored_centers(spark, data_dir, model_path, width, k)[k]
    )
    hourly_df = assigned_df.groupBy(
        window("observed_at", "1 hour")["start"].alias("window_start"), "cluster"
    ).agg(count("*").alias("n_points"), F.sum("sq_distance").alias("sse"))
    return write_aggregate_snapshots(hourly_df, output, "hourly")


def stream_online_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 2,
    decay: float = 1.0,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update ``centers`` with mini-batch k-means (Sculley, 2010) in a single pass over the data.

    Each batch is assigned to the current centres, and each centre is updated to the running mean of its points.
    A ``decay`` below 1 discounts the previous ``weight`` on every batch, so that the centres adapt to data drift.
    """
    output = OutputFolder(spark, output_dir, "stream_online_kmeans")
    initial_centers = load_stored_centers(spark, data_dir, model_path, width, k)[k]
    initial_df = create_small_df(
        spark,
        [(k, i, 0, 0.0, center) for i, center in enumerate(initial_centers)],
        _ONLINE_CENTERS_SCHEMA,
    )

    def read_centers(batch_id: int | None = None) -> DataFrame:
        stored_df = read_version(spark, output.path("centers"), batch_id)
        return initial_df if stored_df is None else stored_df

    def update_centers(batch_df: DataFrame, batch_id: int) -> None:
        rows = collect_model_rows(read_centers(batch_id - 1), k)[k]
        counts, weights, centers = (
            np.array([row[name] for row in rows])
            for name in ("n_points", "weight", "center")
        )
        batch_counts, batch_sums = compute_cluster_sums(
            VectorScan(batch_df, width), centers
        )
        weights = decay * weights + batch_counts
        centers += (batch_sums - batch_counts[:, None] * centers) / np.maximum(
            weights, 1
        )[:, None]
        updated_rows = [
            (k, i, counts[i] + int(batch_counts[i]), weights[i], centers[i])
            for i in range(k)
        ]
        write_version(
            create_small_df(spark, updated_rows, _ONLINE_CENTERS_SCHEMA),
            output.path("centers"),
            batch_id,
        )

    points_df = validate_points(
        stream_table(spark, data_dir, "points", files_per_batch), width
    ).accepted
    run_available_now(
        points_df.select("features").writeStream.foreachBatch(update_centers), output
    )
    return read_centers()


JOBS = (stream_point_csv_ingest, stream_cluster_windows, stream_online_kmeans)
