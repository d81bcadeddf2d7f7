"""K-means jobs.

Predefined initial centers come from the ``cluster_starts`` table. Fitted centers are written with the same schema, so
``model_path`` can point to either, to score new rows or to continue training.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from fitloom.errors import ModelError
from fitloom.execution import collect_at_most, create_small_df, repartition_if_needed
from fitloom.functions.arrays import validate_vector
from fitloom.operators import kmeans
from fitloom.operators.centers import MAX_CLUSTERS, centers_to_df, load_centers
from fitloom.operators.distributions import scatter_bins
from fitloom.operators.grouped_kmeans import kmeans_by_group
from fitloom.operators.matrices import packed
from fitloom.plans.inputs import (
    DIGIT_WIDTH,
    POINT_WIDTH,
    ingest_csv_vectors,
    infer_csv_width,
    sample_initial_centers,
    cache_point_blocks,
    validate_points,
    load_valid_digits,
    load_valid_points,
    with_start_of,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import load_table

_CSV_ELBOW_SCHEMA = "k int, cluster int, n_usable bigint, start_line_id bigint, center array<double>, n_rows bigint, objective double"
_FIT_SCHEMA = "cluster int, dim int, center double, n_points bigint, sse double, passes int, converged boolean"
_RESTARTS_SCHEMA = (
    "attempt int, n_points bigint, start_ids array<bigint>, sse double, is_best boolean"
)


def kmeans_csv_elbow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    ks: Sequence[int] = (2, 3, 4, 5, 6, 7, 8, 9),
    seed: int = 42,
    width: int = POINT_WIDTH,
    infer_width: bool = False,
) -> DataFrame:
    """Fit k-means to headerless numeric CSV lines for each k, and return the centers and objectives.

    Initial centers are randomly sampled lines. Writes ``lines`` (loaded and quarantined), ``centers`` and
    ``objectives``. A rerun reuses completed fits.
    """
    output = OutputFolder(spark, output_dir, "kmeans_csv_elbow")
    width = infer_csv_width(spark, data_dir, width) if infer_width else width
    vectors = ingest_csv_vectors(spark, data_dir, output, width, header=False)
    initial_ids, sampled_centers = sample_initial_centers(
        vectors, "line_id", max(ks), seed
    )
    initial_models = [
        sampled_centers[:k] for k in sorted(set(ks)) if k <= len(sampled_centers)
    ]
    with packed(vectors, width) as blocks:
        models = [
            fit.centers
            for fit in kmeans.kmeans_fit(
                blocks, initial_models, progress_dir=output.path("progress")
            )
        ]
        model_stats = kmeans.kmeans_sse(blocks, models)
    objectives = create_small_df(
        spark,
        [(len(stats.sizes), stats.sse) for stats in model_stats],
        "k int, objective double",
    )
    output.write_all(centers=centers_to_df(spark, models), objectives=objectives)
    rows = [
        (
            len(centers),
            i,
            blocks.n_rows,
            initial_ids[i],
            center,
            stats.sizes[i],
            stats.sse,
        )
        for centers, stats in zip(models, model_stats, strict=True)
        for i, center in enumerate(centers)
    ]
    return create_small_df(spark, rows, _CSV_ELBOW_SCHEMA)


def kmeans_csv_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 2,
    seed: int = 42,
    width: int = POINT_WIDTH,
    infer_width: bool = False,
) -> DataFrame:
    """Group headerless numeric CSV lines into ``k`` clusters and return the data for a scatter plot.

    Writes ``lines`` (loaded and quarantined), ``centers``, and ``members`` partitioned by cluster.
    """
    output = OutputFolder(spark, output_dir, "kmeans_csv_clusters")
    width = infer_csv_width(spark, data_dir, width) if infer_width else width
    vectors = ingest_csv_vectors(spark, data_dir, output, width, header=False)
    initial_ids, initial_centers = sample_initial_centers(vectors, "line_id", k, seed)
    if len(initial_centers) < k:
        return create_small_df(
            spark, [], "line_id bigint, x0 double, x1 double, start_of int, cluster int"
        )
    with packed(vectors, width) as blocks:
        centers = kmeans.kmeans_fit(
            blocks, [initial_centers], progress_dir=output.path("progress")
        )[0].centers
    output.write("centers", centers_to_df(spark, [centers]))
    assignments = kmeans.kmeans_assign(
        with_start_of(vectors, "line_id", initial_ids), centers
    )
    members = output.write("members", assignments, partition_by=["cluster"])
    return kmeans.cluster_members(members).select(
        "line_id", "x0", "x1", "start_of", "cluster"
    )


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 9,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit k-means to convergence from stored centers, and return one row per cluster and dimension.

    Writes ``centers``, and writes malformed vectors to ``quarantine``. A rerun resumes from the last saved iteration.
    """
    output = OutputFolder(spark, output_dir, "kmeans_fit")
    initial_centers = load_stored_centers(spark, data_dir, model_path, width, k)[k]
    invalid_df = validate_points(load_table(spark, data_dir, "points"), width).rejected
    with cache_point_blocks(spark, data_dir, width) as blocks:
        (fit,) = kmeans.kmeans_fit(
            blocks, [initial_centers], progress_dir=output.path("progress")
        )
        sizes, squared_errors = kmeans.kmeans_sse(blocks, [fit.centers])[0]
    output.write_all(centers=centers_to_df(spark, [fit.centers]), quarantine=invalid_df)
    rows = [
        (i, dim, value, sizes[i], squared_errors[i].sum(), fit.passes, fit.converged)
        for (i, dim), value in np.ndenumerate(fit.centers)
    ]
    return create_small_df(spark, rows, _FIT_SCHEMA)


def kmeans_elbow(
    spark: SparkSession,
    data_dir: str,
    *,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Return the SSE before and after fitting each stored set of centers, to choose k by the elbow method."""
    initial_models = list(
        load_stored_centers(spark, data_dir, model_path, width).values()
    )
    with cache_point_blocks(spark, data_dir, width) as blocks:
        fits = kmeans.kmeans_fit(blocks, initial_models)
        model_stats = kmeans.kmeans_sse(
            blocks, initial_models + [fit.centers for fit in fits]
        )
    rows = [
        (
            len(fit.centers),
            fit.passes,
            initial_stats.sse,
            final_stats.sse,
            np.count_nonzero(final_stats.sizes),
        )
        for fit, initial_stats, final_stats in zip(
            fits, model_stats, model_stats[len(fits) :], strict=False
        )
    ]
    return create_small_df(
        spark, rows, "k int, passes int, start_sse double, sse double, n_clusters int"
    )


def kmeans_best_of_restarts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 9,
    attempts: int = 5,
    seed: int = 42,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit k-means from several random initializations and write the ``centers`` of the fit with the lowest SSE."""
    output = OutputFolder(spark, output_dir, "kmeans_best_of_restarts")
    sampled_ids, sampled_centers = sample_initial_centers(
        load_valid_points(spark, data_dir, width), "point_id", k * attempts, seed
    )
    if len(sampled_centers) < k:
        return create_small_df(spark, [], _RESTARTS_SCHEMA)
    indices = np.arange(k * attempts).reshape(attempts, k) % len(
        sampled_centers
    )  # All attempts share one sample.
    initial_ids = np.array(sampled_ids)[indices]
    initial_models = sampled_centers[indices]
    with cache_point_blocks(spark, data_dir, width) as blocks:
        models = [
            fit.centers
            for fit in kmeans.kmeans_fit(
                blocks, initial_models, progress_dir=output.path("progress")
            )
        ]
        objectives = [stats.sse for stats in kmeans.kmeans_sse(blocks, models)]
    best_attempt = int(np.argmin(objectives))
    output.write("centers", centers_to_df(spark, [models[best_attempt]]))
    rows = [
        (i, blocks.n_rows, initial_ids[i], objectives[i], i == best_attempt)
        for i in range(attempts)
    ]
    return create_small_df(spark, rows, _RESTARTS_SCHEMA)


def kmeans_per_source(
    spark: SparkSession, data_dir: str, *, width: int = POINT_WIDTH
) -> DataFrame:
    """Fit two clusters per source, initialized with its first two points, and return the cluster sizes and SSE."""
    points = load_valid_points(spark, data_dir, width).withColumnRenamed(
        "point_id", "id"
    )
    fits = kmeans_by_group(points, "source_id", 2, width)
    sizes = col("sizes")
    return fits.select("source_id", sizes[0].alias("n_0"), sizes[1].alias("n_1"), "sse")


def kmeans_assign(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 9,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Return each point's nearest stored center and squared distance to it. Both are null for malformed vectors."""
    centers = load_stored_centers(spark, data_dir, model_path, width, k)[k]
    features = col("features")
    valid_features = when(validate_vector(features, width).isNull(), features)
    points = load_table(spark, data_dir, "points").select(
        "point_id", valid_features.alias("features")
    )
    return kmeans.kmeans_assign(points, centers).drop("features")


def points_center_distances(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 9,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Compute the Euclidean distance from every valid point to every stored center."""
    centers = load_stored_centers(spark, data_dir, model_path, width, k)[k]
    distances = kmeans.center_distances(
        load_valid_points(spark, data_dir, width), centers
    )
    return distances.select("point_id", "cluster", "distance")


def kmeans_scatter_bins(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 2,
    bins: int = 10,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit k-means, then count each cluster's members on a grid over the first two dimensions."""
    initial_centers = load_stored_centers(spark, data_dir, model_path, width, k)[k]
    with cache_point_blocks(spark, data_dir, width) as blocks:
        centers = kmeans.kmeans_fit(blocks, [initial_centers])[0].centers
    members = kmeans.cluster_members(
        kmeans.kmeans_assign(load_valid_points(spark, data_dir, width), centers)
    )
    return scatter_bins(members, "x0", "x1", ["cluster"], bins).withColumnRenamed(
        "n_rows", "n_points"
    )


def digit_kmeans_labels(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Cluster digit images by their pixels, initialized with the first ``k`` images, then count labels per cluster."""
    images = load_valid_digits(spark, data_dir, need_label=False)
    first_rows = collect_at_most(
        images.orderBy("id").limit(k).select("features"), MAX_CLUSTERS, "clusters"
    )
    initial_centers = np.array(
        [row.features for row in first_rows] or [[0] * DIGIT_WIDTH], dtype=np.float64
    )
    with packed(repartition_if_needed(images, "id"), DIGIT_WIDTH) as blocks:
        (fit,) = kmeans.kmeans_fit(blocks, [initial_centers])
        sizes = (
            fit.sizes
            if fit.converged
            else kmeans.compute_cluster_sums(blocks, fit.centers)[0]
        )
    labelled = kmeans.kmeans_assign(images.filter(isnotnull("label")), fit.centers)
    counts = labelled.groupBy("cluster", "label").agg(count("*").alias("n_images"))
    return counts.withColumn(
        "cluster_size", lit(sizes.astype(np.int64))[col("cluster")]
    )


def load_stored_centers(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None,
    width: int,
    k: int | None = None,
) -> dict[int, np.ndarray]:
    """Load centers from ``cluster_starts`` or ``model_path``, keyed by k, and check they have ``width`` dimensions."""
    models = load_centers(load_table(spark, data_dir, "cluster_starts", model_path), k)
    if any(centers.shape[1] != width for centers in models.values()):
        raise ModelError(f"every centre must hold {width} numbers")
    return models


JOBS = (
    kmeans_csv_elbow,
    kmeans_csv_clusters,
    kmeans_fit,
    kmeans_elbow,
    kmeans_best_of_restarts,
    kmeans_per_source,
    kmeans_assign,
    points_center_distances,
    kmeans_scatter_bins,
    digit_kmeans_labels,
)
