"""Gaussian mixture model (GMM) jobs.

Predefined initial models are read from the ``cluster_starts`` table. Fitted models are written with the same schema,
so ``model_path`` can point to either, to score new data or to continue training.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode_outer

from fitloom.errors import ModelError
from fitloom.execution import create_small_df, run_concurrently
from fitloom.functions.scalars import nan_to_null
from fitloom.operators import mixture
from fitloom.operators.kmeans import cluster_members, kmeans_fit
from fitloom.operators.matrices import VectorScan, packed
from fitloom.operators.mixture import Mixture
from fitloom.plans.clustering import load_stored_centers
from fitloom.plans.inputs import (
    POINT_WIDTH,
    ingest_csv_vectors,
    infer_csv_width,
    sample_initial_centers,
    cache_point_blocks,
    validate_points,
    load_valid_points,
    with_start_of,
)
from fitloom.sources.outputs import OutputFolder
from fitloom.sources.tables import load_table


def gmm_csv_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 2,
    iterations: int = 10,
    seed: int = 42,
    width: int = POINT_WIDTH,
    infer_width: bool = False,
) -> DataFrame:
    """Fit a GMM to CSV files with a header and assign each line to its most likely component.

    Means are initialized from randomly sampled lines. Writes ``lines`` (loaded and quarantined), ``model`` and
    ``members`` (partitioned by component). A rerun resumes after the last completed iteration.
    """
    output = OutputFolder(spark, output_dir, "gmm_csv_clusters")
    width = infer_csv_width(spark, data_dir, width) if infer_width else width
    vectors = ingest_csv_vectors(spark, data_dir, output, width, header=True)
    center_ids, means = _sample_initial_means(vectors, "line_id", k, seed)
    with packed(vectors, width) as blocks:
        initial_model = mixture.gmm_init(blocks, means)
        model = mixture.gmm_fit(
            blocks, [initial_model], iterations, progress_dir=output.path("progress")
        )[0].model
    output.write("model", model.to_table(spark))
    predictions = mixture.gmm_predict(
        with_start_of(vectors, "line_id", center_ids), model
    )
    members = output.write("members", predictions, partition_by=["component"])
    return cluster_members(members).select(
        "line_id", "x0", "x1", "start_of", "component"
    )


def gmm_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 2,
    iterations: int = 10,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit a GMM from a stored initial model and return one row per covariance entry with the final log-likelihood.

    Writes ``model`` and sends invalid vectors to ``quarantine``. A rerun resumes after the last completed iteration.
    """
    output = OutputFolder(spark, output_dir, "gmm_fit")
    initial_model = _load_stored_mixtures(spark, data_dir, model_path, width, k)[k]
    with cache_point_blocks(spark, data_dir, width) as blocks:
        model = mixture.gmm_fit(
            blocks, [initial_model], iterations, progress_dir=output.path("progress")
        )[0].model
        (log_likelihood,) = mixture.gmm_log_likelihood(blocks, [model])
    rejected = validate_points(load_table(spark, data_dir, "points"), width).rejected
    output.write_all(model=model.to_table(spark), quarantine=rejected)
    return _mixture_to_df(spark, model).withColumn(
        "log_likelihood", lit(log_likelihood)
    )


def gmm_em_step(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 5,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Run one expectation-maximization (EM) step on a stored GMM and return one row per covariance entry."""
    initial_model = _load_stored_mixtures(spark, data_dir, model_path, width, k)[k]
    (sufficient_stats,) = mixture.gmm_e_step(
        VectorScan(load_valid_points(spark, data_dir, width), width), [initial_model]
    )
    return _mixture_to_df(spark, mixture.gmm_m_step(initial_model, sufficient_stats))


def gmm_likelihood_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = 5,
    ridge: float = 0.001,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit every stored initial model and return its log-likelihood per iteration, to compare component counts."""
    initial_models = _load_stored_mixtures(spark, data_dir, model_path, width)
    with cache_point_blocks(spark, data_dir, width) as blocks:
        fits = mixture.gmm_fit(blocks, list(initial_models.values()), iterations, ridge)
        final_log_likelihoods = mixture.gmm_log_likelihood(
            blocks, [fit.model for fit in fits]
        )
    rows = [
        (k, iteration, blocks.n_rows, log_likelihood)
        for k, fit, final_log_likelihood in zip(
            initial_models, fits, final_log_likelihoods, strict=True
        )
        for iteration, log_likelihood in enumerate(
            [*fit.log_likelihoods, final_log_likelihood]
        )
    ]
    return create_small_df(
        spark, rows, "k int, round_no int, n_points bigint, log_likelihood double"
    )


def gmm_init_random(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 2,
    seed: int = 42,
    replace: bool = False,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Initialize a GMM with randomly sampled points as means, equal weights and the global covariance.

    Writes ``model``. With ``replace``, a point may be sampled twice, producing identical components that EM cannot
    separate.
    """
    points = load_valid_points(spark, data_dir, width)
    model = mixture.gmm_init(
        VectorScan(points, width),
        _sample_initial_means(points, "point_id", k, seed, replace)[1],
    )
    OutputFolder(spark, output_dir, "gmm_init_random").write(
        "model", model.to_table(spark)
    )
    return _mixture_to_df(spark, model)


def gmm_init_kmeans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 2,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Initialize a GMM from the cluster proportions, centers and variances of a k-means fit. Writes ``model``."""
    initial_centers = load_stored_centers(spark, data_dir, model_path, width, k)[k]
    with cache_point_blocks(spark, data_dir, width) as blocks:
        model = mixture.gmm_init_kmeans(blocks, initial_centers)
    OutputFolder(spark, output_dir, "gmm_init_kmeans").write(
        "model", model.to_table(spark)
    )
    diagonal = _mixture_to_df(spark, model).filter(col("i") == col("j"))
    variance = nan_to_null(col("cov")).alias("variance")
    return diagonal.select(
        "component", col("i").alias("dim"), "weight", "mean", variance
    )


def gmm_log_density(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 2,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Compute the Gaussian log-density of every valid point under each component."""
    model = _load_stored_mixtures(spark, data_dir, model_path, width, k)[k]
    scored = mixture.gaussian_density(load_valid_points(spark, data_dir, width), model)
    return scored.select(
        "point_id", posexplode_outer("log_densities").alias("component", "log_density")
    )


def gmm_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 3,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Compute each point's component probabilities and flag the most likely one. Invalid vectors are quarantined."""
    model = _load_stored_mixtures(spark, data_dir, model_path, width, k)[k]
    points, rejected = validate_points(load_table(spark, data_dir, "points"), width)
    OutputFolder(spark, output_dir, "gmm_predict").write("quarantine", rejected)
    scored = mixture.gmm_predict(points, model).select(
        "point_id",
        posexplode_outer("probabilities").alias("component", "probability"),
        col("component").alias("best"),
    )
    return scored.withColumn("is_best", col("component") == col("best")).drop("best")


def gmm_kmeans_agreement(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 2,
    iterations: int = 10,
    model_path: str | None = None,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit k-means and a GMM from the same initial means and count the points per (cluster, component) pair."""
    initial_model = _load_stored_mixtures(spark, data_dir, model_path, width, k)[k]
    with cache_point_blocks(spark, data_dir, width) as blocks:
        (kmeans_result,), (gmm_result,) = run_concurrently(
            spark,
            lambda: kmeans_fit(blocks, [initial_model.means]),
            lambda: mixture.gmm_fit(blocks, [initial_model], iterations),
        )
        counts = mixture.gmm_contingency_matrix(
            blocks, kmeans_result.centers, gmm_result.model
        )
    rows = [(*pair, count) for pair, count in np.ndenumerate(counts)]
    return create_small_df(spark, rows, "cluster int, component int, n_points bigint")


def _load_stored_mixtures(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None,
    width: int,
    k: int | None = None,
) -> dict[int, Mixture]:
    models = mixture.load_mixtures(
        load_table(spark, data_dir, "cluster_starts", model_path), k
    )
    if any(model.means.shape[1] != width for model in models.values()):
        raise ModelError(f"every mean must hold {width} numbers")
    return models


def _sample_initial_means(
    vectors: DataFrame, key: str, k: int, seed: int, replace: bool = False
) -> tuple[list[int], np.ndarray]:
    center_ids, means = sample_initial_centers(vectors, key, k, seed, replace)
    if len(means) < k:
        raise ModelError(f"{len(means)} usable rows are too few for {k} components")
    return center_ids, means


def _mixture_to_df(spark: SparkSession, model: Mixture) -> DataFrame:
    rows = [
        (component, i, j, model.weights[component], model.means[component, i], value)
        for (component, i, j), value in np.ndenumerate(model.covariances)
    ]
    return create_small_df(
        spark,
        rows,
        "component int, i int, j int, weight double, mean double, cov double",
    )


JOBS = (
    gmm_csv_clusters,
    gmm_fit,
    gmm_em_step,
    gmm_likelihood_sweep,
    gmm_init_random,
    gmm_init_kmeans,
    gmm_log_density,
    gmm_predict,
    gmm_kmeans_agreement,
)
