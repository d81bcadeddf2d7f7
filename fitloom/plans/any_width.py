"""Cluster vectors of unknown width with k-means, then fit a Gaussian mixture initialized from the result."""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_size, col, desc, lit

from fitloom.errors import ModelError
from fitloom.execution import create_small_df, repartition_if_needed, run_concurrently
from fitloom.functions.arrays import has_non_finite, has_null, validate_vector
from fitloom.functions.csv_cells import parse_doubles, strip_carriage_return
from fitloom.functions.scalars import named
from fitloom.operators import mixture
from fitloom.operators.centers import centers_to_df, take_distinct_vectors
from fitloom.operators.frames import split_valid_invalid, tag_source, union_all
from fitloom.operators.kmeans import kmeans_assign
from fitloom.operators.matrices import packed
from fitloom.plans.imports import import_csv_files
from fitloom.sources.outputs import OutputFolder, materialize
from fitloom.sources.tables import load_any_table

log = logging.getLogger(__name__)

# Default input tables, mapped to their id and vector columns.
VECTOR_TABLES = {
    "points": ("point_id", "features"),
    "embeddings": ("vec_id", "embedding"),
}

_ASSIGNMENTS_SCHEMA = (
    "row_id bigint, width int, cluster int, component int, probability double"
)
_SUMMARY_SCHEMA = "width int, n_usable bigint, status string"


def cluster_any_width(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 2,
    iterations: int = 10,
    vectors_path: str | None = None,
    id_column: str = "id",
    vector_column: str = "features",
    csv_dir: str | None = None,
) -> DataFrame:
    """Cluster each input with k-means and then a Gaussian mixture, using its most common vector width.

    The inputs are the table at ``vectors_path`` and the numeric CSV files under ``csv_dir``. If neither is given,
    they default to ``points`` and ``embeddings``. The outputs of :func:`cluster_vectors` go to one subfolder per input.
    """
    output = OutputFolder(spark, output_dir, "cluster_any_width")
    inputs = {}
    if vectors_path:
        inputs["vectors"] = _load_table_vectors(
            spark, vectors_path, id_column, vector_column
        )
    if csv_dir:
        inputs["csv"] = _load_csv_vectors(spark, csv_dir, output.path("csv"))
    if not inputs:
        for name, columns in VECTOR_TABLES.items():
            inputs[name] = _load_table_vectors(
                spark, f"{data_dir}/{name}.parquet", *columns
            )

    def cluster_input(name: str) -> DataFrame:
        folder = OutputFolder(spark, output.path(name), f"the clustering of {name}")
        return tag_source(
            cluster_vectors(inputs[name], folder, k, iterations), "table_name", name
        )

    return union_all(
        run_concurrently(spark, *(partial(cluster_input, name) for name in inputs))
    )


def cluster_vectors(
    vectors: DataFrame, output: OutputFolder, k: int, iterations: int
) -> DataFrame:
    """Assign each valid ``(row_id, features)`` row a k-means ``cluster``, mixture ``component`` and ``probability``.

    The width is the most common length among non-empty vectors of finite numbers; ties go to the shortest. K-means
    is initialized with the first ``k`` distinct vectors by id. Writes ``centers``, the mixture ``model``,
    ``assignments`` and ``summary``, and writes invalid vectors to ``quarantine``. With fewer than ``k`` distinct valid
    vectors, the models and assignments are empty and the summary status is ``too_few_vectors``.
    """
    spark = vectors.sparkSession
    width, n_valid = _most_common_width(vectors)
    valid_df, invalid_df = split_valid_invalid(
        vectors, validate_vector(col("features"), width or 1)
    )
    initial_centers = take_distinct_vectors(valid_df, "row_id", k)
    if len(initial_centers) < k:
        log.warning(
            "%s: %d unequal usable vectors are too few for %d clusters",
            output.root,
            len(initial_centers),
            k,
        )
        status = "too_few_vectors"
        centers = centers_to_df(spark, [])
        model = create_small_df(spark, [], mixture.MIXTURE_SCHEMA)
        assignments = create_small_df(spark, [], _ASSIGNMENTS_SCHEMA)
    else:
        means, gmm = _fit_models(
            valid_df, initial_centers, iterations, output.path("progress")
        )
        status = "clustered"
        centers = centers_to_df(spark, [means])
        model = gmm.to_table(spark)
        scored = mixture.gmm_predict(kmeans_assign(valid_df, means), gmm)
        probability = array_max("probabilities").alias("probability")
        assignments = scored.select(
            "row_id", lit(width).alias("width"), "cluster", "component", probability
        )
    summary = create_small_df(spark, [(width, n_valid, status)], _SUMMARY_SCHEMA)
    return output.write_all(
        centers=centers,
        model=model,
        assignments=assignments,
        summary=summary,
        quarantine=invalid_df,
    )["assignments"]


def _most_common_width(vectors: DataFrame) -> tuple[int | None, int]:
    """Return the most common width among well-formed vectors and the number of vectors with that width."""
    features = col("features")
    well_formed = vectors.filter(
        (array_size(features) > 0) & ~has_null(features) & ~has_non_finite(features)
    )
    width_counts = well_formed.groupBy(array_size(features).alias("width")).count()
    return width_counts.orderBy(desc("count"), "width").first() or (None, 0)


def _fit_models(
    valid_df: DataFrame, start: np.ndarray, iterations: int, progress_dir: str
) -> tuple[np.ndarray, mixture.Mixture]:
    """Fit and return the k-means centers and the Gaussian mixture, sharing one cached copy of the vectors."""
    with packed(repartition_if_needed(valid_df, "row_id"), start.shape[1]) as blocks:
        initial_gmm = mixture.gmm_init_kmeans(blocks, start)
        sizes = np.rint(initial_gmm.weights * blocks.n_rows)
        if sizes.min() < 2:
            raise ModelError(
                f"cluster {sizes.argmin()} has fewer than two members, so no component can start from it"
            )
        return (
            initial_gmm.means,
            mixture.gmm_fit(
                blocks, [initial_gmm], iterations, progress_dir=progress_dir
            )[0].model,
        )


def _load_table_vectors(
    spark: SparkSession, path: str, id_column: str, vector_column: str
) -> DataFrame:
    return load_any_table(spark, path).select(
        named(id_column).cast("bigint").alias("row_id"),
        named(vector_column).cast("array<double>").alias("features"),
    )


def _load_csv_vectors(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Parse and materialize one vector per CSV line. Non-numeric fields become null, so headers are quarantined."""
    features = parse_doubles(strip_carriage_return(col("line_text")))
    lines = import_csv_files(spark, csv_dir, output_dir)
    return materialize(
        lines.select(col("line_id").alias("row_id"), features.alias("features"))
    )


JOBS = (cluster_any_width,)
