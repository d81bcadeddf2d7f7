"""Per-group k-means that handles skewed group sizes.

Groups are counted first. Each small group is fitted entirely within one task. Large groups are never collected
into a task: they are fitted together, with one join and aggregation per iteration and their centres in a DataFrame.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fitloom.execution import cached
from fitloom.functions.arrays import argmin, squared_euclidean_distance
from fitloom.functions.scalars import named, seeded_index
from fitloom.operators.centers import (
    nearest_center,
    choose_origin,
    cluster_counts_and_sums,
)
from fitloom.operators.kmeans import MAX_ITERATIONS
from fitloom.operators.matrices import to_matrix
from fitloom.sources.storage import checkpoint

MAX_TASK_VALUES = (
    1 << 21
)  # Maximum feature values in a group fitted by a single task: 16 MB of doubles.
MAX_BROADCAST_VALUES = (
    1 << 20
)  # Maximum centre coordinates to broadcast before falling back to a shuffle join.
NUM_SALT_BUCKETS = (
    256  # Salt buckets per group, to avoid skew when joining group sizes to rows.
)


def kmeans_by_group(
    df: DataFrame,
    group_col: str,
    k: int,
    width: int,
    max_iterations: int = MAX_ITERATIONS,
    max_task_values: int = MAX_TASK_VALUES,
    max_broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Fit k-means and return ``(group, centers, sizes, sse)`` for each non-null group with at least ``k`` rows.

    Each group's centres are initialised from its ``k`` rows with the lowest ``id``.
    """
    features_df = df.select(
        named(group_col).alias("group"), "id", col("features").cast("array<double>")
    ).dropna(subset="group")
    max_rows = max(k, max_task_values // width)
    salt_counts = features_df.groupBy("group").agg(
        ceil(count("*") / max_rows).alias("n_salts")
    )
    large_groups = checkpoint(salt_counts.filter(col("n_salts") > 1))
    n_large_groups = large_groups.count()
    if n_large_groups == 0:
        return _fit_in_tasks(features_df, k, width, max_iterations).withColumnRenamed(
            "group", group_col
        )
    can_broadcast = n_large_groups * k * width <= max_broadcast_values
    if can_broadcast:
        joined = features_df.join(broadcast(large_groups), "group", "left")
    else:
        replicated_groups = large_groups.withColumn(
            "salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
        )
        salted = features_df.withColumn(
            "salt", seeded_index(0, NUM_SALT_BUCKETS, col("id"))
        )
        joined = salted.join(replicated_groups, ["group", "salt"], "left").drop("salt")
    small_group_fits = _fit_in_tasks(
        joined.filter(isnull("n_salts")), k, width, max_iterations
    )
    large_group_fits = _fit_distributed(
        joined.filter(isnotnull("n_salts")), k, width, max_iterations, can_broadcast
    )
    return small_group_fits.unionByName(large_group_fits).withColumnRenamed(
        "group", group_col
    )


def _fit_in_tasks(df: DataFrame, k: int, width: int, max_iterations: int) -> DataFrame:
    def fit_group(group_table: pa.Table) -> pa.Table:
        points = to_matrix(group_table["features"], width)[
            np.argsort(group_table["id"].to_numpy())
        ]
        origin = choose_origin(points[:k])
        points = points - origin
        centers = points[:k]
        clusters = nearest_center(points, centers)
        for _ in range(max_iterations):
            sizes, sums = cluster_counts_and_sums(points, clusters, len(centers))
            centers = np.where(
                sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers
            )
            previous_clusters = clusters
            clusters = nearest_center(points, centers)
            if np.array_equal(previous_clusters, clusters):
                break
        return pa.table(
            {
                "group": group_table["group"][:1],
                "centers": [(origin + centers).tolist()],
                "sizes": [np.bincount(clusters, minlength=len(centers)).tolist()],
                "sse": [((points - centers[clusters]) ** 2).sum()],
            }
        )

    group_type = df.schema["group"].dataType.simpleString()
    schema = f"group {group_type}, centers array<array<double>>, sizes array<bigint>, sse double"
    return (
        df.groupBy("group").applyInArrow(fit_group, schema).filter(size("sizes") == k)
    )


def _fit_distributed(
    df: DataFrame, k: int, width: int, max_iterations: int, can_broadcast: bool
) -> DataFrame:
    """Fit large groups with one state row each. A row is final once its ``sizes`` correspond to its ``centers``."""
    if not can_broadcast:
        salted = df.withColumn("salt", seeded_index(0, col("n_salts"), col("id")))
        df = salted.repartition("group", "salt")
    with cached(df):
        state = checkpoint(_starts(df, k))
        for iteration in range(max_iterations + 1):
            active_groups = state.filter(~col("final"))
            if active_groups.isEmpty():
                break
            joined = _join_centers(
                df,
                active_groups.select("group", "n_salts", "centers", "earlier"),
                can_broadcast,
            )
            updated_state = _one_pass(
                joined, k, width, is_last=iteration == max_iterations
            )
            state = checkpoint(
                state.filter("final").unionByName(updated_state).hint("rebalance")
            )
    return state.select("group", "centers", "sizes", "sse")


def _starts(df: DataFrame, k: int) -> DataFrame:
    # Spark pushes down the window limit, so each task shuffles only its first k rows per group.
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy("group").orderBy("id"))
    )
    centers = sort_array(collect_list(struct("rank", "features")))["features"]
    initial_centers = (
        ranked.filter(col("rank") <= k)
        .groupBy("group", "n_salts")
        .agg(centers.alias("centers"))
    )
    null_column_types = {
        "earlier": "array<array<double>>",
        "sizes": "array<bigint>",
        "sse": "double",
    }
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in null_column_types.items()
    }
    return initial_centers.withColumns(null_columns | {"final": lit(False)})


def _join_centers(df: DataFrame, models: DataFrame, can_broadcast: bool) -> DataFrame:
    if can_broadcast:
        return df.join(broadcast(models.drop("n_salts")), "group")
    replicated_models = models.withColumn(
        "salt", explode(sequence(lit(0), col("n_salts") - 1))
    ).drop("n_salts")
    return df.join(replicated_models.hint("shuffle_hash"), ["group", "salt"])


def _one_pass(df: DataFrame, k: int, width: int, is_last: bool) -> DataFrame:
    def squared_distances(centers_col: str) -> Column:
        return array(
            *(
                squared_euclidean_distance("features", f"{centers_col}[{i}]", width)
                for i in range(k)
            )
        )

    current_distances = col("now")
    previous_distances = col("before")
    with_distances = df.withColumns(
        {"now": squared_distances("centers"), "before": squared_distances("earlier")}
    )
    cluster_stats = with_distances.groupBy(
        "group", "n_salts", "centers", argmin(current_distances).alias("cluster")
    ).agg(
        count("*").alias("size"),
        array(*(avg(col("features")[i]) for i in range(width))).alias("mean"),
        F.sum(array_min(current_distances)).alias("sse"),
        every(argmin(current_distances).eqNullSafe(argmin(previous_distances))).alias(
            "unchanged"
        ),
    )
    group_stats = cluster_stats.groupBy(
        "group", "n_salts", col("centers").alias("earlier")
    ).agg(
        map_from_entries(collect_list(struct("cluster", struct("size", "mean")))).alias(
            "found"
        ),
        F.sum("sse").alias("sse"),
        (every("unchanged") | lit(is_last)).alias("final"),
    )
    stats_by_cluster = col("found")
    previous_centers = col("earlier")
    updated_centers = transform(
        previous_centers,
        lambda center, i: coalesce(stats_by_cluster[i]["mean"], center),
    )
    sizes = transform(
        previous_centers, lambda _, i: coalesce(stats_by_cluster[i]["size"], lit(0))
    )
    centers = when(col("final"), previous_centers).otherwise(updated_centers)
    return group_stats.withColumns({"centers": centers, "sizes": sizes}).drop("found")
