"""Tests that per-task memory usage stays bounded regardless of table size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col

from fitloom.operators.matrices import packed
from fitloom.operators.neighbors import cells, nearest_neighbors, running, search, tiles
from tests import brute_force
from tests.support import assert_rows_equal, create_features_df
from tests.test_query_plans import get_operator_tree


def test_cached_blocks_have_bounded_arrow_batch_size(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    df = spark.range(4000, numPartitions=1).select(
        array_repeat(col("id") / 2, 784).alias("features")
    )
    with packed(df, 784) as blocks:
        batch_sizes = [
            row.n_bytes
            for row in blocks.table.mapInArrow(
                get_batch_sizes, "n_bytes bigint"
            ).collect()
        ]
    assert sum(batch_sizes) >= 4000 * 784 * 8
    assert max(batch_sizes) < 8 << 20
    assert spark.conf.get(conf_key) == original_value


def test_voronoi_index_fit_uses_one_python_worker_per_task(spark, monkeypatch):
    plans = []

    def packed_spy(rows, width):
        plans.append(get_operator_tree(rows))
        return packed(rows, width)

    monkeypatch.setattr(cells, "packed", packed_spy)
    cells.VoronoiIndex(
        create_features_df(spark, np.random.default_rng(1).normal(size=(100, 40))),
        100,
        40,
        10,
        fitted=True,
    )
    assert ["Python" in plan for plan in plans] == [False]


def test_tile_row_count_is_bounded_for_low_dimensional_vectors(spark):
    def create_input(n_rows):
        return tiles.assign_single_cell(
            spark.range(n_rows).withColumn("features", array(col("id") / 2)), n_rows
        )

    def count_tile_rows(left, right):
        return pa.table({"id": [len(left) + len(right)]})

    tile_sizes_df, _ = tiles.reduce_tiles(
        create_input(65_000),
        create_input(260_000),
        1,
        count_tile_rows,
        spark.range(0).schema.toNullable(),
    )
    assert tile_sizes_df.agg(F.max("id")).first()[0] < 100_000


def test_neighbors_are_sorted_in_bounded_query_batches(spark, monkeypatch):
    def create_checked_running_nearest(queries, sketches, limits, k, decimals):
        if len(queries) * k > 150_000:
            raise ValueError(f"{len(queries) * k} neighbours in one table")
        return running.RunningNearest(queries, sketches, limits, k, decimals)

    monkeypatch.setattr(search, "RunningNearest", create_checked_running_nearest)
    points = np.random.default_rng(2).integers(0, 256, (3100, 9)).astype(np.int16)
    neighbors_df = nearest_neighbors(
        create_features_df(spark, points[100:]),
        create_features_df(spark, points[:100]),
        60,
        9,
    )
    expected = zip(
        range(3000), brute_force.nearest(points[100:], points[:100], 60)[0], strict=True
    )
    assert_rows_equal(
        neighbors_df.select("id", col("neighbors.id").alias("ids")), expected
    )
