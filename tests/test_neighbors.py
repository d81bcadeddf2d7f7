"""Tests that every nearest-neighbor search strategy matches the brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from fitloom.operators.neighbors import (
    boxes,
    distances,
    knn_classify,
    nearest_neighbors,
    products,
    resident,
    running,
    search,
    sketches,
    tiles,
)
from tests import brute_force
from tests.support import assert_rows_equal, create_features_df, with_settings

DTYPE_STRATEGIES = [
    ("int16", st.integers(0, 255)),
    ("int16", st.integers(-32768, 32767)),
    ("int64", st.integers(2**40, 2**40 + 3)),
    ("float64", st.floats(-1e6, 1e6)),
    ("float64", st.sampled_from([1e8, 1e8 + 0.1, 1e8 + 0.2, -5.0])),
]


@st.composite
def matrices(draw):
    dtype, elements = draw(st.sampled_from(DTYPE_STRATEGIES))
    return draw(
        arrays(
            dtype, st.tuples(st.integers(4, 40), st.integers(1, 6)), elements=elements
        )
    )


@settings(deadline=None, max_examples=600, database=None, derandomize=True)
@given(matrices(), st.integers(1, 8), st.sampled_from([None, 6]), st.booleans())
def test_single_tile_search_matches_brute_force(rows, k, decimals, use_box_pruning):
    expected = brute_force.nearest(rows[:3], rows[2:], k, decimals)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(distances, "MAX_PRUNED_WIDTH", 6 if use_box_pruning else 0)
        patch.setattr(boxes, "ROWS_PER_BOX", 1)
        np.testing.assert_equal(
            distances.nearest_rows(rows[:3], rows[2:], k, decimals), expected
        )


def test_queries_visiting_every_bounding_box_are_batched(monkeypatch):
    monkeypatch.setattr(boxes, "MAX_VISITS", 256)
    angles = np.linspace(0, 2 * np.pi, 2000)
    unit_circle = np.column_stack([np.cos(angles), np.sin(angles)])
    queries = np.zeros((20, 2))
    np.testing.assert_equal(
        distances.nearest_rows(queries, unit_circle, 3, 6),
        brute_force.nearest(queries, unit_circle, 3, 6),
    )


def test_high_dimensional_tile_search_is_exact_for_extreme_pixel_values():
    pixels = np.random.default_rng(6).choice(
        np.int16([0, 1, 255]), (2600, 784), p=[0.9, 0.05, 0.05]
    )
    expected = brute_force.nearest(pixels[:20], pixels, 60)
    np.testing.assert_equal(distances.nearest_rows(pixels[:20], pixels, 60), expected)


def run_incremental_search(
    queries, corpus, k, chunk_size, decimals=None
) -> tuple[np.ndarray, np.ndarray]:
    """Search corpus chunks in reverse order, so tie-breaking must favor lower IDs that arrive later."""
    sketcher = sketches.Sketcher(queries)
    top_k = running.RunningNearest(
        queries, sketcher(queries), np.full(len(queries), np.inf), k, decimals
    )
    for ids in np.split(np.arange(len(corpus)), range(0, len(corpus), chunk_size))[
        ::-1
    ]:
        top_k.meet(pa.table({"id": ids}), corpus[ids], sketcher(corpus[ids]))
    neighbors = top_k.result()[1]
    return tuple(
        neighbors[name].to_numpy().reshape(len(queries), -1)
        for name in ("id", "sq_distance")
    )


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    matrices(), st.integers(1, 8), st.sampled_from([None, 6]), st.sampled_from([0, 2])
)
def test_incremental_search_matches_brute_force(rows, k, decimals, pair_cost):
    expected = brute_force.nearest(rows[:3], rows[2:], k, decimals)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sketches, "DIRECTIONS", 2)
        patch.setattr(running, "SINGLE_PAIR_COST", pair_cost)
        np.testing.assert_equal(
            run_incremental_search(rows[:3], rows[2:], k, 4, decimals), expected
        )


@pytest.mark.parametrize("scale", [1e-30, 1, 1e14, 1e30])
def test_sketch_pruning_is_exact_at_any_scale(scale):
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(1500, 5)) @ rng.normal(size=(5, 200)) * scale
    np.testing.assert_equal(
        run_incremental_search(rows[:30], rows, 3, 200),
        brute_force.nearest(rows[:30], rows, 3),
    )


def test_large_batches_are_split_into_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(resident, "SLAB_VALUES", 70)
    df = create_features_df(spark, np.ones((100, 10)))

    def get_chunk_sizes(_, chunks):
        return (pa.table({"id": [len(chunk)]}) for chunk in chunks)

    sizes_df, _ = resident.map_corpus_partitions(
        df, df, (100, 100), 10, get_chunk_sizes, df.select("id").schema
    )
    assert_rows_equal(sizes_df, [(7,)] * 14 + [(2,)])


@pytest.fixture
def crowded() -> np.ndarray:
    """Return points rounded to one decimal place, with a third of the rows identical and one extreme outlier."""
    points = np.random.default_rng(4).normal(size=(600, 3)).round(1)
    points[::3], points[1] = 0.5, 1e5
    return points


@pytest.fixture(params=["one_wave", "small_tiles", "pruned", "in_place"])
def plan(request, spark, monkeypatch):
    if request.param != "one_wave":
        monkeypatch.setattr(tiles, "MAX_QUERY_ROWS", 32)
        monkeypatch.setattr(search, "MAX_MERGED_LISTS", 3)
    if request.param == "pruned":
        monkeypatch.setattr(search, "MAX_DIRECT_PAIRS", 0)
        monkeypatch.setattr(search, "MIN_EXACT_CELL_ROWS", 1)
    if request.param == "in_place":
        monkeypatch.setattr(search, "MAX_PRUNED_WIDTH", 0)
        monkeypatch.setattr(resident, "MAX_BLOCK_VALUES", 400)
        monkeypatch.setattr(resident, "SLAB_VALUES", 1)
        monkeypatch.setattr(resident, "MIN_PRODUCTS_PER_TASK", 60_000)
    batch_size = "6" if request.param == "in_place" else "10000"
    with with_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    ):
        yield


@pytest.mark.usefixtures("plan")
def test_search_matches_brute_force(spark, crowded):
    queries, corpus = crowded[:150], crowded[100:]
    neighbors_df = nearest_neighbors(
        create_features_df(spark, queries), create_features_df(spark, corpus), 7, 3
    )
    expected = zip(range(150), *brute_force.nearest(queries, corpus, 7), strict=True)
    assert_rows_equal(
        neighbors_df.select(
            "id", col("neighbors.id").alias("ids"), "neighbors.sq_distance"
        ),
        expected,
    )


@pytest.mark.usefixtures("plan")
def test_search_across_folds_with_deduplication(spark, crowded):
    df = create_features_df(spark, crowded).withColumn("fold", col("id") % 4)
    ids = np.arange(len(crowded))
    neighbors_df = nearest_neighbors(
        df, df, 5, 3, decimals=6, across_folds=True, collapse_copies=True
    )
    expected = []
    for in_fold in (ids % 4 == fold for fold in range(4)):
        indices = brute_force.nearest(
            crowded[in_fold], crowded[~in_fold], 5, decimals=6
        )[0]
        expected += zip(ids[in_fold], ids[~in_fold][indices], strict=True)
    assert_rows_equal(
        neighbors_df.select("id", col("neighbors.id").alias("ids")), expected
    )


@pytest.mark.usefixtures("plan")
def test_queries_with_duplicate_ids_are_searched_independently(spark, crowded):
    queries_df = create_features_df(spark, crowded[:150]).withColumns(
        {"row": col("id"), "id": col("id") % 50}
    )
    neighbors_df = nearest_neighbors(
        queries_df, create_features_df(spark, crowded[100:]), 7, 3, collapse_copies=True
    )
    expected = zip(
        range(150), brute_force.nearest(crowded[:150], crowded[100:], 7)[0], strict=True
    )
    assert_rows_equal(
        neighbors_df.select("row", col("neighbors.id").alias("ids")), expected
    )


def test_dot_products_skip_all_zero_query_dimensions():
    queries = np.int16([[3, 0], [6, 0]])
    corpus = np.int16([[0, 4], [3, 4]])
    pairwise = products.DotProductDistances(
        queries,
        corpus,
        products.has_exact_float32_products(queries)
        and products.has_exact_float32_products(corpus),
    )
    pairwise._corpus[:, 1] = np.nan
    ((_, actual),) = pairwise.distances()
    np.testing.assert_equal(
        actual, np.sqrt(brute_force.squared_distances(queries, corpus))
    )


@pytest.mark.parametrize(
    ("x", "k", "outcome"),
    [(0, 2, ("7", 1)), (0, 3, ("3", 2)), (0, 10, ("7", 2)), (1.5, 1, ("7", 1))],
    ids=["tied vote", "majority", "fewer rows than k", "tied distance"],
)
def test_knn_breaks_ties_by_distance_then_lowest_id(spark, x, k, outcome):
    corpus_df = create_features_df(
        spark, np.array([[1.0], [2.0], [3.0], [4.0]]), ["7", "3", "3", "7"]
    )
    assert_rows_equal(
        knn_classify(
            create_features_df(spark, np.array([[float(x)]])), corpus_df, k, 1
        ),
        [(0, 0, *outcome)],
    )


@pytest.mark.parametrize("width", [2, 20])
def test_knn_returns_nulls_without_labeled_neighbors(spark, width):
    df = create_features_df(spark, np.ones((1, width)), [None])
    assert_rows_equal(
        knn_classify(df.drop("label"), df, 3, width), [(0, None, None, None)]
    )


def test_search_across_folds_is_exact_with_distance_bounds_from_query_cell(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "MIN_LIMITED_NEIGHBORS", 0)
    monkeypatch.setattr(search, "LIMITING_ROWS_PER_NEIGHBOR", 16)
    monkeypatch.setattr(resident, "MAX_BLOCK_VALUES", 10_000)
    monkeypatch.setattr(resident, "MIN_PRODUCTS_PER_TASK", 5_000_000)
    rng = np.random.default_rng(9)
    ids = np.arange(600)
    pixels = (rng.integers(0, 6, (600, 4)) @ rng.integers(0, 12, (4, 40))).astype(
        np.int16
    )
    pixels[::7], pixels[1] = 0, 30_000
    df = create_features_df(spark, pixels).withColumn("fold", col("id") % 3)
    expected = []
    for in_fold in (ids % 3 == fold for fold in range(3)):
        indices, sq_distances = brute_force.nearest(
            pixels[in_fold], pixels[~in_fold], 5
        )
        expected += zip(ids[in_fold], ids[~in_fold][indices], sq_distances, strict=True)
    neighbors_df = nearest_neighbors(df, df, 5, 40, across_folds=True)
    assert_rows_equal(
        neighbors_df.select(
            "id", col("neighbors.id").alias("ids"), "neighbors.sq_distance"
        ),
        expected,
    )
