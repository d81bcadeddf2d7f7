"""Cluster near-duplicate embeddings with a pivot-permutation index (Chávez et al., 2008; Amato and Savino, 2008).

Each vector is indexed by its nearest reference points (pivots). Two vectors in the same posting list that share
enough pivots form a candidate pair, which is verified by cosine similarity. Pivots are seeded Gaussian points rather
than sampled rows, so the probability of finding a pair depends only on its angle, not on the data distribution, and
a dense cluster of near-duplicates cannot be split by pivots sampled from within it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
)

from fitloom.functions.arrays import has_non_finite, has_null
from fitloom.llm.components import (
    assign_class_ids,
    connected_components,
    find_local_roots,
)
from fitloom.llm.frames import settled
from fitloom.llm.tiles import compare_in_tiles
from fitloom.operators.matrices import chunk_slices, to_matrix, to_vectors

VECTORS_PER_BLOCK = 1024
MIN_PIVOTS = 256
MAX_PIVOT_VALUES = 1 << 25

_EDGE_SCHEMA = "node bigint, root bigint, n_links bigint"


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    n_nearest: int = 12,
    min_shared: int = 2,
    n_pivots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``(vec_id, embedding, label)`` rows by cosine similarity.

    Vectors with the same label and dimension are linked if their similarity is at least ``threshold``. Returns one
    row per input row: ``vec_id``, the number of other rows linked to it (``n_links``), the smallest id in its
    connected component (``component_id``), and whether that id is its own (``kept``). Rows with a null label, and
    vectors that are null, empty, zero or contain a null or non-finite value, are never linked. Duplicate rows are
    linked like any identical vectors, null ids sort last, and empty input produces empty output.

    There are no false positives, and identical vectors are always linked. Other pairs are found if they share
    ``min_shared`` of their ``n_nearest`` pivots; with the defaults, recall is over 99% at a similarity of 0.93.
    Increase ``n_nearest`` for a lower threshold. The default is 4 √n pivots, capped at 128 MB; past the cap,
    posting lists grow longer, which increases runtime but does not reduce recall. Counting the links among m distinct
    near-duplicates takes m² dot products, which are distributed across tiles.
    """
    if not 1 <= min_shared <= n_nearest <= (n_pivots or MIN_PIVOTS):
        raise ValueError(
            "min_shared, n_nearest and n_pivots must be at least 1 and must not fall in that order"
        )
    input_df = embeddings.select("vec_id", "label", "embedding")
    distinct = input_df.filter(
        _is_finite_nonzero(col("embedding")) & col("label").isNotNull()
    ).groupBy("label", "embedding")
    distinct = distinct.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("n_copies")
    )
    nodes = settled(distinct.withColumn("node", monotonically_increasing_id()))
    n_pivots = n_pivots or max(MIN_PIVOTS, 4 * math.isqrt(nodes.count()))
    index = settled(
        nodes.withColumn(
            "pivots", nearest_pivots(col("embedding"), n_pivots, n_nearest, seed)
        )
    )

    def find_edges(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
        ids = tile["node"].to_numpy()
        n_copies = tile["n_copies"].to_numpy()
        pivots = to_matrix(tile["pivots"], n_nearest)
        current_pivot = tile["pivot"][0].as_py()
        is_candidate = _candidate_pair_mask(
            pivots, current_pivot, min_shared, left, right
        )
        is_candidate &= (left[:, None] < right) | (tile["low"][0] != tile["high"][0])
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        is_candidate = is_candidate[row_mask][:, column_mask]
        normalized = _l2_normalize(
            to_matrix(tile["embedding"], tile["width"][0].as_py())
        )
        match_rows, match_columns = np.nonzero(
            is_candidate & (normalized[left] @ normalized[right].T >= threshold)
        )
        left = left[match_rows]
        right = right[match_columns]
        n_links = np.bincount(left, n_copies[right], len(ids)) + np.bincount(
            right, n_copies[left], len(ids)
        )
        tile_edges = pa.table(
            {
                "node": ids,
                "root": find_local_roots(ids, left, right),
                "n_links": n_links.astype(np.int64),
            }
        )
        return tile_edges.filter(n_links > 0)

    # A pair is compared only under its lowest shared pivot id, which is never among a vector's min_shared - 1 highest.
    prefix_pivots = F.slice(array_sort("pivots"), 1, n_nearest - min_shared + 1)
    postings = (
        index.drop("first_id")
        .withColumn("pivot", explode(prefix_pivots))
        .withColumn("width", size("embedding"))
    )
    members = postings.withColumns(
        {"load": lit(1 / VECTORS_PER_BLOCK), "is_passive": lit(False)}
    )
    edges = settled(
        compare_in_tiles(members, ["label", "width", "pivot"], find_edges, _EDGE_SCHEMA)
    )

    clusters = assign_class_ids(
        nodes.select("node", "first_id"), connected_components(edges)
    ).select("node", "class_id")
    with_link_counts = clusters.join(
        edges.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    joined = input_df.join(
        nodes.join(with_link_counts, "node"), ["label", "embedding"], "left"
    )
    component_id = coalesce("class_id", "vec_id").cast("bigint")
    return joined.select(
        "vec_id",
        (coalesce("n_links", lit(0)) + coalesce("n_copies", lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def nearest_pivots(
    vectors: Column, n_pivots: int, n_nearest: int, seed: int = 0
) -> Column:
    """Return the ids of the nearest pivots to each finite, non-zero vector, by descending inner product."""

    def find_nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pivots = np.zeros((0, 0), np.float32)
        for batch in batches:
            dims = batch.value_lengths().to_numpy()
            nearest = np.zeros((len(batch), n_nearest), np.int32)
            for dim in np.unique(dims).tolist():
                if len(pivots) != dim:
                    shape = (
                        dim,
                        max(n_nearest, min(n_pivots, MAX_PIVOT_VALUES // dim)),
                    )
                    pivots = np.random.default_rng([seed, dim]).standard_normal(
                        shape, np.float32
                    )
                rows = np.flatnonzero(dims == dim)
                for chunk in chunk_slices(len(rows), max(pivots.shape), 1 << 21):
                    distances = (
                        -_l2_normalize(to_matrix(batch.take(rows[chunk]), dim)).astype(
                            np.float32
                        )
                        @ pivots
                    )
                    top_k = np.argpartition(distances, n_nearest - 1, axis=1)[
                        :, :n_nearest
                    ]
                    order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
                    nearest[rows[chunk]] = np.take_along_axis(top_k, order, axis=1)
            yield to_vectors(nearest)

    return arrow_udf(find_nearest, "array<int>")(vectors)


def _is_finite_nonzero(vector: Column) -> Column:
    return (
        ~has_null(vector)
        & ~has_non_finite(vector)
        & ((array_max(vector) > 0) | (array_min(vector) < 0))
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length in double precision, avoiding intermediate overflow and underflow."""
    scaled = np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _candidate_pair_mask(
    pivots: np.ndarray,
    current_pivot: int,
    min_shared: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs that share at least ``min_shared`` pivots and none below ``current_pivot``."""
    unique_pivots, columns = np.unique(pivots, return_inverse=True)
    membership = np.zeros((len(pivots), len(unique_pivots)), np.float32)
    np.put_along_axis(membership, columns, 1, axis=1)
    lower, upper = np.split(
        membership, [np.searchsorted(unique_pivots, current_pivot)], axis=1
    )
    return (lower[left] @ lower[right].T == 0) & (
        upper[left] @ upper[right].T >= min_shared
    )
