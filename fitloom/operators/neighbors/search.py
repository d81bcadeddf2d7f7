"""Exact and approximate nearest neighbour search by Euclidean distance.

The result has one row per query, with its non-feature columns and a ``neighbors`` array: structs of ``sq_distance``,
``id`` and, if the corpus has one, ``label``, sorted by ascending distance.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    lit,
    percentile,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructType

from fitloom.execution import get_parallelism, small_batches, run_concurrently
from fitloom.functions.scalars import named, seeded_index
from fitloom.operators.matrices import to_lists, to_matrix
from fitloom.operators.neighbors.cells import VoronoiIndex, limit_duplicates
from fitloom.operators.neighbors.distances import (
    MAX_PRUNED_WIDTH,
    nearest_rows,
    rounding_tolerance,
)
from fitloom.operators.neighbors.resident import (
    SLAB_VALUES,
    rebatch,
    map_corpus_partitions,
)
from fitloom.operators.neighbors.running import RunningNearest
from fitloom.operators.neighbors.sketches import Sketcher
from fitloom.operators.neighbors.tiles import (
    CellPartitionedRows,
    assign_single_cell,
    reduce_tiles,
)
from fitloom.operators.sampling import sample_rows
from fitloom.sources.outputs import materialize
from fitloom.sources.storage import checkpoint

MAX_DIRECT_PAIRS = (
    1 << 34
)  # Up to this many pairs, tiled brute force is cheaper than indexing the corpus first.
MIN_EXACT_CELL_ROWS = 16_384
MAX_MERGED_LISTS = 1_024  # Neighbour lists merged per query in a single aggregation.
MAX_SORTED_NEIGHBORS = (
    1 << 17
)  # Neighbours a task holds in one table. Sorting the table requires several copies.
CALIBRATION_QUERIES = 256
# Precomputing distance bounds pays off once the result has this many neighbours, in total and per corpus row.
MIN_LIMITED_NEIGHBORS = 1 << 21
MIN_LIMITED_PER_ROW = 4
LIMITING_ROWS_PER_NEIGHBOR = 64

NeighborResult = tuple[
    np.ndarray, pa.Table
]  # Neighbour count per query, and the flattened neighbours in order.


def nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    width: int,
    *,
    decimals: int | None = None,
    across_folds: bool = False,
    collapse_copies: bool = False,
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Return the exact ``k`` nearest corpus rows per query, or all if there are fewer. Ties go to the lower ``id``.

    Squared distances are compared to ``decimals`` places if given. With ``across_folds``, both inputs need a ``fold``
    column and a query only matches rows in other folds, so one search covers a full cross-validation.
    ``collapse_copies`` deduplicates the queries before searching, which gives the same result and is faster when most
    vectors are duplicates. Pass the query and corpus row counts, or upper bounds, as ``sizes`` to skip counting them.
    """
    corpus = corpus.select(
        "id", "features", *_label_columns(corpus), *(["fold"] if across_folds else [])
    )
    if collapse_copies:
        return _search_distinct(queries, corpus, k, width, decimals, across_folds)
    search = _KnnSearch(k, width, decimals, across_folds)
    n_queries, n_corpus = sizes or run_concurrently(
        queries.sparkSession, queries.count, corpus.count
    )
    if width > MAX_PRUNED_WIDTH:
        if n_queries * k >= max(MIN_LIMITED_NEIGHBORS, MIN_LIMITED_PER_ROW * n_corpus):
            queries = search.with_limits(queries, corpus)
        return search.in_place(queries, corpus, (n_queries, n_corpus))
    if n_queries * n_corpus <= MAX_DIRECT_PAIRS:
        return search.in_cells(
            assign_single_cell(queries, n_queries), assign_single_cell(corpus, n_corpus)
        )
    rows_per_cell = max(MIN_EXACT_CELL_ROWS, math.sqrt(n_corpus))
    return search.pruned(
        queries, VoronoiIndex(corpus, n_corpus, width, rows_per_cell).thin_out(k)
    )


def approximate_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    width: int,
    recall: float = 0.97,
    seed: int = 0,
    n_corpus: int | None = None,
) -> DataFrame:
    """Return ``k`` approximate neighbours per query, with exact distances, by probing only its nearest cells.

    The corpus is partitioned into about sqrt(n) cells along its principal directions. The number of cells to probe is
    calibrated as the smallest that reaches the target ``recall`` on a seeded sample of queries.
    Pass ``n_corpus`` to skip counting the corpus.
    """
    corpus = corpus.select("id", "features", *_label_columns(corpus))
    search = _KnnSearch(k, width)
    n_rows = corpus.count() if n_corpus is None else n_corpus
    if n_rows == 0:
        return nearest_neighbors(queries, corpus, k, width)
    with small_batches(queries.sparkSession):
        index, checkpointed_queries = run_concurrently(
            queries.sparkSession,
            lambda: VoronoiIndex(
                corpus, n_rows, width, math.sqrt(n_rows), fitted=True, seed=seed
            ).thin_out(k),
            lambda: checkpoint(queries),
        )
        probe_cells = index.nearest(
            search.cells_needed(checkpointed_queries, index, recall, seed), k
        )
        routed = index.route(
            checkpoint(checkpointed_queries.withColumn("cells", probe_cells))
        )
    return search.in_cells(routed, index.corpus)


def neighbor_rows(knn_df: DataFrame) -> DataFrame:
    """Explode neighbours to ``(query_id, neighbor_rank, neighbor_id[, neighbor_label], distance)``, ranked from 1."""
    pairs = knn_df.select(
        col("id").alias("query_id"), posexplode("neighbors").alias("place", "neighbor")
    )
    fields = [
        name
        for name in pairs.schema["neighbor"].dataType.names
        if name != "sq_distance"
    ]
    return pairs.select(
        "query_id",
        (col("place") + 1).alias("neighbor_rank"),
        *(col("neighbor")[name].alias(f"neighbor_{name}") for name in fields),
        sqrt("neighbor.sq_distance").alias("distance"),
    )


def knn_join(
    queries: DataFrame, corpus: DataFrame, k: int, width: int, **search_options
) -> DataFrame:
    """Join each query to its exact ``k`` nearest corpus rows, using the output schema of :func:`neighbor_rows`."""
    return neighbor_rows(
        nearest_neighbors(
            queries.select("id", "features"), corpus, k, width, **search_options
        )
    )


class _KnnSearch:
    """Parameters and execution strategies for a k-NN search."""

    def __init__(
        self,
        k: int,
        width: int,
        decimals: int | None = None,
        across_folds: bool = False,
    ):
        if k < 1:
            raise ValueError("k must be at least 1")
        self.k = k
        self.width = width
        self.decimals = decimals
        self.across_folds = across_folds

    def in_place(
        self, queries: DataFrame, corpus: DataFrame, sizes: Sequence[int]
    ) -> DataFrame:
        """Find each query's nearest neighbours without shuffling the corpus. Each task keeps a running top ``k``.

        Queries may have a ``_limit`` column from :meth:`with_limits`.
        """
        schema = _schema(queries.drop("_limit"), corpus)
        partials, n_lists = map_corpus_partitions(
            queries, corpus, sizes, self.width, self._search_slabs, schema
        )
        # Add an empty list per query so that it appears in the result even if the corpus is empty.
        empty_lists = queries.drop("features", "_limit").withColumns(
            {"tile": lit(0), "neighbors": array()}
        )
        return self._merge_all(partials.unionByName(empty_lists), n_lists + 1)

    def with_limits(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        """Add ``_limit``, the k-th squared distance in the query's own cell, as an upper bound for true neighbours.

        Without the bound, every task finds and emits ``k`` rows per query. With it, they emit about ``k`` in total.
        """
        n_rows = corpus.count()
        rows_per_cell = LIMITING_ROWS_PER_NEIGHBOR * self.k
        if n_rows < 2 * rows_per_cell:
            return queries
        schema = queries.select("id", lit(0.0).alias("_limit")).schema.toNullable()
        empty_table = to_arrow_schema(schema).empty_table()

        def compute_tile_limits(left: pa.Table, right: pa.Table) -> pa.Table:
            results = [empty_table]
            for batch in rebatch(left.to_batches(), SLAB_VALUES // self.width):
                for group, is_candidate in self._by_fold(batch):
                    matrices = (
                        to_matrix(side["features"], self.width)
                        for side in (group, right.filter(is_candidate))
                    )
                    sq_distances = nearest_rows(*matrices, self.k, self.decimals)[1]
                    limits = (
                        sq_distances[:, -1]
                        if sq_distances.shape[1] == self.k
                        else np.full(len(group), np.inf)
                    )
                    results.append(
                        pa.table([group["id"], limits], schema=empty_table.schema)
                    )
            return pa.concat_tables(results)

        with small_batches(queries.sparkSession):
            index = VoronoiIndex(
                corpus.drop("label"), n_rows, self.width, rows_per_cell, fitted=True
            )
            assigned = checkpoint(
                queries.select(
                    *corpus.drop("label").columns, index.nearest(1, 0).alias("cells")
                )
            )
            tile_limits, _ = reduce_tiles(
                index.route(assigned),
                index.corpus,
                self.width,
                compute_tile_limits,
                schema,
            )
            query_limits = materialize(
                tile_limits.groupBy("id").agg(F.max("_limit").alias("_limit"))
            )
        limit = coalesce("_limit", lit(math.inf)).alias("_limit")
        return queries.join(query_limits, "id", "left").select(
            *map(named, queries.columns), limit
        )

    def in_cells(
        self, queries: CellPartitionedRows, corpus: CellPartitionedRows
    ) -> DataFrame:
        """Find each query's nearest neighbours within the cells it is routed to."""
        schema = _schema(queries.rows.drop("cell"), corpus.rows)
        empty_table = to_arrow_schema(schema).empty_table()

        def search_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            if len(left) == 0:
                return empty_table
            folds, right = self._by_fold(left.drop_columns("task")), right.sort_by("id")
            results = [
                _with_neighbor_lists(fold, *self._nearest(fold, right.filter(cond)))
                for fold, cond in folds
            ]
            return pa.concat_tables(results).cast(empty_table.schema)

        return self._merge_all(
            *reduce_tiles(queries, corpus, self.width, search_tile, schema)
        )

    def pruned(self, queries: DataFrame, index: VoronoiIndex) -> DataFrame:
        """Search each query's own cell, then only the cells that could improve on the k-th distance found there."""
        assigned = checkpoint(queries.withColumn("cells", index.nearest(1, 2 * self.k)))
        # Pass the vector and cells through as extra columns. Joining them back would mix up queries that share an id.
        enriched = assigned.withColumns(
            {"_features": col("features"), "_home": col("cells")}
        )
        home = checkpoint(
            self.in_cells(index.route(enriched), index.corpus)
        ).withColumnRenamed("_features", "features")
        kth = coalesce(
            get("neighbors", self.k - 1)["sq_distance"], lit(sys.float_info.max)
        )
        other_cells = array_except(
            index.within(sqrt(kth + rounding_tolerance(self.decimals))), col("_home")
        )
        routed = index.route(
            checkpoint(home.withColumn("cells", other_cells).drop("neighbors", "_home"))
        )
        return self._merge(
            home.drop("features", "_home").unionByName(
                self.in_cells(routed, index.corpus)
            )
        )

    def cells_needed(
        self, queries: DataFrame, index: VoronoiIndex, recall: float, seed: int
    ) -> int:
        """Return the number of nearest cells to probe to reach the target ``recall`` on a sample of queries."""
        sample = sample_rows(
            queries.select("id", "features"), "id", CALIBRATION_QUERIES, seed
        )
        exact = self.in_place(
            sample.withColumn("ranking", index.nearest(len(index.pivots), 0)),
            index.corpus.rows.select("id", "features", col("cell").alias("label")),
            (CALIBRATION_QUERIES, int(index.corpus.sizes.sum())),
        )
        true_cells = exact.select("ranking", explode("neighbors.label").alias("cell"))
        return (
            true_cells.agg(
                ceil(percentile(array_position("ranking", col("cell")), recall))
            ).first()[0]
            or 1
        )

    def _search_slabs(
        self, block: pa.Table, batches: Iterator[pa.Table]
    ) -> Iterator[pa.Table]:
        """Yield one task's partial neighbour lists for a block of queries.

        The task holds the query block, one corpus batch and the running top ``k`` in memory.
        """
        sketcher, folds, has_rows = (
            Sketcher(to_matrix(block["features"], self.width)),
            [],
            False,
        )
        for fold, is_candidate in self._by_fold(block):
            groups = rebatch(fold.to_batches(), MAX_SORTED_NEIGHBORS // self.k)
            folds.append(
                (
                    is_candidate,
                    [(queries, self._start(queries, sketcher)) for queries in groups],
                )
            )
        for batch in (batch.sort_by("id") for batch in batches):
            vecs, has_rows = to_matrix(batch["features"], self.width), True
            sketches = sketcher(vecs)
            rows = batch.drop_columns("features").append_column(
                "row", [np.arange(len(batch))]
            )
            for is_candidate, groups in folds:
                candidates = rows.filter(is_candidate) if self.across_folds else rows
                indices = (
                    candidates["row"].to_numpy() if self.across_folds else slice(None)
                )
                candidate_data = (
                    _neighbor_columns(candidates),
                    vecs[indices],
                    sketches[indices],
                )
                for _, top_k in groups:
                    top_k.meet(*candidate_data)
        for queries, top_k in (
            group for _, groups in folds for group in groups if has_rows
        ):
            tile, (counts, neighbors) = (
                np.full(len(queries), TaskContext.get().partitionId()),
                top_k.result(),
            )
            partials = _with_neighbor_lists(
                queries.append_column("tile", [tile]), counts, neighbors
            )
            yield partials if counts.all() else partials.filter(counts > 0)

    def _start(self, queries: pa.Table, sketcher: Sketcher) -> RunningNearest:
        vectors = to_matrix(queries["features"], self.width)
        limits = (
            queries["_limit"].to_numpy()
            if "_limit" in queries.column_names
            else np.full(len(queries), np.inf)
        )
        return RunningNearest(vectors, sketcher(vectors), limits, self.k, self.decimals)

    def _merge_all(self, partials: DataFrame, n_lists: int) -> DataFrame:
        while n_lists > 1:
            n_lists = math.ceil(n_lists / MAX_MERGED_LISTS)
            partials = self._merge(
                partials.withColumn("tile", pmod(xxhash64("tile"), lit(n_lists)))
            )
        return partials.drop("tile")

    def _merge(self, partials: DataFrame) -> DataFrame:
        top_k = F.slice(sort_array(flatten(collect_list("neighbors"))), 1, self.k)
        return partials.groupBy(*map(named, partials.drop("neighbors").columns)).agg(
            top_k.alias("neighbors")
        )

    def _by_fold(self, queries: pa.Table) -> list[tuple[pa.Table, pc.Expression]]:
        """Group queries by fold, pairing each group with a predicate that selects its candidate corpus rows."""
        if not self.across_folds:
            return [(queries, pc.scalar(True))]
        return [
            (queries.filter(cond), ~cond)
            for cond in (pc.field("fold") == f for f in queries["fold"].unique())
        ]

    def _nearest(self, queries: pa.Table, corpus: pa.Table) -> NeighborResult:
        matrices = (
            to_matrix(side["features"], self.width) for side in (queries, corpus)
        )
        indices, sq_distances = nearest_rows(*matrices, self.k, self.decimals)
        neighbors = (
            _neighbor_columns(corpus)
            .take(indices.ravel())
            .add_column(0, "sq_distance", [sq_distances.ravel()])
        )
        return np.full(len(queries), sq_distances.shape[1]), neighbors


def _neighbor_columns(corpus: pa.Table) -> pa.Table:
    return corpus.select(
        [name for name in ("id", "label") if name in corpus.column_names]
    )


def _with_neighbor_lists(
    queries: pa.Table, counts: np.ndarray, neighbors: pa.Table
) -> pa.Table:
    columns = [column.combine_chunks() for column in neighbors.columns]
    neighbor_lists = to_lists(
        pa.StructArray.from_arrays(columns, neighbors.column_names), counts
    )
    output_columns = [
        name for name in queries.column_names if name not in ("features", "_limit")
    ]
    return queries.select(output_columns).append_column("neighbors", neighbor_lists)


def _schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    neighbor = corpus.select(
        lit(0.0).alias("sq_distance"), "id", *_label_columns(corpus)
    ).schema.toNullable()
    return (
        queries.drop("features")
        .schema.toNullable()
        .add("tile", LongType())
        .add("neighbors", ArrayType(neighbor))
    )


def _label_columns(df: DataFrame) -> list[str]:
    return ["label"] if "label" in df.columns else []


def _search_distinct(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    width: int,
    decimals: int | None,
    across_folds: bool,
) -> DataFrame:
    """Search each distinct query once, then map the results back to its duplicates with a salted join."""
    spark = queries.sparkSession
    keys = ["features", "fold"] if across_folds else ["features"]
    salted = queries.withColumn(
        "_salt", seeded_index(0, get_parallelism(spark), col("id"))
    )
    distinct = salted.groupBy(*keys).agg(
        F.min("id").alias("id"), collect_set("_salt").alias("_salt")
    )
    inputs = run_concurrently(
        spark,
        lambda: checkpoint(distinct.withColumn("_vector", col("features"))),
        lambda: checkpoint(limit_duplicates(corpus, k)),
    )
    knn_df = nearest_neighbors(
        *inputs, k, width, decimals=decimals, across_folds=across_folds
    )
    per_salt = (
        knn_df.drop("id")
        .withColumnRenamed("_vector", "features")
        .withColumn("_salt", explode("_salt"))
    )
    return salted.join(per_salt, [*keys, "_salt"]).select(
        *map(named, queries.drop("features").columns), "neighbors"
    )
