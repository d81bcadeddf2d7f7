"""Cogroup queries and corpus rows into tiles of bounded size.

Both sides have a ``cell`` column, and a query must be compared with every corpus row in its cell. Each side of a cell
is hash-partitioned by id, and each pair of partitions forms a tile, so a task holds at most one tile at a time
regardless of skew. Pairs are never materialized as rows: each tile is reduced within its task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from fitloom.execution import get_parallelism
from fitloom.functions.scalars import array_literal, seeded_index

MAX_QUERY_VALUES = 1 << 23  # Maximum query matrix elements per tile.
MAX_QUERY_ROWS = 16_384
MAX_TASKS = 1 << 18
# Tiles hold more corpus rows than queries, because each extra tile for a query adds a partial result to merge.
CORPUS_ROWS_PER_QUERY = 4


class CellPartitionedRows(NamedTuple):
    """A DataFrame with ``id``, ``features`` and ``cell`` columns, and the row count per cell."""

    rows: DataFrame
    sizes: np.ndarray


def assign_single_cell(rows: DataFrame, n_rows: int) -> CellPartitionedRows:
    """Assign all rows to cell 0, so that every query is compared with every corpus row."""
    return CellPartitionedRows(rows.withColumn("cell", lit(0)), np.array([n_rows]))


def reduce_tiles(
    queries: CellPartitionedRows,
    corpus: CellPartitionedRows,
    width: int,
    reduce_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> tuple[DataFrame, int]:
    """Apply ``reduce_fn(queries, corpus rows)`` to each tile. Return the result and the maximum tiles per query.

    Both tables passed to ``reduce_fn`` have ``tile`` and ``task`` ids instead of ``cell``, and either may be empty.
    """
    cores = get_parallelism(queries.rows.sparkSession)
    max_rows = max(1, min(MAX_QUERY_ROWS, MAX_QUERY_VALUES // width))
    query_parts, corpus_parts = _compute_tile_grid(
        queries.sizes, corpus.sizes, cores, max_rows
    )
    n_tiles = query_parts * corpus_parts
    full_tiles = (
        int(queries.sizes @ corpus_parts + corpus.sizes @ query_parts)
        / (1 + CORPUS_ROWS_PER_QUERY)
        / max_rows
    )
    n_tasks = max(
        1, min(int(n_tiles.sum()), cores * math.ceil(full_tiles / cores), MAX_TASKS)
    )

    offset, grid_rows, grid_cols = (
        array_literal(values.tolist(), "array<bigint>")[col("cell")]
        for values in (n_tiles.cumsum() - n_tiles, query_parts, corpus_parts)
    )

    def group_by_tile(df: DataFrame, start: Column, step: Column, n_copies: Column):
        tile_ids = sequence(start, start + (n_copies - 1) * step, step)
        tiled = (
            df.filter(grid_rows > 0).withColumn("tile", explode(tile_ids)).drop("cell")
        )
        tiled = tiled.withColumn("task", (col("tile") % n_tasks).cast("int"))
        # Assign tiles round-robin: they are CPU-bound, so partitioning by size in bytes would not reflect their cost.
        return (
            tiled.toDF(*tiled.columns)
            .repartitionById(n_tasks, "task")
            .groupBy("task", "tile")
        )

    left = group_by_tile(
        queries.rows,
        offset + seeded_index(1, grid_rows, col("id")) * grid_cols,
        lit(1),
        grid_cols,
    )
    right = group_by_tile(
        corpus.rows,
        offset + seeded_index(2, grid_cols, col("id")),
        grid_cols,
        grid_rows,
    )
    return left.cogroup(right).applyInArrow(reduce_fn, schema), int(corpus_parts.sum())


def _compute_tile_grid(
    n_queries: np.ndarray, n_corpus: np.ndarray, cores: int, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and corpus partition counts per cell, chosen to bound tile size and give every core a tile."""
    n_pairs = n_queries.astype(np.float64) * n_corpus
    cell_cores = cores * n_pairs / max(n_pairs.sum(), 1)
    side = max(1.0, math.sqrt(n_pairs.sum() / cores / CORPUS_ROWS_PER_QUERY))
    scaled = n_corpus / CORPUS_ROWS_PER_QUERY
    balanced = 2 ** np.floor(
        np.log2(np.minimum(scaled / side, cell_cores).clip(min=1))
    )  # Likely divides core count.
    corpus_parts = np.maximum(np.ceil(scaled / max_rows), balanced)
    query_parts = np.ceil(n_queries / max_rows)
    task_slots = cell_cores * np.ceil(
        query_parts * corpus_parts / cell_cores.clip(min=1)
    )
    query_parts = np.maximum(
        query_parts, np.minimum(task_slots // corpus_parts, n_queries)
    )
    return query_parts.astype(np.int64), corpus_parts.astype(np.int64)
