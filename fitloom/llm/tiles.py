"""Partition candidate groups into bounded-size tiles for pairwise comparison within a task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fitloom.llm.frames import settled

TileComparator = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def compare_in_tiles(
    candidates_df: DataFrame,
    group_cols: Sequence[str],
    comparator: TileComparator,
    schema: str,
) -> DataFrame:
    """Compare each pair of candidates in a group exactly once. Pairs of two passive candidates may be skipped.

    ``candidates_df`` must contain ``group_cols``, ``node``, ``load`` (the fraction of a block the row occupies) and
    ``is_passive``. Groups larger than one block are hash-partitioned into several, and each pair of blocks is a tile.
    ``comparator`` receives a tile's rows and the row indices of its two blocks, which may be the same block.
    """
    is_passive = col("is_passive")
    group_sizes_df = candidates_df.groupBy(*group_cols).agg(
        ceil(F.sum(when(is_passive, 0).otherwise(col("load")))).alias("n_active"),
        ceil(F.sum(when(is_passive, col("load")).otherwise(0))).alias("n_passive"),
        F.sum("load").alias("total"),
    )
    joined_df = candidates_df.join(
        settled(group_sizes_df.filter("total > 1")), list(group_cols), "left"
    )
    n_active = col("n_active")
    n_passive = col("n_passive")
    node_hash = xxhash64("node")
    block_id = when(is_passive, n_active + pmod(node_hash, n_passive)).otherwise(
        pmod(node_hash, n_active)
    )
    n_paired_blocks = when(is_passive, n_active).otherwise(n_active + n_passive)
    paired_block_ids = sequence(lit(0), coalesce(n_paired_blocks, lit(1)) - 1)
    blocks_df = joined_df.filter(n_active.isNull() | (n_active > 0)).withColumn(
        "block", coalesce(block_id, lit(0))
    )
    blocks_df = blocks_df.withColumn("partner", explode(paired_block_ids))
    tiles_df = blocks_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        block_ids, low, high = (
            tile[name].to_numpy() for name in ("block", "low", "high")
        )
        return comparator(
            tile, np.flatnonzero(block_ids == low), np.flatnonzero(block_ids == high)
        )

    pruned_df = tiles_df.drop(
        "load", "is_passive", "n_active", "n_passive", "total", "partner"
    )
    return pruned_df.groupBy(*group_cols, "low", "high").applyInArrow(
        compare_blocks, schema
    )
