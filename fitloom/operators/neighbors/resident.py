"""Broadcast queries to the corpus partitions in bounded-size blocks.

Every query is compared with every corpus row without replicating the corpus. The corpus is shuffled at most once, and
only if it has too few partitions to make full use of the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.execution import (
    broadcast_value,
    cached,
    max_partial_results,
    small_batches,
    repartition_if_needed,
    run_concurrently,
)
from fitloom.functions.scalars import seeded_index
from fitloom.sources.outputs import materialize
from fitloom.sources.storage import escape_glob, new_shared_folder

MAX_BLOCK_VALUES = 1 << 24  # Vector elements per query block.
SLAB_VALUES = 1 << 21  # Corpus vector elements that a task holds in memory at once.
MIN_PRODUCTS_PER_TASK = 1 << 32
MAX_CONCURRENT_BLOCKS = 2  # One block keeps the cores busy while another is collected or waits for a straggler task.

# Maps a query block and one task's batches of corpus rows to that task's results.
BlockFunction = Callable[[pa.Table, Iterator[pa.Table]], Iterator[pa.Table]]


def map_corpus_partitions(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    sizes: Sequence[int],
    width: int,
    block_fn: BlockFunction,
    schema: StructType,
) -> tuple[DataFrame, int]:
    """Apply ``block_fn`` to every query block and corpus partition. Return the results and the maximum tasks per query.

    ``sizes`` are the row counts of the queries and the corpus, or upper bounds on them.
    """
    spark = queries_df.sparkSession
    arrow_schema = to_arrow_schema(schema)
    n_blocks = math.ceil(sizes[0] * width / MAX_BLOCK_VALUES)
    n_tasks = min(
        max_partial_results(spark),
        1 + sizes[0] * sizes[1] * width // MIN_PRODUCTS_PER_TASK,
    )
    partitioned_df = (
        repartition_if_needed(corpus_df, "id", min_per_core=1)
        if n_tasks > 1
        else corpus_df
    ).coalesce(n_tasks)

    def map_block(get_block: Callable[[], pa.Table]) -> DataFrame:
        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for result in (
                block_fn(get_block(), rebatch(batches, SLAB_VALUES // width))
                if len(get_block())
                else ()
            ):
                yield from result.cast(arrow_schema).to_batches(4096)

        return partitioned_df.mapInArrow(process_partition, schema)

    if n_blocks <= 1:
        single_block = queries_df.toArrow().combine_chunks()
        return map_block(lambda: single_block), n_tasks
    blocks_df = materialize(
        queries_df.withColumn("_block", seeded_index(1, n_blocks, col("id"))),
        partition_by=["_block"],
    )
    output_dirs = [
        new_shared_folder(spark, "visits")
        for _ in range(min(n_blocks, MAX_CONCURRENT_BLOCKS))
    ]

    def process_blocks(writer_idx: int) -> None:
        for block_id in range(writer_idx, n_blocks, len(output_dirs)):
            block = (
                blocks_df.where(col("_block") == block_id)
                .drop("_block")
                .toArrow()
                .combine_chunks()
            )
            with broadcast_value(spark, block) as broadcast_block:
                map_block(lambda: broadcast_block.value).write.parquet(
                    output_dirs[writer_idx], mode="append"
                )

    with cached(partitioned_df), small_batches(spark):
        run_concurrently(
            spark,
            *(
                partial(process_blocks, writer_idx)
                for writer_idx in range(len(output_dirs))
            ),
        )
    return spark.read.schema(schema).parquet(*map(escape_glob, output_dirs)), n_tasks


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables of ``max(1, n_rows)`` rows. The last table may be shorter."""
    buffer, n_buffered, n_rows = [], 0, max(1, n_rows)
    for batch in batches:
        while len(batch):
            buffer.append(batch[: n_rows - n_buffered])
            batch = batch[len(buffer[-1]) :]
            n_buffered = n_buffered + len(buffer[-1])
            if n_buffered == n_rows:
                yield pa.Table.from_batches(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
