"""Spark execution utilities for caching, parallelism and small DataFrames such as model parameters."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.errors import ModelError

MAX_CONCURRENT_ACTIONS = 16
PARTIAL_RESULTS_PER_CORE = 4
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_BYTES = 4 << 20


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently.

    With dynamic allocation the cluster starts with few cores, so the shuffle partition count estimates its full size.
    """
    n_cores = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return n_cores


def repartition_if_needed(
    df: DataFrame, key: str, min_per_core: float = 0.5, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition an under-partitioned DataFrame by its unique ``key`` to balance expensive work across cores.

    A DataFrame with at least ``min_per_core`` partitions per core is not shuffled. Raise this threshold as the cost
    per row grows, since an uneven final wave of tasks then wastes more time. If ``df`` comes from a join, pass the
    underlying ``scan``, because getting the partition count of a join would execute it.
    """
    n_cores = get_parallelism(df.sparkSession)
    n_partitions = (df if scan is None else scan).rdd.getNumPartitions()
    return (
        df.repartition(n_cores * (n_partitions // n_cores + 1), key)
        if n_partitions < min_per_core * n_cores
        else df
    )


def max_partial_results(spark: SparkSession) -> int:
    """Return the maximum task count for a scan whose per-task partial results are merged on a single node."""
    return PARTIAL_RESULTS_PER_CORE * get_parallelism(spark)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` to executor memory and disk within a ``with`` block. Lost partitions are recomputed."""
    if (
        df.storageLevel != StorageLevel.NONE
    ):  # Already cached, so the caller is responsible for unpersisting it.
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def broadcast_value(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast a value, such as a model, for the duration of a ``with`` block. The caller must check its size."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batches sent to Python workers to a few megabytes within a ``with`` block.

    A worker holds several copies of each batch, and by default a batch of wide rows can reach 64 MB. A limit already
    set on the session is not overridden.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_CONF, SMALL_BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows. Uses Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect model rows to the driver, raising ``ModelError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ModelError(f"more than {limit} {description}")
    return rows
