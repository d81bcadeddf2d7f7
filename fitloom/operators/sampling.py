"""Seeded sampling, shuffling and splitting. Results are deterministic for a given seed, regardless of partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType

from fitloom.execution import cached, max_partial_results
from fitloom.functions.scalars import array_literal, named, seeded_hash, seeded_index
from fitloom.operators.ordering import Ordering

# Maximum total rows sent to the final task of a top-k. Above this, range-partitioned row numbering is used instead.
MAX_TOP_K = 4_000_000


class Split(NamedTuple):
    """Training and test DataFrames with their row counts."""

    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int


def random_int_table(
    spark: SparkSession,
    n_rows: int,
    columns: Sequence[str],
    low: int,
    high: int,
    seed: int,
) -> DataFrame:
    """Generate a table with a zero-based ``pos`` and ``columns`` of independent uniform integers in ``[low, high)``."""
    pos = col("id")
    exprs = [
        (low + seeded_index(seed, high - low, pos, lit(i))).alias(name)
        for i, name in enumerate(columns)
    ]
    return spark.range(n_rows).select(pos.alias("pos"), *exprs)


def random_order(df: DataFrame, key: str, seed: int) -> Ordering:
    """Return a random permutation of the rows. ``key`` must be unique."""
    return Ordering(df, [seeded_hash(seed, named(key)), key])


def shuffle_rows(df: DataFrame, key: str, seed: int, name: str = "pos") -> DataFrame:
    """Add each row's position in :func:`random_order`."""
    return random_order(df, key, seed).with_position(name)


def epoch_batches(
    df: DataFrame, key: str, epochs: Sequence[int], batch_size: int, seed: int
) -> DataFrame:
    """Repeat each row once per ``epoch``, adding its ``pos`` in that epoch's random order and its ``batch``.

    An epoch's order depends only on its number, the seed and the unique keys. All epochs share one range-partitioned
    numbering. ``df`` is scanned several times and replicated per epoch, so it should be narrow and materialized.
    """
    if batch_size < 1:
        raise ValueError(f"a batch holds at least one row, not {batch_size}")
    epochs = sorted(set(epochs))
    epoch_array = array_literal(epochs, "array<int>")
    epoch = col("epoch")
    repeated = df.select("*", posexplode(epoch_array).alias("_earlier", "epoch"))
    ordering = Ordering(repeated, [epoch, seeded_hash(seed, epoch, named(key)), key])
    pos = col("pos") - col("_earlier").cast("bigint") * (
        ordering.size // max(1, len(epochs))
    )
    numbered = ordering.with_position().withColumn("pos", pos).drop("_earlier")
    return numbered.withColumn("batch", expr(f"pos div {batch_size:d}"))


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all if there are fewer, numbered from 0 in ``draw``.

    The sample matches the first ``n`` rows of :func:`shuffle_rows`.
    """
    if not _can_use_top_k(df, n):
        return shuffle_rows(df, key, seed, "draw").filter(col("draw") < n)
    if any(
        isinstance(field.dataType, ArrayType | BinaryType)
        for field in df.drop(key).schema
    ):
        # Sample only the keys and broadcast-join them back, to keep wide rows out of the final top-k task.
        keys = sample_rows(df.select(named(key)), key, n, seed)
        return df.join(broadcast(keys), key).select(*map(named, df.columns), "draw")
    ranked = df.select(
        seeded_hash(seed, named(key)).alias("rank"),
        named(key).alias("key"),
        struct("*").alias("row"),
    )
    sampled = _top_k(ranked, n, "rank", "key").agg(
        sort_array(collect_list(struct("*"))).alias("rows")
    )
    numbered = sampled.select(posexplode("rows.row").alias("draw", "row"))
    return numbered.select("row.*", col("draw").cast("bigint"))


def sample_with_replacement(
    df: DataFrame, key: str, seed: int, n: int | None = None
) -> DataFrame:
    """Sample ``n`` rows uniformly with replacement, numbered from 0 in ``draw``. ``n`` defaults to the row count."""
    ordering = Ordering(df, [key])
    n_draws = ordering.size if n is None or ordering.size == 0 else n
    draws = df.sparkSession.range(n_draws).select(
        col("id").alias("draw"),
        seeded_index(seed, max(ordering.size, 1), col("id")).alias("_drawn"),
    )
    return ordering.with_position("_drawn").join(draws, "_drawn").drop("_drawn")


def train_row_count(n_rows: int, fraction: Fraction | float) -> int:
    """Return ``floor(n_rows * fraction)``, treating a float such as 0.8 as an exact decimal."""
    return math.floor(n_rows * Fraction(str(fraction)))


def split_at(
    df: DataFrame, pos_col: str, n_train: int, holdout_name: str = "test"
) -> DataFrame:
    """Add ``split``: 'train' for the first ``n_train`` positions and ``holdout_name`` for the others."""
    return df.withColumn(
        "split", when(named(pos_col) < n_train, "train").otherwise(holdout_name)
    )


def split_tail(
    df: DataFrame,
    key: str,
    fraction: Fraction | float,
    holdout_name: str = "validation",
) -> DataFrame:
    """Add ``pos`` in ``key`` order and a ``split`` column that holds out the last ``fraction`` of the rows."""
    ordering = Ordering(df, [key], cache_keys=True)
    n_train = train_row_count(ordering.size, 1 - Fraction(str(fraction)))
    return split_at(ordering.with_position(), "pos", n_train, holdout_name)


def train_test(df: DataFrame, key: str, train_fraction: Fraction | float) -> Split:
    """Split rows in order of the unique ``key``: the first ``train_fraction`` for training, the rest for testing.

    Only the boundary key is looked up. Both splits are plain filters on it, so the rows of ``df`` are not shuffled.
    """
    with cached(df.select(named(key).alias("key"))) as keys:
        n_rows = keys.count()
        n_train = train_row_count(n_rows, train_fraction)
        n_test = n_rows - n_train
        if n_test == 0:
            return Split(df, df.limit(0), n_train, n_test)
        if _can_use_top_k(keys, n_test):
            (boundary,) = _top_k(keys, n_test, desc("key")).agg(F.min("key")).first()
        else:
            boundary = Ordering(keys, ["key"]).rows_at([n_train])[n_train].key
    return Split(
        df.filter(named(key) < boundary),
        df.filter(named(key) >= boundary),
        n_train,
        n_test,
    )


def split_by_group(df: DataFrame, group: str, held_out: Sequence) -> DataFrame:
    """Add ``split``: 'test' for every row of the held-out groups and 'train' for the others."""
    return df.withColumn(
        "split", when(named(group).isin(list(held_out)), "test").otherwise("train")
    )


def with_fold(df: DataFrame, key: str, n_folds: int) -> DataFrame:
    """Add ``fold``, assigning rows to folds round-robin in ``key`` order."""
    numbered = Ordering(df, [key], cache_keys=True).with_position("fold")
    return numbered.withColumn("fold", (col("fold") % n_folds).cast("int"))


def _can_use_top_k(df: DataFrame, n: int) -> bool:
    return n * max_partial_results(df.sparkSession) <= MAX_TOP_K


def _top_k(df: DataFrame, n: int, *order: str | Column) -> DataFrame:
    return df.coalesce(max_partial_results(df.sparkSession)).orderBy(*order).limit(n)
