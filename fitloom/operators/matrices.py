"""Convert feature vectors to NumPy matrices within tasks, and sum the tasks' partial results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import BinaryType, IntegerType, StructType

from fitloom.errors import DataError
from fitloom.execution import (
    cached,
    max_partial_results,
    get_parallelism,
    small_batches,
)

BLOCK_VALUES = (
    1 << 17
)  # Values per block: 1 MB of doubles, which fits in a core's cache.
MAX_COLLECTED_BYTES = 128 << 20
MAX_SLICES = 256

_NUMPY_DTYPES = {
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "float": "float32",
}
_SLICE_SCHEMA = (
    StructType()
    .add("slice", IntegerType())
    .add("task", IntegerType())
    .add("numbers", BinaryType())
)

Shape = tuple[int, ...]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column to an n x ``width`` matrix of the same dtype. Raise on malformed vectors."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    is_rectangular = (
        pc.list_value_length(vectors).to_numpy(zero_copy_only=False) == width
    ).all()
    if not is_rectangular or (
        values.dtype.kind == "f" and not np.isfinite(values).all()
    ):
        raise DataError(f"every vector must hold exactly {width} finite numbers")
    return values.reshape(-1, width)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert flat values to an Arrow column of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def restore_nulls(inputs: pa.Array, results: pa.Array) -> pa.Array:
    """Align the results for non-null inputs with ``inputs``, inserting a null for each null input."""
    is_valid = inputs.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))


def chunk_slices(
    n_rows: int, values_per_row: int, values_per_chunk: int = BLOCK_VALUES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``values_per_chunk`` values each, to bound a task's temporary arrays."""
    step = max(1, values_per_chunk // max(1, values_per_row))
    return (slice(start, start + step) for start in range(0, n_rows, step))


def unflatten(flat: np.ndarray, shapes: Iterable[Shape]) -> list[np.ndarray]:
    """Split a flat array into consecutive views with the given shapes."""
    views, start = [], 0
    for shape in shapes:
        views.append(flat[start : start + math.prod(shape)].reshape(shape))
        start += math.prod(shape)
    return views


def sum_over_tasks(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: str = "float64",
    max_tasks: int | None = None,
    sum_fn: Callable[[Iterable[np.ndarray]], np.ndarray] = sum,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``aggregate_partition`` computes from each task's rows.

    If the partial results could exceed ``MAX_COLLECTED_BYTES`` in total, they are split into slices and each slice is
    summed on an executor, so only the total is collected. ``sum_fn`` receives them in task order, so the result is
    deterministic.
    """
    max_tasks = max_tasks or max_partial_results(df.sparkSession)
    can_collect = max_tasks * size * np.dtype(dtype).itemsize <= MAX_COLLECTED_BYTES
    n_slices = (
        1 if can_collect else min(size, get_parallelism(df.sparkSession), MAX_SLICES)
    )

    def emit_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialize_slices(
            aggregate_partition(batches).astype(dtype, copy=False), n_slices
        )

    def sum_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum_fn(
            partial_sum
            for batch in batches
            for partial_sum in _deserialize_slices(batch, dtype)
        )
        if np.ndim(total):
            yield _serialize_slices(total, 1)

    partials = df.coalesce(max_tasks).mapInArrow(emit_partials, _SLICE_SCHEMA)
    if can_collect:
        return sum_fn(
            _deserialize_slices(partials.toArrow(), dtype) or [np.zeros(size, dtype)]
        )
    by_slice = partials.repartitionById(n_slices, "slice").sortWithinPartitions("task")
    return np.concatenate(
        _deserialize_slices(
            by_slice.mapInArrow(sum_slice, _SLICE_SCHEMA).toArrow(), dtype
        )
        or [np.zeros(size, dtype)]
    )


def pairwise_sum(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """Sum vectors with a pairwise tree reduction, keeping only one partial sum per level in memory.

    The result is bitwise identical if consecutive chunks of any power-of-two size are first summed the same way.
    """
    partial_sums = []
    for count, total in enumerate(vectors, 1):
        while count % 2 == 0:
            count = count // 2
            total = partial_sums.pop() + total
        partial_sums.append(total)
    return sum(reversed(partial_sums))


@dataclass(frozen=True)
class VectorScan:
    """A table's ``features``, read directly from the source for single-pass computations."""

    table: DataFrame
    width: int

    def sum(
        self, aggregate_block: Callable[[np.ndarray], Iterable], shapes: Sequence[Shape]
    ) -> list[np.ndarray]:
        """Sum the arrays of the given shapes that ``aggregate_block`` returns for each block, in a single scan."""
        (source_df, iter_blocks), size = self._source(), sum(map(math.prod, shapes))

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            flat = np.zeros(size)
            totals = unflatten(flat, shapes)
            for block in iter_blocks(batches):
                points = block.astype(np.float64, order="F", copy=False)
                for total, partial_sum in zip(
                    totals, aggregate_block(points), strict=True
                ):
                    total += partial_sum
            return flat

        return unflatten(sum_over_tasks(source_df, aggregate_partition, size), shapes)

    def _source(
        self,
    ) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]]:
        return self.table.select("features"), partial(
            _iter_feature_blocks, width=self.width
        )


@dataclass(frozen=True)
class CachedBlocks(VectorScan):
    """A table of vectors, cached on the executors as dense blocks for fits that scan it many times."""

    dtype: str
    n_rows: int
    checksum: int  # Order-independent checksum of the vectors.

    def _source(
        self,
    ) -> tuple[DataFrame, Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]]:
        return self.table, partial(
            _iter_cached_blocks, width=self.width, dtype=self.dtype
        )

    @contextmanager
    def subset(
        self, keep: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[CachedBlocks]:
        """Cache the rows matching the ``keep`` predicate separately for the duration of the context.

        The filter runs lazily on the first scan. ``n_rows`` and ``checksum`` still describe the full table.
        """
        width, dtype = self.width, self.dtype

        def filter_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_cached_blocks(batches, width, dtype):
                filtered_block = block[keep(block.astype(np.float64, copy=False))]
                if len(filtered_block):
                    yield pa.record_batch(
                        {"block": [filtered_block.tobytes(order="F")]}
                    )

        with cached(self.table.mapInArrow(filter_blocks, self.table.schema)) as table:
            yield replace(self, table=table)


@contextmanager
def packed(df: DataFrame, width: int) -> Iterator[CachedBlocks]:
    """Cache the ``features`` of ``df`` as :class:`CachedBlocks` for the duration of the context."""
    dtype = _NUMPY_DTYPES.get(
        df.schema["features"].dataType.elementType.simpleString(), "float64"
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["features"], width)
            hashes = batch["hash"].to_numpy()
            for row_slice in chunk_slices(len(points), width):
                # Use column-major order, since NumPy is fastest along a long axis.
                block = points[row_slice].astype(dtype, copy=False).tobytes(order="F")
                yield pa.record_batch(
                    {
                        "block": [block],
                        "n": [len(hashes[row_slice])],
                        "hash": [int(hashes[row_slice].sum())],
                    }
                )

    vectors = df.select("features", xxhash64("features").alias("hash"))
    blocks_df = vectors.mapInArrow(pack_blocks, "block binary, n bigint, hash bigint")
    with small_batches(df.sparkSession), cached(blocks_df) as table:
        n_rows, hash_sum = table.agg(
            F.sum("n"), F.sum(col("hash").cast("decimal(28, 0)"))
        ).first()
        checksum = int(hash_sum or 0) % (1 << 63)
        yield CachedBlocks(table.select("block"), width, dtype, n_rows or 0, checksum)


def _iter_feature_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    return (
        to_matrix(batch["features"][row_slice], width)
        for batch in batches
        for row_slice in chunk_slices(len(batch), width)
    )


def _iter_cached_blocks(
    batches: Iterator[pa.RecordBatch], width: int, dtype: str
) -> Iterator[np.ndarray]:
    return (
        block.reshape(width, -1).T
        for batch in batches
        for block in _zero_copy_views(batch["block"], dtype)
    )


def _serialize_slices(vector: np.ndarray, n_slices: int) -> pa.RecordBatch:
    """Serialize a task's vector to one row of raw bytes per slice, which Spark transfers far faster than arrays."""
    offsets = (
        np.arange(n_slices + 1) * vector.size // n_slices * vector.itemsize
    ).astype(np.int32)
    slice_bytes = pa.Array.from_buffers(
        pa.binary(), n_slices, [None, pa.py_buffer(offsets), pa.py_buffer(vector)]
    )
    partition_ids = np.full(n_slices, TaskContext.get().partitionId(), np.int32)
    return pa.record_batch(
        {
            "slice": np.arange(n_slices, dtype=np.int32),
            "task": partition_ids,
            "numbers": slice_bytes,
        }
    )


def _deserialize_slices(
    slices: pa.Table | pa.RecordBatch, dtype: str
) -> list[np.ndarray]:
    """Deserialize rows from :func:`_serialize_slices` into vectors, ordered by task."""
    vectors = _zero_copy_views(slices["numbers"], dtype)
    return [vectors[i] for i in np.argsort(slices["task"].to_numpy())]


def _zero_copy_views(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> list[np.ndarray]:
    """Return NumPy views of a binary column's values. Accessing the values individually would copy each one."""
    views = []
    for chunk in filter(
        len, column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    ):
        large_binary = chunk.cast(pa.large_binary())
        _, offset_buffer, data = large_binary.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            large_binary.offset : large_binary.offset + len(large_binary) + 1
        ]
        views += [
            np.frombuffer(data[start:end], dtype) for start, end in pairwise(offsets)
        ]
    return views
