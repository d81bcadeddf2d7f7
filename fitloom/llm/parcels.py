"""Shuffle large numbers of small records by packing them into a few binary rows.

A packed row holds all records from one input batch for one bucket, with each field stored as a packed array. With very
many buckets, each row would hold too few records, so the shuffle runs in two stages: first to one of about sqrt(n)
bucket groups, then to one of the sqrt(n) buckets in that group. Each group is salted by input batch into sqrt(n)
intermediate buckets, each about the size of a final bucket. The final bucket assignment is the same in both modes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col

from fitloom.llm.frames import MAX_TASKS
from fitloom.llm.texts import mix64, run_start_mask, text_bytes, to_binary

MAX_DIRECT_BUCKETS = (
    1 << 15
)  # Up to this limit, a packed row from one text chunk holds at least ten word windows.

RecordArrays = dict[str, np.ndarray]
FieldTypes = dict[str, type]


class PackedShuffle:
    """Packs records with the given ``fields`` and hash-partitions them into ``n_buckets`` buckets."""

    def __init__(self, fields: FieldTypes, n_buckets: int):
        self._fields, self._n_buckets = fields, n_buckets
        self._per_hub = (
            1 if n_buckets <= MAX_DIRECT_BUCKETS else math.ceil(math.sqrt(n_buckets))
        )
        self._sent_fields = (
            fields if self._per_hub == 1 else fields | {"slot": np.uint16}
        )
        self.schema = _schema(self._sent_fields)

    def pack(self, records: RecordArrays, partition_keys: np.ndarray) -> pa.RecordBatch:
        """Pack records into rows matching ``schema``. Bucket assignment is independent of record order."""
        buckets = (mix64(partition_keys) >> 32) * np.uint64(self._n_buckets) >> 32
        if self._per_hub == 1:
            return _pack_records(records, self._fields, buckets)
        slots = buckets % self._per_hub
        salt = mix64(partition_keys.sum(keepdims=True)) % self._per_hub
        return _pack_records(
            records | {"slot": slots}, self._sent_fields, buckets - slots + salt
        )

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle the rows produced by :meth:`pack` and group them by final bucket."""

        def repack_by_final_bucket(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            records = _unpack_records(batches, self._sent_fields)
            bucket_group = key[1].as_py() // self._per_hub
            yield _pack_records(
                records,
                self._fields,
                bucket_group * self._per_hub + records["slot"].astype(np.int64),
            )

        if self._per_hub > 1:
            packed_df = self._by_bucket(packed_df).applyInArrow(
                repack_by_final_bucket, _schema(self._fields)
            )
        return self._by_bucket(packed_df)

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> RecordArrays:
        """Unpack the rows of one bucket into one array per field."""
        return _unpack_records(batches, self._fields)

    def _by_bucket(self, packed_df: DataFrame) -> GroupedData:
        n_tasks = min(self._n_buckets, MAX_TASKS)
        with_task_df = packed_df.withColumn("task", col("bucket") % n_tasks)
        return with_task_df.repartitionById(n_tasks, "task").groupBy("task", "bucket")


def _schema(fields: FieldTypes) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def _pack_records(
    records: RecordArrays, fields: FieldTypes, buckets: np.ndarray
) -> pa.RecordBatch:
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    offsets = np.append(bucket_starts, len(order))
    packed = {
        name: to_binary(records[name].astype(dtype, copy=False)[order], offsets)
        for name, dtype in fields.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[bucket_starts]].astype(np.int32), **packed}
    )


def _unpack_records(
    batches: Iterator[pa.RecordBatch], fields: FieldTypes
) -> RecordArrays:
    buffers = {name: bytearray() for name in fields}
    for batch in batches:
        for name, buffer in buffers.items():
            buffer += text_bytes(batch[name])[0].data
    return {
        name: np.frombuffer(buffer, fields[name]) for name, buffer in buffers.items()
    }
