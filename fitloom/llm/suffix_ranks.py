"""Sparse suffix ranking of a text corpus using distributed prefix doubling.

Ranking every byte position would sort and shuffle about 50x the corpus size, so suffixes are ranked only at anchors.
In each window of ``spacing`` consecutive positions, the anchor is the position whose byte n-gram has the minimum hash
(winnowing; Schleimer et al., 2003). Identical substrings have anchors at the same offsets, so no repeat is missed.

Each pass sorts the anchors by three keys: their current rank, the rank of an anchor about one prefix length ahead,
and the remaining bytes needed to reach the doubled length. The resulting ranks have exactly the same order as the
prefixes of that length. Anchors whose prefix has become unique are excluded from later passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, collect_list, struct

from fitloom.llm.frames import settled
from fitloom.llm.repeats import flatten_struct_lists
from fitloom.llm.texts import chunks, run_start_mask, gather_byte_slices, text_bytes

GRAM_BYTES = 8
MAX_SPACING = 64
SORT_KEY = ["first", "second", "tail"]

_KEY_SCHEMA = "stretch bigint, pos int, first bigint, second bigint, tail binary"
_RANK_SCHEMA = "stretch bigint, pos int, rank bigint, border struct<first: bigint, second: bigint, tail: binary>"
_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Anchors:
    """Winnowing anchors for a batch of texts, stored as positions in the concatenated byte buffer.

    Anchor ``i`` is selected by the windows that start in the range ``[picked_from[i], picked_from[i + 1])``.
    """

    data: np.ndarray
    edges: np.ndarray
    positions: np.ndarray
    picked_from: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, spacing: int) -> Anchors:
        """Select the anchors. ``spacing`` must be a power of two. Hash ties resolve to the leftmost position."""
        data, offsets = text_bytes(texts)
        n_windows = max(0, len(data) - spacing - GRAM_BYTES + 2)
        positions = [np.zeros(0, np.int64)]
        window_starts = [np.zeros(0, np.int64)]
        for start in range(0, n_windows, _BATCH_SIZE):
            ngrams = np.ndarray(
                min(_BATCH_SIZE, n_windows - start) + spacing - 1,
                "<u8",
                data,
                start,
                (1,),
            )
            min_hashes = ngrams * np.uint64(0x9E3779B97F4A7C15) >> 16 << 16 | np.arange(
                len(ngrams), dtype=np.uint64
            )
            for step in (1 << bit for bit in range(spacing.bit_length() - 1)):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            run_starts = np.flatnonzero(run_start_mask(min_hashes))
            positions.append(start + (min_hashes[run_starts] & 0xFFFF).astype(np.int64))
            window_starts.append(start + run_starts)
        positions = np.concatenate(positions)
        window_starts = np.concatenate(window_starts)
        is_new = run_start_mask(positions)
        positions = positions[is_new]
        window_starts = np.append(window_starts[is_new], n_windows)
        return cls(
            data,
            offsets,
            positions,
            window_starts,
            np.searchsorted(offsets, positions, "right") - 1,
        )

    def followed_by(
        self, length: int, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a mask of the anchors at ``indices`` that have at least ``length`` bytes left in their text."""
        return self.positions[indices] + length <= self.edges[self.rows[indices] + 1]

    def picked_by(self, starts: np.ndarray) -> np.ndarray:
        """Return the index of the anchor selected by the window at each position in ``starts``."""
        return np.searchsorted(self.picked_from, starts, "right") - 1


# Maps (anchors, ranks with -1 for unranked, candidate indices) to the selected indices and three sort key columns.
SortKeyBuilder = Callable[
    [Anchors, np.ndarray, np.ndarray],
    tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array],
]


def rank_prefixes(
    segments_df: DataFrame, length: int, spacing: int, n_tasks: int
) -> DataFrame:
    """Return ``(stretch, pos, rank)`` for anchors in ``(stretch, text)`` rows with a repeated ``length``-byte prefix.

    Ranks follow the byte order of the prefixes but are not dense. A few unique prefixes may remain.
    """
    lengths = [length]
    while (half := (lengths[0] + GRAM_BYTES + 1) // 2) > spacing + GRAM_BYTES:
        lengths.insert(0, half)
    ranks_df = _rerank(
        build_sort_keys(
            segments_df, None, spacing, _prefix_key_builder(lengths[0]), n_tasks
        ),
        n_tasks,
    )
    for prev_len, next_len in pairwise(lengths):
        ranks_df = _rerank(
            build_sort_keys(
                segments_df,
                ranks_df,
                spacing,
                _pairs(prev_len, next_len, spacing),
                n_tasks,
            ),
            n_tasks,
        )
    return ranks_df


def build_sort_keys(
    segments_df: DataFrame,
    ranks_df: DataFrame | None,
    spacing: int,
    key_builder: SortKeyBuilder,
    n_tasks: int,
) -> DataFrame:
    """Join any existing ranks to their texts and build ``(stretch, pos, *SORT_KEY)`` rows with ``key_builder``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            anchors = Anchors.of(chunk["text"], spacing)
            ranks = np.full(len(anchors.positions), -1)
            if "ranks" in chunk.schema.names:
                rows, positions, values = flatten_struct_lists(chunk["ranks"])
                ranks[
                    np.searchsorted(anchors.positions, anchors.edges[rows] + positions)
                ] = values
            for start in range(0, len(ranks), _BATCH_SIZE):
                selected, *keys = key_builder(
                    anchors,
                    ranks,
                    np.arange(start, min(start + _BATCH_SIZE, len(ranks))),
                )
                rows = anchors.rows[selected]
                positions = (anchors.positions[selected] - anchors.edges[rows]).astype(
                    np.int32
                )
                yield pa.record_batch(
                    [chunk["stretch"].take(rows), positions, *keys],
                    ["stretch", "pos", *SORT_KEY],
                )

    texts_df = segments_df.select("stretch", "text").repartition(n_tasks, "stretch")
    if ranks_df is not None:
        grouped = ranks_df.repartition(n_tasks, "stretch").groupBy("stretch")
        texts_df = texts_df.join(
            grouped.agg(collect_list(struct("pos", "rank")).alias("ranks")), "stretch"
        )
    return texts_df.mapInArrow(process_partition, _KEY_SCHEMA)


def _prefix_key_builder(length: int) -> SortKeyBuilder:
    def build_keys(anchors: Anchors, _: np.ndarray, indices: np.ndarray):
        is_selected_within_text = (
            anchors.picked_from[indices + 1] > anchors.edges[anchors.rows[indices]]
        )
        selected = indices[
            anchors.followed_by(length, indices) & is_selected_within_text
        ]
        starts = anchors.positions[selected]
        zero_ranks = np.zeros(len(selected), np.int64)
        # Encode the leading bytes as an order-preserving integer, which Spark's sorter compares fastest.
        sort_prefix = (
            anchors.data[starts[:, None] + np.arange(GRAM_BYTES)].view(">u8").ravel()
            >> 1
        )
        return (
            selected,
            sort_prefix.astype(np.int64),
            zero_ranks,
            gather_byte_slices(anchors.data, starts + GRAM_BYTES - 1, starts + length),
        )

    return build_keys


def _pairs(prev_len: int, next_len: int, spacing: int) -> SortKeyBuilder:
    def build_keys(anchors: Anchors, ranks: np.ndarray, indices: np.ndarray):
        selected = indices[
            (ranks[indices] >= 0) & anchors.followed_by(next_len, indices)
        ]
        # The paired anchor depends only on bytes in the ranked prefix, so equal prefixes have it at the same offset.
        paired = anchors.picked_by(
            anchors.positions[selected] + next_len - prev_len - spacing + 1
        )
        selected = selected[ranks[paired] >= 0]
        paired = paired[ranks[paired] >= 0]
        tails = gather_byte_slices(
            anchors.data,
            anchors.positions[paired] + prev_len,
            anchors.positions[selected] + next_len,
        )
        return selected, ranks[selected], ranks[paired], tails

    return build_keys


def _rerank(keys_df: DataFrame, n_tasks: int) -> DataFrame:
    """Sort and rank the distinct keys. Range partitioning includes the position to spread out skewed keys."""
    sorted_df = keys_df.repartitionByRange(
        n_tasks, *SORT_KEY, "stretch", "pos"
    ).sortWithinPartitions(*SORT_KEY)
    ranks_df = settled(sorted_df.mapInArrow(_rank_partition, _RANK_SCHEMA))
    # Each partition has at most two boundary rows. A key that spans partitions takes its rank from the first one.
    first_rank = F.min("rank").over(Window.partitionBy("border"))
    boundary_df = (
        ranks_df.filter(col("border").isNotNull())
        .select("rank", first_rank.alias("shared"))
        .distinct()
    )
    joined_df = ranks_df.join(broadcast(boundary_df), "rank", "left")
    return joined_df.select("stretch", "pos", coalesce("shared", "rank").alias("rank"))


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a partition's sorted keys and drop unique ones, except at batch boundaries.

    The first and last rows of the partition store their key in ``border``.
    """
    last_rank = TaskContext.get().partitionId() << 36
    last_key = None
    batches = filter(len, batches)
    next_batch = next(batches, None)
    while (batch := next_batch) is not None:
        next_batch = next(batches, None)
        keys = batch.select(SORT_KEY).to_struct_array()
        is_new = run_start_mask(batch["first"].to_numpy(), batch["second"].to_numpy())
        is_new[1:] |= pc.not_equal(batch["tail"][1:], batch["tail"][:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new[0] = keys[0].as_py() != last_key
        keep_mask = ~(is_new & np.roll(is_new, -1))
        keep_mask[[0, -1]] = True
        indices = np.flatnonzero(keep_mask)
        ranks = last_rank + np.cumsum(is_new)
        is_boundary = ((indices == 0) & (last_key is None)) | (
            (indices == len(batch) - 1) & (next_batch is None)
        )
        boundary_keys = keys.take(pa.array(indices, mask=~is_boundary))
        columns = [
            batch["stretch"].take(indices),
            batch["pos"].take(indices),
            ranks[indices],
            boundary_keys,
        ]
        yield pa.record_batch(columns, ["stretch", "pos", "rank", "border"])
        last_rank, last_key = ranks[-1], keys[-1].as_py()
