"""Remove long duplicate byte substrings using a sparse suffix ordering of the corpus.

1. Fingerprints prefilter the text to candidate segments. False positives are possible, but false negatives are not.
2. Prefix doubling ranks the anchors in those segments by their *core*: the bytes after an anchor that are shared
   by every substring that selects it.
3. Two substrings are equal if their cores have the same rank and the bytes on both sides of the core match.

Equality depends only on ranks and bytes, so hash collisions cannot cause a false match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
)

from fitloom.llm.frames import (
    DOC_KEY_COLUMNS,
    MAX_TASKS,
    estimate_num_tasks,
    with_doc_key,
    settled,
)
from fitloom.llm.repeats import (
    SPANS_TYPE,
    flatten_struct_lists,
    find_repeated_spans,
    to_spans,
)
from fitloom.llm.suffix_ranks import (
    MAX_SPACING,
    SORT_KEY,
    Anchors,
    SortKeyBuilder,
    rank_prefixes,
    build_sort_keys,
)
from fitloom.llm.texts import (
    chunks,
    lengths_to_offsets,
    merge_spans,
    mix64,
    concat_ranges,
    rolling_hashes,
    gather_byte_slices,
    text_bytes,
    to_binary,
)

MIN_LENGTH = 16
ANCHORS_PER_TASK = 400_000
MAX_CONTEXTS_PER_CORE = 256

_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(docs: DataFrame, min_length: int = 400) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Substrings never cross
    document boundaries, and duplicates are detected on the original input.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the merged removed ``spans`` as UTF-8 byte
    offsets (end exclusive) and the ``kept`` bytes, which may end mid-character. Null text is treated as empty, and
    long texts are not truncated. Rows with the same id (including null) and text are treated as one document, not as
    duplicates; different texts with the same id are separate documents. Empty input returns an empty DataFrame.
    """
    if min_length < MIN_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_LENGTH}")
    spacing = min(MAX_SPACING, 1 << (min_length // 6).bit_length() - 1)
    core_length = min_length - spacing + 1
    bytes_per_task = ANCHORS_PER_TASK * spacing // 2
    keyed_df = with_doc_key(docs).withColumn("text", col("text").cast("binary"))

    segments_df = _find_candidate_segments(
        keyed_df, min_length, spacing, estimate_num_tasks(keyed_df, 2 * bytes_per_task)
    )
    n_tasks = min(MAX_TASKS, estimate_num_tasks(segments_df, bytes_per_task))
    ranks_df = rank_prefixes(segments_df, core_length, spacing, n_tasks)
    contexts_df = settled(
        build_sort_keys(
            segments_df,
            ranks_df,
            spacing,
            _context_key_builder(min_length, core_length),
            n_tasks,
        )
    )
    # Shuffle hot cores by substring to avoid skew. Partition the rest by core so their substrings need no shuffle.
    regular_df, skewed_df = _find_ambiguous_contexts(contexts_df)
    masks_df = _build_uniqueness_masks(
        regular_df.repartition(2 * n_tasks, "first"), spacing
    ).union(_build_uniqueness_masks(skewed_df, spacing))

    anchors_df = contexts_df.join(settled(masks_df), ["stretch", "pos"], "left").join(
        segments_df.drop("text"), "stretch"
    )
    substrings = struct(
        (col("start") + col("pos")).alias("anchor"),
        (spacing - 1 - (length("tail") - col("second"))).alias("min_lead"),
        col("second").alias("max_lead"),
        coalesce("unique_leads", lit(0)).alias("unique_leads"),
    )
    repeats_df = settled(
        anchors_df.groupBy(*DOC_KEY_COLUMNS).agg(
            collect_list(substrings).alias("strings")
        )
    )
    joined_df = keyed_df.join(repeats_df.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left")

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_spans(batch[rows], min_length)
            for batch in batches
            for rows in chunks(batch["text"])
        )

    return joined_df.select(col("doc_id").cast("bigint"), "text", "strings").mapInArrow(
        deduplicate_batches, _RESULT_SCHEMA
    )


def _find_candidate_segments(
    keyed_df: DataFrame, min_length: int, spacing: int, n_buckets: int
) -> DataFrame:
    """Return the segments around anchors whose core has a repeated fingerprint.

    The output columns are ``DOC_KEY_COLUMNS``, ``start``, ``text`` and ``stretch`` (the segment id).
    """
    core_length = min_length - spacing + 1

    def fingerprint_cores(chunk: pa.Array) -> tuple[np.ndarray, ...]:
        anchors = Anchors.of(chunk, spacing)
        has_core = anchors.followed_by(core_length)
        rows = anchors.rows[has_core]
        starts = anchors.positions[has_core]
        hashes = np.zeros(len(starts), np.uint64)
        for block in (
            slice(offset, offset + 2048) for offset in range(0, len(starts), 2048)
        ):
            low, high = starts[block][[0, -1]]
            hashes[block] = rolling_hashes(
                anchors.data[low : high + core_length], starts[block] - low, core_length
            )
        return rows, starts - anchors.edges[rows], hashes, mix64(hashes)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            (rows, starts, ends), texts = (
                flatten_struct_lists(chunk["spans"]),
                chunk["text"].to_pylist(),
            )
            segments = [
                texts[row][start:end]
                for row, start, end in zip(rows, starts, ends, strict=True)
            ]
            yield chunk.select(DOC_KEY_COLUMNS).take(rows).append_column(
                "start", starts
            ).append_column("text", segments)

    spans_df = find_repeated_spans(
        keyed_df,
        fingerprint_cores,
        n_buckets,
        reach=(spacing - 1, min_length),
        spare_first=False,
    )
    joined_df = keyed_df.drop("doc_id").join(
        spans_df.hint("shuffle_hash"), DOC_KEY_COLUMNS
    )
    segments_df = joined_df.mapInArrow(
        extract_segments, "id bigint, variant bigint, start bigint, text binary"
    )
    return settled(segments_df.withColumn("stretch", monotonically_increasing_id()))


def _context_key_builder(min_length: int, core_length: int) -> SortKeyBuilder:
    """Return a builder of context keys, each covering all substrings that select one anchor.

    A key holds the core's rank, the maximum lead (substring bytes before the anchor) and the bytes around the core.
    """

    def build_keys(anchors: Anchors, ranks: np.ndarray, indices: np.ndarray):
        min_starts = np.maximum(
            anchors.picked_from[indices], anchors.edges[anchors.rows[indices]]
        )
        max_starts = np.minimum(
            anchors.picked_from[indices + 1] - 1,
            anchors.edges[anchors.rows[indices] + 1] - min_length,
        )
        is_candidate = (ranks[indices] >= 0) & (min_starts <= max_starts)
        selected = indices[is_candidate]
        min_starts = min_starts[is_candidate]
        max_starts = max_starts[is_candidate]
        core_starts = anchors.positions[selected]
        before = gather_byte_slices(anchors.data, min_starts, core_starts)
        after = gather_byte_slices(
            anchors.data, core_starts + core_length, max_starts + min_length
        )
        return (
            selected,
            ranks[selected],
            core_starts - min_starts,
            pc.binary_join_element_wise(before, after, b""),
        )

    return build_keys


def _find_ambiguous_contexts(contexts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct contexts of cores that have at least one context occurring only once.

    The result is split into ``(regular, skewed)``; skewed cores have more than ``MAX_CONTEXTS_PER_CORE`` contexts.
    """
    aggregations = [
        count("*").alias("n_copies"),
        F.min("stretch").alias("stretch"),
        F.min("pos").alias("pos"),
    ]
    distinct_df = settled(contexts_df.groupBy(*SORT_KEY).agg(*aggregations))
    core_stats_df = distinct_df.groupBy("first").agg(
        count("*").alias("n_contexts"), F.min("n_copies").alias("fewest")
    )
    ambiguous_df = distinct_df.join(
        settled(core_stats_df.filter("fewest = 1")), "first"
    )
    is_skewed = col("n_contexts") > MAX_CONTEXTS_PER_CORE
    return ambiguous_df.filter(~is_skewed), ambiguous_df.filter(is_skewed)


def _build_uniqueness_masks(contexts_df: DataFrame, spacing: int) -> DataFrame:
    """Build a bitmask per anchor, with bit ``i`` set if the substring starting ``i`` bytes before it is unique."""
    max_lead = col("second").cast("int")
    lead = col("lead")
    substrings_df = contexts_df.withColumn(
        "lead", explode(sequence(spacing - 1 - (length("tail") - max_lead), max_lead))
    )
    context_bytes = substring("tail", max_lead - lead + 1, spacing - 1)
    aggregations = [
        F.sum("n_copies").alias("n_copies"),
        F.min("stretch").alias("stretch"),
        F.min("pos").alias("pos"),
    ]
    unique_df = (
        substrings_df.groupBy("first", "lead", context_bytes)
        .agg(*aggregations)
        .filter("n_copies = 1")
    )
    return unique_df.groupBy("stretch", "pos").agg(
        expr("bit_or(shiftleft(1L, lead))").alias("unique_leads")
    )


def _remove_spans(chunk: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    rows, anchors, min_leads, max_leads, unique_leads = flatten_struct_lists(
        chunk["strings"]
    )
    counts = max_leads - min_leads + 1
    leads = concat_ranges(min_leads, counts)
    is_repeat = np.repeat(unique_leads, counts) >> leads & 1 == 0
    starts = (np.repeat(anchors, counts) - leads)[is_repeat]
    rows, starts, ends = merge_spans(
        np.repeat(rows, counts)[is_repeat], starts, starts + min_length
    )

    data, offsets = text_bytes(chunk["text"])
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)
    boundaries = np.concatenate(
        [
            [0],
            np.column_stack([offsets[rows] + starts, offsets[rows] + ends]).ravel(),
            [len(data)],
        ]
    )
    deduped_texts = to_binary(
        data[np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))],
        lengths_to_offsets(n_bytes - n_removed),
    )
    columns = [
        chunk["doc_id"],
        n_bytes,
        n_removed,
        to_spans(rows, starts, ends, len(chunk)),
        deduped_texts,
    ]
    return pa.record_batch(columns, ["doc_id", "n_bytes", "n_removed", "spans", "kept"])
