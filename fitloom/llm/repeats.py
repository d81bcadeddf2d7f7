"""Find corpus positions whose fingerprint occurs more than once.

There is roughly one occurrence per word, so occurrences are shuffled as packed rows: one row holds all occurrences
from a few megabytes of text that map to the same bucket, with each field as a packed array. Duplicates are first
resolved map-side to limit skew, so even a passage that makes up a third of the corpus reaches its bucket only once
per packed row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.llm.frames import DOC_KEY_COLUMNS, settled
from fitloom.llm.parcels import PackedShuffle, RecordArrays
from fitloom.llm.texts import (
    chunks,
    merge_spans,
    offsets_to_parent_indices,
    run_start_mask,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Positions are split into 16-bit halves because the upper half is nearly always zero and compresses well.
_OCCURRENCE_FIELDS = {
    "fingerprint": np.uint64,
    "id": np.int64,
    "variant": np.int64,
    "upper": np.uint16,
    "lower": np.uint16,
}
_KNOWN_REPEAT = 0

# Maps texts to the row index, position and two independent 64-bit hashes of each occurrence.
Fingerprinter = Callable[
    [pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


def find_repeated_spans(
    docs: DataFrame,
    fingerprinter: Fingerprinter,
    n_buckets: int,
    reach: tuple[int, int],
    spare_first: bool,
) -> DataFrame:
    """Return ``DOC_KEY_COLUMNS`` and merged ``spans`` for each keyed document with a repeated fingerprint.

    Each repeated occurrence spans from ``reach[0]`` before its position to ``reach[1]`` after it. With
    ``spare_first``, the first occurrence of a fingerprint does not count as a repeat. One hash selects the bucket and
    the other is compared within it, so the collision probability per occurrence (bucket size / 2 ** 64) does not
    grow with the corpus.
    """
    shuffle = PackedShuffle(_OCCURRENCE_FIELDS, n_buckets)

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            doc_indices, positions, fingerprints, partition_keys = fingerprinter(
                chunk["text"]
            )
            occurrences = {
                name: chunk[name].to_numpy()[doc_indices] for name in DOC_KEY_COLUMNS
            }
            occurrences |= {
                "fingerprint": fingerprints,
                "upper": positions >> 16,
                "lower": positions & 0xFFFF,
            }
            rows, is_first, redundant_rows = _find_duplicate_fingerprints(occurrences)
            local_repeats = rows[
                ~is_first if spare_first else ~(is_first | np.roll(is_first, 1))
            ]
            fingerprints[local_repeats], partition_keys[local_repeats] = (
                _KNOWN_REPEAT,
                occurrences["id"][local_repeats]
                ^ occurrences["variant"][local_repeats],
            )
            if len(redundant_rows):
                occurrences = {
                    name: np.delete(values, redundant_rows)
                    for name, values in occurrences.items()
                }
                partition_keys = np.delete(partition_keys, redundant_rows)
            yield shuffle.pack(occurrences, partition_keys)

    def select_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = shuffle.unpack(batches)
        is_repeat = occurrences["fingerprint"] == _KNOWN_REPEAT
        rows, is_first, _ = _find_duplicate_fingerprints(occurrences)
        is_repeat[rows[~is_first] if spare_first else rows] = True
        repeats = {name: values[is_repeat] for name, values in occurrences.items()}
        repeats["fingerprint"][:] = _KNOWN_REPEAT
        yield shuffle.pack(
            repeats, (repeats["id"] ^ repeats["variant"]).view(np.uint64)
        )

    def merge_doc_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = shuffle.unpack(batches)
        order = np.lexsort([occurrences[name] for name in DOC_KEY_COLUMNS])
        keys = [occurrences[name][order] for name in DOC_KEY_COLUMNS]
        positions = (
            occurrences["upper"].astype(np.int64) << 16 | occurrences["lower"]
        )[order]
        is_new_doc = run_start_mask(*keys)
        merged = merge_spans(
            np.cumsum(is_new_doc) - 1,
            np.maximum(positions - reach[0], 0),
            positions + reach[1],
        )
        yield pa.record_batch(
            [*(key[is_new_doc] for key in keys), to_spans(*merged, is_new_doc.sum())],
            [*DOC_KEY_COLUMNS, "spans"],
        )

    # An occurrence's bucket depends on the other texts in its chunk, so row order must be the same on task retries.
    occurrences_df = (
        docs.select(*DOC_KEY_COLUMNS, "text")
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
        .mapInArrow(emit_occurrences, shuffle.schema)
    )
    repeats_df = shuffle.deliver(occurrences_df).applyInArrow(
        select_repeats, shuffle.schema
    )
    return settled(
        shuffle.deliver(repeats_df).applyInArrow(
            merge_doc_spans, f"id bigint, variant bigint, spans {SPANS_TYPE}"
        )
    )


def to_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.Array:
    """Build an Arrow column of ``SPANS_TYPE`` from spans sorted by row index."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), spans
    )


def flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten Arrow lists of structs into parent row indices, then one array per field. Null lists count as empty."""
    offsets = np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )
    return [
        offsets_to_parent_indices(offsets),
        *(field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()),
    ]


def _find_duplicate_fingerprints(
    occurrences: RecordArrays,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of occurrences that share a fingerprint, and a mask marking the first of each group.

    Indices are sorted by fingerprint, then in corpus order. Duplicate input rows produce identical occurrences,
    which do not count as repeats; the indices of these redundant copies are the third return value.
    """
    order = np.argsort(occurrences["fingerprint"])
    is_first = run_start_mask(occurrences["fingerprint"][order])
    rows = np.sort(order[~(is_first & np.roll(is_first, -1))])
    rows = rows[
        np.lexsort([occurrences[name][rows] for name in reversed(_OCCURRENCE_FIELDS)])
    ]
    is_original = run_start_mask(
        *(occurrences[name][rows] for name in _OCCURRENCE_FIELDS)
    )
    is_first = run_start_mask(occurrences["fingerprint"][rows[is_original]])
    is_shared = ~(is_first & np.roll(is_first, -1))
    return rows[is_original][is_shared], is_first[is_shared], rows[~is_original]
