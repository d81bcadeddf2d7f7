"""Pack tokenised documents into training sequences with little padding."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
)

from fitloom.llm.frames import settled
from fitloom.llm.packing_plan import Pattern, plan_patterns
from fitloom.llm.texts import (
    chunks,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_binary,
)
from fitloom.llm.tokenizing import ID_TYPE, Encoder
from fitloom.operators.ordering import with_position

N_BINS = 256

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


@dataclass(frozen=True)
class PackingResult:
    """Assignment of document pieces to sequences. Token ids are little-endian unsigned 32-bit integers.

    ``placements`` has one row per ``piece``: ``doc_id``, its token offset in the document (``start``), its
    ``length`` and ``ids_crc32``, the document's ``doc_tokens``, and its ``sequence_id`` and ``offset`` in that
    sequence. Sequence ids start at 0, and the pieces in each sequence are contiguous from offset 0.
    """

    placements: DataFrame
    tokens: DataFrame
    window: int

    def pieces(self) -> DataFrame:
        """Return the placements joined with their token ``ids``."""
        joined = self.tokens.join(self.placements.hint("shuffle_hash"), "piece")
        return joined.select(*self.placements.columns, "ids")

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per ``sequence_id`` with its padded ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
        sorted_pieces = sort_array(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        )
        concatenated = aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        )
        padded = rpad(
            concatenated,
            self.window * ID_TYPE.itemsize,
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        )
        columns = [
            padded.alias("ids"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["length"].alias("lengths"),
        ]
        return self.pieces().groupBy("sequence_id").agg(*columns)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    max_depth: int = 4,
) -> PackingResult:
    """Tokenise each full text, append ``end_id``, and pack the result into sequences of at most ``window`` tokens.

    A document is split only if it exceeds the window. Piece lengths are rounded up into 256 bins, and only their
    histogram is collected to the driver, where packing patterns of up to ``max_depth`` pieces are planned. The pieces
    in each bin then fill that bin's slots in id order, so the result is independent of partitioning.

    A null or empty text is encoded as just ``end_id``. All rows are packed, including those with null or duplicate
    ids, and empty input produces no sequences.
    """
    if window < 1 or not 1 <= max_depth <= 4:
        raise ValueError("window must be at least 1, and max_depth from 1 to 4")
    encoder = Encoder(tokenizer_path, end_id)
    bin_width = math.ceil(window / N_BINS)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunks(batch["text"])
        ):
            ids, doc_offsets = encoder.encode(chunk["text"])
            n_pieces = -(-np.diff(doc_offsets) // window)
            rows, starts = offsets_to_parent_indices(
                lengths_to_offsets(n_pieces)
            ), window * concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(doc_offsets[rows] + starts, len(ids))
            columns = [
                chunk["doc_id"].take(rows),
                starts,
                np.diff(piece_offsets),
                np.diff(doc_offsets)[rows],
                to_binary(ids, piece_offsets),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    extra_columns = {"ids_crc32": crc32("ids"), "piece": monotonically_increasing_id()}
    pieces = settled(
        texts.mapInArrow(encode_and_split, _PIECE_SCHEMA).withColumns(extra_columns)
    )

    binned = pieces.drop("ids").withColumn(
        "size", least(ceil(col("length") / bin_width), lit(window // bin_width))
    )
    histogram = dict(binned.groupBy("size").count().collect())
    plan = plan_patterns(
        np.array([histogram.get(size, 0) for size in range(window // bin_width + 1)]),
        max_depth,
    )
    numbered = with_position(
        binned, ["size", "doc_id", "start", "ids_crc32", "piece"], "place"
    )
    assigned = numbered.withColumn(
        "sequence_id", _lookup_sequence_id(col("place"), plan)
    )
    cumulative_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("place"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = assigned.withColumn(
        "offset", F.sum("length").over(cumulative_window) - col("length")
    )
    placements = with_offsets.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "piece",
    )
    return PackingResult(placements, pieces.select("piece", "ids"), window)


def _lookup_sequence_id(position: Column, plan: dict[Pattern, int]) -> Column:
    """Return each piece's sequence id, given its position among all pieces sorted by size."""
    pattern_offsets = lengths_to_offsets(list(plan.values()))
    runs = sorted(
        (size, first_sequence_id, n_slots, count)
        for (pattern, count), first_sequence_id in zip(
            plan.items(), pattern_offsets[:-1], strict=True
        )
        for size, n_slots in Counter(pattern).items()
    )
    _, first_sequence_ids, n_slots, counts = np.array(runs, np.int64).reshape(-1, 4).T
    run_offsets = lengths_to_offsets(n_slots * counts)

    def lookup_batch(positions: pa.Array) -> pa.Array:
        run = np.searchsorted(run_offsets, positions.to_numpy(), "right") - 1
        return pa.array(
            first_sequence_ids[run]
            + (positions.to_numpy() - run_offsets[run]) // n_slots[run]
        )

    return arrow_udf(lookup_batch, "bigint")(position)
