"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of positional word shingles. A document span that contains a fraction
``t`` of a window's ``n`` shingles must contain one of any ``n - ceil(t n) + 1`` of them (Chaudhuri et al., 2006), so only
that many are joined. An initial scan counts corpus frequencies to pick the rarest. Each match gives a candidate
alignment, which is verified word by word if the document is long enough and the window falls within its bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from fitloom.llm.frames import map_text_chunks, settled, text_digest
from fitloom.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    chunks,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    batch_by_size,
    concat_ranges,
    rolling_hashes,
)
from fitloom.operators.matrices import sum_over_tasks, to_lists

MAX_SHARD_BYTES = 4 << 20
SHINGLE_WORDS = 3
CANDIDATES_PER_BATCH = 1 << 17

_OVERLAP_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_UNKNOWN, _PADDING = -1, -2


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    min_containment: float = 1.0,
    max_shard_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Search each document's ``text`` for windows of the benchmark items ``(item_id, text)``.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A window is ``window``
    consecutive words of an item, or the whole item if shorter. It matches when at least a ``min_containment`` fraction
    of its shingles appear at the expected offsets; a value of 1 requires a word-for-word match.

    Returns one row per input row: the original row as ``doc``, its ``n_words``, the sorted positions of matched words
    as ``hit_words``, and the distinct matching ``item_ids`` as sorted strings. Null and empty texts have no words, and
    long texts are not truncated. An item with a null id contributes to ``hit_words`` but not to ``item_ids``. An empty
    benchmark matches nothing, and empty input gives empty output.

    The benchmark is shipped to the executors to avoid shuffling the documents. If it exceeds ``max_shard_bytes``, it
    is split into shards, and matches from the additional shards are joined onto the result of the first.
    """
    if window < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window must be at least 1, and min_containment above 0 and at most 1"
        )
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .dropna(subset="text")
        .distinct()
    )
    n_shards = math.ceil(
        (items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1) / max_shard_bytes
    )
    texts = docs.select("text")
    digest = text_digest(col("text")).alias("digest")

    def search_shard(shard: int) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
        )
        index = _WindowIndex(shard_items.toArrow(), window, min_containment)
        index.choose_prefixes(
            sum_over_tasks(
                texts, index.count_shingles, len(index.shingles) + 1, "int64"
            )
        )
        return map_text_chunks(col("text"), index.search, _OVERLAP_SCHEMA).alias(
            "found"
        )

    overlap_df = docs.select(struct("*").alias("doc"), digest, search_shard(0)).select(
        "doc", "digest", "found.*"
    )
    if n_shards == 1:
        return overlap_df.drop("digest")
    extra_shard_dfs = (
        texts.select(digest, search_shard(shard)).select("digest", "found.*")
        for shard in range(1, n_shards)
    )
    hits_df = reduce(DataFrame.union, map(settled, extra_shard_dfs)).filter(
        F.size("hit_words") > 0
    )
    array_cols = ("hit_words", "item_ids")
    hits_by_digest = hits_df.groupBy("digest").agg(
        *(flatten(collect_set(name)).alias(f"more_{name}") for name in array_cols)
    )
    merged_cols = {
        name: array_sort(array_union(name, coalesce(f"more_{name}", name)))
        for name in array_cols
    }
    return (
        overlap_df.join(hits_by_digest, "digest", "left")
        .withColumns(merged_cols)
        .select("doc", "n_words", *array_cols)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the input rows, unchanged, for which :func:`find_benchmark_overlap` finds no match."""
    return (
        find_benchmark_overlap(docs, benchmark, **options)
        .filter(F.size("hit_words") == 0)
        .select("doc.*")
    )


class _WindowIndex:
    """Inverted index from shingles to the distinct windows of one benchmark shard, stored as rows of word ids."""

    def __init__(self, items: pa.Table, window: int, min_containment: float):
        tokens = TokenizedTexts.split(
            items["text"].combine_chunks(), ALPHANUMERIC, lower=True
        )
        rows, starts, lengths = tokens.windows(window, keep_short=True)
        columns = np.arange(max(SHINGLE_WORDS, lengths.max(initial=0)))
        padded = np.lib.stride_tricks.sliding_window_view(
            np.pad(tokens.codes, (0, len(columns))), len(columns)
        )[starts]
        padded[columns >= lengths[:, None]] = _PADDING
        self.windows, first_indices, window_ids = np.unique(
            padded, axis=0, return_index=True, return_inverse=True
        )
        self.vocabulary = tokens.vocabulary
        self.lengths = lengths[first_indices]
        self.n_shingles = np.maximum(self.lengths - SHINGLE_WORDS + 1, 1)
        self.n_required = (
            np.ceil(min_containment * self.n_shingles - 1e-9).astype(np.int64).clip(1)
        )

        self.item_ids = items["item_id"].drop_null().unique().sort()
        item_indices = (
            pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()[rows]
        )
        self.items = _PostingLists(
            window_ids[item_indices >= 0],
            len(self.windows),
            item_indices[item_indices >= 0],
        )

        _, shingle_starts, sizes = tokens.windows(
            min(SHINGLE_WORDS, window), keep_short=True
        )
        hashes = rolling_hashes(_hash_word_ids(tokens.codes), shingle_starts, sizes)
        self.shingles, self.shingle_numbers = np.unique(hashes, return_inverse=True)
        self.first_shingles = np.searchsorted(shingle_starts, starts[first_indices])
        self.shingle_sizes = np.unique(sizes)
        self.prefixes: _PostingLists | None = None

    def count_shingles(self, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Count each indexed shingle in a task's texts. One extra entry ensures the vector is never empty."""
        counts = np.zeros(len(self.shingles) + 1, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                counts += np.bincount(
                    self._match(batch["text"][chunk])[-1], minlength=len(counts)
                )
        return counts

    def choose_prefixes(self, counts: np.ndarray) -> None:
        """Index each window by just enough of its rarest shingles that any match must contain at least one."""
        window_ids = offsets_to_parent_indices(lengths_to_offsets(self.n_shingles))
        offsets = concat_ranges(np.zeros_like(self.n_shingles), self.n_shingles)
        shingle_ids = self.shingle_numbers[self.first_shingles[window_ids] + offsets]
        frequency_order = np.lexsort((shingle_ids, counts[shingle_ids], window_ids))
        prefix = frequency_order[
            offsets <= (self.n_shingles - self.n_required)[window_ids]
        ]
        self.prefixes = _PostingLists(
            shingle_ids[prefix], len(self.shingles), window_ids[prefix], offsets[prefix]
        )

    def search(self, texts: pa.Array) -> pa.Array:
        """Search the texts for indexed windows and return one ``_OVERLAP_SCHEMA`` struct per text."""
        tokens, word_ids, positions, shingle_ids = self._match(texts)
        is_hit = np.zeros(len(word_ids), bool)
        row_item_keys = [np.zeros(0, np.int64)]
        columns = np.arange(self.windows.shape[1])
        for matches, window_ids, offsets in self.prefixes.join(shingle_ids):
            rows, starts = (
                np.searchsorted(tokens.edges, positions[matches], "right") - 1,
                positions[matches] - offsets,
            )
            is_long_enough = tokens.counts[rows] >= self.lengths[window_ids]
            in_bounds = (starts >= tokens.edges[rows]) & (
                starts + self.lengths[window_ids] <= tokens.edges[rows + 1]
            )
            rows, starts, window_ids = (
                values[is_long_enough & in_bounds]
                for values in (rows, starts, window_ids)
            )

            word_positions = starts[:, None] + columns
            expected = self.windows[window_ids]
            is_word_match = (word_ids.take(word_positions, mode="clip") == expected) | (
                expected == _PADDING
            )
            is_shingle_match = np.lib.stride_tricks.sliding_window_view(
                is_word_match, SHINGLE_WORDS, axis=1
            ).all(axis=2)
            is_shingle_match &= (
                columns[: is_shingle_match.shape[1]] < self.n_shingles[window_ids, None]
            )
            is_window_match = (
                is_shingle_match.sum(axis=1) >= self.n_required[window_ids]
            )

            is_hit[
                word_positions[is_window_match[:, None] & (expected != _PADDING)]
            ] = True
            row_window_keys = np.unique(
                rows[is_window_match] << 32 | window_ids[is_window_match]
            )
            for key_indices, item_indices in self.items.join(
                row_window_keys & 0xFFFFFFFF
            ):
                row_item_keys.append(
                    np.unique(row_window_keys[key_indices] >> 32 << 32 | item_indices)
                )

        hits = np.flatnonzero(is_hit)
        row_item_keys = np.unique(np.concatenate(row_item_keys))
        n_hits = np.diff(np.searchsorted(hits, tokens.edges))
        hit_words = to_lists(
            (hits - np.repeat(tokens.edges[:-1], n_hits)).astype(np.int32), n_hits
        )
        item_ids = to_lists(
            self.item_ids.take(row_item_keys & 0xFFFFFFFF),
            np.bincount(row_item_keys >> 32, minlength=len(texts)),
        )
        return pa.StructArray.from_arrays(
            [tokens.counts, hit_words, item_ids], ["n_words", "hit_words", "item_ids"]
        )

    def _match(
        self, texts: pa.Array
    ) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokens, their ids in the benchmark vocabulary, and the position and id of each matched shingle."""
        tokens = TokenizedTexts.split(texts, ALPHANUMERIC, lower=True)
        word_ids = (
            pc.index_in(tokens.vocabulary, self.vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()[tokens.codes]
        )
        word_hashes = _hash_word_ids(word_ids)
        unknown_cumsum = lengths_to_offsets(word_ids == _UNKNOWN)
        positions = [np.zeros(0, np.int64)]
        shingle_ids = [np.zeros(0, np.int64)]
        for size in self.shingle_sizes:
            starts = tokens.windows(size)[1]
            starts = starts[unknown_cumsum[starts + size] == unknown_cumsum[starts]]
            matched_ids = pc.index_in(
                rolling_hashes(word_hashes, starts, size), pa.array(self.shingles)
            )
            positions.append(
                starts[matched_ids.is_valid().to_numpy(zero_copy_only=False)]
            )
            shingle_ids.append(matched_ids.drop_null().to_numpy())
        return tokens, word_ids, np.concatenate(positions), np.concatenate(shingle_ids)


class _PostingLists:
    """Columnar posting lists indexed by integer keys from 0 to ``n_keys - 1``."""

    def __init__(self, keys: np.ndarray, n_keys: int, *columns: np.ndarray):
        order = np.argsort(keys)
        self.edges = lengths_to_offsets(np.bincount(keys, minlength=n_keys))
        self.columns = [c[order] for c in columns]

    def join(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the index into ``keys`` and the column values of each matching posting, in batches of bounded size."""
        counts = self.edges[keys + 1] - self.edges[keys]
        for batch in batch_by_size(counts, CANDIDATES_PER_BATCH):
            rows = concat_ranges(self.edges[keys[batch]], counts[batch])
            yield batch.start + offsets_to_parent_indices(
                lengths_to_offsets(counts[batch])
            ), *(column[rows] for column in self.columns)


def _hash_word_ids(word_ids: np.ndarray) -> np.ndarray:
    return mix64((word_ids - _PADDING).astype(np.uint64))
