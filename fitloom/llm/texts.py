"""Executor-side utilities for processing text batches as flat NumPy arrays of bytes and words.

Ragged data is stored as values plus offsets: segment ``i`` of an array is ``array[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20
MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_TEXT = 256
_BYTES_PER_ENTRY = 130


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table that maps each byte value to 1 if it matches ``pattern`` and to 0 otherwise."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(
    rb"[0-9A-Za-z\x80-\xFF]"
)  # All non-ASCII characters are treated as letters.


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def batch_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Batch whole texts into row slices of about ``limit`` bytes to bound the size of a task's temporary arrays."""
    return batch_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_TEXT, limit
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty strings."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def gather_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Gather short, possibly overlapping slices of ``data`` into an Arrow binary array."""
    lengths = ends - starts
    max_length = int(lengths.max(initial=1))
    padded = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, max_length)), max_length
    )[starts]
    return to_binary(
        padded[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the segments of a flat array to an Arrow binary array of their raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group and return sorted ``(groups, starts, ends)``.

    Positions must be between 0 and 2 ** 32 - 2.
    """
    group_offsets = groups.astype(np.int64) << 32
    starts = np.sort(group_offsets + starts)
    ends = np.sort(group_offsets + ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_start] >> 32,
        starts[is_start] & 0xFFFFFFFF,
        ends[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2 ** 64, of each window of ``symbols`` in constant time per hash."""
    base = 0x9E3779B97F4A7C15
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(base, len(symbols)), out=prefix_sums[1:])
    return (prefix_sums[starts + lengths] - prefix_sums[starts]) * _powers(
        pow(base, -1, 1 << 64), len(prefix_sums)
    )[starts]


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a text batch. ``codes`` indexes ``vocabulary``; ``edges`` holds per-text offsets."""

    codes: np.ndarray
    vocabulary: pa.Array
    edges: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, word_class: bytes = NOT_SPACE, lower: bool = False
    ) -> TokenizedTexts:
        """Tokenize texts into maximal runs of bytes in ``word_class``, lowercasing ASCII if ``lower`` is set."""
        data, offsets = text_bytes(texts)
        raw = data.tobytes().lower() if lower else data.tobytes()
        starts, ends = word_bounds(raw, offsets, word_class)
        bounds = np.append(np.column_stack([starts, ends]).ravel(), len(raw))
        words_and_separators = to_binary(np.frombuffer(raw, np.uint8), bounds)
        encoded = words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.edges)

    def hashes(self) -> np.ndarray:
        """Return two independent 64-bit hashes per word as an array of shape ``(2, n_words)``."""
        digests = b"".join(
            map(xxhash.xxh3_128_digest, self.vocabulary.to_numpy(zero_copy_only=False))
        )
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T.take(self.codes, axis=1)

    def windows(
        self, length: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each sliding window of ``length`` words.

        With ``keep_short``, a text with fewer words (but at least one) produces a single window.
        """
        counts = self.counts
        n_windows = np.maximum(counts - length + 1, (counts > 0) & keep_short)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(n_windows))
        return (
            text_indices,
            concat_ranges(self.edges[:-1], n_windows),
            np.minimum(counts, length)[text_indices],
        )


def word_bounds(
    raw: bytes, offsets: np.ndarray, word_class: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each maximal run of bytes in ``word_class``. Runs never cross text boundaries."""
    is_word_byte = np.frombuffer(raw.translate(word_class), bool)
    is_continuation = np.zeros(len(raw) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    return (
        np.flatnonzero(is_word_byte > is_continuation[:-1]),
        np.flatnonzero(is_word_byte > is_continuation[1:]) + 1,
    )


class WordCache:
    """Memory-bounded cache for the per-word results of an expensive batch function."""

    def __init__(self, compute: Callable[[list[bytes]], Sequence]):
        self._compute = compute
        self._known = {}
        self._n_bytes = 0

    def __call__(self, vocabulary: pa.Array) -> list:
        """Return the result for each of the distinct words in ``vocabulary``, computing only cache misses."""
        if self._n_bytes > MAX_CACHE_BYTES:
            self._known, self._n_bytes = {}, 0
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        cache = self._known
        if misses := [word for word in words if word not in cache]:
            cache.update(zip(misses, self._compute(misses), strict=True))
            self._n_bytes += sum(map(len, misses)) + _BYTES_PER_ENTRY * len(misses)
        return [cache[word] for word in words]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
