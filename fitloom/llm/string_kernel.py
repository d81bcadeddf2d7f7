"""Gap-weighted subsequence kernel for words (Lodhi et al., 2002).

Each word is padded with boundary markers and represented as a bag of three-character subsequences, weighted by a
factor of ``DECAY`` per skipped character. This makes it robust to inserted characters. The kernel is the squared
cosine similarity of two such bags; squaring suppresses the score of words that share only a few syllables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from fitloom.llm.texts import (
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    batch_by_size,
    concat_ranges,
    run_start_mask,
)

DECAY = 0.7
MAX_SKIPPED = 2

_FEATURE_BITS = 20
_CHARACTERS_PER_BATCH = 6000


class SubsequenceKernel:
    """Computes the kernel between input words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self.n_landmarks = len(landmarks)
        rows, features, weights = _subsequence_features(landmarks)
        order = np.argsort(features)
        self._edges = lengths_to_offsets(
            np.bincount(features, minlength=1 << _FEATURE_BITS)
        ).astype(np.int32)
        self._landmarks = rows[order]
        self._weights = weights[order]

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the words-by-landmarks kernel matrix in blocks of rows."""
        for batch in batch_by_size(
            np.fromiter(map(len, words), np.int64, len(words)) + 2,
            _CHARACTERS_PER_BATCH,
        ):
            rows, features, weights = _subsequence_features(words[batch])
            counts = self._edges[features + 1] - self._edges[features]
            rows, features, weights, counts = (
                values[counts > 0] for values in (rows, features, weights, counts)
            )
            postings = concat_ranges(self._edges[features], counts)
            n_cells = (batch.stop - batch.start) * self.n_landmarks
            cells = (
                np.repeat(rows * self.n_landmarks, counts) + self._landmarks[postings]
            )
            cosines = np.bincount(
                cells, np.repeat(weights, counts) * self._weights[postings], n_cells
            ).astype(np.float32)
            yield np.square(cosines).reshape(batch.stop - batch.start, self.n_landmarks)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the full words-by-landmarks kernel matrix."""
        return np.concatenate(
            [np.zeros((0, self.n_landmarks), np.float32), *self.blocks(words)]
        )

    def combine(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Return the sum of each word's kernel values, weighted by the landmark coefficients."""
        return np.concatenate(
            [
                np.zeros(0),
                *(
                    block @ coefficients.astype(np.float32)
                    for block in self.blocks(words)
                ),
            ]
        )


def _subsequence_features(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, feature hash and weight of each distinct subsequence, L2-normalized per word."""
    characters = np.frombuffer(
        "".join(f"^{word}$" for word in words).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    rows = offsets_to_parent_indices(
        lengths_to_offsets([len(word) + 2 for word in words])
    ).astype(np.uint64)
    keys = []
    for middle, last in combinations(range(1, MAX_SKIPPED + 3), 2):
        starts = np.flatnonzero(rows[:-last] == rows[last:])
        trigrams = (
            characters[starts] << 42
            | characters[starts + middle] << 21
            | characters[starts + last]
        )
        keys.append(
            (rows[starts] << _FEATURE_BITS | mix64(trigrams) >> 64 - _FEATURE_BITS) << 4
            | last - 2
        )
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    is_first = run_start_mask(keys >> 4)
    weights = np.bincount(np.cumsum(is_first) - 1, (DECAY ** np.arange(16))[keys & 15])
    rows = keys[is_first] >> _FEATURE_BITS + 4
    features = keys[is_first] >> 4 & (1 << _FEATURE_BITS) - 1
    return rows, features, weights / np.sqrt(np.bincount(rows, weights * weights))[rows]
