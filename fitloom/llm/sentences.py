"""Split texts into sentences of normalized words, reversing common word obfuscations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.texts import (
    ALPHANUMERIC,
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    text_bytes,
    to_binary,
)

MAX_SENTENCE_WORDS = 32
MAX_WORD_LETTERS = 48

_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class TokenizedSentences:
    """The dictionary-encoded distinct words of each sentence, and the row index of its source text."""

    codes: np.ndarray
    vocabulary: pa.Array
    edges: np.ndarray
    rows: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedSentences:
        """Split texts into sentences ending at ``.``, ``?`` or ``!``, or after ``MAX_SENTENCE_WORDS`` words."""
        tokens = TokenizedTexts.split(_join_spaced_letters(texts), lower=True)
        token_strings = tokens.vocabulary.cast(pa.string())
        data, offsets = text_bytes(token_strings)
        is_last = np.isin(data[offsets[1:] - 1], list(b".!?"))[tokens.codes]
        is_first = np.roll(is_last, 1) | run_start_mask(
            offsets_to_parent_indices(tokens.edges)
        )
        positions = np.arange(len(is_last))
        is_first = (
            positions - np.maximum.accumulate(positions * is_first)
        ) % MAX_SENTENCE_WORDS == 0

        words, word_offsets = _extract_words(token_strings)
        counts = np.diff(word_offsets)[tokens.codes]
        codes = words.indices.to_numpy()[
            concat_ranges(word_offsets[tokens.codes], counts)
        ]
        pairs = np.sort(np.repeat(np.cumsum(is_first) - 1, counts) << 32 | codes)
        pairs = pairs[run_start_mask(pairs)]
        sentence_starts = np.flatnonzero(run_start_mask(pairs >> 32))
        rows = offsets_to_parent_indices(tokens.edges)[is_first][
            pairs[sentence_starts] >> 32
        ]
        return cls(
            pairs & 0xFFFFFFFF,
            words.dictionary,
            np.append(sentence_starts, len(pairs)),
            rows,
        )

    def largest(self, word_values: np.ndarray) -> np.ndarray:
        """Return the maximum word value in each sentence, given one value per vocabulary word."""
        return np.maximum.reduceat(word_values[self.codes], self.edges[:-1])

    def count(
        self, is_flagged: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flagged and total word counts for each text, counting each word once per sentence."""
        n_flagged = np.add.reduceat(
            is_flagged[self.codes], self.edges[:-1], dtype=np.int32
        )
        return np.bincount(self.rows, n_flagged, n_texts), np.bincount(
            self.rows, np.diff(self.edges), n_texts
        )


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    """Replace spaces between single characters with hyphens, so a spaced-out word becomes one token."""
    data, offsets = text_bytes(texts)
    is_alnum = np.pad(np.frombuffer(data.tobytes().translate(ALPHANUMERIC), bool), 1)
    is_alnum_pair = is_alnum[:-1] & is_alnum[1:]
    is_alnum_pair[offsets] = False
    is_isolated = is_alnum[1:-1] & ~is_alnum_pair[:-1] & ~is_alnum_pair[1:]
    joined = data.copy()
    joined[1:-1][is_isolated[:-2] & is_isolated[2:] & (data[1:-1] == ord(" "))] = ord(
        "-"
    )
    return to_binary(joined, offsets)


def _extract_words(tokens: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return words and per-token offsets. A token yields its alphanumeric runs and, if several, their concatenation."""
    normalized = pc.utf8_lower(pc.ascii_trim(tokens, ".,;:!?\"'()"))
    is_plain = pc.and_(
        pc.utf8_is_alnum(normalized),
        pc.less_equal(pc.binary_length(normalized), MAX_WORD_LETTERS),
    )
    is_plain = is_plain.to_numpy(zero_copy_only=False)
    plain_indices = np.flatnonzero(is_plain)
    split_indices = np.flatnonzero(~is_plain)
    separated = pc.replace_substring_regex(
        normalized.take(split_indices), _NON_ALPHANUMERIC_PATTERN, " "
    )
    variants = pc.binary_join_element_wise(
        separated, pc.replace_substring(separated, " ", ""), " "
    )
    word_lists = pc.split_pattern(
        pc.replace_substring_regex(variants, rf"([^ ]{{{MAX_WORD_LETTERS}}})", r"\1 "),
        " ",
    )
    words = pa.concat_arrays([normalized.take(plain_indices), word_lists.flatten()])
    token_indices = np.concatenate(
        [plain_indices, split_indices[word_lists.value_parent_indices().to_numpy()]]
    )
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    non_empty = non_empty[np.argsort(token_indices[non_empty], kind="stable")]
    return words.take(non_empty).dictionary_encode(), lengths_to_offsets(
        np.bincount(token_indices[non_empty], minlength=len(tokens))
    )
