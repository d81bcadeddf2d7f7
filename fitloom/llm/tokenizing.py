"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fitloom.llm.texts import (
    WordCache,
    TokenizedTexts,
    lengths_to_offsets,
    gather_byte_slices,
    text_bytes,
)

ID_TYPE = np.dtype("<u4")

_PUNCTUATION = "!#$%&*,.:;?"
# Latin and Cyrillic letters, excluding the dotted capital I, whose lowercase form ends in a combining mark.
_PLAIN_STEM = re.compile("[A-Za-zÀ-ÖØ-öø-įı-žА-я]+")
_PLAIN_WORD = f"^{_PLAIN_STEM.pattern}[{_PUNCTUATION}]{{0,8}}$"
_PROBE_TEXT = " A  word's\tEnd,\r\n12 \x0b\u0130s\x0c \u0301\u039f\u03a3 \u03a3 .. Word. \u00c9t\u00e9?! x#$%&* Yes:; "

EncodedBatch = tuple[np.ndarray, np.ndarray]


class Encoder:
    """Encodes full texts on executors. The tokenizer file is read once, on the driver.

    Some tokenizers ignore whitespace and case, and never merge a word with its trailing punctuation. If a probe
    confirms this, each task encodes every distinct word only once, producing the same ids several times faster.
    """

    def __init__(self, tokenizer_path: str, eos_token_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(_encode_full_texts, tokenizer)
        self._end_id = eos_token_id
        if tokenizer.pre_tokenizer is not None:
            encode_cached = partial(
                _encode_by_word,
                WordCache(
                    partial(
                        _encode_words, tokenizer, _build_normalization_table(tokenizer)
                    )
                ),
            )
            probe = pa.array(
                [
                    _PROBE_TEXT,
                    *(
                        token.content
                        for token in tokenizer.get_added_tokens_decoder().values()
                    ),
                ]
            )
            if np.array_equal(encode_cached(probe)[0], self._encode(probe)[0]):
                self._encode = encode_cached

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return flat token ids and offsets, appending the EOS token to each text. Nulls are treated as empty."""
        token_ids, offsets = self._encode(texts)
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBatch:
    ids_per_text = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE), lengths_to_offsets(
        list(map(len, ids_per_text))
    )


def _encode_by_word(
    look_up: Callable[[pa.Array], list[bytes]], texts: pa.Array
) -> EncodedBatch:
    words = TokenizedTexts.split(texts)
    vocabulary = words.vocabulary.cast(pa.string())
    is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD)
    stems = pc.if_else(
        is_plain, pc.ascii_lower(pc.ascii_rtrim(vocabulary, _PUNCTUATION)), vocabulary
    )
    data, offsets = text_bytes(vocabulary)
    punctuation = gather_byte_slices(
        data, offsets[:-1] + pc.binary_length(stems).to_numpy(), offsets[1:]
    ).cast(pa.string())
    parts = [column.dictionary_encode() for column in (stems, punctuation)]
    packed_ids = [
        pa.array(look_up(part.dictionary), pa.binary()).take(part.indices)
        for part in parts
    ]
    data, offsets = text_bytes(
        pc.binary_join_element_wise(*packed_ids, b"").take(words.codes)
    )
    return data.view(ID_TYPE), offsets[words.edges] // ID_TYPE.itemsize


def _encode_words(
    tokenizer: Tokenizer, spellings: dict[int, str], words: list[str]
) -> list[bytes]:
    """Encode each word as packed token ids.

    Words matching ``_PLAIN_STEM`` are normalized with the ``spellings`` table and passed directly to the tokenizer's
    model, bypassing its much more expensive preprocessing steps.
    """
    tokenize = tokenizer.model.tokenize
    ids_per_word = (
        (
            [token.id for token in tokenize(word.translate(spellings))]
            if _PLAIN_STEM.fullmatch(word)
            else tokenizer.encode(word, add_special_tokens=False).ids
        )
        for word in words
    )
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in ids_per_word]


def _build_normalization_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter matched by ``_PLAIN_STEM`` to its form after normalization and pre-tokenization."""
    letters = {
        codepoint: chr(codepoint)
        for codepoint in range(0x500)
        if _PLAIN_STEM.fullmatch(chr(codepoint))
    }
    if (normalizer := tokenizer.normalizer) is not None:
        letters = {
            codepoint: normalizer.normalize_str(letter)
            for codepoint, letter in letters.items()
        }
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {
        codepoint: "".join(part for part, _ in pre_tokenize(letter))
        for codepoint, letter in letters.items()
    }
