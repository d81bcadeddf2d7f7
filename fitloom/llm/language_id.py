"""Compression-based language identification: text compresses best with a dictionary built from the same language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from fitloom.llm.frames import map_text_chunks, sample_texts

UNDETERMINED = "und"
SEGMENT_BYTES = 2048
COMPRESSION_LEVEL = 6

_RESULT_SCHEMA = "best string, lang string, score double, margin double"
_DICTIONARY_PADDING = bytes(
    32
)  # Without padding, short texts are stored uncompressed and all languages tie.
_LETTERS_ONLY = bytes(
    value if value > 127 or chr(value).isalpha() else ord(" ") for value in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """One Zstandard raw-content dictionary per language."""

    dictionaries: dict[str, bytes]


def fit_languages(
    docs: DataFrame,
    sample_bytes: int = 2 << 20,
    dictionary_bytes: int = 96 << 10,
    max_languages: int = 128,
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from the most frequent words in a sample of up to ``sample_bytes``.

    Rows with a null id, text or language are ignored, and duplicate rows count once. Empty input produces an empty
    model. Samples are collected to the driver, so more than ``max_languages`` languages raises ``ValueError``.
    """
    sample = sample_texts(
        docs,
        docs.select("doc_id", col("lang").alias("label")),
        sample_bytes,
        max_languages,
    )
    counts = defaultdict(Counter)
    for language, text in zip(
        sample["label"].to_pylist(), sample["text"].to_pylist(), strict=True
    ):
        counts[language].update(dict.fromkeys(_split_words(text), 1))
    return LanguageModel(
        {
            lang: _build_dictionary(words, dictionary_bytes)
            for lang, words in counts.items()
        }
    )


def identify_language(
    text: Column, model: LanguageModel, min_margin: float = 0.02
) -> Column:
    """Compress each full text with every language's dictionary and return a struct with these fields:

    - ``best``: the language with the smallest compressed size. Ties are broken by name.
    - ``margin``: the fraction of bytes saved relative to the second-best language.
    - ``lang``: ``best``, or ``und`` if the margin is below ``min_margin``.
    - ``score``: the normalized weight of ``best``, from 0 to 1. Each extra byte halves a language's weight.

    Case, digits and ASCII punctuation are ignored. If the text is null or has no letters, or the model is empty, the
    result is ``und`` with a score and margin of 0.
    """
    languages = sorted(model.dictionaries)
    compressors = []

    def classify_text(doc_text: str | None) -> tuple[str, str, float, float]:
        if not (languages and doc_text and any(map(str.isalpha, doc_text))):
            return UNDETERMINED, UNDETERMINED, 0.0, 0.0
        sizes = _compressed_sizes(
            b" %b " % b" ".join(_split_words(doc_text)), compressors
        )
        best = languages[sizes.index(min(sizes))]
        sorted_sizes = sorted(sizes)
        margin = 1 - sorted_sizes[0] / sorted_sizes[1] if len(languages) > 1 else 1.0
        score = 1 / sum(2.0 ** (sorted_sizes[0] - size) for size in sizes)
        return best, best if margin >= min_margin else UNDETERMINED, score, margin

    def classify_batch(texts: pa.Array) -> pa.Array:
        if not compressors:
            compressors.extend(
                _build_compressor(model.dictionaries[lang]) for lang in languages
            )
        columns = zip(*map(classify_text, texts.to_pylist()), strict=True)
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), ["best", "lang", "score", "margin"]
        )

    return map_text_chunks(make_valid_utf8(text), classify_batch, _RESULT_SCHEMA)


def _split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_LETTERS_ONLY).split()


def _build_dictionary(counts: Counter[bytes], size: int) -> bytes:
    """Build dictionary content with the most frequent words last, where back-references are cheapest."""
    return (
        b" " * 8
        + b" ".join(word for word, _ in reversed(counts.most_common(size)))
        + b" "
    )[-size:]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=SEGMENT_BYTES,
        dict_size=len(content),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _compressed_sizes(
    data: bytes, compressors: Iterable[zstandard.ZstdCompressor]
) -> list[int]:
    """Return the compressed size of ``data`` for each compressor.

    Segments are compressed independently so that long texts match against the dictionary, not their earlier content.
    """
    segments = [
        data[start : start + SEGMENT_BYTES] + _DICTIONARY_PADDING
        for start in range(0, len(data), SEGMENT_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, segments))) for compressor in compressors
    ]
