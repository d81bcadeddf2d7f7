"""Deduplicate word sequences using Rabin-Karp hashes of every sliding window in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitloom.llm.frames import DOC_KEY_COLUMNS, estimate_num_tasks, with_doc_key
from fitloom.llm.repeats import SPANS_TYPE, find_repeated_spans
from fitloom.llm.texts import TokenizedTexts, chunks, rolling_hashes

TEXT_BYTES_PER_BUCKET = 12 << 20

_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
)


def remove_repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace. Occurrences are ordered by document id, then by start position. Duplicates
    are detected on the original input, so the first occurrence of a passage is always kept.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the merged removed ``spans`` as word offsets
    (end exclusive), and the remaining ``text`` joined by single spaces. Null or empty text has no words, and long
    texts are not truncated. Null ids sort last. Rows with the same id and text are treated as one document and get
    the same result; different texts with the same id are ordered by hash. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("window must be at least 1")

    def fingerprint_windows(texts: pa.Array) -> tuple[np.ndarray, ...]:
        words = TokenizedTexts.split(texts)
        rows, starts, _ = words.windows(window)
        return (
            rows,
            starts - words.edges[rows],
            *(
                rolling_hashes(word_hashes, starts, window)
                for word_hashes in words.hashes()
            ),
        )

    keyed_df = with_doc_key(docs)
    n_buckets = estimate_num_tasks(keyed_df, TEXT_BYTES_PER_BUCKET)
    spans_df = find_repeated_spans(
        keyed_df, fingerprint_windows, n_buckets, reach=(0, window), spare_first=True
    )
    joined_df = keyed_df.join(spans_df.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left")
    return joined_df.selectExpr(
        "bigint(doc_id) AS doc_id", "binary(text) AS text", "spans"
    ).mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (batch[rows] for batch in batches for rows in chunks(batch["text"])):
        spans = chunk["spans"].fill_null([])
        n_words = []
        n_removed = []
        deduped_texts = []
        for text, doc_spans in zip(
            chunk["text"].fill_null(b"").to_pylist(), spans.to_pylist(), strict=True
        ):
            words = text.split()
            remaining_words = []
            position = 0
            for span in doc_spans:
                remaining_words += words[position : span["start"]]
                position = span["end"]
            remaining_words += words[position:]
            n_words.append(len(words))
            n_removed.append(len(words) - len(remaining_words))
            deduped_texts.append(b" ".join(remaining_words))
        columns = [
            chunk["doc_id"],
            n_words,
            n_removed,
            spans,
            pa.array(deduped_texts, pa.binary()).view(pa.string()),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_words", "n_removed", "spans", "text"]
        )
