"""Tests for word-window and byte-level substring deduplication, checked against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import array, transform

from fitloom.llm import parcels, substring_dedup, suffix_dedup
from fitloom.llm.substring_dedup import remove_repeated_windows
from fitloom.llm.suffix_dedup import remove_repeated_bytes
from fitloom.llm.suffix_ranks import rank_prefixes
from tests.llm.corpus import prose, table
from tests.support import assert_rows_equal, collect_sorted_rows, with_settings


def find_flagged_spans(flags: list[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for flag, indices in groupby(range(len(flags)), flags.__getitem__)
        if flag
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


def remove_repeated_windows_reference(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        tokens = (text or "").encode().split()
        removed = [False] * len(tokens)
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                removed[start : start + window] = [True] * window
            seen.add(ngram)
        deduped_text = b" ".join(
            token
            for token, is_removed in zip(tokens, removed, strict=True)
            if not is_removed
        ).decode()
        results[doc_id, text] = (
            doc_id,
            len(tokens),
            sum(removed),
            find_flagged_spans(removed),
            deduped_text,
        )
    return [results[row] for row in rows]


def remove_repeated_bytes_reference(rows: list[tuple], length: int) -> list[tuple]:
    encoded_texts = {row: (row[1] or "").encode() for row in rows}
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts.values()
        for i in range(len(data) - length + 1)
    )
    results = []
    for row in rows:
        data, removed = encoded_texts[row], [False] * len(encoded_texts[row])
        for start in range(len(data) - length + 1):
            if counts[hash(data[start : start + length])] > 1:
                removed[start : start + length] = [True] * length
        deduped_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        results.append(
            (
                row[0],
                len(data),
                sum(removed),
                find_flagged_spans(removed),
                deduped_bytes,
            )
        )
    return results


def convert_spans_to_arrays(df):
    return df.withColumn(
        "spans", transform("spans", lambda span: array(span["start"], span["end"]))
    )


def make_edge_case_rows() -> list[tuple]:
    passage = prose(1, 120)
    long_text = prose(2, 70_000)
    return [
        (5, f"{prose(3, 30)} {passage} {prose(4, 9)}"),
        (-2, f"\t{passage}\r\n\x0b{prose(5, 40)}\x0c"),
        (7, f"{long_text} {passage} {long_text[:900]}"),
        (8, None),
        (9, ""),
        (10, " \n "),
        (11, "la " * 300),
        (12, "é 😀 " * 150),
        (13, "x" * 401),
        (14, "y" * 400),
        (15, prose(6, 100)),
        (15, prose(6, 100)),
        (15, prose(7, 100)),
        (None, prose(7, 100)),
        (None, prose(8, 100)),
        (None, None),
        (16, prose(9, 100)[:300]),
        (17, prose(9, 100)[300:]),
        (18, prose(9, 100)),
        *(
            (
                100 + i,
                f"{prose(100 + i, i % 7)} {passage[i % 50 :]} {prose(200 + i, i % 5)}",
            )
            for i in range(90)
        ),
    ]


@pytest.mark.parametrize("window", [20, 1])
def test_window_dedup_matches_reference_on_edge_cases(spark, window):
    deduped_df = remove_repeated_windows(table(spark, make_edge_case_rows()), window)
    assert_rows_equal(
        convert_spans_to_arrays(deduped_df),
        remove_repeated_windows_reference(make_edge_case_rows(), window),
    )


def test_byte_dedup_matches_reference_on_edge_cases(spark):
    deduped_df = remove_repeated_bytes(table(spark, make_edge_case_rows()))
    assert_rows_equal(
        convert_spans_to_arrays(deduped_df),
        remove_repeated_bytes_reference(make_edge_case_rows(), 400),
    )


def test_two_stage_shuffle_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 1)
    monkeypatch.setattr(parcels, "MAX_TASKS", 5)
    monkeypatch.setattr(substring_dedup, "TEXT_BYTES_PER_BUCKET", 5_000)
    docs_df = table(spark, make_edge_case_rows())
    assert_rows_equal(
        convert_spans_to_arrays(remove_repeated_windows(docs_df)),
        remove_repeated_windows_reference(make_edge_case_rows(), 20),
    )
    assert_rows_equal(
        convert_spans_to_arrays(remove_repeated_bytes(docs_df)),
        remove_repeated_bytes_reference(make_edge_case_rows(), 400),
    )


def test_packed_shuffle_bounds_fan_out_and_spreads_mappers_across_intermediate_buckets():
    shuffle = parcels.PackedShuffle({"id": np.int64}, 9_000_000)
    routing_keys = np.arange(300_000, dtype=np.uint64)
    buckets, reversed_key_buckets, shifted_key_buckets = (
        shuffle.pack({"id": keys}, keys)["bucket"]
        for keys in (routing_keys, routing_keys[::-1], routing_keys + 1)
    )
    assert len(buckets) == 3_000 and buckets == reversed_key_buckets
    assert set(buckets.to_pylist()).isdisjoint(shifted_key_buckets.to_pylist())


def test_byte_dedup_handles_nearly_periodic_texts_with_hot_keys_and_small_batches(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["ab", "a", "c"], [30, 2, 1], k=rng.randrange(150)))
        for _ in range(200)
    ]
    rows = list(enumerate(texts))
    monkeypatch.setattr(suffix_dedup, "MAX_CONTEXTS_PER_CORE", 3)
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual = collect_sorted_rows(
            convert_spans_to_arrays(remove_repeated_bytes(table(spark, rows), 60))
        )
    assert actual == [
        (*row[:3], list(map(list, row[3])), row[4])
        for row in remove_repeated_bytes_reference(rows, 60)
    ]
    assert 0.2 < sum(row[2] for row in actual) / sum(row[1] for row in actual) < 0.8


def test_prefix_ranks_follow_lexicographic_byte_order(spark):
    texts = [(prose(i % 4, 200) + "é" * 40 + prose(i, 30)).encode() for i in range(12)]
    ranks_df = rank_prefixes(
        table(spark, enumerate(texts), "stretch bigint, text binary"),
        100,
        spacing=8,
        n_tasks=5,
    )
    ranked = sorted(
        {
            (rank, texts[segment_id][pos : pos + 100])
            for segment_id, pos, rank in collect_sorted_rows(ranks_df)
        }
    )
    assert len(ranked) > 500 and len({rank for rank, _ in ranked}) == len(ranked)
    assert [prefix for _, prefix in ranked] == sorted({prefix for _, prefix in ranked})


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, operator):
    assert collect_sorted_rows(operator(table(spark, []))) == []
