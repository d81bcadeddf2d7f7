"""Tests for benchmark overlap detection, checked against a brute-force reference."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from fitloom.llm.decontamination import drop_contaminated, find_benchmark_overlap
from tests.llm.corpus import prose, table, words
from tests.support import assert_rows_equal, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"
PASSAGE = words(1, 30)
BENCHMARK = [
    (10, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE)),
    (9, " ".join(PASSAGE[5:18]).upper()),
    (2, "Qwerty!"),
    (3, "two wörds"),
    (4, "just four short words"),
    (5, None),
    (6, " ... "),
    (7, "la " * 14),
    (None, prose(2, 12)),
]
DOCUMENTS = [
    (1, f"{prose(3, 20)} {', '.join(PASSAGE[3:16]).title()}."),
    (2, " ".join(PASSAGE[:9])),
    (3, " ".join(PASSAGE[9:14])),
    (4, "QWERTY_two wörds, TWO WÖRDS just four short"),
    (5, f"{prose(4, 60_000)} {' '.join(PASSAGE[20:])}"),
    (6, "la " * 5000),
    (7, None),
    (8, ""),
    (9, prose(2, 11)),
    (9, prose(2, 11)),
    (None, "words: just four short words"),
]


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_overlaps(
    documents: list[tuple], benchmark: list[tuple]
) -> list[tuple]:
    ngram_index, results = defaultdict(set), []
    for item_id, text in benchmark:
        for start in range(max(1, len(split(text)) - 9) if split(text) else 0):
            ngram_index[tuple(split(text)[start : start + 10])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in documents:
        tokens, matched_positions, item_ids = split(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(tokens) - length + 1)
        ):
            if matched_ids := ngram_index.get(tuple(tokens[start : start + length])):
                matched_positions.update(range(start, start + length))
                item_ids |= matched_ids
        results.append(
            (
                doc_id,
                len(tokens),
                sorted(matched_positions),
                sorted(map(str, item_ids - {None})),
            )
        )
    return results


def search(spark, documents, benchmark, **options):
    overlap_df = find_benchmark_overlap(
        table(spark, documents), table(spark, benchmark, BENCHMARK_SCHEMA), **options
    )
    return overlap_df.select("doc.doc_id", "n_words", "hit_words", "item_ids")


@pytest.mark.parametrize("max_shard_bytes", [1 << 20, 150])
def test_edge_cases_match_reference_for_any_shard_size(spark, max_shard_bytes):
    assert_rows_equal(
        search(spark, DOCUMENTS, BENCHMARK, max_shard_bytes=max_shard_bytes),
        compute_expected_overlaps(DOCUMENTS, BENCHMARK),
    )


@pytest.mark.parametrize(
    ("documents", "benchmark"),
    [([], BENCHMARK), (DOCUMENTS, []), (DOCUMENTS[6:8], BENCHMARK)],
)
def test_handles_empty_tables_and_texts(spark, documents, benchmark):
    assert_rows_equal(
        search(spark, documents, benchmark),
        compute_expected_overlaps(documents, benchmark),
    )


def test_lower_containment_threshold_matches_item_with_one_word_substituted(spark):
    single_edit_rows = [
        (i, " ".join([*PASSAGE[:i], "other", *PASSAGE[i + 1 :]])) for i in range(30)
    ]
    double_edit_row = (
        30,
        " ".join("other" if i in (8, 20) else word for i, word in enumerate(PASSAGE)),
    )
    overlap_df = search(
        spark,
        [*single_edit_rows, double_edit_row],
        BENCHMARK[:1],
        window=100,
        min_containment=25 / 28,
    )
    assert [len(row[2]) for row in collect_sorted_rows(overlap_df)] == [30] * 30 + [0]


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = table(spark, DOCUMENTS)
    assert_rows_equal(
        drop_contaminated(docs_df, table(spark, BENCHMARK, BENCHMARK_SCHEMA)),
        docs_df.filter("doc_id IN (2, 3, 7, 8)").collect(),
    )
