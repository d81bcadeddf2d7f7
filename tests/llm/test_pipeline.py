"""End-to-end tests for the corpus pipeline on synthetic input."""

import numpy as np
import pytest

import corpus_pipeline
from fitloom.execution import create_small_df
from tests.llm.corpus import prose, table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, n_chars bigint"
# The insult and the password are synthetic test data.
CLEAN_ROWS = [
    *((i, prose(i, 80)) for i in range(100)),
    (100, None),
    (101, ""),
    (102, prose(102, 20_000)),
    (None, "no id"),
]
TOXIC_ROWS = [(200 + i, f"{prose(200 + i, 30)} blockhead") for i in range(20)]
DUPLICATE_ROWS = [CLEAN_ROWS[0], (300, prose(1, 80)), (301, f"{prose(2, 80)} changed")]
CONTAMINATED_ROWS = [(400, f"{prose(400, 50)} {prose(999, 12)}")]
WITH_SECRET, MASKED = (
    [(500, f"{prose(500, 20)} password={value} end")]
    for value in ("made-up-1", "[REDACTED]")
)


def add_char_counts(rows: list[tuple]) -> list[tuple]:
    return [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in rows
    ]


def write_corpus(spark, output_dir, rows: list[tuple]) -> str:
    table(spark, add_char_counts(rows), DOCUMENTS_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels = [(row[0], int(row in TOXIC_ROWS)) for row in rows]
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    benchmark_rows = [(1, prose(999, 40))] if rows else []
    create_small_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_pipeline_handles_empty_and_all_null_input(spark, tmp_path, rows):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, rows)
    ).count() == len(rows)
