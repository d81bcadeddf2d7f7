"""Fixtures for the on-disk corpus used as job input."""

from pathlib import Path

import pytest

from tests.llm.corpus import read_parquet_rows


@pytest.fixture(scope="session")
def corpus_dir(given_tables) -> Path:
    return given_tables / "sf0.01"


@pytest.fixture(scope="session")
def stored_documents(corpus_dir) -> list[tuple]:
    return read_parquet_rows(corpus_dir, "documents", "doc_id", "text")
