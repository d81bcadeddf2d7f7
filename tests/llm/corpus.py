"""Helpers that build small synthetic corpora for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from fitloom.execution import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "id variant digest doc found node root spans size label start length ids piece score load".split()
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def words(seed: int, n: int) -> list[str]:
    """Generate n pseudo-words, varied enough that long n-grams do not repeat by chance."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def prose(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def table(spark, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    df = create_small_df(spark, rows, schema)
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.repartition(3, xxhash64(df.columns[0])).withColumns(extra_columns)


def read_parquet_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            data_dir / f"{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]
