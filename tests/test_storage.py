"""Tests for output durability across failures and reruns, and for ingesting raw files into job input tables."""

from datetime import datetime
from math import nan
from types import SimpleNamespace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, length

from fitloom.errors import DataError
from fitloom.execution import get_parallelism, create_small_df
from fitloom.plans import imports, lists, points, scans
from fitloom.sources import csv_files, storage
from fitloom.sources.outputs import OutputFolder, read_table, write_table
from fitloom.sources.raw_files import scan_image_files
from fitloom.sources.versions import read_version, write_version
from tests.awkward_tables import DST_GAP_TIMESTAMP
from tests.support import assert_rows_equal, with_settings

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_table_round_trip_preserves_rows(spark, tmp_path, file_format):
    timestamp = datetime(2025, 3, 9, 12, 30, 0, 123456)
    rows = [
        (1, ' a, "b"\nc ', nan, timestamp),
        (None, "", None, None),
        (1, None, -0.1, timestamp),
    ]
    df = create_small_df(
        spark, rows, "folder int, text string, number double, time timestamp_ntz"
    )
    path = f"{tmp_path}/odd [name]"
    assert_rows_equal(write_table(df, path, file_format, ["folder"]), rows)
    assert_rows_equal(read_table(spark, path), rows)


def test_rerun_overwrites_table_and_failed_write_leaves_it_unchanged(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_table(
        write_table(spark.range(2), path).select((col("id") + 5).alias("id")), path
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        write_table(spark.range(9).filter(assert_true(col("id") < 8).isNull()), path)
    assert_rows_equal(spark.read.parquet(path), [(5,), (6,)])
    (backup_path,) = tmp_path.glob("_replaced/table-*")
    assert_rows_equal(spark.read.parquet(str(backup_path)), [(0,), (1,)])


def test_write_table_does_not_overwrite_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="no table"):
        write_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_write_version_does_not_overwrite_existing_version(spark, tmp_path):
    write_version(spark.range(1), str(tmp_path), 4)
    assert_rows_equal(write_version(spark.range(3), str(tmp_path), 4), [(0,)])
    assert read_version(spark, str(tmp_path), 3) is None


def test_default_output_paths_are_unique_and_under_shared_dir(spark):
    first_root, second_root = (OutputFolder(spark, None, "job").root for _ in range(2))
    assert first_root != second_root and first_root.startswith(
        spark.conf.get(storage.SHARED_DIR_SETTING)
    )


def test_cluster_requires_shared_dir_and_supports_dynamic_allocation():
    conf = {
        "spark.dynamicAllocation.enabled": "true",
        "spark.sql.shuffle.partitions": "4000",
    }
    mock_context = SimpleNamespace(
        master="yarn", defaultParallelism=2, getCheckpointDir=lambda: None
    )
    mock_spark = SimpleNamespace(conf=conf, sparkContext=mock_context)
    assert get_parallelism(mock_spark) == 4000
    with pytest.raises(RuntimeError, match=storage.SHARED_DIR_SETTING):
        storage.shared_dir(mock_spark)


def test_csv_readers(spark, tmp_path):
    files = {
        "a": 'n,text\n1,"x, ""y"""\n',
        "swapped": "text,n\nz,2\n",
        "matrix": "1,2.5\n3,4e0\n",
        "bad": "1,word\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(csv_files.read_csv_table(spark, f"{tmp_path}/a"), [(1, 'x, "y"')])
    assert_rows_equal(
        csv_files.read_csv_matrix(spark, f"{tmp_path}/matrix"), [([1, 2.5],), ([3, 4],)]
    )
    named_df = csv_files.read_csv_named(spark, f"{tmp_path}/matrix", ["a-b", "c"])
    assert named_df.dtypes == [("a-b", "int"), ("c", "double")]
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_files.read_csv_table(
            spark, [f"{tmp_path}/a", f"{tmp_path}/swapped"]
        ).collect()
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_files.read_csv_matrix(spark, f"{tmp_path}/bad").collect()
    with pytest.raises(DataError, match="1 names"):
        csv_files.read_csv_named(spark, f"{tmp_path}/matrix", ["only"])


@pytest.mark.parametrize(
    "line", ["3,", "4.2d,1", "1,0x1p3", "NaN,1", "1,1e999", "1", "1,2,3"]
)
def test_read_csv_matrix_rejects_malformed_rows(spark, tmp_path, line):
    (tmp_path / "matrix").write_text(f"1,2\n{line}\n")
    with pytest.raises(SPARK_EXCEPTIONS):
        csv_files.read_csv_matrix(spark, f"{tmp_path}/matrix").collect()


def test_csv_import_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = {
        "long.csv": [f"{i},{i}\r" for i in range(3000)],
        "sub dir/a+b%.csv": ["x", "", "y"],
    }
    for name, lines in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes("\n".join(lines).encode())
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = imports.import_csv_files(
            spark, f"{tmp_path}/raw", f"{tmp_path}/tables"
        )
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_rows_equal(lines_df.drop("line_id"), expected)
    report_df = points.point_csv_load(spark, f"{tmp_path}/tables", width=2)
    assert_rows_equal(
        report_df.select("file_name", "n_loaded"), zip(files, (3000, 0), strict=True)
    )


def test_empty_image_file_is_quarantined(spark, tmp_path):
    raw_dir = tmp_path / "raw 100%"
    tables_dir = f"{tmp_path}/tables"
    (raw_dir / "Patient_1").mkdir(parents=True)
    (raw_dir / "Patient_1/IC_2_thresh.png").touch()
    (raw_dir / "Patient_1_Labels.csv").write_text("IC,Label\n2,0\n")
    imported_df = imports.import_scan_files(spark, str(raw_dir), tables_dir).filter(
        col("modified_at") > DST_GAP_TIMESTAMP
    )
    assert_rows_equal(
        imported_df.select("folder", length("content")), [("", 13), ("Patient_1", 0)]
    )
    imports.import_csv_files(
        spark, str(raw_dir), tables_dir, table="label_lines", glob="*_Labels.csv"
    )
    assert scans.scan_dataset_build(spark, tables_dir, f"{tmp_path}/out").isEmpty()
    quarantine_df = read_table(spark, f"{tmp_path}/out/quarantine")
    assert_rows_equal(
        quarantine_df.drop("file_id"), [("Patient_1", "IC_2_thresh.png", "unreadable")]
    )
