"""Strict loads of CSV files whose quoted fields hold line breaks, and their publication."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from pyspark.errors import PySparkException

from coursepulse.plans import loading
from coursepulse.schemas import LOG_COLUMN_NAMES
from coursepulse.sources.tables import read_department_lines, read_log_lines

ODD_TEXTS = [None, "", " ", " a ", 'a"b', '"', ",", "\n", "a\nb", "a\r\nb", "\r", "x\r", "\\", '\\"', "\t", "é;\nz", 'a,\n"q",b\n', "\n\n\n"]


@pytest.fixture
def small_splits(spark):
    """Blocks of some hundred bytes, so that many records lie across two of them."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "600")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_windows_line_ends_and_blank_lines(spark, tmp_path):
    (tmp_path / "d.csv").write_bytes('id,name\r\n1,"A\r\nB"\r\n\r\n 2 ,\r\n3,""'.encode())
    rows = loading.load_departments_csv(spark, str(tmp_path / "d.csv")).collect()
    assert sorted(map(tuple, rows)) == [(1, "A\r\nB"), (2, None), (3, "")]


@pytest.mark.parametrize("bad", ['2,"never closed\n3,C', "2,B,\n", "x,B", ",B", "1,again", '2,"' + "b\n" * 200 + '"', '2,"b"c'])
def test_a_bad_record_fails_the_load(spark, tmp_path, bad):
    (tmp_path / "d.csv").write_text(f'id,name\n1,"A\nA"\n{bad}')
    with pytest.raises(PySparkException):
        loading.load_departments_csv(spark, str(tmp_path / "d.csv"))


def _files_of(lines, folder):
    """Write each export of a table of lines as the file it came from."""
    files = {}
    for r in lines.collect():
        files.setdefault(r["file_name"].replace("/", "_"), {})[r["line_no"]] = r["line"]
    folder.mkdir()
    for name, found in files.items():
        (folder / name).write_text("\n".join(found.get(i, "") for i in range(1, max(found) + 1)), encoding="utf-8")
    return str(folder)


def test_given_exports_with_bad_lines_are_refused(spark, tables_dir, tmp_path):
    logs = _files_of(read_log_lines(spark, tables_dir), tmp_path / "logs")
    departments = _files_of(read_department_lines(spark, tables_dir), tmp_path / "departments")
    with pytest.raises(PySparkException, match="bad export line"):
        loading.load_logs_csv(spark, logs)
    with pytest.raises(PySparkException, match="department"):
        loading.load_departments_csv(spark, departments)
    with pytest.raises(PySparkException):
        loading.load_portal_exports(spark, logs, departments, str(tmp_path / "load"))
    assert sorted(os.listdir(tmp_path)) == ["departments", "logs"]


def _portal_files(tmp_path, departments="1,A\n2,B\n"):
    (tmp_path / "logs.csv").write_text(",".join(LOG_COLUMN_NAMES) + "\n" + ("7" + "," * 21 + "\n") * 3)
    (tmp_path / "departments.csv").write_text("id,name\n" + departments)
    return str(tmp_path / "logs.csv"), str(tmp_path / "departments.csv")
