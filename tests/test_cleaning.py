"""Decimal repair and strict REAL conversion: dirty values, failures and properties."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coursepulse.plans import cleaning
from coursepulse.schemas import AVG_COLUMNS, LOG_COLUMN_NAMES, RAW_LOG_SCHEMA
from coursepulse.sources.tables import read_logs


def one_value_table(spark, column, values):
    rows = [tuple(v if c == column else None for c in LOG_COLUMN_NAMES) for v in values]
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


GOOD = [("1,5", 1.5), ("1.5", 1.5), (" 1,5 ", 1.5), ("40", 40.0), ("-2,25", -2.25), ("0", 0.0), ("1e3", 1000.0)]
BAD_EVERYWHERE = [" ", "1.234,5", "1 234,5", "abc", "1.5f", "1e50", "1e-60", "--1", "1,5,0"]


@pytest.mark.parametrize("text,value", GOOD)
@pytest.mark.parametrize("column", ["s_all_avg", "s_course_viewed_avg"])
def test_good_values_convert(spark, column, text, value):
    out = cleaning.clean_logs(one_value_table(spark, column, [text])).select(column).first()[0]
    assert out == pytest.approx(value)


def test_null_stays_null(spark):
    df = cleaning.clean_logs(one_value_table(spark, "s_all_avg", [None]))
    assert list(df.select(*AVG_COLUMNS).collect()[0]) == [None] * 5


def test_empty_string_is_error_only_in_overall_mean(spark):
    with pytest.raises(PySparkException):
        cleaning.cast_overall_strict(one_value_table(spark, "s_all_avg", [""])).collect()
    out = cleaning.cast_actions_blank_to_null(one_value_table(spark, "s_q_attempt_viewed_avg", [""]))
    assert out.select("s_q_attempt_viewed_avg").first()[0] is None


@pytest.mark.parametrize("text", BAD_EVERYWHERE)
@pytest.mark.parametrize("column", ["s_all_avg", "s_a_submission_status_viewed_avg"])
def test_bad_values_fail_the_job(spark, column, text):
    with pytest.raises(PySparkException):
        cleaning.clean_logs(one_value_table(spark, column, ["1,0", text])).collect()


def test_failed_cleaning_stores_nothing(spark, tmp_path):
    target = str(tmp_path / "clean")
    with pytest.raises(PySparkException):
        cleaning.persist_clean(spark, one_value_table(spark, "s_all_avg", ["1,0", "abc"]), target)
    assert glob.glob(os.path.join(target, "*.parquet")) == []


def test_repair_changes_only_commas(spark):
    df = one_value_table(spark, "s_all_avg", [" 1,5 ", "A,b", None])
    assert [r[0] for r in cleaning.fix_comma_overall(df).select("s_all_avg").collect()] == [" 1.5 ", "A.b", None]


def test_cleaning_keeps_rows_and_columns(spark, tables_dir):
    logs = read_logs(spark, tables_dir)
    clean = cleaning.clean_logs(logs)
    assert clean.columns == LOG_COLUMN_NAMES
    assert clean.count() == logs.count()
    assert all(dict(clean.dtypes)[c] == "float" for c in AVG_COLUMNS)


def test_cleaning_twice_is_cleaning_once(spark, tables_dir):
    logs = read_logs(spark, tables_dir)
    once = cleaning.clean_logs(logs)
    twice = cleaning.clean_logs(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_fix_all_is_fix_one_then_many(spark, tables_dir):
    logs = read_logs(spark, tables_dir)
    one_pass = cleaning.fix_comma_every_mean(logs)
    two_steps = cleaning.fix_comma_actions(cleaning.fix_comma_overall(logs))
    assert one_pass.exceptAll(two_steps).count() == 0
    again = cleaning.fix_comma_every_mean(one_pass)
    assert again.exceptAll(one_pass).count() == 0


def test_persisted_table_reads_back_as_cleaned(spark, tables_dir, tmp_path):
    logs = read_logs(spark, tables_dir)
    stored = cleaning.persist_clean(spark, logs, str(tmp_path / "stored"))
    assert stored.schema == cleaning.clean_logs(logs).schema
    assert stored.exceptAll(cleaning.clean_logs(logs)).count() == 0


def _nulls_last(row):
    return tuple((v is None, v) for v in row)


def test_preview_is_first_rows_in_full_order(spark, tables_dir):
    clean = cleaning.clean_logs(read_logs(spark, tables_dir))
    got = [tuple(r) for r in cleaning.preview(clean, 10).collect()]
    everything = sorted((tuple(r) for r in clean.collect()), key=_nulls_last)
    assert got == everything[:10]


def test_sample_rows(spark, tables_dir):
    logs = read_logs(spark, tables_dir)
    first = [tuple(r) for r in cleaning.sample_rows(logs, 5, seed=3).collect()]
    again = [tuple(r) for r in cleaning.sample_rows(logs.repartition(5), 5, seed=3).collect()]
    assert len(first) == 5 and sorted(first, key=repr) == sorted(again, key=repr)
    assert cleaning.sample_rows(logs, 5, seed=3).exceptAll(logs).count() == 0
    small = logs.limit(3)
    assert cleaning.sample_rows(small, 5, seed=1).count() == 3


def test_sample_rows_are_spread(spark):
    df = spark.range(200).select(F.col("id").cast("int").alias("courseid"))
    seen = set()
    for seed in range(40):
        seen.update(r[0] for r in cleaning.sample_rows(df, 5, seed=seed).collect())
    assert len(seen) > 100


def test_every_row_is_equally_likely(spark, tmp_path):
    # Made up: one row beside nine that repeat each other.
    spark.createDataFrame([(1,)] + [(2,)] * 9, "courseid int").coalesce(1).write.parquet(str(tmp_path / "t"))
    rows = spark.read.parquet(str(tmp_path / "t"))
    drawn = [cleaning.sample_rows(rows, 1, seed=s, position=cleaning.FILE_POSITION).first()[0] for s in range(60)]
    assert 1 <= drawn.count(1) <= 14


def test_mean_fails_where_cleaning_fails(spark):
    values = {"s_all_avg": "1,5", "s_course_viewed_avg": "abc"}
    logs = spark.createDataFrame([tuple(values.get(c) for c in LOG_COLUMN_NAMES)], RAW_LOG_SCHEMA)
    with pytest.raises(Exception, match="cannot convert s_course_viewed_avg"):
        cleaning.overall_avg_activity(cleaning.clean_logs(logs)).collect()


def test_line_break_after_a_number_is_an_error(spark):
    logs = spark.createDataFrame([tuple({"s_all_avg": "1,5\n"}.get(c) for c in LOG_COLUMN_NAMES)], RAW_LOG_SCHEMA)
    with pytest.raises(Exception, match="cannot convert s_all_avg"):
        cleaning.clean_logs(logs).collect()
