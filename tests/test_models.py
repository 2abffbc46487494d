"""Models and approximate aggregates: held-out accuracy and error bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from coursepulse.plans import approx, departments, reports
from coursepulse.sources.tables import read_departments, read_logs


@pytest.fixture(scope="module")
def logs(spark, tables_dir):
    return read_logs(spark, tables_dir)


def _within(exact, approximate, key, exact_col, approx_col, bound=0.02):
    e = {tuple(r[k] for k in key): r[exact_col] for r in exact.collect()}
    a = {tuple(r[k] for k in key): r[approx_col] for r in approximate.collect()}
    assert set(e) == set(a)
    for k, v in e.items():
        assert abs(a[k] - v) <= bound * v


def test_approx_students_per_grade(logs):
    _within(reports.students_per_grade(logs), approx.approx_students_per_grade(logs), ["namer_level"],
            "student_count", "approx_student_count")


def test_approx_courses_per_department(spark, tables_dir, logs):
    depts = read_departments(spark, tables_dir)
    _within(departments.courses_per_department(logs, depts), approx.approx_courses_per_department(logs, depts),
            ["name"], "course_count", "approx_course_count")


def test_approx_students_per_week(logs):
    exact = logs.where("num_week IS NOT NULL").groupBy("num_week").agg(F.count_distinct("userid").alias("n"))
    _within(exact, approx.approx_students_per_week(logs), ["num_week"], "n", "approx_students")


def test_approx_quantiles_rank_bounds(logs):
    values = {}
    for r in logs.where("num_week IS NOT NULL AND s_all IS NOT NULL").select("num_week", "s_all").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["num_week"]: r for r in approx.approx_weekly_s_all_quantiles(logs).collect()}
    assert set(got) == set(values)
    for week, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[week]["n_values"] == n
        for q, col in ((0.5, "p50_s_all"), (0.9, "p90_s_all")):
            v = got[week][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_approx_counts_on_odd_rows(spark, odd_dir):
    odd_logs, odd_depts = read_logs(spark, odd_dir), read_departments(spark, odd_dir)
    _within(reports.students_per_grade(odd_logs), approx.approx_students_per_grade(odd_logs), ["namer_level"],
            "student_count", "approx_student_count")
    _within(departments.courses_per_department(odd_logs, odd_depts),
            approx.approx_courses_per_department(odd_logs, odd_depts), ["name"], "course_count", "approx_course_count")
    exact = odd_logs.where("num_week IS NOT NULL").groupBy("num_week").agg(F.count_distinct("userid").alias("n"))
    _within(exact, approx.approx_students_per_week(odd_logs), ["num_week"], "n", "approx_students")
