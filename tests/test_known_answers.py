"""Known answers on a nine-row table built by the test.

The rows cover NULL and unknown departments, two ids with one name, a
department without logs, a course taught by several departments, an invalid
and a NULL grade, a student with no ``s_all`` at all and an unmapped funding
code.  Row order is asserted where the report defines it.
"""

from __future__ import annotations

import pytest

from coursepulse.plans import activity, cleaning, departments, jobs, reports
from coursepulse.schemas import DEPARTMENT_SCHEMA, LOG_COLUMN_NAMES, RAW_LOG_SCHEMA

SHOWN = [
    "courseid", "userid", "num_week", "s_all", "s_all_avg", "s_course_viewed",
    "s_q_attempt_viewed", "namer_level", "depart", "name_osno",
]
ROWS = [
    (10, 1, 6, 10, "10,0", 4, 2, "5", 1, "1"),
    (10, 1, 7, 30, "20,0", 6, 4, "5", 1, "1"),
    (10, 2, 6, 50, "50.0", 8, 0, "2", 2, "2"),
    (20, 1, 6, 30, "30", 2, 2, "4", 2, "1"),
    (20, 3, 7, 20, "0,5", 1, 1, "5", 99, "2"),
    (30, 3, 7, 10, None, 3, 3, "5", 3, "2"),
    (40, 4, 6, 6, "1,5", 0, 0, "x", 98, "3"),
    (40, 4, 7, 4, "2", 0, 0, None, 99, "3"),
    (50, 5, 8, None, None, None, None, "3", None, None),
]


@pytest.fixture(scope="module")
def logs(spark):
    full = [tuple(dict(zip(SHOWN, r)).get(c) for c in LOG_COLUMN_NAMES) for r in ROWS]
    return spark.createDataFrame(full, RAW_LOG_SCHEMA)


@pytest.fixture(scope="module")
def depts(spark):
    return spark.createDataFrame([(1, "Alpha"), (2, "Beta"), (3, "Beta"), (4, "Unused")], DEPARTMENT_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_logs_with_department_drops_null_and_unknown(logs, depts):
    assert departments.logs_with_department(logs, depts).count() == 5


def test_overall_avg_ignores_nulls(logs):
    (value,) = rows(cleaning.overall_avg_activity(cleaning.clean_logs(logs)))[0]
    assert round(value, 6) == round(114 / 7, 6)


def test_department_count_includes_unknown_ids(logs):
    assert rows(departments.department_count(logs)) == [(5,)]


def test_courses_per_department_merges_names(logs, depts):
    assert sorted(rows(departments.courses_per_department(logs, depts))) == [("Alpha", 1), ("Beta", 3)]
    assert rows(departments.department_most_courses(logs, depts)) == [("Beta", 3)]


def test_shared_courses_counted_before_matching(logs, depts):
    assert sorted(rows(departments.shared_courses(logs, depts))) == [(10, "Alpha, Beta"), (20, "Beta")]
    assert rows(departments.shared_course_count(logs, depts)) == [(2,)]


def test_students_per_grade_in_grade_order(logs):
    assert rows(reports.students_per_grade(logs)) == [("2", 1), ("3", 1), ("4", 1), ("5", 2)]


def test_most_active_student_null_first(logs):
    assert rows(reports.most_active_student(logs)) == [(5, None)]


def test_most_active_student_total(logs):
    assert rows(reports.most_active_student_total(logs)) == [(1, 70)]


def test_weekly_avg_keeps_all_null_week(logs):
    assert rows(reports.weekly_avg_activity(logs)) == [(6, 24.0), (7, 16.0), (8, None)]


def test_top_department_by_grade_ties_by_name(logs, depts):
    assert rows(departments.department_most_excellent(logs, depts)) == [("Alpha", 1)]
    assert rows(departments.department_most_failing(logs, depts)) == [("Beta", 1)]


def test_peak_activity_by_funding_keeps_unmapped_codes(logs):
    result = rows(reports.peak_activity_by_funding(logs))
    assert len(result) == 7
    assert (None, 8, None, None, None) in result
    weeks = [r[1] for r in result]
    assert weeks == sorted(weeks, key=lambda w: (w is None, w))


def test_peak_week_funding_split(logs):
    result = rows(reports.peak_week_funding_split(logs))
    assert [(r[0], r[1], r[2]) for r in result] == [("бюджет", 6, 20.0), ("контракт", 6, 50.0), ("3", 6, 6.0)]


def test_activity_by_funding_week_decodes_after_grouping(spark):
    # Made-up rows: a raw '1' and a spelled-out label form two groups with one label.
    data = [(1, 1, 6, 10, "1"), (1, 2, 6, 20, "бюджет")]
    df = spark.createDataFrame(
        [tuple(dict(zip(["courseid", "userid", "num_week", "s_all", "name_osno"], r)).get(c) for c in LOG_COLUMN_NAMES)
         for r in data],
        RAW_LOG_SCHEMA,
    )
    result = sorted(rows(reports.activity_by_funding_week(df).select("funding_code", "name_osno", "avg_s_all")))
    assert result == [("1", "бюджет", 10.0), ("бюджет", "бюджет", 20.0)]


def test_empty_input_gives_no_rows(spark, depts):
    empty = spark.createDataFrame([], RAW_LOG_SCHEMA)
    assert rows(reports.most_active_student(empty)) == []
    assert rows(departments.department_most_courses(empty, depts)) == []
    assert rows(departments.department_most_excellent(empty, depts)) == []


def test_report_answers_every_task_in_full(spark, logs, depts, tmp_path):
    report = jobs.portal_lab_report(spark, logs, depts, str(tmp_path / "clean")).collect()
    answers = {}
    for r in sorted(report, key=lambda r: (r["task"], r["rank"] or 0, r["item"])):
        answers.setdefault(r["task"], []).append((r["rank"], r["item"], r["value"]))
    preview = answers.pop("1_cleaned_preview")
    assert [p[:2] for p in preview[:3]] == [(1, "10 | 1 | 6"), (2, "10 | 1 | 7"), (3, "10 | 2 | 6")]
    assert len(preview) == 9 and all(p[2].count(" | ") == len(LOG_COLUMN_NAMES) - 4 for p in preview)
    funding = answers.pop("9_peak_activity_by_funding")
    assert [f[0] for f in funding] == list(range(1, len(funding) + 1)) and funding[0][1].endswith("| 6")
    assert answers == {
        "2_department_count": [(None, "departments", "5")],
        "3_courses_per_department": [(1, "Beta", "3"), (2, "Alpha", "1")],
        "4_shared_courses": [(None, "10", "Alpha, Beta"), (None, "20", "Beta")],
        "5_students_per_grade": [(1, "2", "1"), (2, "3", "1"), (3, "4", "1"), (4, "5", "2")],
        "6_most_active_student": [(None, "5", "NULL")],
        "7_weekly_avg_activity": [(1, "6", "24.0"), (2, "7", "16.0"), (3, "8", "NULL")],
        "8_department_most_excellent": [(None, "Alpha", "1")],
        "8_department_most_failing": [(None, "Beta", "1")],
    }


def test_spikes_leave_out_only_exact_repeats(spark):
    """Rows that differ in one text, or in which of two texts is missing, all count."""
    def row(week, s_all, **others):
        values = {"courseid": 1, "userid": 1, "num_week": week, "s_all": s_all} | others
        return tuple(values.get(c) for c in LOG_COLUMN_NAMES)

    quiet = [row(1, 0), row(1, 0), row(1, 0, leveled="x"), row(1, 0, date_vatt="x"), row(1, 0, date_vatt="")]
    found = activity.activity_spikes(spark.createDataFrame([*quiet, row(2, 100), row(2, 100)], RAW_LOG_SCHEMA))
    assert rows(found) == [(1, 1, 2, 100, 20.0)]
