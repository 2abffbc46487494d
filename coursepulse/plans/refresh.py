"""The semester report over stored tables that new exports are merged into.

The merged logs, the merged departments and what could not be merged are
published together, so a report never mixes the logs of one refresh with the
departments of another.  The answers are computed from the published tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.plans import departments, loading, reports
from coursepulse.schemas import ACTION_AVG_COLUMNS, AVG_COLUMNS, LOG_COLUMN_NAMES
from coursepulse.session import new_work_path
from coursepulse.sources.published import publish, read_published
from coursepulse.sources.sinks import store
from coursepulse.sources.tables import read_department_lines, read_log_lines, read_logs

# Task, answer, how to find it, and the columns that give each row's item, detail and value.
_ANSWERS = [
    (2, "department_count", lambda logs, _: departments.department_count(logs), None, None, "department_count"),
    (3, "courses_per_department", departments.courses_per_department, "name", None, "course_count"),
    (4, "shared_courses", departments.shared_courses, "courseid", "departments", None),
    (5, "students_per_grade", lambda logs, _: reports.students_per_grade(logs), "namer_level", None, "student_count"),
    (6, "most_active_student", lambda logs, _: reports.most_active_student(logs), "userid", None, "max_s_all"),
    (7, "weekly_avg_activity", lambda logs, _: reports.weekly_avg_activity(logs), "num_week", None, "avg_s_all"),
    (8, "department_most_excellent", departments.department_most_excellent, "name", None, "student_count"),
    (8, "department_most_failing", departments.department_most_failing, "name", None, "student_count"),
    (9, "peak_activity_by_funding", lambda logs, _: reports.peak_activity_by_funding(logs), "name_osno", "week_number", "avg_s_all"),
]


def semester_answers(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """All rows of the report's answers as ``(task, answer, item, detail, value)``."""

    def part(column: str | None, kind: str, name: str) -> Column:
        return (F.lit(None) if column is None else F.col(column)).cast(kind).alias(name)

    return reduce(DataFrame.unionAll, (
        find(logs, depts).select(
            F.lit(task).alias("task"), F.lit(answer).alias("answer"),
            part(item, "string", "item"), part(detail, "string", "detail"), part(value, "double", "value"),
        )
        for task, answer, find, item, detail, value in _ANSWERS
    ))


def refresh_semester_report(
    spark: SparkSession, logs: DataFrame, log_lines: DataFrame, department_lines: DataFrame, path: str | None = None
) -> DataFrame:
    """Merge the exports into the logs and departments, publish both below ``path``, and answer from them.

    A line replaces what is loaded for its course, student and week.  Candidates
    without a full key or with a mean that is no number go to the published
    table ``quarantine``, bad department lines to ``skipped_departments``.
    """
    target = path or new_work_path(spark, "semester")
    candidates = store(loading.flag_candidates(logs, log_lines), "merge_candidates")
    merged, quarantine = loading.replace_exported_keys(candidates.df)
    current, skipped = loading.latest_departments(department_lines)
    tables = {"user_logs": merged, "departments": current, "quarantine": quarantine, "skipped_departments": skipped}
    publish(tables, target, replace=True)
    candidates.drop()
    return semester_answers(read_published(spark, target, "user_logs"), read_published(spark, target, "departments"))


def semester_report_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    return refresh_semester_report(
        spark, read_logs(spark, root), read_log_lines(spark, root), read_department_lines(spark, root)
    )


_COLUMNS_SQL = ", ".join(LOG_COLUMN_NAMES)
_REAL_SQL = {c: f"TRY_CAST(trim(replace({c}, ',', '.'), ' ') AS FLOAT)" for c in AVG_COLUMNS}
_TYPED_SQL = ", ".join(f"{_REAL_SQL[c]} AS {c}" if c in AVG_COLUMNS else c for c in LOG_COLUMN_NAMES)
_NUMBERS_SQL = " AND ".join(
    f"({c} IS NULL OR {c + " = ''" if c in ACTION_AVG_COLUMNS else 'false'} OR (coalesce(isfinite({real}), false) AND "
    f"regexp_full_match(trim(replace({c}, ',', '.'), ' '), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')))"
    for c, real in _REAL_SQL.items()
)
_MERGED_SQL = f"""
candidates AS (
  SELECT {_TYPED_SQL}, file_modified, file_name, line_no FROM (
    SELECT {_COLUMNS_SQL}, NULL AS file_modified, NULL AS file_name, NULL AS line_no FROM main.user_logs
    UNION ALL SELECT {_COLUMNS_SQL}, file_modified, file_name, line_no FROM ({loading.GOOD_LINES_SQL}))
  WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL AND {_NUMBERS_SQL}
), lines AS (
  SELECT *, row_number() OVER (PARTITION BY courseid, userid, num_week
                               ORDER BY file_modified DESC, file_name DESC, line_no DESC) AS rn
  FROM candidates WHERE file_name IS NOT NULL
), user_logs AS (
  SELECT {_COLUMNS_SQL} FROM lines WHERE rn = 1
  UNION ALL
  SELECT DISTINCT {_COLUMNS_SQL} FROM candidates c WHERE file_name IS NULL AND NOT EXISTS (
    FROM lines l WHERE (l.courseid, l.userid, l.num_week) = (c.courseid, c.userid, c.num_week))
), departments AS ({loading.LOAD_DEPARTMENTS_LATEST_SQL})
"""
_FOUND_SQL = {
    "department_count": departments.DEPARTMENT_COUNT_SQL,
    "courses_per_department": departments.COURSES_PER_DEPARTMENT_SQL,
    "shared_courses": departments.SHARED_COURSES_SQL,
    "students_per_grade": reports.STUDENTS_PER_GRADE_SQL,
    "most_active_student": reports.MOST_ACTIVE_STUDENT_SQL,
    "weekly_avg_activity": reports.WEEKLY_AVG_ACTIVITY_SQL,
    "department_most_excellent": departments.DEPARTMENT_MOST_EXCELLENT_SQL,
    "department_most_failing": departments.DEPARTMENT_MOST_FAILING_SQL,
    "peak_activity_by_funding": reports.PEAK_ACTIVITY_BY_FUNDING_SQL,
}
SEMESTER_REPORT_REFRESH_SQL = f"WITH {_MERGED_SQL}" + " UNION ALL ".join(
    f"SELECT {task} AS task, '{answer}' AS answer, CAST({item or 'NULL'} AS VARCHAR) AS item, "
    f"CAST({detail or 'NULL'} AS VARCHAR) AS detail, CAST({value or 'NULL'} AS DOUBLE) AS value FROM ({_FOUND_SQL[answer]})"
    for task, answer, _, item, detail, value in _ANSWERS
)
