"""The whole report job: clean once, then answer the nine report tasks.

The raw logs are cleaned and stored once; every task then reads the stored
clean table, so the repair and casts are not repeated per task and the
tasks' lineage is the short scan of a written table.  The answers are
gathered into one long table, one block of rows per task, ready to print or
store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.plans import cleaning, departments, reports
from coursepulse.sources.tables import read_departments, read_logs


def _answer(task: str, df: DataFrame, item: list[str], value: list[str], order: list[Column] | None = None) -> DataFrame:
    """A task's result as (task, rank, item, value); ``rank`` counts from 1 along ``order``, NULL without one.

    Ordered results are short: a row for each week, grade or department name,
    or the first few of a ranking.
    """

    def text(columns: list[str]) -> Column:
        return F.concat_ws(" | ", *(F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns))

    rank = F.row_number().over(Window.partitionBy(F.lit(task)).orderBy(*order)) if order else F.lit(None).cast("int")
    return df.select(F.lit(task).alias("task"), rank.alias("rank"), text(item).alias("item"), text(value).alias("value"))


def portal_lab_report(spark: SparkSession, logs: DataFrame, depts: DataFrame, path: str | None = None) -> DataFrame:
    """Clean and store the logs, then run the nine report tasks over the stored table.

    Returns ``(task, rank, item, value)``.  Several columns in one field are
    parted by ``" | "``.  The rows of a task are complete: every column of the
    preview, every department's courses and the names behind each shared course.
    """
    clean = cleaning.persist_clean(spark, logs, path)
    keys = ["courseid", "userid", "num_week"]
    others = [c for c in clean.columns if c not in keys]
    by_name = F.asc_nulls_last("name")
    answers = [
        _answer("1_cleaned_preview", cleaning.preview(clean, 10), keys, others, [F.asc_nulls_last(c) for c in clean.columns]),
        _answer("2_department_count", departments.department_count(clean).withColumn("of", F.lit("departments")),
                ["of"], ["department_count"]),
        _answer("3_courses_per_department", departments.courses_per_department(clean, depts), ["name"], ["course_count"],
                [F.desc("course_count"), by_name]),
        _answer("4_shared_courses", departments.shared_courses(clean, depts), ["courseid"], ["departments"]),
        _answer("5_students_per_grade", reports.students_per_grade(clean), ["namer_level"], ["student_count"],
                [F.asc("namer_level")]),
        _answer("6_most_active_student", reports.most_active_student(clean), ["userid"], ["max_s_all"]),
        _answer("7_weekly_avg_activity", reports.weekly_avg_activity(clean, decimals=3), ["num_week"], ["avg_s_all"],
                [F.asc_nulls_last("num_week")]),
        _answer("8_department_most_excellent", departments.department_most_excellent(clean, depts), ["name"],
                ["student_count"]),
        _answer("8_department_most_failing", departments.department_most_failing(clean, depts), ["name"],
                ["student_count"]),
        _answer("9_peak_activity_by_funding", reports.peak_activity_by_funding(clean), ["name_osno", "week_number"],
                ["avg_s_all", "avg_s_course_viewed", "avg_s_q_attempt_viewed"],
                [F.asc_nulls_last("week_number"), F.asc_nulls_last("name_osno")]),
    ]
    return reduce(DataFrame.unionByName, answers)


def portal_lab_report_job(spark: SparkSession, root: str) -> DataFrame:
    return portal_lab_report(spark, read_logs(spark, root), read_departments(spark, root))
