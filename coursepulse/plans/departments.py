"""Department reports: the log table matched to the department dimension.

A log row matches a department when ``depart = departments.id``; rows with a
NULL or unknown ``depart`` drop out.  Reports group by department *name*, so
two ids with the same name merge and a NULL name is one group.  Spark
broadcasts the dimension while it is below its size threshold (see
:mod:`coursepulse.operators.joins`), so matching needs no shuffle of the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.codes import is_valid_grade
from coursepulse.functions.dates import parse_attestation_date
from coursepulse.operators.joins import with_department
from coursepulse.operators.ordering import arg_max_per_group, top_k
from coursepulse.schemas import EXCELLENT_GRADE, FAILING_GRADE
from coursepulse.sources.tables import read_departments, read_logs


def logs_with_department(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """userid, courseid and the department name of every matching log row."""
    joined = with_department(logs.select("userid", "courseid", "depart"), depts)
    return joined.select("userid", "courseid", F.col("name").alias("department_name"))


def department_failure_share(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Share of failing grades per department name and week of the assessment date.

    The week is the Monday of the parsed ``date_vatt`` (NULL when the text is
    not a date).  A student-course pair counts as graded in a group when it
    has a row there with a valid grade, and as failing when one of those
    rows holds grade '2'.  The pairs are found by a first hash aggregation
    (partial in every task), then counted per group, so a department with a
    large share of the rows is reduced map-side before each shuffle.
    """
    kept = logs.where(
        is_valid_grade(F.col("namer_level")) & F.col("userid").isNotNull() & F.col("courseid").isNotNull()
    ).select(
        "userid",
        "courseid",
        "depart",
        F.trunc(parse_attestation_date(F.col("date_vatt")), "week").alias("assessment_week"),
        (F.col("namer_level") == F.lit(FAILING_GRADE)).alias("_failing"),
    )
    pairs = (
        with_department(kept, depts)
        .groupBy("name", "assessment_week", "userid", "courseid")
        .agg(F.max("_failing").alias("_failing"))
    )
    counted = pairs.groupBy("name", "assessment_week").agg(
        F.count("*").alias("graded_pairs"), F.count_if("_failing").alias("failing_pairs")
    )
    return counted.select(
        "name",
        "assessment_week",
        "graded_pairs",
        "failing_pairs",
        (F.col("failing_pairs") / F.col("graded_pairs")).alias("fail_share"),
    )


def department_activity_by_study_mode(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Per department name and mode of study: students, rows and mean ``s_all``.

    Compares full-time and part-time activity inside each department; a NULL
    ``name_formopril`` is a group of its own.
    """
    joined = with_department(logs.select("userid", "s_all", "name_formopril", "depart"), depts)
    return joined.groupBy("name", "name_formopril").agg(
        F.count_distinct("userid").alias("n_students"),
        F.count("*").alias("n_rows"),
        F.avg("s_all").alias("avg_s_all"),
    )


def department_count(logs: DataFrame) -> DataFrame:
    """Distinct non-NULL ``depart`` values in the logs, known to the dimension or not."""
    return logs.agg(F.count_distinct("depart").alias("department_count"))


def courses_per_department(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Distinct courses per department name."""
    joined = with_department(logs.select("courseid", "depart"), depts)
    return joined.groupBy("name").agg(F.count_distinct("courseid").alias("course_count"))


def department_most_courses(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """The name with the most distinct courses; ties to the smallest name, NULL last."""
    counts = courses_per_department(logs, depts)
    return top_k(counts, [F.desc("course_count"), F.asc_nulls_last("name")], 1)


def top_department_by_grade(logs: DataFrame, depts: DataFrame, grade: str) -> DataFrame:
    """The name with the most distinct students holding ``grade`` (compared as text)."""
    kept = logs.where(F.col("namer_level") == F.lit(grade)).select("userid", "depart")
    joined = with_department(kept, depts)
    counts = joined.groupBy("name").agg(F.count_distinct("userid").alias("student_count"))
    return top_k(counts, [F.desc("student_count"), F.asc_nulls_last("name")], 1)


def department_most_excellent(logs: DataFrame, depts: DataFrame) -> DataFrame:
    return top_department_by_grade(logs, depts, EXCELLENT_GRADE)


def department_most_failing(logs: DataFrame, depts: DataFrame) -> DataFrame:
    return top_department_by_grade(logs, depts, FAILING_GRADE)


def shared_courses(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Courses with more than one distinct ``depart`` (unknown ids count), with their names.

    The logs are first reduced to distinct (course, department) pairs; the
    pairs are matched to the dimension and grouped per course.  Each name
    list is bounded by the number of departments.  A shared course none of
    whose departments is known is absent; names are sorted by code point and
    joined with ', ' (NULL if every matched name is NULL).
    """
    pairs = (
        logs.where(F.col("courseid").isNotNull() & F.col("depart").isNotNull())
        .select("courseid", "depart")
        .distinct()
    )
    dim = depts.select(F.col("id").alias("_known"), "name")
    marked = pairs.join(dim, pairs["depart"] == dim["_known"], "left")
    per_course = marked.groupBy("courseid").agg(
        F.count("depart").alias("_n_depts"),
        F.count("_known").alias("_n_known"),
        F.array_sort(F.collect_set("name")).alias("_names"),
    )
    shared = per_course.where((F.col("_n_depts") > 1) & (F.col("_n_known") > 0))
    return shared.select(
        "courseid",
        F.when(F.size("_names") > 0, F.array_join("_names", ", ")).alias("departments"),
    )


def shared_course_count(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Number of rows :func:`shared_courses` returns."""
    return shared_courses(logs, depts).agg(F.count("*").alias("course_count"))


def department_weekly_activity(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Distinct students and mean ``s_all`` per department name and week."""
    joined = with_department(logs.select("userid", "num_week", "s_all", "depart"), depts)
    return joined.groupBy("name", "num_week").agg(
        F.count_distinct("userid").alias("n_students"), F.avg("s_all").alias("avg_s_all")
    )


def peak_week_per_department(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Per department name, the week with the greatest mean ``s_all`` (ties to the earliest)."""
    joined = with_department(logs.select("num_week", "s_all", "depart"), depts)
    weekly = joined.where(F.col("num_week").isNotNull()).groupBy("name", "num_week").agg(
        F.avg("s_all").alias("avg_s_all")
    )
    best = arg_max_per_group(weekly, ["name"], "avg_s_all", "num_week")
    return best.select("name", F.col("num_week").alias("peak_week"), "avg_s_all")


def students_per_grade_by_department(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Distinct students per department name and grade."""
    kept = logs.where(is_valid_grade(F.col("namer_level"))).select("userid", "namer_level", "depart")
    joined = with_department(kept, depts)
    return joined.groupBy("name", "namer_level").agg(F.count_distinct("userid").alias("student_count"))


def department_activity_summary(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Per department name: students, courses, rows and mean ``s_all``."""
    joined = with_department(logs.select("userid", "courseid", "s_all", "depart"), depts)
    return joined.groupBy("name").agg(
        F.count_distinct("userid").alias("n_students"),
        F.count_distinct("courseid").alias("n_courses"),
        F.count("*").alias("n_rows"),
        F.avg("s_all").alias("avg_s_all"),
    )


def unmatched_department_ids(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """``depart`` values the dimension lacks, with their rows and distinct courses."""
    ids = depts.select(F.col("id").alias("depart")).where(F.col("depart").isNotNull())
    unknown = logs.where(F.col("depart").isNotNull()).select("depart", "courseid").join(ids, "depart", "left_anti")
    return unknown.groupBy("depart").agg(
        F.count("*").alias("n_rows"), F.count_distinct("courseid").alias("n_courses")
    )


def department_name_collisions(depts: DataFrame) -> DataFrame:
    """Names held by two or more distinct ids, with the ids in ascending order."""
    named = depts.where(F.col("name").isNotNull()).select("name", F.col("id").cast("long").alias("id"))
    per_name = named.groupBy("name").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return per_name.where(F.size("ids") > 1).select(
        "name", F.size("ids").cast("long").alias("n_ids"), "ids"
    )


# Jobs over a table folder ---------------------------------------------------


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_logs(spark, root), read_departments(spark, root)


def logs_with_department_job(spark: SparkSession, root: str) -> DataFrame:
    return logs_with_department(*_tables(spark, root))


def department_count_job(spark: SparkSession, root: str) -> DataFrame:
    return department_count(read_logs(spark, root))


def courses_per_department_job(spark: SparkSession, root: str) -> DataFrame:
    return courses_per_department(*_tables(spark, root))


def department_most_courses_job(spark: SparkSession, root: str) -> DataFrame:
    return department_most_courses(*_tables(spark, root))


def department_most_excellent_job(spark: SparkSession, root: str) -> DataFrame:
    return department_most_excellent(*_tables(spark, root))


def department_most_failing_job(spark: SparkSession, root: str) -> DataFrame:
    return department_most_failing(*_tables(spark, root))


def shared_courses_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_courses(*_tables(spark, root))


def shared_course_count_job(spark: SparkSession, root: str) -> DataFrame:
    return shared_course_count(*_tables(spark, root))


def department_weekly_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return department_weekly_activity(*_tables(spark, root))


def department_failure_share_job(spark: SparkSession, root: str) -> DataFrame:
    return department_failure_share(*_tables(spark, root))


def department_activity_by_study_mode_job(spark: SparkSession, root: str) -> DataFrame:
    return department_activity_by_study_mode(*_tables(spark, root))


def peak_week_per_department_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_week_per_department(*_tables(spark, root))


def students_per_grade_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return students_per_grade_by_department(*_tables(spark, root))


def department_activity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return department_activity_summary(*_tables(spark, root))


def unmatched_department_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return unmatched_department_ids(*_tables(spark, root))


def department_name_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return department_name_collisions(read_departments(spark, root))


# Reference SQL (DuckDB, over views named after the tables) -------------------

_MATCHED_SQL = "user_logs l JOIN departments d ON l.depart = d.id"

LOGS_WITH_DEPARTMENT_SQL = f"SELECT l.userid, l.courseid, d.name AS department_name FROM {_MATCHED_SQL}"

DEPARTMENT_COUNT_SQL = "SELECT count(DISTINCT depart) AS department_count FROM user_logs"

COURSES_PER_DEPARTMENT_SQL = (
    f"SELECT d.name AS name, count(DISTINCT l.courseid) AS course_count FROM {_MATCHED_SQL} GROUP BY d.name"
)

DEPARTMENT_MOST_COURSES_SQL = f"""
SELECT name, course_count FROM ({COURSES_PER_DEPARTMENT_SQL})
ORDER BY course_count DESC, name ASC NULLS LAST LIMIT 1
"""


def _top_grade_sql(grade: str) -> str:
    return f"""
SELECT d.name AS name, count(DISTINCT l.userid) AS student_count
FROM {_MATCHED_SQL} WHERE l.namer_level = '{grade}'
GROUP BY d.name ORDER BY student_count DESC, name ASC NULLS LAST LIMIT 1
"""


DEPARTMENT_MOST_EXCELLENT_SQL = _top_grade_sql(EXCELLENT_GRADE)
DEPARTMENT_MOST_FAILING_SQL = _top_grade_sql(FAILING_GRADE)

SHARED_COURSES_SQL = f"""
SELECT l.courseid AS courseid,
       string_agg(DISTINCT d.name, ', ' ORDER BY d.name) AS departments
FROM {_MATCHED_SQL}
WHERE l.courseid IN (
  SELECT courseid FROM user_logs WHERE courseid IS NOT NULL
  GROUP BY courseid HAVING count(DISTINCT depart) > 1
)
GROUP BY l.courseid
"""

SHARED_COURSE_COUNT_SQL = f"SELECT count(*) AS course_count FROM ({SHARED_COURSES_SQL})"

DEPARTMENT_WEEKLY_ACTIVITY_SQL = f"""
SELECT d.name AS name, l.num_week AS num_week, count(DISTINCT l.userid) AS n_students,
       avg(l.s_all) AS avg_s_all
FROM {_MATCHED_SQL} GROUP BY d.name, l.num_week
"""

PEAK_WEEK_PER_DEPARTMENT_SQL = f"""
WITH weekly AS (
  SELECT d.name AS name, l.num_week AS num_week, avg(l.s_all) AS avg_s_all
  FROM {_MATCHED_SQL} WHERE l.num_week IS NOT NULL GROUP BY d.name, l.num_week
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY avg_s_all DESC, num_week ASC) AS rn
  FROM weekly WHERE avg_s_all IS NOT NULL
)
SELECT name, num_week AS peak_week, avg_s_all FROM ranked WHERE rn = 1
"""

STUDENTS_PER_GRADE_BY_DEPARTMENT_SQL = f"""
SELECT d.name AS name, l.namer_level AS namer_level, count(DISTINCT l.userid) AS student_count
FROM {_MATCHED_SQL} WHERE l.namer_level IN ('2', '3', '4', '5')
GROUP BY d.name, l.namer_level
"""

DEPARTMENT_ACTIVITY_SUMMARY_SQL = f"""
SELECT d.name AS name, count(DISTINCT l.userid) AS n_students, count(DISTINCT l.courseid) AS n_courses,
       count(*) AS n_rows, avg(l.s_all) AS avg_s_all
FROM {_MATCHED_SQL} GROUP BY d.name
"""

UNMATCHED_DEPARTMENT_IDS_SQL = """
SELECT depart, count(*) AS n_rows, count(DISTINCT courseid) AS n_courses
FROM user_logs WHERE depart IS NOT NULL AND depart NOT IN (SELECT id FROM departments)
GROUP BY depart
"""

DEPARTMENT_NAME_COLLISIONS_SQL = """
SELECT name, count(DISTINCT id) AS n_ids, list_sort(list(DISTINCT CAST(id AS BIGINT))) AS ids
FROM departments WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) > 1
"""

DEPARTMENT_FAILURE_SHARE_SQL = r"""
WITH graded AS (
  SELECT d.name AS name, l.userid AS userid, l.courseid AS courseid, l.namer_level = '2' AS failing,
         CASE WHEN regexp_full_match(trim(l.date_vatt, ' '), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
                THEN CAST(try_strptime(trim(l.date_vatt, ' '), '%d.%m.%Y') AS DATE)
              WHEN regexp_full_match(trim(l.date_vatt, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(trim(l.date_vatt, ' '), '%Y-%m-%d') AS DATE)
         END AS assessment_date
  FROM user_logs l JOIN departments d ON l.depart = d.id
  WHERE l.namer_level IN ('2', '3', '4', '5') AND l.userid IS NOT NULL AND l.courseid IS NOT NULL
), pairs AS (
  SELECT name, CAST(date_trunc('week', assessment_date) AS DATE) AS assessment_week, userid, courseid,
         bool_or(failing) AS failing
  FROM graded GROUP BY ALL
)
SELECT name, assessment_week, count(*) AS graded_pairs, count(*) FILTER (WHERE failing) AS failing_pairs,
       count(*) FILTER (WHERE failing) / count(*) AS fail_share
FROM pairs GROUP BY name, assessment_week
"""

DEPARTMENT_ACTIVITY_BY_STUDY_MODE_SQL = f"""
SELECT d.name AS name, l.name_formopril AS name_formopril, count(DISTINCT l.userid) AS n_students,
       count(*) AS n_rows, avg(l.s_all) AS avg_s_all
FROM {_MATCHED_SQL} GROUP BY d.name, l.name_formopril
"""
