"""Per-course and per-student activity reports.

Student-course pairs and course-week cells are the natural grains here.
Aggregations run as partial hash aggregations before their shuffle, so a very
large course (one course may hold a tenth of all rows or more) is reduced in
every task first.  Rankings inside a course use a window whose group limit
Spark applies before the shuffle as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.codes import is_valid_grade
from coursepulse.operators.ordering import arg_max_per_group, top_k_per_group
from coursepulse.sources.tables import read_logs


def _pairs(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull())


def course_weekly_activity(logs: DataFrame) -> DataFrame:
    """Students, rows and mean ``s_all`` per course and week."""
    cells = logs.where(F.col("courseid").isNotNull() & F.col("num_week").isNotNull())
    return cells.groupBy("courseid", "num_week").agg(
        F.count_distinct("userid").alias("n_students"),
        F.count("*").alias("n_rows"),
        F.avg("s_all").alias("avg_s_all"),
    )


def _without_repeats(logs: DataFrame, used: list[str]) -> DataFrame:
    """The ``used`` columns of each different row of ``logs``.

    The other columns only tell rows apart, so they are shuffled as a digest.
    """
    # JSON leaves NULL fields out and names the others, so different rows have different texts.
    others = F.to_json(F.struct(*[c for c in logs.columns if c not in used]))
    return logs.select(*used, F.unhex(F.md5(others)).alias("_others")).distinct().select(*used)


def student_course_summary(logs: DataFrame) -> DataFrame:
    """One line per student and course over the de-duplicated rows.

    ``grade`` is the pair's valid grade when it has exactly one distinct valid
    grade (least equals greatest), else NULL.
    """
    rows = _without_repeats(_pairs(logs), ["userid", "courseid", "num_week", "s_all", "namer_level"])
    grade = F.when(is_valid_grade(F.col("namer_level")), F.col("namer_level"))
    return rows.groupBy("userid", "courseid").agg(
        F.count_distinct("num_week").alias("n_weeks"),
        F.sum("s_all").cast("long").alias("total_s_all"),
        F.max("s_all").alias("max_s_all"),
        F.when(F.min(grade) == F.max(grade), F.min(grade)).alias("grade"),
    )


def peak_week_per_course(logs: DataFrame) -> DataFrame:
    """Per course, the week with the greatest mean ``s_all``, ties to the earliest week."""
    weekly = (
        logs.where(F.col("courseid").isNotNull() & F.col("num_week").isNotNull())
        .groupBy("courseid", "num_week")
        .agg(F.avg("s_all").alias("avg_s_all"))
    )
    best = arg_max_per_group(weekly, ["courseid"], "avg_s_all", "num_week")
    return best.select("courseid", F.col("num_week").alias("peak_week"), "avg_s_all")


def top_students_per_course(logs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` students of every course with the most events, ties to the smaller id."""
    totals = (
        _pairs(logs)
        .groupBy("courseid", "userid")
        .agg(F.sum("s_all").cast("long").alias("total_s_all"))
        .where(F.col("total_s_all").isNotNull())
    )
    ranked = top_k_per_group(
        totals, ["courseid"], [F.desc("total_s_all"), F.asc("userid")], k, rank_column="course_rank"
    )
    return ranked.select("courseid", "course_rank", "userid", "total_s_all")


def activity_spikes(logs: DataFrame, min_weeks: int = 4, factor: float = 3.0, floor: int = 20) -> DataFrame:
    """Weeks where a student's ``s_all`` in a course is far above their usual week there.

    Over de-duplicated rows: a pair with at least ``min_weeks`` rows, and a row
    with ``s_all >= factor * mean`` and ``s_all >= floor``.  Each pair's count
    and mean come from a hash aggregation (pre-aggregated in every task) and
    are joined back to the rows, so even a pair with very many rows is never
    gathered into one task: adaptive execution splits a skewed join
    partition.
    """
    rows = _without_repeats(
        _pairs(logs).where(F.col("num_week").isNotNull() & F.col("s_all").isNotNull()),
        ["userid", "courseid", "num_week", "s_all"],
    )
    per_pair = (
        rows.groupBy("userid", "courseid")
        .agg(F.avg("s_all").alias("base_avg"), F.count("*").alias("_n"))
        .where(F.col("_n") >= F.lit(min_weeks))
    )
    scored = rows.join(per_pair, ["userid", "courseid"])
    return scored.where(
        (F.col("s_all") >= F.lit(factor) * F.col("base_avg")) & (F.col("s_all") >= F.lit(floor))
    ).select("userid", "courseid", "num_week", "s_all", "base_avg")


def student_week_gaps(logs: DataFrame) -> DataFrame:
    """Pairs with weeks missing between their first and last logged week."""
    rows = _pairs(logs).where(F.col("num_week").isNotNull())
    spans = rows.groupBy("userid", "courseid").agg(
        F.min("num_week").alias("first_week"),
        F.max("num_week").alias("last_week"),
        F.count_distinct("num_week").alias("n_weeks"),
    )
    missing = (
        F.col("last_week").cast("long") - F.col("first_week").cast("long") + F.lit(1) - F.col("n_weeks")
    )
    return spans.withColumn("n_missing", missing).where(F.col("n_missing") > 0)


def inactive_student_courses(logs: DataFrame) -> DataFrame:
    """Pairs with some ``s_all`` recorded and every recorded value 0."""
    per_pair = _pairs(logs).groupBy("userid", "courseid").agg(
        F.min("s_all").alias("_lo"),
        F.max("s_all").alias("_hi"),
        F.count_distinct("num_week").alias("n_weeks"),
    )
    return per_pair.where((F.col("_lo") == 0) & (F.col("_hi") == 0)).select("userid", "courseid", "n_weeks")


def course_dropout_weeks(logs: DataFrame) -> DataFrame:
    """When students stop taking part: per course, students by their last active week.

    A student's last active week in a course is the greatest ``num_week`` of
    their rows there with ``s_all > 0``; students never active are left out.
    Per course and last active week: the students stopping then, the
    course's active students, their share, and the students still active
    later.  Two hash aggregations (per pair, then per course and week) carry
    the work; the running count afterwards sees one row per course and week,
    so its window groups hold at most as many rows as there are weeks.
    """
    active = logs.where(
        F.col("userid").isNotNull()
        & F.col("courseid").isNotNull()
        & F.col("num_week").isNotNull()
        & (F.col("s_all") > 0)
    )
    last = active.groupBy("courseid", "userid").agg(F.max("num_week").alias("last_active_week"))
    per_week = last.groupBy("courseid", "last_active_week").agg(F.count("*").alias("n_students"))
    course = Window.partitionBy("courseid")
    upto = course.orderBy("last_active_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = per_week.select(
        "courseid",
        "last_active_week",
        "n_students",
        F.sum("n_students").over(course).alias("n_course_students"),
        F.sum("n_students").over(upto).alias("_upto"),
    )
    return counted.select(
        "courseid",
        "last_active_week",
        "n_students",
        "n_course_students",
        (F.col("n_students") / F.col("n_course_students")).alias("share_students"),
        (F.col("n_course_students") - F.col("_upto")).alias("n_active_after"),
    )


def course_enrollment_sizes(logs: DataFrame) -> DataFrame:
    """Students, rows, weeks and departments (unknown ids included) of every course."""
    return (
        logs.where(F.col("courseid").isNotNull())
        .groupBy("courseid")
        .agg(
            F.count_distinct("userid").alias("n_students"),
            F.count("*").alias("n_rows"),
            F.count_distinct("num_week").alias("n_weeks"),
            F.count_distinct("depart").alias("n_departments"),
        )
    )


def multi_grade_students(logs: DataFrame) -> DataFrame:
    """Pairs recorded with two or more distinct valid grades, grades ascending."""
    rows = _pairs(logs).where(is_valid_grade(F.col("namer_level")))
    per_pair = rows.groupBy("userid", "courseid").agg(
        F.array_sort(F.collect_set("namer_level")).alias("grades")
    )
    return per_pair.where(F.size("grades") >= 2)


# Jobs over a table folder ---------------------------------------------------


def course_weekly_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return course_weekly_activity(read_logs(spark, root))


def student_course_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return student_course_summary(read_logs(spark, root))


def peak_week_per_course_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_week_per_course(read_logs(spark, root))


def top_students_per_course_job(spark: SparkSession, root: str) -> DataFrame:
    return top_students_per_course(read_logs(spark, root))


def activity_spikes_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_spikes(read_logs(spark, root))


def student_week_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return student_week_gaps(read_logs(spark, root))


def inactive_student_courses_job(spark: SparkSession, root: str) -> DataFrame:
    return inactive_student_courses(read_logs(spark, root))


def course_dropout_weeks_job(spark: SparkSession, root: str) -> DataFrame:
    return course_dropout_weeks(read_logs(spark, root))


def course_enrollment_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return course_enrollment_sizes(read_logs(spark, root))


def multi_grade_students_job(spark: SparkSession, root: str) -> DataFrame:
    return multi_grade_students(read_logs(spark, root))


# Reference SQL (DuckDB, over views named after the tables) -------------------

COURSE_WEEKLY_ACTIVITY_SQL = """
SELECT courseid, num_week, count(DISTINCT userid) AS n_students, count(*) AS n_rows, avg(s_all) AS avg_s_all
FROM user_logs WHERE courseid IS NOT NULL AND num_week IS NOT NULL
GROUP BY courseid, num_week
"""

STUDENT_COURSE_SUMMARY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL)
SELECT userid, courseid, count(DISTINCT num_week) AS n_weeks, CAST(sum(s_all) AS BIGINT) AS total_s_all,
       max(s_all) AS max_s_all,
       CASE WHEN count(DISTINCT CASE WHEN namer_level IN ('2','3','4','5') THEN namer_level END) = 1
            THEN max(CASE WHEN namer_level IN ('2','3','4','5') THEN namer_level END) END AS grade
FROM rows GROUP BY userid, courseid
"""

PEAK_WEEK_PER_COURSE_SQL = """
WITH weekly AS (
  SELECT courseid, num_week, avg(s_all) AS avg_s_all FROM user_logs
  WHERE courseid IS NOT NULL AND num_week IS NOT NULL GROUP BY courseid, num_week
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY courseid ORDER BY avg_s_all DESC, num_week ASC) AS rn
  FROM weekly WHERE avg_s_all IS NOT NULL
)
SELECT courseid, num_week AS peak_week, avg_s_all FROM ranked WHERE rn = 1
"""

TOP_STUDENTS_PER_COURSE_SQL = """
WITH totals AS (
  SELECT courseid, userid, CAST(sum(s_all) AS BIGINT) AS total_s_all FROM user_logs
  WHERE courseid IS NOT NULL AND userid IS NOT NULL GROUP BY courseid, userid
  HAVING sum(s_all) IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY courseid ORDER BY total_s_all DESC, userid ASC) AS INT)
         AS course_rank
  FROM totals
)
SELECT courseid, course_rank, userid, total_s_all FROM ranked WHERE course_rank <= 3
"""

ACTIVITY_SPIKES_SQL = """
WITH rows AS (
  SELECT DISTINCT * FROM user_logs
  WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL AND s_all IS NOT NULL
), scored AS (
  SELECT userid, courseid, num_week, s_all,
         avg(s_all) OVER (PARTITION BY userid, courseid) AS base_avg,
         count(*) OVER (PARTITION BY userid, courseid) AS n
  FROM rows
)
SELECT userid, courseid, num_week, s_all, base_avg FROM scored
WHERE n >= 4 AND s_all >= 3 * base_avg AND s_all >= 20
"""

STUDENT_WEEK_GAPS_SQL = """
SELECT * FROM (
  SELECT userid, courseid, min(num_week) AS first_week, max(num_week) AS last_week,
         count(DISTINCT num_week) AS n_weeks,
         CAST(max(num_week) - min(num_week) + 1 - count(DISTINCT num_week) AS BIGINT) AS n_missing
  FROM user_logs WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL
  GROUP BY userid, courseid
) WHERE n_missing > 0
"""

INACTIVE_STUDENT_COURSES_SQL = """
SELECT userid, courseid, count(DISTINCT num_week) AS n_weeks FROM user_logs
WHERE userid IS NOT NULL AND courseid IS NOT NULL
GROUP BY userid, courseid HAVING min(s_all) = 0 AND max(s_all) = 0
"""

COURSE_ENROLLMENT_SIZES_SQL = """
SELECT courseid, count(DISTINCT userid) AS n_students, count(*) AS n_rows,
       count(DISTINCT num_week) AS n_weeks, count(DISTINCT depart) AS n_departments
FROM user_logs WHERE courseid IS NOT NULL GROUP BY courseid
"""

MULTI_GRADE_STUDENTS_SQL = """
SELECT userid, courseid, list_sort(list(DISTINCT namer_level)) AS grades FROM user_logs
WHERE userid IS NOT NULL AND courseid IS NOT NULL AND namer_level IN ('2', '3', '4', '5')
GROUP BY userid, courseid HAVING count(DISTINCT namer_level) >= 2
"""

COURSE_DROPOUT_WEEKS_SQL = """
WITH last AS (
  SELECT courseid, userid, max(num_week) AS last_active_week FROM user_logs
  WHERE userid IS NOT NULL AND courseid IS NOT NULL AND num_week IS NOT NULL AND s_all > 0
  GROUP BY courseid, userid
), per_week AS (
  SELECT courseid, last_active_week, count(*) AS n_students FROM last GROUP BY courseid, last_active_week
)
SELECT courseid, last_active_week, n_students,
       sum(n_students) OVER (PARTITION BY courseid) AS n_course_students,
       n_students / sum(n_students) OVER (PARTITION BY courseid) AS share_students,
       (SELECT count(*) FROM last l WHERE l.courseid = p.courseid AND l.last_active_week > p.last_active_week)
         AS n_active_after
FROM per_week p
"""
