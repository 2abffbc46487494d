"""Reports over the log table: grades, weekly activity, funding and top students.

All counts of students are exact distinct counts of non-NULL ``userid``.
Spark plans a distinct count as two hash aggregations with partial
(map-side) aggregation, so a group holding a large share of the rows (one
grade, one week) is reduced inside each task before it is shuffled.  Means
are of the non-NULL values, repeated rows counted each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.codes import (
    CONTRACT_LABEL,
    STATE_FUNDED_LABEL,
    decode_funding,
    funding_group,
    is_valid_grade,
)
from coursepulse.operators.ordering import top_k
from coursepulse.sources.tables import read_logs


def students_per_grade(logs: DataFrame) -> DataFrame:
    """Distinct students for each grade '2' to '5', in grade order."""
    return (
        logs.where(is_valid_grade(F.col("namer_level")))
        .groupBy("namer_level")
        .agg(F.count_distinct("userid").alias("student_count"))
        .orderBy("namer_level")
    )


def weekly_avg_activity(logs: DataFrame, decimals: int | None = None) -> DataFrame:
    """Mean ``s_all`` per week (NULL week kept), ascending with NULL last.

    With ``decimals`` the mean is rounded half to even, as the report prints it.
    """
    avg = F.avg("s_all")
    if decimals is not None:
        avg = F.bround(avg, decimals)
    return logs.groupBy("num_week").agg(avg.alias("avg_s_all")).orderBy(F.asc_nulls_last("num_week"))


def most_active_student(logs: DataFrame) -> DataFrame:
    """The student with the greatest ``s_all`` in a single row.

    A student whose rows have no ``s_all`` at all ranks first, as a
    descending sort with NULLs first puts them; ties go to the smaller id.
    """
    per_student = logs.groupBy("userid").agg(F.max("s_all").alias("max_s_all"))
    return top_k(per_student, [F.desc_nulls_first("max_s_all"), F.asc_nulls_last("userid")], 1)


def most_active_student_total(logs: DataFrame) -> DataFrame:
    """The student with the most events summed over all rows (NULL totals last)."""
    per_student = logs.groupBy("userid").agg(F.sum("s_all").cast("long").alias("total_s_all"))
    return top_k(per_student, [F.desc_nulls_last("total_s_all"), F.asc_nulls_last("userid")], 1)


def most_active_student_cumulative(logs: DataFrame) -> DataFrame:
    """The student with the most events if ``s_all`` counts all events up to its week.

    The greatest count of a course then holds the whole period, and a student's
    courses add up (NULL totals last).
    """
    per_course = logs.groupBy("userid", "courseid").agg(F.max("s_all").alias("s_all"))
    return most_active_student_total(per_course)


def _funding_week_means(logs: DataFrame) -> DataFrame:
    return logs.groupBy(F.col("name_osno").alias("funding_code"), F.col("num_week").alias("week_number")).agg(
        F.avg("s_all").alias("avg_s_all"),
        F.avg("s_course_viewed").alias("avg_s_course_viewed"),
        F.avg("s_q_attempt_viewed").alias("avg_s_q_attempt_viewed"),
    )


_MEAN_COLUMNS = ["avg_s_all", "avg_s_course_viewed", "avg_s_q_attempt_viewed"]


def activity_by_funding_week(logs: DataFrame) -> DataFrame:
    """Three means per raw funding code and week; the label is decoded after grouping."""
    means = _funding_week_means(logs)
    return means.select(
        "funding_code",
        decode_funding(F.col("funding_code")).alias("name_osno"),
        "week_number",
        *_MEAN_COLUMNS,
    )


def peak_activity_by_funding(logs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` funding-and-week groups with the greatest mean ``s_all``, listed by week.

    A group whose mean is NULL ranks first (descending, NULLs first); ties go
    to the earlier week, then the smaller raw code.
    """
    means = _funding_week_means(logs)
    best = top_k(
        means,
        [
            F.desc_nulls_first("avg_s_all"),
            F.asc_nulls_last("week_number"),
            F.asc_nulls_last("funding_code"),
        ],
        k,
    )
    return best.orderBy(F.asc_nulls_last("week_number"), F.asc_nulls_last("funding_code")).select(
        decode_funding(F.col("funding_code")).alias("name_osno"), "week_number", *_MEAN_COLUMNS
    )


def peak_week_funding_split(logs: DataFrame) -> DataFrame:
    """The single busiest week (greatest mean ``s_all``) split by funding code."""
    weekly = logs.where(F.col("num_week").isNotNull()).groupBy("num_week").agg(F.avg("s_all").alias("_avg"))
    peak = top_k(weekly, [F.desc_nulls_last("_avg"), F.asc("num_week")], 1).select("num_week")
    rows = logs.join(peak, "num_week", "left_semi")
    means = _funding_week_means(rows)
    return means.orderBy(F.asc_nulls_last("funding_code")).select(
        decode_funding(F.col("funding_code")).alias("name_osno"), "week_number", *_MEAN_COLUMNS
    )


def funding_share_by_week(logs: DataFrame) -> DataFrame:
    """Per week and funding group, distinct students and their share of the week's students."""
    rows = logs.where(F.col("num_week").isNotNull() & F.col("userid").isNotNull()).select(
        "num_week", "userid", funding_group(F.col("name_osno")).alias("funding")
    )
    pairs = rows.distinct()
    per_group = pairs.groupBy("num_week", "funding").agg(F.count("*").alias("n_students"))
    per_week = pairs.select("num_week", "userid").distinct().groupBy("num_week").agg(
        F.count("*").alias("_week_students")
    )
    return per_group.join(per_week, "num_week").select(
        "num_week",
        "funding",
        "n_students",
        (F.col("n_students") / F.col("_week_students")).cast("double").alias("share"),
    )


def students_per_grade_by_funding(logs: DataFrame) -> DataFrame:
    """Distinct students per decoded funding group and grade."""
    return (
        logs.where(is_valid_grade(F.col("namer_level")))
        .groupBy(funding_group(F.col("name_osno")).alias("funding"), "namer_level")
        .agg(F.count_distinct("userid").alias("student_count"))
    )


def funding_activity_gap(logs: DataFrame) -> DataFrame:
    """Per course: mean weekly ``s_all`` of state-funded and of contract students, and the gap.

    Funding is the decoded group of ``name_osno``; students in neither group
    are left out, and a course is listed when it has rows of both groups.
    Means are over the non-NULL ``s_all`` of the group's rows.  A first hash
    aggregation per (course, group, student) keeps sums and counts, which a
    second one folds per course, so each shuffle carries partial sums only.
    """
    funding = funding_group(F.col("name_osno"))
    rows = logs.where(
        F.col("courseid").isNotNull() & F.col("userid").isNotNull() & funding.isin(STATE_FUNDED_LABEL, CONTRACT_LABEL)
    ).select("courseid", "userid", funding.alias("funding"), "s_all")
    per_student = rows.groupBy("courseid", "funding", "userid").agg(
        F.sum("s_all").alias("_sum"), F.count("s_all").alias("_n")
    )
    state = F.col("funding") == F.lit(STATE_FUNDED_LABEL)
    contract = F.col("funding") == F.lit(CONTRACT_LABEL)
    per_course = per_student.groupBy("courseid").agg(
        F.count_if(state).alias("n_state_students"),
        F.count_if(contract).alias("n_contract_students"),
        (F.sum(F.when(state, F.col("_sum"))) / F.sum(F.when(state, F.col("_n")))).alias("state_avg_s_all"),
        (F.sum(F.when(contract, F.col("_sum"))) / F.sum(F.when(contract, F.col("_n")))).alias("contract_avg_s_all"),
    )
    both = per_course.where((F.col("n_state_students") > 0) & (F.col("n_contract_students") > 0))
    return both.select(
        "courseid",
        "n_state_students",
        "n_contract_students",
        "state_avg_s_all",
        "contract_avg_s_all",
        (F.col("state_avg_s_all") - F.col("contract_avg_s_all")).alias("gap"),
    )


def activity_by_grade(logs: DataFrame) -> DataFrame:
    """Per grade: distinct students and the mean of each activity count."""
    return (
        logs.where(is_valid_grade(F.col("namer_level")))
        .groupBy("namer_level")
        .agg(
            F.count_distinct("userid").alias("n_students"),
            F.avg("s_all").alias("avg_s_all"),
            F.avg("s_course_viewed").alias("avg_s_course_viewed"),
            F.avg("s_q_attempt_viewed").alias("avg_s_q_attempt_viewed"),
            F.avg("s_a_course_module_viewed").alias("avg_s_a_course_module_viewed"),
            F.avg("s_a_submission_status_viewed").alias("avg_s_a_submission_status_viewed"),
        )
    )


def grade_mix_by_study_mode(logs: DataFrame) -> DataFrame:
    """Distinct students per mode of study, education level and grade."""
    return (
        logs.where(is_valid_grade(F.col("namer_level")))
        .groupBy("name_formopril", "leveled", "namer_level")
        .agg(F.count_distinct("userid").alias("student_count"))
    )


def level_activity_by_week(logs: DataFrame) -> DataFrame:
    """Rows and mean ``s_all`` per education level and week (NULL a value in both)."""
    return logs.groupBy("leveled", "num_week").agg(
        F.count("*").alias("n_rows"), F.avg("s_all").alias("avg_s_all")
    )


# Jobs over a table folder ---------------------------------------------------


def students_per_grade_job(spark: SparkSession, root: str) -> DataFrame:
    return students_per_grade(read_logs(spark, root))


def weekly_avg_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_avg_activity(read_logs(spark, root))


def weekly_avg_activity_rounded_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_avg_activity(read_logs(spark, root), decimals=3)


def most_active_student_job(spark: SparkSession, root: str) -> DataFrame:
    return most_active_student(read_logs(spark, root))


def most_active_student_total_job(spark: SparkSession, root: str) -> DataFrame:
    return most_active_student_total(read_logs(spark, root))


def most_active_student_cumulative_job(spark: SparkSession, root: str) -> DataFrame:
    return most_active_student_cumulative(read_logs(spark, root))


def activity_by_funding_week_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_by_funding_week(read_logs(spark, root))


def peak_activity_by_funding_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_activity_by_funding(read_logs(spark, root))


def peak_week_funding_split_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_week_funding_split(read_logs(spark, root))


def funding_share_by_week_job(spark: SparkSession, root: str) -> DataFrame:
    return funding_share_by_week(read_logs(spark, root))


def students_per_grade_by_funding_job(spark: SparkSession, root: str) -> DataFrame:
    return students_per_grade_by_funding(read_logs(spark, root))


def funding_activity_gap_job(spark: SparkSession, root: str) -> DataFrame:
    return funding_activity_gap(read_logs(spark, root))


def activity_by_grade_job(spark: SparkSession, root: str) -> DataFrame:
    return activity_by_grade(read_logs(spark, root))


def grade_mix_by_study_mode_job(spark: SparkSession, root: str) -> DataFrame:
    return grade_mix_by_study_mode(read_logs(spark, root))


def level_activity_by_week_job(spark: SparkSession, root: str) -> DataFrame:
    return level_activity_by_week(read_logs(spark, root))


# Reference SQL (DuckDB, over views named after the tables) -------------------

_VALID_GRADE_SQL = "namer_level IN ('2', '3', '4', '5')"
_DECODE_SQL = "CASE funding_code WHEN '1' THEN 'бюджет' WHEN '2' THEN 'контракт' ELSE funding_code END"
_GROUP_SQL = (
    "CASE WHEN name_osno IN ('1', 'бюджет') THEN 'бюджет' "
    "WHEN name_osno IN ('2', 'контракт') THEN 'контракт' ELSE 'other' END"
)
_FUNDING_MEANS_SQL = (
    "SELECT name_osno AS funding_code, num_week AS week_number, avg(s_all) AS avg_s_all, "
    "avg(s_course_viewed) AS avg_s_course_viewed, avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed "
    "FROM user_logs GROUP BY name_osno, num_week"
)

STUDENTS_PER_GRADE_SQL = f"""
SELECT namer_level, count(DISTINCT userid) AS student_count
FROM user_logs WHERE {_VALID_GRADE_SQL}
GROUP BY namer_level ORDER BY namer_level
"""

WEEKLY_AVG_ACTIVITY_SQL = """
SELECT num_week, avg(s_all) AS avg_s_all FROM user_logs
GROUP BY num_week ORDER BY num_week ASC NULLS LAST
"""

WEEKLY_AVG_ACTIVITY_ROUNDED_SQL = """
SELECT num_week, round_even(avg(s_all), 3) AS avg_s_all FROM user_logs
GROUP BY num_week ORDER BY num_week ASC NULLS LAST
"""

MOST_ACTIVE_STUDENT_SQL = """
SELECT userid, max(s_all) AS max_s_all FROM user_logs GROUP BY userid
ORDER BY max_s_all DESC NULLS FIRST, userid ASC NULLS LAST LIMIT 1
"""

MOST_ACTIVE_STUDENT_TOTAL_SQL = """
SELECT userid, CAST(sum(s_all) AS BIGINT) AS total_s_all FROM user_logs GROUP BY userid
ORDER BY total_s_all DESC NULLS LAST, userid ASC NULLS LAST LIMIT 1
"""

MOST_ACTIVE_STUDENT_CUMULATIVE_SQL = """
SELECT userid, CAST(sum(m) AS BIGINT) AS total_s_all
FROM (SELECT userid, courseid, max(s_all) AS m FROM user_logs GROUP BY userid, courseid) GROUP BY userid
ORDER BY total_s_all DESC NULLS LAST, userid ASC NULLS LAST LIMIT 1
"""

ACTIVITY_BY_FUNDING_WEEK_SQL = f"""
SELECT funding_code, {_DECODE_SQL} AS name_osno, week_number,
       avg_s_all, avg_s_course_viewed, avg_s_q_attempt_viewed
FROM ({_FUNDING_MEANS_SQL})
"""

PEAK_ACTIVITY_BY_FUNDING_SQL = f"""
SELECT {_DECODE_SQL} AS name_osno, week_number, avg_s_all, avg_s_course_viewed, avg_s_q_attempt_viewed
FROM (
  SELECT * FROM ({_FUNDING_MEANS_SQL})
  ORDER BY avg_s_all DESC NULLS FIRST, week_number ASC NULLS LAST, funding_code ASC NULLS LAST
  LIMIT 10
)
ORDER BY week_number ASC NULLS LAST, funding_code ASC NULLS LAST
"""

PEAK_WEEK_FUNDING_SPLIT_SQL = f"""
WITH peak AS (
  SELECT num_week FROM user_logs WHERE num_week IS NOT NULL GROUP BY num_week
  ORDER BY avg(s_all) DESC NULLS LAST, num_week ASC LIMIT 1
)
SELECT {_DECODE_SQL} AS name_osno, week_number, avg_s_all, avg_s_course_viewed, avg_s_q_attempt_viewed
FROM ({_FUNDING_MEANS_SQL})
WHERE week_number IN (SELECT num_week FROM peak)
ORDER BY funding_code ASC NULLS LAST
"""

FUNDING_SHARE_BY_WEEK_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT num_week, userid, {_GROUP_SQL} AS funding
  FROM user_logs WHERE num_week IS NOT NULL AND userid IS NOT NULL
), weeks AS (
  SELECT num_week, count(DISTINCT userid) AS n FROM pairs GROUP BY num_week
)
SELECT p.num_week, p.funding, count(*) AS n_students, CAST(count(*) AS DOUBLE) / w.n AS share
FROM pairs p JOIN weeks w USING (num_week)
GROUP BY p.num_week, p.funding, w.n
"""

STUDENTS_PER_GRADE_BY_FUNDING_SQL = f"""
SELECT {_GROUP_SQL} AS funding, namer_level, count(DISTINCT userid) AS student_count
FROM user_logs WHERE {_VALID_GRADE_SQL} GROUP BY 1, 2
"""

ACTIVITY_BY_GRADE_SQL = f"""
SELECT namer_level, count(DISTINCT userid) AS n_students, avg(s_all) AS avg_s_all,
       avg(s_course_viewed) AS avg_s_course_viewed, avg(s_q_attempt_viewed) AS avg_s_q_attempt_viewed,
       avg(s_a_course_module_viewed) AS avg_s_a_course_module_viewed,
       avg(s_a_submission_status_viewed) AS avg_s_a_submission_status_viewed
FROM user_logs WHERE {_VALID_GRADE_SQL} GROUP BY namer_level
"""

GRADE_MIX_BY_STUDY_MODE_SQL = f"""
SELECT name_formopril, leveled, namer_level, count(DISTINCT userid) AS student_count
FROM user_logs WHERE {_VALID_GRADE_SQL} GROUP BY name_formopril, leveled, namer_level
"""

LEVEL_ACTIVITY_BY_WEEK_SQL = """
SELECT leveled, num_week, count(*) AS n_rows, avg(s_all) AS avg_s_all
FROM user_logs GROUP BY leveled, num_week
"""

FUNDING_ACTIVITY_GAP_SQL = f"""
WITH rows AS (
  SELECT courseid, userid, {_GROUP_SQL} AS funding, s_all FROM user_logs
  WHERE courseid IS NOT NULL AND userid IS NOT NULL
), per_course AS (
  SELECT courseid,
         count(DISTINCT userid) FILTER (WHERE funding = 'бюджет') AS n_state_students,
         count(DISTINCT userid) FILTER (WHERE funding = 'контракт') AS n_contract_students,
         avg(s_all) FILTER (WHERE funding = 'бюджет') AS state_avg_s_all,
         avg(s_all) FILTER (WHERE funding = 'контракт') AS contract_avg_s_all
  FROM rows GROUP BY courseid
)
SELECT courseid, n_state_students, n_contract_students, state_avg_s_all, contract_avg_s_all,
       state_avg_s_all - contract_avg_s_all AS gap
FROM per_course WHERE n_state_students > 0 AND n_contract_students > 0
"""
