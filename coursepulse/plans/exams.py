"""Final assessments that students cannot all attend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.dates import parse_attestation_date
from coursepulse.plans.quality import ATTESTATION_DATES_SQL
from coursepulse.sources.tables import read_logs


def exam_clashes(logs: DataFrame) -> DataFrame:
    """Per date and pair of courses: the students who have both assessments on that date.

    Students of one programme have the same courses on a date, so students are
    counted for each distinct list of courses first, and pairs are formed once
    for a list, not once for a student.
    """
    taken = logs.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull()).select(
        "userid", "courseid", parse_attestation_date(F.col("date_vatt")).alias("attestation_date")
    )
    lists = taken.where(F.col("attestation_date").isNotNull()).groupBy("userid", "attestation_date").agg(
        F.array_sort(F.collect_set("courseid")).alias("courses")
    )
    alike = lists.where(F.size("courses") > 1).groupBy("attestation_date", "courses").agg(F.count("*").alias("students"))
    first = alike.select("attestation_date", "students", "courses", F.posexplode("courses").alias("place", "course_a"))
    later = F.slice("courses", F.col("place") + 2, F.size("courses"))
    pairs = first.select("attestation_date", "students", "course_a", F.explode(later).alias("course_b"))
    return pairs.groupBy("attestation_date", "course_a", "course_b").agg(F.sum("students").alias("n_students"))


def exam_clashes_job(spark: SparkSession, root: str) -> DataFrame:
    return exam_clashes(read_logs(spark, root))


_PARSED_SQL = ATTESTATION_DATES_SQL.split("\n)\n")[0].replace("SELECT courseid,", "SELECT courseid, userid,") + "\n)"
EXAM_CLASHES_SQL = f"""{_PARSED_SQL}
SELECT a.attestation_date, a.courseid AS course_a, b.courseid AS course_b, count(DISTINCT a.userid) AS n_students
FROM (SELECT DISTINCT * FROM parsed) a JOIN (SELECT DISTINCT * FROM parsed) b
  ON a.userid = b.userid AND a.attestation_date = b.attestation_date AND a.courseid < b.courseid
GROUP BY ALL
"""
