"""Totals and subtotals of the logs for every breakdown a dashboard offers.

With four dimensions there are 16 breakdowns.  Counting distinct students in
each by expanding the log 16 times would shuffle 16 copies of it.  Here one pass
reduces the log to its distinct combinations; then each student (and each
course) holds the few combinations it occurs in, and is counted once for every
distinct shortened combination.  Only counts are added up across students.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.codes import decode_funding
from coursepulse.operators.joins import with_department
from coursepulse.sources.sinks import materialize, store
from coursepulse.sources.tables import read_departments, read_logs

DIMENSIONS = ["department", "leveled", "funding", "study_mode"]


def _breakdowns(combinations: Column) -> Column:
    """Each distinct combination in each of the breakdowns, where dimensions left out are NULL."""

    def shortened(kept: tuple[bool, ...]) -> Column:
        rolled_up = ",".join(d for d, keep in zip(DIMENSIONS, kept) if not keep)

        def shorten(one: Column) -> Column:
            parts = [one[d] if keep else F.lit(None).cast("string") for d, keep in zip(DIMENSIONS, kept)]
            return F.struct(F.lit(rolled_up).alias("rolled_up"), *(p.alias(d) for d, p in zip(DIMENSIONS, parts)))

        return F.array_distinct(F.transform(combinations, shorten))

    return F.flatten(F.array(*(shortened(kept) for kept in product((True, False), repeat=len(DIMENSIONS)))))


def dashboard_totals(logs: DataFrame, depts: DataFrame) -> DataFrame:
    """Rows, distinct students and courses, and mean ``s_all`` of every group in every breakdown.

    ``rolled_up`` names the dimensions that a row adds up over, which tells a
    subtotal from a group whose value is NULL.
    """
    seen = with_department(logs, depts, "left").select(
        F.col("name").alias("department"), "leveled", decode_funding(F.col("name_osno")).alias("funding"),
        F.col("name_formopril").alias("study_mode"), "userid", "courseid", "s_all",
    )
    distinct = store(
        seen.groupBy(*DIMENSIONS, "userid", "courseid").agg(
            F.count("*").alias("n_rows"), F.sum("s_all").alias("events"), F.count("s_all").alias("n_events")
        ),
        "dashboard_combinations",
    )
    one = F.struct(*DIMENSIONS)
    sums = distinct.df.groupBy(*DIMENSIONS).agg(*(F.sum(c).alias(c) for c in ("n_rows", "events", "n_events")))
    parts = [sums.select(F.explode(_breakdowns(F.array(one))).alias("g"), "n_rows", "events", "n_events")]
    for key, count in (("userid", "n_students"), ("courseid", "n_courses")):
        held = distinct.df.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(one).alias("held"))
        parts.append(held.select(F.explode(_breakdowns(F.col("held"))).alias("g"), F.lit(1).cast("long").alias(count)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    count = {c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_rows", "n_students", "n_courses")}
    totals = rows.select("g.*", "n_rows", "n_students", "n_courses", "events", "n_events").groupBy("rolled_up", *DIMENSIONS).agg(
        *count.values(), F.try_divide(F.sum("events"), F.sum("n_events")).alias("avg_s_all")
    )
    result = materialize(totals, "dashboard_totals")
    distinct.drop()
    return result


def dashboard_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_totals(read_logs(spark, root), read_departments(spark, root))


_ROLLED_UP_SQL = ", ".join(f"CASE WHEN grouping({d}) = 1 THEN '{d}' END" for d in DIMENSIONS)
DASHBOARD_TOTALS_SQL = f"""
WITH seen AS (
  SELECT d.name AS department, leveled, name_formopril AS study_mode, userid, courseid, s_all,
         CASE name_osno WHEN '1' THEN 'бюджет' WHEN '2' THEN 'контракт' ELSE name_osno END AS funding
  FROM user_logs l LEFT JOIN departments d ON l.depart = d.id
)
SELECT concat_ws(',', {_ROLLED_UP_SQL}) AS rolled_up, department, leveled, funding, study_mode,
       count(*) AS n_rows, count(DISTINCT userid) AS n_students, count(DISTINCT courseid) AS n_courses,
       avg(s_all) AS avg_s_all
FROM seen GROUP BY CUBE ({', '.join(DIMENSIONS)})
"""
