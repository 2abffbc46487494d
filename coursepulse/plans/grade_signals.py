"""What activity on the portal tells about grades."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.codes import is_valid_grade
from coursepulse.schemas import ACTION_COUNT_COLUMNS
from coursepulse.sources.sinks import materialize, store
from coursepulse.sources.tables import read_logs


def failure_signal_by_week(logs: DataFrame) -> DataFrame:
    """How well low activity up to each week tells students who fail a course from those who pass it.

    ``fail_signal`` is the share of comparisons, one failed and one passed
    student of a course, in which the failed one has fewer events so far; equal
    ones count half.  Students with equal events are counted together and
    compared by running sums, so no pair of students is ever formed.
    """
    grade = F.col("namer_level")
    weekly = (
        logs.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
        .groupBy("courseid", "userid", "num_week")
        .agg(
            F.max(F.coalesce(grade == "2", F.lit(False))).alias("failed"),
            F.max(F.coalesce(grade.isin("3", "4", "5"), F.lit(False))).alias("passed"),
            F.coalesce(F.max("s_all"), F.lit(0)).cast("long").alias("events"),
        )
    )
    counts = F.collect_list(F.when(F.col("num_week").isNotNull(), F.struct("num_week", "events")))
    pairs = weekly.groupBy("courseid", "userid").agg(
        F.max("failed").alias("failed"), F.max("passed").alias("passed"), counts.alias("counts")
    )
    pairs = materialize(pairs.where("failed OR passed").drop("passed"), "graded_pairs")

    # One row with the weeks of the semester.
    weeks = pairs.select(F.explode("counts.num_week").alias("w")).distinct().agg(F.collect_list("w").alias("weeks"))

    def events_by(week):
        so_far = F.filter("counts", lambda c: c["num_week"] <= week)
        total = F.aggregate(so_far, F.lit(0).cast("long"), lambda n, c: n + c["events"])
        return F.struct(week.alias("num_week"), total.alias("events"))

    spread = pairs.crossJoin(F.broadcast(weeks)).select("courseid", "failed", F.inline(F.transform("weeks", events_by)))
    alike = spread.groupBy("courseid", "num_week", "events").agg(
        F.count_if("failed").alias("n_failed"), F.count_if(~F.col("failed")).alias("n_passed")
    )
    busier = Window.partitionBy("courseid", "num_week").orderBy(F.desc("events")).rowsBetween(Window.unboundedPreceding, -1)
    half_points = F.col("n_failed") * (2 * F.coalesce(F.sum("n_passed").over(busier), F.lit(0)) + F.col("n_passed"))
    courses = (
        alike.withColumn("half_points", half_points)
        .groupBy("courseid", "num_week")
        .agg((F.sum("n_failed") * F.sum("n_passed")).alias("n"), F.sum("half_points").alias("half_points"))
    )
    return courses.groupBy("num_week").agg(
        F.sum("n").alias("n_comparisons"), F.try_divide(F.sum("half_points"), 2 * F.sum("n")).alias("fail_signal")
    )


def action_grade_effects(logs: DataFrame) -> DataFrame:
    """Grade points that go with one more weekly event of each action, the course and other actions held equal.

    Least squares with a constant for each course.  Values are taken as distances
    from their course's mean, which removes the constants; what remains are sums
    of products for four actions, however many rows and courses there are.
    Where several solutions fit equally, the one with the smallest effects is taken.
    """
    grade = F.when(is_valid_grade(F.col("namer_level")), F.col("namer_level").cast("int"))
    actions = ACTION_COUNT_COLUMNS
    pairs = (
        logs.where(F.col("userid").isNotNull() & F.col("courseid").isNotNull())
        .groupBy("courseid", "userid")
        .agg(F.min(grade).alias("grade"), F.max(grade).alias("highest"), *(F.avg(a).alias(a) for a in actions))
        .where("grade = highest")
        .dropna(subset=actions)
    )
    stored = store(pairs.drop("highest"), "action_means")
    values = [*actions, "grade"]
    means = stored.df.groupBy(F.col("courseid").alias("_course")).agg(*(F.avg(v).alias(f"mean_{v}") for v in values))
    centred = stored.df.join(means, F.col("courseid") == F.col("_course")).select(
        *actions, *((F.col(v) - F.col(f"mean_{v}")).alias(f"from_{v}") for v in values)
    )
    products = [F.sum(F.col(f"from_{a}") * F.col(f"from_{b}")) for a in actions for b in values]
    n, *sums = centred.agg(F.count("*"), *(F.sum(F.col(a) ** 2) for a in actions), *products).first()
    stored.drop()
    rows = []
    if n:
        squares, sums = np.array(sums[: len(actions)]), np.array(sums[len(actions) :]).reshape(len(actions), len(values))
        varies = sums.diagonal() > 1e-20 * squares  # else only rounding is left of it
        sums = sums * varies[:, None] * np.append(varies, True)
        effects = np.linalg.pinv(sums[:, :-1], rcond=1e-10, hermitian=True) @ sums[:, -1]
        rows = [(a, float(e), n) for a, e in zip(actions, effects)]
    return logs.sparkSession.createDataFrame(rows, "action string, effect double, n_pairs long")


def failure_signal_by_week_job(spark: SparkSession, root: str) -> DataFrame:
    return failure_signal_by_week(read_logs(spark, root))


def action_grade_effects_job(spark: SparkSession, root: str) -> DataFrame:
    return action_grade_effects(read_logs(spark, root))


FAILURE_SIGNAL_BY_WEEK_SQL = """
WITH pairs AS (
  SELECT courseid, userid, coalesce(bool_or(namer_level = '2'), false) AS failed
  FROM user_logs WHERE courseid IS NOT NULL AND userid IS NOT NULL
  GROUP BY ALL HAVING bool_or(namer_level IN ('2', '3', '4', '5'))
), counts AS (
  SELECT courseid, userid, num_week, coalesce(max(s_all), 0) AS n
  FROM user_logs JOIN pairs USING (courseid, userid) WHERE num_week IS NOT NULL GROUP BY ALL
), weeks AS (SELECT DISTINCT num_week FROM counts
), totals AS (
  SELECT w.num_week, p.courseid, p.userid, p.failed, coalesce(sum(c.n), 0) AS events
  FROM weeks w CROSS JOIN pairs p
  LEFT JOIN counts c ON c.courseid = p.courseid AND c.userid = p.userid AND c.num_week <= w.num_week
  GROUP BY ALL
), compared AS (
  SELECT f.num_week, CASE WHEN f.events < p.events THEN 1.0 WHEN f.events = p.events THEN 0.5 ELSE 0.0 END AS points
  FROM totals f JOIN totals p ON f.num_week = p.num_week AND f.courseid = p.courseid
  WHERE f.failed AND NOT p.failed
)
SELECT num_week, count(points) AS n_comparisons, avg(points) AS fail_signal
FROM weeks LEFT JOIN compared USING (num_week) GROUP BY num_week
"""
