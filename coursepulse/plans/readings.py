"""Whether activity counts are weekly numbers or running totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.decimals import convertible_real, repair_decimal_comma
from coursepulse.schemas import AVG_COLUMNS
from coursepulse.sources.tables import read_logs

COUNT_COLUMNS = [c.removesuffix("_avg") for c in AVG_COLUMNS]


def _stored_mean(text: Column) -> Column:
    """The number that a mean's text states, or NULL."""
    repaired = repair_decimal_comma(text)
    return F.when(convertible_real(repaired, blank_as_null=True), F.trim(repaired).try_cast("decimal(27,12)"))


def count_reading_check(logs: DataFrame) -> DataFrame:
    """Per count column: how often it falls from week to week, and which reading its stored mean fits.

    A running total never falls.  If counts are weekly, the stored mean is near
    the mean of the counts so far; if they are totals, near the last one divided
    by the number of weeks.  Weeks whose rows disagree on a column are left out of it.
    """
    version = {c: F.struct(F.col(c).alias("count"), F.col(f"{c}_avg").alias("mean")) for c in COUNT_COLUMNS}
    weeks = (
        logs.where(F.col("courseid").isNotNull() & F.col("userid").isNotNull() & F.col("num_week").isNotNull())
        .groupBy("courseid", "userid", "num_week")
        .agg(*(f(v).alias(f"{c}_{f.__name__}") for c, v in version.items() for f in (F.min, F.max)))
    )
    agreed = weeks.select(
        "courseid", "userid", "num_week",
        *(F.when(F.col(f"{c}_min").eqNullSafe(F.col(f"{c}_max")), F.col(f"{c}_min")).alias(c) for c in COUNT_COLUMNS),
    )
    by_week = Window.partitionBy("courseid", "userid").orderBy("num_week")
    before, so_far = (by_week.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))
    steps = agreed.select(
        *(
            F.struct(
                F.col(c)["count"].alias("count"),
                _stored_mean(F.col(c)["mean"]).alias("mean"),
                F.last(F.col(c)["count"], ignorenulls=True).over(before).alias("previous"),
                F.sum(F.col(c)["count"]).over(so_far).alias("total"),
                F.count(F.col(c)["count"]).over(so_far).cast("decimal(9,0)").alias("n"),
            ).alias(c)
            for c in COUNT_COLUMNS
        )
    )

    def summary(c: str) -> Column:
        s = F.col(c)
        step = s["count"].isNotNull() & s["previous"].isNotNull()

        def fits(total: Column) -> Column:  # the mean is within 0.01 of total / n
            return F.abs(s["mean"] * s["n"] - total) < s["n"] * F.lit(Decimal("0.01"))

        return F.struct(
            F.lit(c).alias("column_name"),
            F.count_if(step).alias("n_steps"),
            F.count_if(step & (s["count"] < s["previous"])).alias("n_falls"),
            F.count_if(step & fits(s["total"])).alias("n_fit_weekly"),
            F.count_if(step & fits(s["count"])).alias("n_fit_total"),
        )

    return steps.agg(F.array(*map(summary, COUNT_COLUMNS)).alias("columns")).select(F.inline("columns"))


def count_reading_check_job(spark: SparkSession, root: str) -> DataFrame:
    return count_reading_check(read_logs(spark, root))


_COLUMN_SQL = r"""
SELECT '{c}' AS column_name, count(*) AS n_steps, count(*) FILTER (n < previous) AS n_falls,
       count(*) FILTER (abs(mean * k - total) < 0.01 * k) AS n_fit_weekly,
       count(*) FILTER (abs(mean * k - n) < 0.01 * k) AS n_fit_total
FROM (
  SELECT n, lag(n) OVER w AS previous, sum(n) OVER w AS total, CAST(row_number() OVER w AS DECIMAL(9, 0)) AS k,
         CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(text AS DECIMAL(27, 12)) END AS mean
  FROM (
    SELECT courseid, userid, num_week, any_value({c}) AS n, trim(replace(any_value({c}_avg), ',', '.'), ' ') AS text
    FROM user_logs WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
    GROUP BY ALL
    HAVING count({c}) = count(*) AND count(DISTINCT {c}) = 1
       AND (count({c}_avg) = 0 OR count({c}_avg) = count(*) AND count(DISTINCT {c}_avg) = 1)
  )
  WINDOW w AS (PARTITION BY courseid, userid ORDER BY num_week)
) WHERE previous IS NOT NULL
"""
COUNT_READING_CHECK_SQL = "UNION ALL".join(_COLUMN_SQL.format(c=c) for c in COUNT_COLUMNS)
