"""What reports would have said on earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.plans.loading import GOOD_LINES_SQL
from coursepulse.sources import exports
from coursepulse.sources.tables import read_log_lines, read_logs

_KEY = ["courseid", "userid", "num_week"]


def weekly_means_as_known(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys and mean ``s_all`` of each week as known at the end of every day on which exports landed.

    A key (course, student and week) is stored once for each day on which it
    changed, as the difference to what was known before.  Adding these up by week
    gives every day's report without copying the logs for each day.
    """
    full_key = F.col("courseid").isNotNull() & F.col("userid").isNotNull() & F.col("num_week").isNotNull()
    landed = F.to_date("file_modified")
    loaded = logs.where(full_key).groupBy(*_KEY).agg(F.max("s_all").alias("s_all")).withColumn("day", F.lit(None).cast("date"))
    exported = (
        exports.good_log_rows(lines)
        .where(full_key & F.col("file_modified").isNotNull())
        .groupBy(*_KEY, landed.alias("day"))
        .agg(F.max_by("s_all", F.struct("file_modified", "file_name", "line_no")).alias("s_all"))
    )
    in_turn = Window.partitionBy(*_KEY).orderBy(F.asc_nulls_first("day"))
    versions = loaded.unionByName(exported).select(
        "num_week", "day", "s_all", F.lag("s_all").over(in_turn).alias("before"), F.row_number().over(in_turn).alias("turn")
    )
    changes = versions.groupBy("num_week", "day").agg(
        F.count_if(F.col("turn") == 1).alias("n_keys"),
        (F.count("s_all") - F.count("before")).alias("n_counts"),
        (F.coalesce(F.sum("s_all"), F.lit(0)) - F.coalesce(F.sum("before"), F.lit(0))).alias("events"),
    )
    weeks = changes.groupBy("num_week").agg(F.collect_list(F.struct("day", "n_keys", "n_counts", "events")).alias("changes"))
    days = lines.agg(F.collect_set(landed).alias("days"))  # one row
    by_day = weeks.crossJoin(F.broadcast(days)).select("num_week", "changes", F.explode("days").alias("report_day"))
    known = F.filter("changes", lambda c: c["day"].isNull() | (c["day"] <= F.col("report_day")))

    def total(part: str):
        return F.aggregate(known, F.lit(0).cast("long"), lambda n, c: n + c[part])

    return by_day.select(
        "report_day", "num_week", total("n_keys").alias("n_keys"), F.try_divide(total("events"), total("n_counts")).alias("avg_s_all")
    ).where("n_keys > 0")


def weekly_means_as_known_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_means_as_known(read_logs(spark, root), read_log_lines(spark, root))


WEEKLY_MEANS_AS_KNOWN_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', file_modified) AS DATE) AS report_day FROM log_csv_lines),
known AS (
  SELECT report_day, courseid, userid, num_week, s_all,
         row_number() OVER (PARTITION BY report_day, courseid, userid, num_week
                            ORDER BY file_modified DESC, file_name DESC, line_no DESC) AS rn
  FROM days JOIN ({GOOD_LINES_SQL}) ON CAST(timezone('UTC', file_modified) AS DATE) <= report_day
), keys AS (
  SELECT report_day, courseid, userid, num_week, s_all FROM known WHERE rn = 1
  UNION ALL
  SELECT report_day, courseid, userid, num_week, max(s_all)
  FROM (FROM days CROSS JOIN user_logs) ANTI JOIN known USING (report_day, courseid, userid, num_week)
  GROUP BY ALL
)
SELECT report_day, num_week, count(*) AS n_keys, avg(s_all) AS avg_s_all
FROM keys WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL GROUP BY ALL
"""
