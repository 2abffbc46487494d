"""Approximate distinct counts and quantiles for very large logs.

Exact distinct counts shuffle every distinct (group, value) pair.  These
variants keep a fixed-size HyperLogLog sketch per group (DataSketches HLL with
2^16 buckets: relative standard error about 0.4%, so the 2% bound holds with
a wide margin) and merge sketches instead, which costs one small shuffle no
matter how many students there are.  The sketch is one binary aggregation
buffer per group, so the partial aggregation stays cheap per row; Spark's
``approx_count_distinct`` at the same accuracy carries thousands of buffer
columns per group instead.  Quantiles use Spark's mergeable percentile sketch with a rank error of
at most 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.codes import is_valid_grade
from coursepulse.operators.joins import with_department
from coursepulse.sources.tables import read_departments, read_logs

# log2 of the number of buckets in the distinct-count sketches.
DISTINCT_LG_K = 16
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str, lg_k: int = DISTINCT_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``column`` (as a double)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_students_per_grade(logs: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    return (
        logs.where(is_valid_grade(F.col("namer_level")))
        .groupBy("namer_level")
        .agg(approx_distinct("userid", lg_k).alias("approx_student_count"))
    )


def approx_courses_per_department(logs: DataFrame, depts: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    joined = with_department(logs.select("courseid", "depart"), depts)
    return joined.groupBy("name").agg(
        approx_distinct("courseid", lg_k).alias("approx_course_count")
    )


def approx_students_per_week(logs: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    return (
        logs.where(F.col("num_week").isNotNull())
        .groupBy("num_week")
        .agg(approx_distinct("userid", lg_k).alias("approx_students"))
    )


def approx_weekly_s_all_quantiles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per week: the number of ``s_all`` values and their approximate median and 90th percentile."""
    rows = logs.where(F.col("num_week").isNotNull() & F.col("s_all").isNotNull())
    q = F.percentile_approx("s_all", [0.5, 0.9], accuracy)
    return rows.groupBy("num_week").agg(F.count("s_all").alias("n_values"), q.alias("_q")).select(
        "num_week", "n_values", F.col("_q")[0].alias("p50_s_all"), F.col("_q")[1].alias("p90_s_all")
    )


def approx_students_per_grade_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_students_per_grade(read_logs(spark, root))


def approx_courses_per_department_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_courses_per_department(read_logs(spark, root), read_departments(spark, root))


def approx_students_per_week_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_students_per_week(read_logs(spark, root))


def approx_weekly_s_all_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_weekly_s_all_quantiles(read_logs(spark, root))
