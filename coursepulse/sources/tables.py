"""Readers for the portal tables stored as Parquet.

A table folder holds ``user_logs``, ``departments``, ``log_csv_lines`` and
``department_csv_lines`` as ``<name>.parquet``.  Reads are lazy; Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

USER_LOGS = "user_logs"
DEPARTMENTS = "departments"
LOG_CSV_LINES = "log_csv_lines"
DEPARTMENT_CSV_LINES = "department_csv_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_logs(spark: SparkSession, root: str) -> DataFrame:
    """The raw weekly log table."""
    return read_table(spark, root, USER_LOGS)


def read_departments(spark: SparkSession, root: str) -> DataFrame:
    """The department dimension, with ``id`` as a 32-bit integer like ``depart``."""
    depts = read_table(spark, root, DEPARTMENTS)
    return depts.select(F.col("id").cast("int").alias("id"), F.col("name"))


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of the landed weekly log export files."""
    return read_table(spark, root, LOG_CSV_LINES)


def read_department_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of the landed department export files."""
    return read_table(spark, root, DEPARTMENT_CSV_LINES)
