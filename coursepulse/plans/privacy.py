"""A copy of the logs for people outside: no student ids, no rare personal profiles."""

from __future__ import annotations

import hashlib
import hmac
import os
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.schemas import LOG_COLUMN_NAMES
from coursepulse.sources.sinks import materialize
from coursepulse.sources.tables import read_logs

PROFILE_COLUMNS = ["name_osno", "name_formopril", "leveled", "num_sem", "kurs"]
SECRET_VARIABLE = "PSEUDONYM_SECRET"


def student_token(userid: Column, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA256) of each id; NULL stays NULL.

    Student ids are few enough to try all of them, so a plain hash hides
    nothing.  The secret travels inside a function: as a literal it would stand
    in the query plan, and so in the logs and the event history.
    """

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        known = {i: hmac.digest(secret, str(int(i)).encode(), hashlib.sha256).hex() for i in ids.dropna().unique()}
        return ids.map(known).astype(object).where(ids.notna(), None)

    return token(userid)


def pseudonymous_log_copy(logs: DataFrame, secret: bytes, least_students: int = 5) -> DataFrame:
    """The log with ``student`` in place of ``userid`` and the profiles of few students blanked.

    A profile is the combination of funding, study mode, level, semester and
    year on a row.  One that fewer than ``least_students`` students hold in the
    whole table could name them, so its five columns become NULL.
    """
    if not secret:
        raise ValueError("the secret is empty")
    profile = F.struct(*PROFILE_COLUMNS).alias("profile")
    holders = logs.where(F.col("userid").isNotNull()).select(profile, "userid").distinct().groupBy("profile").count()
    # Stored, so Spark knows whether the profiles are few enough to leave the log in place.
    common = materialize(holders.where(F.col("count") >= least_students).select("profile", F.lit(True).alias("common")), "common_profiles")
    marked = logs.withColumn("profile", profile).join(common, "profile", "left")

    def kept(column: str) -> Column:
        return F.when(F.col("common"), F.col(column)).alias(column) if column in PROFILE_COLUMNS else F.col(column)

    return marked.select(student_token(F.col("userid"), secret).alias("student"), *(kept(c) for c in LOG_COLUMN_NAMES if c != "userid"))


def pseudonymous_log_copy_job(spark: SparkSession, root: str) -> DataFrame:
    """The copy under the secret in ``PSEUDONYM_SECRET``; without one, under a new secret that nobody keeps."""
    secret = os.environ.get(SECRET_VARIABLE, "").encode() or secrets.token_bytes(32)
    return pseudonymous_log_copy(read_logs(spark, root), secret)
