"""Large tables are grouped in small parts, and only the lines that need it are shuffled."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from coursepulse.functions import csvline
from coursepulse.plans import cleaning, loading
from coursepulse.schemas import INTEGER_LOG_COLUMNS, LOG_COLUMN_NAMES
from coursepulse.sources.tables import read_log_lines, read_logs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def merged(logs, lines):
    return loading.replace_exported_keys(loading.flag_candidates(logs, lines))[0]


@pytest.mark.parametrize("find", [cleaning.dedupe])
def test_rows_are_dealt_out_before_they_are_grouped(spark, tables_dir, find):
    plan = plan_of(find(read_logs(spark, tables_dir)))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange") :]


def test_merge_deals_rows_out_once(spark, tables_dir):
    plan = plan_of(merged(read_logs(spark, tables_dir), read_log_lines(spark, tables_dir)))
    assert "Exchange" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_ordinary_lines_are_known_as_good_by_one_pattern(spark):
    """Made-up lines: the pattern accepts the common good ones and no bad one."""
    good = ['5, -7 ,,5,"1,5"', "5,5,5,5,5"]
    unsure = ["x,5,5,5,5", " ,5,5,5,5", "99999999999,5,5,5,5", '"5",5,5,5,5', "5,5,5,5", '5,5,5,5,a"b', f"5,5,5,5,{'a' * 256}"]
    n, places = len(LOG_COLUMN_NAMES), [LOG_COLUMN_NAMES.index(c) for c in INTEGER_LOG_COLUMNS]
    rows = [(line + "," * (n - 5), line in good) for line in good + unsure]
    found = spark.createDataFrame(rows, "line string, good boolean").select(
        "good", csvline.surely_good(F.col("line"), n, places).alias("sure")
    )
    assert all(r["good"] == r["sure"] for r in found.collect())
