"""Cleaning of the raw log table.

The portal exports its five running weekly means as text with decimal commas.
Cleaning repairs the commas and retypes the columns to 32-bit floats in one
projection over the table (no shuffle); every row and the column order are
kept.  A value that is not a plain decimal number fails the whole job, and a
stored clean table is only published when every value converted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.decimals import repair_decimal_comma, strict_real
from coursepulse.operators.parts import blocks_of, dealt_by
from coursepulse.schemas import ACTION_AVG_COLUMNS, AVG_COLUMNS, LOG_COLUMN_NAMES, OVERALL_AVG_COLUMN
from coursepulse.session import new_work_path
from coursepulse.sources.sinks import read_back, write_table
from coursepulse.sources.tables import read_logs


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


def fix_decimal_comma(df: DataFrame, columns: list[str] = AVG_COLUMNS) -> DataFrame:
    """Replace ',' with '.' in the text ``columns``; numeric columns are left alone."""
    repairs = {c: repair_decimal_comma(F.col(c)) for c in columns if _is_text(df, c)}
    return df.withColumns(repairs) if repairs else df


def to_real(df: DataFrame, columns: list[str], blank_as_null: bool) -> DataFrame:
    """Retype ``columns`` to 32-bit floats; text must be plain decimal numbers.

    Columns that already are floats are kept, other numeric columns are cast,
    so running the step twice gives the same table.
    """
    casts: dict[str, Column] = {}
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.FloatType):
            continue
        if isinstance(dtype, T.StringType):
            casts[c] = strict_real(F.col(c), c, blank_as_null)
        else:
            casts[c] = F.col(c).cast("float")
    return df.withColumns(casts) if casts else df


def fix_comma_overall(logs: DataFrame) -> DataFrame:
    """Repair the overall weekly mean ``s_all_avg``."""
    return fix_decimal_comma(logs, [OVERALL_AVG_COLUMN])


def fix_comma_actions(logs: DataFrame) -> DataFrame:
    """Repair the four per-action weekly means (no row is filtered)."""
    return fix_decimal_comma(logs, ACTION_AVG_COLUMNS)


def fix_comma_every_mean(logs: DataFrame) -> DataFrame:
    """Repair all five weekly means in one pass."""
    return fix_decimal_comma(logs, AVG_COLUMNS)


def cast_overall_strict(logs: DataFrame) -> DataFrame:
    """Repaired ``s_all_avg`` as float; '' and other non-numbers fail the job."""
    return to_real(fix_comma_overall(logs), [OVERALL_AVG_COLUMN], blank_as_null=False)


def cast_actions_blank_to_null(logs: DataFrame) -> DataFrame:
    """Repaired per-action means as floats; '' becomes NULL, other non-numbers fail."""
    return to_real(fix_comma_actions(logs), ACTION_AVG_COLUMNS, blank_as_null=True)


def clean_logs(logs: DataFrame) -> DataFrame:
    """The whole migration: repair five means, retype them, keep every row and column."""
    repaired = fix_comma_every_mean(logs)
    typed = to_real(repaired, [OVERALL_AVG_COLUMN], blank_as_null=False)
    typed = to_real(typed, ACTION_AVG_COLUMNS, blank_as_null=True)
    return typed.select(*LOG_COLUMN_NAMES)


def overall_avg_activity(clean: DataFrame) -> DataFrame:
    """Unweighted mean of the cleaned ``s_all_avg`` over all rows.

    The counts keep the other means in the plan, so a value there that cannot
    be converted fails the job too.
    """
    every_mean_converts = F.greatest(*(F.count(c) for c in ACTION_AVG_COLUMNS)) >= 0
    mean = F.when(every_mean_converts, F.avg(OVERALL_AVG_COLUMN).cast("double"))
    return clean.agg(mean.alias("total_average_activity"))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` rows ordered by course, student, week, then every other column, NULLs last."""
    order = [F.asc_nulls_last(c) for c in df.columns]
    return df.orderBy(*order).limit(n)


# Where a row read from Parquet files stands: its file and its number there.
FILE_POSITION = ("_metadata.file_path", "_metadata.row_index")


def sample_rows(df: DataFrame, n: int = 5, seed: int | None = None, position: Sequence[str] = ()) -> DataFrame:
    """``n`` rows drawn without replacement, each row equally likely.

    Rows are ranked by a seeded 64-bit hash of ``position``, columns that tell
    all rows apart such as :data:`FILE_POSITION`.  Without them the values are
    hashed, and rows that repeat share one draw.  Neither depends on how the
    input is partitioned, so a seed makes the draw repeatable.  The top-n
    selection keeps n rows per task, never sorting the whole table.
    """
    if seed is None:
        import random

        seed = random.SystemRandom().randrange(1 << 31)
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in position or df.columns])
    return df.withColumn("_draw", key).orderBy("_draw").limit(n).drop("_draw")


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all column values (NULLs equal)."""
    return dealt_by(df, df.columns, blocks_of(df)).distinct()


def persist_clean(spark: SparkSession, logs: DataFrame, path: str | None = None) -> DataFrame:
    """Clean ``logs``, store the result at a new location and return it as read back.

    If any value fails conversion the write job fails and nothing is published.
    """
    target = path or new_work_path(spark, "clean_logs")
    write_table(clean_logs(logs), target)
    return read_back(spark, target)


def clean_portal_logs(
    spark: SparkSession, logs: DataFrame, path: str | None = None, position: Sequence[str] = ()
) -> DataFrame:
    """Whole cleaning job: show five random raw rows, clean, store, report the overall mean."""
    sample_rows(logs, 5, position=position).show(truncate=False)
    stored = persist_clean(spark, logs, path)
    return overall_avg_activity(stored)


# Jobs over a table folder ---------------------------------------------------


def fix_comma_one_job(spark: SparkSession, root: str) -> DataFrame:
    return fix_comma_overall(read_logs(spark, root))


def fix_comma_many_job(spark: SparkSession, root: str) -> DataFrame:
    return fix_comma_actions(read_logs(spark, root))


def fix_comma_all_job(spark: SparkSession, root: str) -> DataFrame:
    return fix_comma_every_mean(read_logs(spark, root))


def cast_real_strict_job(spark: SparkSession, root: str) -> DataFrame:
    return cast_overall_strict(read_logs(spark, root))


def cast_real_blank_to_null_job(spark: SparkSession, root: str) -> DataFrame:
    return cast_actions_blank_to_null(read_logs(spark, root))


def clean_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_logs(read_logs(spark, root))


def persist_clean_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return persist_clean(spark, read_logs(spark, root))


def overall_avg_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return overall_avg_activity(clean_logs(read_logs(spark, root)))


def clean_portal_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_portal_logs(spark, read_logs(spark, root), position=FILE_POSITION)


def preview_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return preview(clean_logs(read_logs(spark, root)), 10)


def sample_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_rows(read_logs(spark, root), 5, seed=42, position=FILE_POSITION)


def dedupe_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe(read_logs(spark, root))


# Reference SQL (DuckDB, over views named after the tables) -------------------

_RAW_COLUMNS_SQL = ", ".join(LOG_COLUMN_NAMES)


def _select_with(replacements: dict[str, str]) -> str:
    parts = [f"{replacements[c]} AS {c}" if c in replacements else c for c in LOG_COLUMN_NAMES]
    return ", ".join(parts)


def _real(col: str) -> str:
    return f"CAST(trim(replace({col}, ',', '.')) AS FLOAT)"


def _real_blank(col: str) -> str:
    return f"CAST(nullif(trim(replace({col}, ',', '.')), '') AS FLOAT)"


FIX_COMMA_ONE_SQL = f"SELECT {_select_with({'s_all_avg': "replace(s_all_avg, ',', '.')"})} FROM user_logs"

FIX_COMMA_MANY_SQL = (
    f"SELECT {_select_with({c: f"replace({c}, ',', '.')" for c in ACTION_AVG_COLUMNS})} FROM user_logs"
)

FIX_COMMA_ALL_SQL = f"SELECT {_select_with({c: f"replace({c}, ',', '.')" for c in AVG_COLUMNS})} FROM user_logs"

CAST_REAL_STRICT_SQL = f"SELECT {_select_with({'s_all_avg': _real('s_all_avg')})} FROM user_logs"

CAST_REAL_BLANK_TO_NULL_SQL = (
    f"SELECT {_select_with({c: _real_blank(c) for c in ACTION_AVG_COLUMNS})} FROM user_logs"
)

CLEAN_LOGS_SQL = (
    "SELECT "
    + _select_with({"s_all_avg": _real("s_all_avg"), **{c: _real_blank(c) for c in ACTION_AVG_COLUMNS}})
    + " FROM user_logs"
)

OVERALL_AVG_ACTIVITY_SQL = (
    f"SELECT CAST(avg({_real('s_all_avg')}) AS DOUBLE) AS total_average_activity FROM user_logs"
)

PREVIEW_LOGS_SQL = (
    f"SELECT * FROM ({CLEAN_LOGS_SQL}) ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in LOG_COLUMN_NAMES)
    + " LIMIT 10"
)

DEDUPE_LOGS_SQL = f"SELECT DISTINCT {_RAW_COLUMNS_SQL} FROM user_logs"
