"""Column names and schemas of the portal tables.

``user_logs`` holds one row per course, student and week as exported by the
portal.  In its raw form the five weekly-mean columns are text with decimal
commas; the clean form holds them as 32-bit floats.  ``departments`` is the
small id/name dimension.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 user_logs columns in export (load) order, with their raw types.
LOG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("courseid", T.IntegerType()),
    ("userid", T.IntegerType()),
    ("num_week", T.IntegerType()),
    ("s_all", T.IntegerType()),
    ("s_all_avg", T.StringType()),
    ("s_course_viewed", T.IntegerType()),
    ("s_course_viewed_avg", T.StringType()),
    ("s_q_attempt_viewed", T.IntegerType()),
    ("s_q_attempt_viewed_avg", T.StringType()),
    ("s_a_course_module_viewed", T.IntegerType()),
    ("s_a_course_module_viewed_avg", T.StringType()),
    ("s_a_submission_status_viewed", T.IntegerType()),
    ("s_a_submission_status_viewed_avg", T.StringType()),
    ("namer_level", T.StringType()),
    ("name_vatt", T.StringType()),
    ("depart", T.IntegerType()),
    ("name_osno", T.StringType()),
    ("name_formopril", T.StringType()),
    ("leveled", T.StringType()),
    ("num_sem", T.IntegerType()),
    ("kurs", T.IntegerType()),
    ("date_vatt", T.StringType()),
]

LOG_COLUMN_NAMES: list[str] = [name for name, _ in LOG_COLUMNS]

INTEGER_LOG_COLUMNS: list[str] = [
    name for name, dtype in LOG_COLUMNS if isinstance(dtype, T.IntegerType)
]

# The running weekly means, stored as text in the raw table.
AVG_COLUMNS: list[str] = [
    "s_all_avg",
    "s_course_viewed_avg",
    "s_q_attempt_viewed_avg",
    "s_a_course_module_viewed_avg",
    "s_a_submission_status_viewed_avg",
]

# The overall mean is cast strictly; the four per-action means map '' to NULL.
OVERALL_AVG_COLUMN = "s_all_avg"
ACTION_AVG_COLUMNS: list[str] = AVG_COLUMNS[1:]

# The four counted actions that make up part of s_all.
ACTION_COUNT_COLUMNS: list[str] = [
    "s_course_viewed",
    "s_q_attempt_viewed",
    "s_a_course_module_viewed",
    "s_a_submission_status_viewed",
]

RAW_LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LOG_COLUMNS])

CLEAN_LOG_SCHEMA = T.StructType(
    [
        T.StructField(n, T.FloatType() if n in AVG_COLUMNS else t, True)
        for n, t in LOG_COLUMNS
    ]
)

DEPARTMENT_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType(), True), T.StructField("name", T.StringType(), True)]
)

# Raw lines of landed export files, one row per line.
EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("file_modified", T.TimestampType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The longest text a VARCHAR(255) column of the portal database accepts.
MAX_TEXT_LENGTH = 255

# Grades as stored: '2' fails, '5' is excellent.
VALID_GRADES: list[str] = ["2", "3", "4", "5"]
FAILING_GRADE = "2"
EXCELLENT_GRADE = "5"
