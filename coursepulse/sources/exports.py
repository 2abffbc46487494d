"""Parsing of landed CSV export lines into typed rows.

Each export file's first line is a header whose names vary and is skipped;
blank lines are skipped too.  Data lines map by position to the table's
columns.  :func:`parse_log_lines` classifies every data line in one pass: the
first load rule it breaks (``reason``) or NULL, plus the typed columns.  The
loaders below build on it: a strict load that fails the job on a bad line, a
quarantining load that sets bad lines aside, and the department loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions import csvline
from coursepulse.schemas import INTEGER_LOG_COLUMNS, LOG_COLUMN_NAMES

LINE_KEYS = ["file_name", "file_modified", "line_no"]
HEADER_LINE_NO = 1

# Why a department line is set aside beyond the shared CSV rules.
REASON_NULL_ID = "null_id"


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header that are not blank."""
    return lines.where(_is_data_line())


def _is_data_line() -> Column:
    return (F.col("line_no") != F.lit(HEADER_LINE_NO)) & ~csvline.is_blank(F.col("line"))


def tokenize(lines: DataFrame, only_data: bool = True) -> DataFrame:
    """Lines with their raw fields (``_tokens``) and field count (``_n_fields``, -1 if unsplittable)."""
    source = data_lines(lines) if only_data else lines
    tokens = csvline.split_fields(F.col("line"))
    return source.select(*LINE_KEYS, "line", _is_data_line().alias("is_data"), tokens.alias("_tokens")).select(
        *LINE_KEYS,
        "line",
        "is_data",
        "_tokens",
        csvline.field_count(F.col("line"), F.col("_tokens")).alias("_n_fields"),
    )


def classify_log_lines(lines: DataFrame, only_data: bool = True) -> DataFrame:
    """Lines with ``is_data``, their first failing rule (``reason``) and typed columns.

    Columns: file_name, file_modified, line_no, line, is_data, reason, then the
    22 log columns (integers read from trimmed text, text unchanged).  The
    typed columns are only meaningful where ``reason`` is NULL; ``reason`` is
    NULL for header and blank lines.  With ``only_data`` the header and blank
    lines are dropped first.
    """
    tok = tokenize(lines, only_data)
    n_columns = len(LOG_COLUMN_NAMES)
    int_positions = [LOG_COLUMN_NAMES.index(c) for c in INTEGER_LOG_COLUMNS]
    staged = tok.select(
        *LINE_KEYS,
        "line",
        "is_data",
        "_n_fields",
        csvline.field_values(F.col("_tokens")).alias("_values"),
    )
    values = F.col("_values")
    reason = F.when(
        F.col("is_data") & ~csvline.surely_good(F.col("line"), n_columns, int_positions),
        csvline.first_reason(
            F.col("_n_fields"), n_columns, values, csvline.at_positions(values, int_positions)
        ),
    )
    typed = [
        (csvline.integer_value(F.get(values, i)) if i in int_positions else F.get(values, i)).alias(name)
        for i, name in enumerate(LOG_COLUMN_NAMES)
    ]
    return staged.select(*LINE_KEYS, "line", "is_data", reason.alias("reason"), *typed, filter_barrier())


def filter_barrier() -> Column:
    """A column that keeps later filters above the projection that computes it.

    Spark pushes a filter below a projection by inlining the projected
    expressions into the filter, which for the parse would run it twice per
    line (and before lines are spread over tasks).  It never pushes through a
    projection holding a non-deterministic expression such as the task's
    partition id, so filters on ``reason`` test the computed column.
    """
    return F.spark_partition_id().alias("_task")


def rows_where(parsed: DataFrame, condition: Column) -> DataFrame:
    """Rows of a frame carrying :func:`filter_barrier` that meet ``condition``.

    The filter also references the barrier column, so the optimizer can
    neither prune it nor move the filter below the parse.
    """
    return parsed.where(condition & (F.col("_task") >= F.lit(0))).drop("_task")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its first failing rule (``reason``) and typed columns."""
    return classify_log_lines(lines, only_data=True)


def with_load_status(lines: DataFrame, only_data: bool = True) -> DataFrame:
    """Lines of logs parsed once, with ``load_status`` good or bad, or skipped for headers and blank lines."""
    return _with_status(classify_log_lines(lines, only_data)).drop("is_data", "_task")


def _with_status(classified: DataFrame) -> DataFrame:
    status = F.when(~F.col("is_data"), "skipped").when(F.col("reason").isNull(), "good").otherwise("bad")
    return classified.withColumn("load_status", status)


def good_log_rows(lines: DataFrame) -> DataFrame:
    """The 22 log columns plus the source line keys for lines that pass the load."""
    parsed = parse_log_lines(lines)
    return rows_where(parsed, F.col("reason").isNull()).select(*LOG_COLUMN_NAMES, *LINE_KEYS)


def bad_log_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no, line, reason for each data line that fails the load."""
    parsed = parse_log_lines(lines)
    return rows_where(parsed, F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def strict_log_load(lines: DataFrame) -> DataFrame:
    """The 22-column raw table; the job fails on the first bad line."""
    parsed = parse_log_lines(lines)
    fail = F.raise_error(
        F.concat(
            F.lit("bad export line: "),
            F.col("file_name"),
            F.lit(" line "),
            F.col("line_no").cast("string"),
            F.lit(" ("),
            F.col("reason"),
            F.lit(")"),
        )
    )
    guarded = rows_where(parsed, F.when(F.col("reason").isNotNull(), fail).otherwise(F.lit(True)))
    return guarded.select(*LOG_COLUMN_NAMES)


def departments_with_load_status(lines: DataFrame) -> DataFrame:
    """All lines of department files with ``load_status``, like those of :func:`with_load_status`."""
    return _with_status(_classify_department_lines(lines, only_data=False)).drop("is_data")


def parse_department_lines(lines: DataFrame) -> DataFrame:
    """Department data lines with their first failing rule and id/name.

    Columns: file_name, file_modified, line_no, line, reason, id, name.
    """
    return _classify_department_lines(lines, only_data=True).drop("is_data")


def _classify_department_lines(lines: DataFrame, only_data: bool) -> DataFrame:
    tok = tokenize(lines, only_data)
    staged = tok.select(
        *LINE_KEYS,
        "line",
        "is_data",
        "_n_fields",
        csvline.field(F.col("_tokens"), 0).alias("_id"),
        csvline.field(F.col("_tokens"), 1).alias("_name"),
    )
    raw_id, raw_name = F.col("_id"), F.col("_name")
    reason = (
        F.when(F.col("_n_fields") != F.lit(2), F.lit(csvline.REASON_FIELD_COUNT))
        .when(csvline.integer_not_number(raw_id), F.lit(csvline.REASON_NOT_INTEGER))
        .when(csvline.integer_out_of_range(raw_id), F.lit(csvline.REASON_OUT_OF_RANGE))
        .when(csvline.too_long(raw_id) | csvline.too_long(raw_name), F.lit(csvline.REASON_TOO_LONG))
        .when(raw_id.isNull(), F.lit(REASON_NULL_ID))
    )
    return staged.select(
        *LINE_KEYS,
        "line",
        "is_data",
        F.when(F.col("is_data"), reason).alias("reason"),
        csvline.integer_value(raw_id).alias("id"),
        raw_name.alias("name"),
    )


def strict_department_load(lines: DataFrame) -> DataFrame:
    """id, name from all department files; fails on a bad line, a NULL or a repeated id."""
    parsed = parse_department_lines(lines)
    same_id = F.count(F.lit(1)).over(Window.partitionBy("id"))
    checked = parsed.withColumn("_same_id", same_id)
    fail_line = F.raise_error(
        F.concat(F.lit("bad department line: "), F.col("file_name"), F.lit(" line "),
                 F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"))
    )
    fail_key = F.raise_error(
        F.concat(F.lit("department id on more than one line: "), F.col("id").cast("string"))
    )
    guarded = checked.where(
        F.when(F.col("reason").isNotNull(), fail_line)
        .when(F.col("_same_id") > F.lit(1), fail_key)
        .otherwise(F.lit(True))
    )
    return guarded.select("id", "name")


def department_key_candidates(lines: DataFrame) -> DataFrame:
    """id of each department data line whose trimmed first field is empty or an integer.

    Lines with any number of fields count; an empty first field gives a NULL id.
    A line with a stray or unclosed quote has no fields and does not count.
    """
    tok = tokenize(lines).where(F.col("_n_fields") > 0)
    first = csvline.field(F.col("_tokens"), 0)
    staged = tok.select(first.alias("_id"))
    raw = F.col("_id")
    empty = raw.isNull() | (F.trim(raw) == F.lit(""))
    integer = ~csvline.integer_not_number(raw) & ~csvline.integer_out_of_range(raw)
    return staged.where(empty | integer).select(
        F.when(empty, F.lit(None).cast("int")).otherwise(csvline.integer_value(raw)).alias("id")
    )
