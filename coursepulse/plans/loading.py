"""Loading the landed CSV exports into tables.

Exports are CSV files, or tables of their raw lines (``log_csv_lines``,
``department_csv_lines``).  The jobs here parse them by position with the load
rules of the portal database (see :mod:`coursepulse.functions.csvline`):

* strict loads that fail the job on the first bad record or key violation;
* a quarantining load that keeps good lines and sets bad ones aside;
* an incremental load that appends newly landed files exactly once;
* an upsert that merges export lines into the cleaned table by key;
* profiles of the exports: bad-line reasons, per-column type failures,
  per-file summaries, files that landed late, and re-exported changes.

Parsing is a projection over lines (no shuffle), so it scales with the
number of lines, not of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions import csvline
from coursepulse.functions.decimals import convertible_real, lenient_real
from coursepulse.operators.parts import blocks_of, dealt_by
from coursepulse.plans.quality import table_row_counts
from coursepulse.schemas import (
    ACTION_AVG_COLUMNS,
    AVG_COLUMNS,
    INTEGER_LOG_COLUMNS,
    LOG_COLUMN_NAMES,
    RAW_LOG_SCHEMA,
)
from coursepulse.session import new_work_path
from coursepulse.sources import exports
from coursepulse.sources.csv_files import read_csv_records
from coursepulse.sources.published import is_published, publish, read_published
from coursepulse.sources.sinks import file_system, materialize, read_back, store, write_table
from coursepulse.sources.tables import read_department_lines, read_log_lines, read_logs

KEY_COLUMNS = ["courseid", "userid", "num_week"]
SOURCE_COLUMNS = ["file_name", "line_no"]
_LINE_TYPES = {"file_modified": "timestamp", "file_name": "string", "line_no": "long"}  # in the order that ranks lines


def _latest_line_order() -> Column:
    """Ordering of export lines: later landing, then greater file name, then line number."""
    return F.struct(F.col("file_modified"), F.col("file_name"), F.col("line_no"))


# Strict and quarantining loads -----------------------------------------------


def load_logs_strict(lines: DataFrame) -> DataFrame:
    """The 22-column raw log table from export lines; fails on any bad line."""
    return exports.strict_log_load(lines)


def load_logs_with_quarantine(spark: SparkSession, lines: DataFrame, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse export lines once, storing good rows and quarantined lines.

    One pass classifies every data line and writes the result partitioned by
    load status, so the raw log table (``load_status=good``) and the
    quarantine (``load_status=bad``, with file, line number and reason) come
    from the same scan.  Returns ``(good_rows, bad_lines)`` as read back.
    """
    target = path or new_work_path(spark, "log_load")
    classified = exports.with_load_status(lines)
    write_table(classified, target, partition_by=["load_status"])
    stored = spark.read.schema(classified.schema).parquet(target)
    good = stored.where(F.col("load_status") == "good").select(*LOG_COLUMN_NAMES, *SOURCE_COLUMNS)
    bad = stored.where(F.col("load_status") == "bad").select("file_name", "line_no", "line", "reason")
    return good, bad


def quarantine_bad_log_lines(lines: DataFrame) -> DataFrame:
    """Every bad data line with the first load rule it breaks."""
    return exports.bad_log_lines(lines)


def check_log_types(lines: DataFrame) -> DataFrame:
    """Per column, how many 22-field lines hold a value that would abort a typed load."""
    n = len(LOG_COLUMN_NAMES)
    int_positions = [LOG_COLUMN_NAMES.index(c) for c in INTEGER_LOG_COLUMNS]
    tok = exports.tokenize(lines).where(F.col("_n_fields") == F.lit(n))
    values = csvline.field_values(F.col("_tokens"))
    bad = tok.select(F.explode(csvline.bad_positions(values, int_positions)).alias("_pos"))
    names = F.array(*[F.lit(c) for c in LOG_COLUMN_NAMES])
    return bad.groupBy("_pos").agg(F.count("*").alias("n_bad")).select(
        F.element_at(names, F.col("_pos") + F.lit(1)).alias("column_name"), "n_bad"
    )


def export_file_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: all lines, data lines, bad lines, repeated lines and the weeks covered.

    One scan classifies every line.  Lines are first grouped by (file, text),
    which both counts repeats and pre-aggregates, then by file.
    """
    classified = exports.classify_log_lines(lines, only_data=False)
    good_week = F.when(F.col("is_data") & F.col("reason").isNull(), F.col("num_week"))
    per_text = classified.groupBy("file_name", "line").agg(
        F.max("file_modified").alias("file_modified"),
        F.count("*").alias("_n"),
        F.count_if("is_data").alias("_n_data"),
        F.count_if(F.col("reason").isNotNull()).alias("_n_bad"),
        F.min(good_week).alias("_min_week"),
        F.max(good_week).alias("_max_week"),
    )
    # A data line repeats when an earlier line of its file has the same text;
    # the earliest line of a group is not a repeat unless it is the header.
    repeated = F.when(F.col("_n_data") == F.col("_n"), F.col("_n_data") - F.lit(1)).otherwise(F.col("_n_data"))
    return per_text.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.sum("_n").cast("long").alias("n_lines"),
        F.sum("_n_data").cast("long").alias("n_data"),
        F.sum("_n_bad").cast("long").alias("n_bad"),
        F.sum(F.greatest(repeated, F.lit(0))).cast("long").alias("n_repeated"),
        F.min("_min_week").alias("min_week"),
        F.max("_max_week").alias("max_week"),
    )


def _file_week_spans(lines: DataFrame) -> DataFrame:
    good = exports.good_log_rows(lines).where(F.col("num_week").isNotNull())
    return good.groupBy("file_name").agg(
        F.max("file_modified").alias("file_modified"),
        F.min("num_week").alias("min_week"),
        F.max("num_week").alias("max_week"),
    )


def late_export_files(lines: DataFrame) -> DataFrame:
    """Files that landed after an earlier-landed file holding strictly later weeks.

    For a late file A, ``n_overtaking`` counts files B with
    ``min_week(B) > max_week(A)`` that landed before A.  Instead of pairing
    files, every file B is listed under each week threshold below its
    ``min_week`` that some file uses as ``max_week``; a running count per
    threshold, ordered by landing time, then gives each file A the number of
    B that landed before it.
    """
    # One row per file; stored so the parse runs once for its three uses.
    spans = materialize(_file_week_spans(lines), "file_week_spans")
    thresholds = spans.select(F.col("max_week").alias("threshold")).distinct()
    points = spans.join(thresholds, F.col("threshold") < F.col("min_week")).select(
        "threshold", "file_modified", F.lit(1).alias("_kind"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("int").alias("max_week"),
    )
    queries = spans.select(
        F.col("max_week").alias("threshold"), "file_modified", F.lit(0).alias("_kind"), "file_name", "max_week"
    )
    events = queries.unionByName(points)
    # At equal landing times queries sort first, so only strictly earlier files count.
    running = Window.partitionBy("threshold").orderBy("file_modified", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counted = events.withColumn("n_overtaking", F.sum("_kind").over(running).cast("long"))
    return counted.where((F.col("_kind") == 0) & (F.col("n_overtaking") > 0)).select(
        "file_name", "file_modified", "max_week", "n_overtaking"
    )


def reexport_changes(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Keys whose latest exported ``s_all`` differs from the greatest loaded one."""
    full_key = F.col("courseid").isNotNull() & F.col("userid").isNotNull() & F.col("num_week").isNotNull()
    old = logs.where(full_key).groupBy(*KEY_COLUMNS).agg(F.max("s_all").alias("old_s_all"))
    good = exports.good_log_rows(lines).where(full_key)
    new = good.groupBy(*KEY_COLUMNS).agg(
        F.max_by(F.col("s_all"), _latest_line_order()).alias("new_s_all")
    )
    both = old.join(new, KEY_COLUMNS)
    return both.where(~F.col("old_s_all").eqNullSafe(F.col("new_s_all")))


def restate_weekly_means(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Every key's corrected ``s_all`` and the running mean of its course and student up to that week.

    The latest export line of a key counts, even if its ``s_all`` is NULL; a
    key without a line keeps its greatest loaded one.
    """
    loaded = logs.select(*KEY_COLUMNS, "s_all", *(F.lit(None).cast(t).alias(c) for c, t in _LINE_TYPES.items()))
    exported = exports.good_log_rows(lines).select(*KEY_COLUMNS, "s_all", *_LINE_TYPES)
    full_key = F.col("courseid").isNotNull() & F.col("userid").isNotNull() & F.col("num_week").isNotNull()
    is_line = F.col("file_name").isNotNull()
    # One shuffle serves both the keys and the running means.
    versions = loaded.unionByName(exported).where(full_key).repartition("courseid", "userid")
    current = versions.groupBy(*KEY_COLUMNS).agg(
        F.max(F.when(~is_line, F.col("s_all"))).alias("_loaded"),
        F.max(F.when(is_line, F.struct(*_LINE_TYPES, "s_all"))).alias("_latest"),
    )
    s_all = F.when(F.col("_latest").isNotNull(), F.col("_latest.s_all")).otherwise(F.col("_loaded"))
    so_far = Window.partitionBy("courseid", "userid").orderBy("num_week").rowsBetween(Window.unboundedPreceding, 0)
    return current.select(*KEY_COLUMNS, s_all.alias("s_all")).withColumn("s_all_avg", F.avg("s_all").over(so_far))


# Department loads ------------------------------------------------------------


def load_departments_strict(lines: DataFrame) -> DataFrame:
    """id/name from all department files; fails on a bad line or a NULL or repeated id."""
    return exports.strict_department_load(lines)


def department_key_violations(lines: DataFrame) -> DataFrame:
    """Ids a primary key would reject: NULL, or on more than one line."""
    ids = exports.department_key_candidates(lines)
    counts = ids.groupBy("id").agg(F.count("*").alias("n_rows"))
    return counts.where(F.col("id").isNull() | (F.col("n_rows") > 1))


def latest_departments(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current dimension (latest good line per id) and the skipped lines."""
    parsed = exports.parse_department_lines(lines)
    good = parsed.where(F.col("reason").isNull())
    current = good.groupBy("id").agg(F.max_by(F.col("name"), _latest_line_order()).alias("name"))
    skipped = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return current, skipped


def store_latest_departments(spark: SparkSession, lines: DataFrame, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the merged dimension and the lines it skipped, with the reasons; both are returned as read back."""
    target = path or new_work_path(spark, "departments_latest")
    current, skipped = latest_departments(lines)
    return tuple(
        read_back(spark, write_table(table, f"{target}/{name}"))
        for name, table in (("departments", current), ("skipped_lines", skipped))
    )


def load_logs_csv(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """The raw log table from CSV files, as stored; one bad record fails the load and leaves nothing."""
    return materialize(load_logs_strict(read_csv_records(spark, files)), "user_logs")


def load_departments_csv(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """The department table from CSV files, as stored; a bad record, or a NULL or repeated id, fails the load."""
    return materialize(load_departments_strict(read_csv_records(spark, files)), "departments")


def load_portal_exports(
    spark: SparkSession, log_files: str | list[str], department_files: str | list[str], path: str | None = None
) -> DataFrame:
    """Whole load job: both raw tables from their CSV files, published together, and their row counts.

    :func:`coursepulse.sources.published.read_published` reads the tables at
    ``path``.  If a record of either table is bad, or the job is stopped, there
    is nothing to read.  An earlier load at ``path`` stays and fails the job.
    """
    target = path or new_work_path(spark, "portal_load")
    if is_published(spark, target):
        raise FileExistsError(f"{target} holds an earlier load")
    publish(
        {
            "departments": load_departments_strict(read_csv_records(spark, department_files)),
            "user_logs": load_logs_strict(read_csv_records(spark, log_files)),
        },
        target,
    )
    return table_row_counts({name: read_published(spark, target, name) for name in ("user_logs", "departments")})


# Incremental load ------------------------------------------------------------

_MANIFEST_SCHEMA = "file_name string, file_modified timestamp, batch int"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    fs, place = file_system(spark, path)
    if not fs.exists(place):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def record_loaded_files(files: DataFrame, manifest_path: str) -> None:
    """Append loaded files (file_name, file_modified, batch) to the manifest."""
    files.select("file_name", "file_modified", "batch").write.mode("append").parquet(manifest_path)


def append_new_exports(
    spark: SparkSession,
    snapshot: DataFrame,
    lines: DataFrame,
    table_dir: str,
    landed_until=None,
) -> int:
    """One run of the incremental load; returns the number of files it loaded.

    ``table_dir`` holds two Parquet tables: ``rows``, with a folder for each
    run's batch, in which good rows and quarantined lines lie apart, and
    ``manifest``, with the batch of every loaded file, written last.  Batch 0 is
    the initial snapshot.  Each run loads the files not yet in the manifest
    (landed up to ``landed_until`` if given), parsing each line once.  A run
    that stopped before its manifest was written left a batch that nobody reads
    and that the next run replaces.
    """
    rows_path, manifest_path = f"{table_dir}/rows", f"{table_dir}/manifest"
    last = _read_or_empty(spark, manifest_path, _MANIFEST_SCHEMA).agg(F.max("batch")).first()[0]
    if last is None:
        good = snapshot.select(*LOG_COLUMN_NAMES).withColumn("load_status", F.lit("good"))
        good.write.mode("overwrite").partitionBy("load_status").parquet(f"{rows_path}/batch=0")
        record_loaded_files(spark.createDataFrame([(None, None, 0)], _MANIFEST_SCHEMA), manifest_path)
        last = 0
    landed = lines if landed_until is None else lines.where(F.col("file_modified") <= F.lit(landed_until))
    known = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path).where(F.col("file_name").isNotNull())
    new_lines = landed.join(known.select("file_name"), "file_name", "left_anti")
    new_files = store(new_lines.groupBy("file_name").agg(F.max("file_modified").alias("file_modified")), "new_files")
    loaded = new_files.df.count()
    if loaded:
        parsed = exports.with_load_status(new_lines)
        parsed.write.mode("overwrite").partitionBy("load_status").parquet(f"{rows_path}/batch={last + 1}")
        record_loaded_files(new_files.df.withColumn("batch", F.lit(last + 1)), manifest_path)
    new_files.drop()
    return loaded


def _read_batches(spark: SparkSession, table_dir: str, status: str) -> DataFrame:
    last = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{table_dir}/manifest").agg(F.max("batch")).first()[0]
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_LOG_SCHEMA)
    schema = f"{columns}, file_name string, line_no long, line string, reason string, batch int, load_status string"
    stored = spark.read.schema(schema).parquet(f"{table_dir}/rows")
    return stored.where((F.col("batch") <= last) & (F.col("load_status") == status))


def read_incremental_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The raw log table of an incremental load, with each row's source file and line."""
    return _read_batches(spark, table_dir, "good").select(*LOG_COLUMN_NAMES, "file_name", "line_no")


def read_incremental_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The bad lines that an incremental load set aside, with the reason."""
    return _read_batches(spark, table_dir, "bad").select("file_name", "line_no", "line", "reason")


def incremental_log_load(spark: SparkSession, snapshot: DataFrame, lines: DataFrame, table_dir: str | None = None) -> DataFrame:
    """Run the incremental load as files land and return the final table.

    The landing is replayed in two waves (files landed up to the median
    landing time, then all), followed by a run that finds nothing new.
    """
    target = table_dir or new_work_path(spark, "incremental_logs")
    median = lines.agg(F.percentile_approx("file_modified", 0.5).alias("t")).first()["t"]
    for cutoff in (median, None, None):
        append_new_exports(spark, snapshot, lines, target, landed_until=cutoff)
    return read_incremental_table(spark, target)


# Upsert into the cleaned table -----------------------------------------------


def _clean_candidates(rows: DataFrame) -> DataFrame:
    """Candidates with commas repaired and ``_problem`` set where they cannot merge."""
    ok = F.lit(True)
    for c in AVG_COLUMNS:
        ok = ok & convertible_real(F.col(c), blank_as_null=c in ACTION_AVG_COLUMNS)
    full_key = F.col("courseid").isNotNull() & F.col("userid").isNotNull() & F.col("num_week").isNotNull()
    repaired = rows.withColumns({c: F.replace(F.col(c), F.lit(","), F.lit(".")) for c in AVG_COLUMNS})
    return repaired.select(
        "*",
        F.when(~full_key, F.lit("missing_key")).when(~ok, F.lit("not_real")).alias("_problem"),
        exports.filter_barrier(),
    )


def flag_candidates(logs: DataFrame, lines: DataFrame) -> DataFrame:
    """Loaded rows and good export lines, repaired, with ``_problem`` set where they cannot merge."""
    base = logs.select(
        *LOG_COLUMN_NAMES,
        F.lit(0).alias("_from_line"),
        F.lit(None).cast("timestamp").alias("file_modified"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
    )
    exported = exports.good_log_rows(lines).select(
        *LOG_COLUMN_NAMES, F.lit(1).alias("_from_line"), "file_modified", "file_name", "line_no"
    )
    return _clean_candidates(base.unionByName(exported))


def _split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Candidates that can merge, with typed means, and those that cannot, with the reason."""
    good = exports.rows_where(flagged, F.col("_problem").isNull()).withColumns(
        {c: lenient_real(F.col(c), blank_as_null=c in ACTION_AVG_COLUMNS) for c in AVG_COLUMNS}
    ).drop("_problem")
    bad = exports.rows_where(flagged, F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason")
    return good, bad.select(*LOG_COLUMN_NAMES, "file_name", "line_no", "reason")


def replace_exported_keys(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loaded rows with every key that an export line holds replaced by its latest line, and the quarantine.

    Unlike :func:`upsert_candidates` this keeps all different loaded versions of
    the other keys, each once.
    """
    good, bad = _split_flagged(flagged)
    good = dealt_by(good, KEY_COLUMNS, blocks_of(flagged))
    others = F.struct(*[c for c in LOG_COLUMN_NAMES if c not in KEY_COLUMNS])
    latest = good.where(F.col("_from_line") == 1).groupBy(*KEY_COLUMNS).agg(F.max_by(others, _latest_line_order()).alias("_w"))
    loaded = good.where(F.col("_from_line") == 0).select(*LOG_COLUMN_NAMES).distinct()
    kept = loaded.join(latest.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti").select(*LOG_COLUMN_NAMES)
    return kept.unionByName(latest.select(*KEY_COLUMNS, "_w.*")), bad


def _merge_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, quarantined = _split_flagged(flagged)
    good = dealt_by(good, KEY_COLUMNS, blocks_of(flagged))
    order = F.struct(
        F.col("_from_line"),
        F.col("file_modified"),
        F.col("file_name"),
        F.col("line_no"),
        F.when(F.col("_from_line") == 0, F.col("s_all")).alias("_s_all"),
        F.xxhash64(*[F.col(c) for c in LOG_COLUMN_NAMES]).alias("_tie"),
    )
    winner = good.groupBy(*KEY_COLUMNS).agg(
        F.max_by(F.struct(*[F.col(c) for c in LOG_COLUMN_NAMES if c not in KEY_COLUMNS]), order).alias("_w")
    )
    merged = winner.select(*[F.col(c) if c in KEY_COLUMNS else F.col(f"_w.{c}").alias(c) for c in LOG_COLUMN_NAMES])
    return merged, quarantined


def upsert_candidates(logs: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged clean table (one row per key) and the quarantined candidates.

    Candidates are the loaded rows and the good export lines.  Per key the
    latest export line wins; a key no line holds keeps its loaded version
    with the greatest ``s_all`` (NULL last).  One aggregation per key picks
    the winner by an ordering struct, with a hash of the row as last
    tie-break so that re-runs give the same table.
    """
    return _merge_flagged(flag_candidates(logs, lines))


def upsert_clean_logs(spark: SparkSession, logs: DataFrame, lines: DataFrame, path: str | None = None) -> DataFrame:
    """Write the merged cleaned table and its quarantine; return the table as read back.

    The flagged candidates feed both writes and are stored between them.
    """
    target = path or new_work_path(spark, "clean_logs_merged")
    flagged = store(flag_candidates(logs, lines), "merge_candidates")
    merged, quarantined = _merge_flagged(flagged.df)
    write_table(merged, f"{target}/user_logs")
    write_table(quarantined, f"{target}/quarantine")
    flagged.drop()
    return read_back(spark, f"{target}/user_logs")


# Jobs over a table folder ---------------------------------------------------


def load_logs_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    good, _ = load_logs_with_quarantine(spark, read_log_lines(spark, root))
    return good


def quarantine_bad_log_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return quarantine_bad_log_lines(read_log_lines(spark, root))


def check_log_types_job(spark: SparkSession, root: str) -> DataFrame:
    return check_log_types(read_log_lines(spark, root))


def export_file_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return export_file_summary(read_log_lines(spark, root))


def late_export_files_job(spark: SparkSession, root: str) -> DataFrame:
    return late_export_files(read_log_lines(spark, root))


def reexport_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return reexport_changes(read_logs(spark, root), read_log_lines(spark, root))


def restate_weekly_means_job(spark: SparkSession, root: str) -> DataFrame:
    return restate_weekly_means(read_logs(spark, root), read_log_lines(spark, root))


def load_departments_latest_job(spark: SparkSession, root: str) -> DataFrame:
    current, _ = store_latest_departments(spark, read_department_lines(spark, root))
    return current


def check_department_key_job(spark: SparkSession, root: str) -> DataFrame:
    return department_key_violations(read_department_lines(spark, root))


def incremental_log_load_job(spark: SparkSession, root: str) -> DataFrame:
    return incremental_log_load(spark, read_logs(spark, root), read_log_lines(spark, root))


def upsert_clean_logs_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_clean_logs(spark, read_logs(spark, root), read_log_lines(spark, root))


# Reference SQL (DuckDB, over views named after the tables) -------------------

_SQL_FIELD = '"(?:[^"]|"")*"|[^,"]*'
_INT_COLUMNS_SQL = [LOG_COLUMN_NAMES.index(c) + 1 for c in INTEGER_LOG_COLUMNS]


def _parsed_sql(table: str, only_data: bool = True) -> str:
    """CTE body: the lines of ``table`` with ``is_data``, ``nf`` (field count) and ``v`` (values)."""
    where = "WHERE line_no <> 1 AND trim(line, ' ') <> ''" if only_data else ""
    return f"""
SELECT file_name, file_modified, line_no, line,
       (line_no <> 1 AND trim(line, ' ') <> '') AS is_data,
       CASE WHEN regexp_full_match(line, '(?:{_SQL_FIELD})(?:,(?:{_SQL_FIELD}))*')
            THEN len(toks) ELSE -1 END AS nf,
       list_transform(toks, lambda t: CASE WHEN t = '' THEN NULL
                                      WHEN starts_with(t, '"') THEN replace(t[2:-2], '""', '"')
                                      ELSE t END) AS v
FROM (SELECT *, regexp_extract_all(',' || line, ',({_SQL_FIELD})', 1) AS toks FROM {table} {where})
"""


def _not_int_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+'))"


def _out_of_range_sql(x: str) -> str:
    return (
        f"({x} IS NOT NULL AND regexp_full_match(trim({x}, ' '), '[+-]?[0-9]+') "
        f"AND TRY_CAST(trim({x}, ' ') AS INTEGER) IS NULL)"
    )


def _reason_sql() -> str:
    not_int = " OR ".join(_not_int_sql(f"v[{i}]") for i in _INT_COLUMNS_SQL)
    oor = " OR ".join(_out_of_range_sql(f"v[{i}]") for i in _INT_COLUMNS_SQL)
    long = f"len(list_filter(v, lambda x: length(x) > {255})) > 0"
    return (
        f"CASE WHEN nf <> {len(LOG_COLUMN_NAMES)} THEN 'field_count' WHEN {not_int} THEN 'not_integer' "
        f"WHEN {oor} THEN 'out_of_range' WHEN {long} THEN 'too_long' END"
    )


def _typed_sql() -> str:
    parts = []
    for i, c in enumerate(LOG_COLUMN_NAMES, start=1):
        parts.append(f"CAST(trim(v[{i}], ' ') AS INTEGER) AS {c}" if c in INTEGER_LOG_COLUMNS else f"v[{i}] AS {c}")
    return ", ".join(parts)


LINES_WITH_REASON_SQL = f"SELECT *, {_reason_sql()} AS reason FROM ({_parsed_sql('log_csv_lines')})"
GOOD_LINES_SQL = f"SELECT {_typed_sql()}, file_name, file_modified, line_no FROM ({LINES_WITH_REASON_SQL}) WHERE reason IS NULL"

QUARANTINE_BAD_LOG_LINES_SQL = (
    f"SELECT file_name, line_no, line, reason FROM ({LINES_WITH_REASON_SQL}) WHERE reason IS NOT NULL"
)

LOAD_LOGS_QUARANTINE_SQL = (
    f"SELECT {', '.join(LOG_COLUMN_NAMES)}, file_name, line_no FROM ({GOOD_LINES_SQL})"
)


def _check_types_sql() -> str:
    parts = []
    for i, c in enumerate(LOG_COLUMN_NAMES, start=1):
        bad = f"length(v[{i}]) > 255"
        if c in INTEGER_LOG_COLUMNS:
            bad = f"{bad} OR {_not_int_sql(f'v[{i}]')} OR {_out_of_range_sql(f'v[{i}]')}"
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {bad}) AS n_bad FROM p")
    return (
        f"WITH p AS (SELECT * FROM ({_parsed_sql('log_csv_lines')}) WHERE nf = {len(LOG_COLUMN_NAMES)}) "
        f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE n_bad > 0"
    )


CHECK_LOG_TYPES_SQL = _check_types_sql()

EXPORT_FILE_SUMMARY_SQL = f"""
WITH c AS (SELECT *, CASE WHEN is_data THEN {_reason_sql()} END AS reason
           FROM ({_parsed_sql('log_csv_lines', only_data=False)})),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line ORDER BY line_no) AS occurrence FROM c
)
SELECT file_name, timezone('UTC', max(file_modified)) AS file_modified, count(*) AS n_lines,
       count(*) FILTER (WHERE is_data) AS n_data,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_bad,
       count(*) FILTER (WHERE is_data AND occurrence > 1) AS n_repeated,
       min(CASE WHEN is_data AND reason IS NULL THEN CAST(trim(v[3], ' ') AS INTEGER) END) AS min_week,
       max(CASE WHEN is_data AND reason IS NULL THEN CAST(trim(v[3], ' ') AS INTEGER) END) AS max_week
FROM ranked GROUP BY file_name
"""

LATE_EXPORT_FILES_SQL = f"""
WITH spans AS (
  SELECT file_name, max(file_modified) AS file_modified, min(num_week) AS min_week, max(num_week) AS max_week
  FROM ({GOOD_LINES_SQL}) WHERE num_week IS NOT NULL GROUP BY file_name
)
SELECT a.file_name, timezone('UTC', a.file_modified) AS file_modified, a.max_week, count(*) AS n_overtaking
FROM spans a JOIN spans b ON b.min_week > a.max_week AND b.file_modified < a.file_modified
GROUP BY a.file_name, a.file_modified, a.max_week
"""

REEXPORT_CHANGES_SQL = f"""
WITH old AS (
  SELECT courseid, userid, num_week, max(s_all) AS old_s_all FROM user_logs
  WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
  GROUP BY courseid, userid, num_week
), ranked AS (
  SELECT courseid, userid, num_week, s_all,
         row_number() OVER (PARTITION BY courseid, userid, num_week
                            ORDER BY file_modified DESC, file_name DESC, line_no DESC) AS rn
  FROM ({GOOD_LINES_SQL}) WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
)
SELECT o.courseid, o.userid, o.num_week, o.old_s_all, r.s_all AS new_s_all
FROM old o JOIN ranked r USING (courseid, userid, num_week)
WHERE r.rn = 1 AND o.old_s_all IS DISTINCT FROM r.s_all
"""

RESTATE_WEEKLY_MEANS_SQL = f"""
WITH ranked AS (
  SELECT courseid, userid, num_week, s_all,
         row_number() OVER (PARTITION BY courseid, userid, num_week
                            ORDER BY file_modified DESC, file_name DESC, line_no DESC) AS rn
  FROM ({GOOD_LINES_SQL})
), keys AS (
  SELECT courseid, userid, num_week, s_all FROM ranked WHERE rn = 1
  UNION ALL
  SELECT courseid, userid, num_week, max(s_all) FROM user_logs l
  WHERE NOT EXISTS (FROM ranked r WHERE (r.courseid, r.userid, r.num_week) = (l.courseid, l.userid, l.num_week))
  GROUP BY courseid, userid, num_week
)
SELECT *, avg(s_all) OVER (PARTITION BY courseid, userid ORDER BY num_week) AS s_all_avg
FROM keys WHERE courseid IS NOT NULL AND userid IS NOT NULL AND num_week IS NOT NULL
"""

DEPARTMENT_LINES_WITH_REASON_SQL = f"""
SELECT *, CASE WHEN nf <> 2 THEN 'field_count'
               WHEN {_not_int_sql('v[1]')} THEN 'not_integer'
               WHEN {_out_of_range_sql('v[1]')} THEN 'out_of_range'
               WHEN length(v[1]) > 255 OR length(v[2]) > 255 THEN 'too_long'
               WHEN v[1] IS NULL THEN 'null_id' END AS reason,
       CAST(trim(v[1], ' ') AS INTEGER) AS id, v[2] AS name
FROM ({_parsed_sql('department_csv_lines')})
"""

LOAD_DEPARTMENTS_LATEST_SQL = f"""
SELECT id, name FROM (
  SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY file_modified DESC, file_name DESC,
                                      line_no DESC) AS rn
  FROM ({DEPARTMENT_LINES_WITH_REASON_SQL}) WHERE reason IS NULL
) WHERE rn = 1
"""

CHECK_DEPARTMENT_KEY_SQL = f"""
WITH ids AS (
  SELECT CASE WHEN v[1] IS NULL OR trim(v[1], ' ') = '' THEN NULL
              ELSE CAST(trim(v[1], ' ') AS INTEGER) END AS id
  FROM ({_parsed_sql('department_csv_lines')})
  WHERE v[1] IS NULL OR trim(v[1], ' ') = ''
     OR (regexp_full_match(trim(v[1], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(v[1], ' ') AS INTEGER) IS NOT NULL)
)
SELECT id, count(*) AS n_rows FROM ids GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

INCREMENTAL_LOG_LOAD_SQL = f"""
SELECT {', '.join(LOG_COLUMN_NAMES)}, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
FROM user_logs
UNION ALL
SELECT {', '.join(LOG_COLUMN_NAMES)}, file_name, line_no FROM ({GOOD_LINES_SQL})
"""
