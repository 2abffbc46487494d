"""Physical plans: broadcast dimension, top-k without a full sort, pruned scans, no Python,
partial aggregation before each shuffle."""

from __future__ import annotations

from coursepulse.plans import activity, approx, departments, reports
from coursepulse.sources.tables import read_departments, read_logs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_is_broadcast(spark, tables_dir):
    p = plan(departments.courses_per_department(read_logs(spark, tables_dir), read_departments(spark, tables_dir)))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_top_k_has_no_full_sort(spark, tables_dir):
    for df in (reports.peak_activity_by_funding(read_logs(spark, tables_dir)),
               reports.most_active_student(read_logs(spark, tables_dir))):
        assert "TakeOrderedAndProject" in plan(df)


def test_scan_reads_only_needed_columns(spark, tables_dir):
    p = plan(reports.weekly_avg_activity(read_logs(spark, tables_dir)))
    read_schema = p.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<num_week:int,s_all:int>"


def test_grade_filter_reaches_the_scan(spark, tables_dir):
    p = plan(departments.department_most_excellent(read_logs(spark, tables_dir), read_departments(spark, tables_dir)))
    assert "PushedFilters: [IsNotNull(namer_level), EqualTo(namer_level,5)" in p


def test_no_python_in_report_plans(spark, tables_dir):
    logs, depts = read_logs(spark, tables_dir), read_departments(spark, tables_dir)
    for df in (reports.students_per_grade(logs), departments.shared_courses(logs, depts),
               activity.top_students_per_course(logs), reports.funding_share_by_week(logs)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_students_limit_runs_before_the_shuffle(spark, tables_dir):
    p = plan(activity.top_students_per_course(read_logs(spark, tables_dir)))
    assert "WindowGroupLimit" in p


def test_spikes_use_aggregation_not_a_window(spark, tables_dir):
    p = plan(activity.activity_spikes(read_logs(spark, tables_dir)))
    assert "Window" not in p
    assert "partial_avg" in p and "partial_count" in p


def test_failure_share_pre_aggregates_and_broadcasts(spark, tables_dir):
    p = plan(departments.department_failure_share(read_logs(spark, tables_dir), read_departments(spark, tables_dir)))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p
    assert "partial_max" in p and "partial_count" in p


def test_dropout_window_runs_after_aggregation(spark, tables_dir):
    p = plan(activity.course_dropout_weeks(read_logs(spark, tables_dir)))
    window_at = p.index("Window ")
    assert "partial_max" in p[window_at:]
    assert "Exchange hashpartitioning(courseid" in p


def test_distinct_sketches_use_object_buffers(spark, tables_dir):
    p = plan(approx.approx_students_per_grade(read_logs(spark, tables_dir)))
    assert "ObjectHashAggregate" in p and "partial_hll_sketch_agg" in p


def test_spikes_shuffle_a_digest_of_the_columns_they_do_not_return(spark, tables_dir):
    p = plan(activity.activity_spikes(read_logs(spark, tables_dir)))
    keys = [line for line in p.splitlines() if "HashAggregate(keys=" in line]
    assert keys and not any("name_vatt" in line or "date_vatt" in line for line in keys)
