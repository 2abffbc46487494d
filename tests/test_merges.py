"""Incremental loading and the keyed upsert: no row lost or doubled, newest version wins."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.plans import loading
from coursepulse.schemas import AVG_COLUMNS, LOG_COLUMN_NAMES
from coursepulse.sources import exports
from coursepulse.sources.tables import read_log_lines, read_logs


@pytest.fixture(scope="module")
def small_dir(tables_dir):
    return os.path.join(os.path.dirname(tables_dir), "sf0.001")


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_load_holds_every_row_once(spark, small_dir, tmp_path):
    logs, lines = read_logs(spark, small_dir), read_log_lines(spark, small_dir)
    table = loading.incremental_log_load(spark, logs, lines, str(tmp_path / "inc"))
    expected = logs.select(*LOG_COLUMN_NAMES, F.lit(None).cast("string").alias("file_name"),
                           F.lit(None).cast("long").alias("line_no")).unionByName(
        exports.good_log_rows(lines).select(*LOG_COLUMN_NAMES, "file_name", "line_no"))
    assert _multiset(table) == _multiset(expected)


def test_incremental_load_survives_a_stop(spark, small_dir, tmp_path, monkeypatch):
    logs, lines = read_logs(spark, small_dir), read_log_lines(spark, small_dir)
    target = str(tmp_path / "inc")
    real_record = loading.record_loaded_files
    calls = {"n": 0}

    def stop_after_data(files, path):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped before the manifest was written")
        real_record(files, path)

    monkeypatch.setattr(loading, "record_loaded_files", stop_after_data)
    with pytest.raises(RuntimeError):
        loading.append_new_exports(spark, logs, lines, target)
    assert loading.read_incremental_table(spark, target).count() == logs.count()  # the stopped batch is not read
    monkeypatch.setattr(loading, "record_loaded_files", real_record)
    assert loading.append_new_exports(spark, logs, lines, target) == lines.select("file_name").distinct().count()
    assert loading.append_new_exports(spark, logs, lines, target) == 0
    table = loading.read_incremental_table(spark, target)
    n_good = exports.good_log_rows(lines).count()
    assert table.count() == logs.count() + n_good
    assert table.where("file_name IS NOT NULL").select("file_name", "line_no").distinct().count() == n_good
    quarantine = loading.read_incremental_quarantine(spark, target)
    assert quarantine.count() == exports.bad_log_lines(lines).count()


def _py_real(text, blank_as_null):
    if text is None:
        return None
    if text == "" and blank_as_null:
        return None
    t = text.replace(",", ".").strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        raise ValueError(text)
    with np.errstate(over="ignore", under="ignore"):
        value = np.float32(t)
    if not np.isfinite(value) or (value == 0 and float(t) != 0):
        raise ValueError(text)
    return float(value)


def test_upsert_matches_brute_force(spark, small_dir, tmp_path):
    logs, lines = read_logs(spark, small_dir), read_log_lines(spark, small_dir)
    merged = {tuple(r[c] for c in ("courseid", "userid", "num_week")): r
              for r in loading.upsert_clean_logs(spark, logs, lines, str(tmp_path / "m")).collect()}
    candidates = {}
    for source, rows in (("base", logs.collect()), ("line", exports.good_log_rows(lines).collect())):
        for r in rows:
            key = (r["courseid"], r["userid"], r["num_week"])
            if None in key:
                continue
            try:
                values = {c: _py_real(r[c], c != "s_all_avg") for c in AVG_COLUMNS}
            except ValueError:
                continue
            order = (1, r["file_modified"], r["file_name"], r["line_no"]) if source == "line" else (0,)
            candidates.setdefault(key, []).append((source, order, r, values))
    assert set(merged) == set(candidates)
    for key, cands in candidates.items():
        got = merged[key]
        lines_only = [c for c in cands if c[0] == "line"]
        if lines_only:
            winners = [max(lines_only, key=lambda c: c[1])]
        else:
            best = max((c[2]["s_all"] for c in cands if c[2]["s_all"] is not None), default=None)
            winners = [c for c in cands if c[2]["s_all"] == best]
        assert any(got["s_all"] == w[2]["s_all"] and got["namer_level"] == w[2]["namer_level"] for w in winners)


def test_upsert_is_idempotent(spark, small_dir, tmp_path):
    logs, lines = read_logs(spark, small_dir), read_log_lines(spark, small_dir)
    first = loading.upsert_clean_logs(spark, logs, lines, str(tmp_path / "a"))
    second = loading.upsert_clean_logs(spark, logs, lines, str(tmp_path / "b"))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
