"""CSV export parsing and the loads built on it.

The Spark parser is compared line by line with a plain Python tokenizer on
every export line of the test tables, and on made-up lines covering each
rule: quoting, NULL against empty text, padded integers, field counts,
integer range and text length.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.errors import PySparkException

from coursepulse.plans import loading
from coursepulse.schemas import EXPORT_LINE_SCHEMA, INTEGER_LOG_COLUMNS, LOG_COLUMN_NAMES
from coursepulse.sources import exports
from coursepulse.sources.tables import read_log_lines

INT_RANGE = (-(2**31), 2**31 - 1)


def py_fields(line: str):
    """Fields of a CSV line (None for unquoted empty), or None if quoting is broken."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            i = j
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = line.find(",", i)
            token = line[i:] if j < 0 else line[i:j]
            if '"' in token:
                return None
            fields.append(token if token != "" else None)
            if j < 0:
                return fields
            i = j + 1


def py_reason(fields, n=22, int_positions=None):
    int_positions = int_positions if int_positions is not None else [LOG_COLUMN_NAMES.index(c) for c in INTEGER_LOG_COLUMNS]
    if fields is None or len(fields) != n:
        return "field_count"
    ints = [fields[i] for i in int_positions if fields[i] is not None]
    if any(not re.fullmatch(r"[+-]?[0-9]+", v.strip(" ")) for v in ints):
        return "not_integer"
    if any(not INT_RANGE[0] <= int(v.strip(" ")) <= INT_RANGE[1] for v in ints):
        return "out_of_range"
    if any(v is not None and len(v) > 255 for v in fields):
        return "too_long"
    return None


def lines_frame(spark, files: dict[str, list[str]]):
    rows = []
    for k, (name, lines) in enumerate(files.items()):
        stamp = dt.datetime(2025, 6, 1) + dt.timedelta(days=k)
        rows += [(name, stamp, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, EXPORT_LINE_SCHEMA)


def log_line(**values) -> str:
    base = {c: "1" for c in LOG_COLUMN_NAMES}
    base.update(values)
    return ",".join(base[c] for c in LOG_COLUMN_NAMES)


def test_parser_matches_python_tokenizer_on_all_export_lines(spark, tables_dir):
    lines = read_log_lines(spark, tables_dir)
    parsed = {(r["file_name"], r["line_no"]): r for r in exports.parse_log_lines(lines).collect()}
    int_positions = [LOG_COLUMN_NAMES.index(c) for c in INTEGER_LOG_COLUMNS]
    n_checked = 0
    for row in lines.collect():
        if row["line_no"] == 1 or row["line"].strip(" ") == "":
            assert (row["file_name"], row["line_no"]) not in parsed
            continue
        fields = py_fields(row["line"])
        got = parsed[(row["file_name"], row["line_no"])]
        assert got["reason"] == py_reason(fields), row["line"]
        if got["reason"] is None:
            for i, c in enumerate(LOG_COLUMN_NAMES):
                expected = int(fields[i].strip(" ")) if (i in int_positions and fields[i] is not None) else fields[i]
                assert got[c] == expected, (c, row["line"])
        n_checked += 1
    assert n_checked > 1000


def test_quoting_null_and_padding(spark):
    # Made-up export lines covering each quoting rule.
    good = log_line(courseid=" 12 ", s_all_avg='"1,5"', name_vatt='"a""b"', namer_level='""', date_vatt="")
    df = lines_frame(spark, {"f.csv": ["any,header,names", good]})
    row = exports.good_log_rows(df).first()
    assert row["courseid"] == 12
    assert row["s_all_avg"] == "1,5"
    assert row["name_vatt"] == 'a"b'
    assert row["namer_level"] == ""
    assert row["date_vatt"] is None


@pytest.mark.parametrize(
    "line,reason",
    [
        (",".join(["1"] * 21), "field_count"),
        (",".join(["1"] * 23), "field_count"),
        (log_line(userid="x"), "not_integer"),
        (log_line(num_week="1.0"), "not_integer"),
        (log_line(s_all='""'), "not_integer"),
        (log_line(depart="2147483648"), "out_of_range"),
        (log_line(kurs="-2147483649"), "out_of_range"),
        (log_line(name_vatt="я" * 256), "too_long"),
        (log_line(courseid='"12"'), None),
        (log_line(depart="-2147483648"), None),
        (log_line(s_all="+7"), None),
        (log_line(name_vatt="я" * 255), None),
        ('"unterminated,' + ",".join(["1"] * 21), "field_count"),
    ],
)
def test_load_rules(spark, line, reason):
    df = lines_frame(spark, {"f.csv": ["h", line]})
    got = exports.parse_log_lines(df).select("reason").first()[0]
    assert got == reason == py_reason(py_fields(line))


def test_headers_and_blank_lines_are_skipped(spark):
    df = lines_frame(spark, {"a.csv": ["h", "", "   ", log_line()], "b.csv": [log_line(), log_line()]})
    assert exports.parse_log_lines(df).count() == 2


def test_strict_load_fails_on_bad_line(spark):
    df = lines_frame(spark, {"f.csv": ["h", log_line(), log_line(userid="x")]})
    with pytest.raises(PySparkException):
        loading.load_logs_strict(df).collect()


def test_strict_load_of_good_lines(spark):
    df = lines_frame(spark, {"f.csv": ["h", log_line(), log_line(), log_line(userid=" 2 ")]})
    rows = loading.load_logs_strict(df).collect()
    assert len(rows) == 3 and sorted(r["userid"] for r in rows) == [1, 1, 2]


def test_quarantine_load_splits_good_and_bad(spark, tables_dir, tmp_path):
    lines = read_log_lines(spark, tables_dir)
    good, bad = loading.load_logs_with_quarantine(spark, lines, str(tmp_path / "load"))
    parsed = exports.parse_log_lines(lines)
    assert good.count() + bad.count() == parsed.count()
    assert bad.where("reason IS NULL").count() == 0
    assert good.select("file_name", "line_no").distinct().count() == good.count()


def dept_lines(spark, lines):
    return lines_frame(spark, {"d.csv": ["id,name", *lines]})


def test_department_strict_load(spark):
    ok = loading.load_departments_strict(dept_lines(spark, ["1,A", " 2 ,B", '3,"C, ""D"""'])).collect()
    assert sorted(tuple(r) for r in ok) == [(1, "A"), (2, "B"), (3, 'C, "D"')]
    for bad in (["1,A", "1,A"], ["1,A", ",B"], ["1,A", "x,B"], ["1,A,extra"], ["1," + "z" * 256]):
        with pytest.raises(PySparkException):
            loading.load_departments_strict(dept_lines(spark, bad)).collect()


def test_department_key_violations(spark):
    df = dept_lines(spark, ["5,A", " 5 ,B", ",C", "7", "8,D", "x,E", "9,F,G", "9,H", '"10,I'])
    got = sorted((tuple(r) for r in loading.department_key_violations(df).collect()), key=repr)
    assert got == sorted([(5, 2), (None, 1), (9, 2)], key=repr)


def test_latest_departments(spark):
    df = lines_frame(spark, {"a.csv": ["id,name", "1,Old", "2,B"], "b.csv": ["ID,Name", "1,  New  ", "x,bad"]})
    current, skipped = loading.latest_departments(df)
    assert sorted(tuple(r) for r in current.collect()) == [(1, "  New  "), (2, "B")]
    assert skipped.count() == 1


def test_late_files_against_pairs(spark):
    # Made-up landing: week files arrive out of order.
    files = {
        "w1.csv": ["h", log_line(num_week="1")],
        "w3.csv": ["h", log_line(num_week="3")],
        "w2.csv": ["h", log_line(num_week="2")],
        "w4.csv": ["h", log_line(num_week="4")],
        "w0.csv": ["h", log_line(num_week="0")],
    }
    got = {r["file_name"]: r["n_overtaking"] for r in loading.late_export_files(lines_frame(spark, files)).collect()}
    assert got == {"w2.csv": 1, "w0.csv": 4}
