"""Grading severity against a dense least-squares solution."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from coursepulse.plans.grading import course_grading_severity
from coursepulse.sources.tables import read_logs


def _dense(observed):
    observed = sorted(set(observed))
    students, courses = (sorted({o[i] for o in observed}) for i in (0, 1))
    rows = np.zeros((len(observed), len(students) + len(courses)))
    grades = np.array([o[2] for o in observed], float)
    for i, (student, course, _) in enumerate(observed):
        rows[i, students.index(student)] = rows[i, len(students) + courses.index(course)] = 1
    mean = grades.mean()
    solved = np.linalg.solve(rows.T @ rows + np.eye(rows.shape[1]), rows.T @ (grades - mean))
    out = {}
    for k, course in enumerate(courses):
        own = [g for _, c, g in observed if c == course]
        out[course] = (len(own), sum(own) / len(own), mean + solved[len(students) + k])
    return out


def _check(found, expected, most):
    assert {r["courseid"] for r in found} == set(expected)
    for r in found:
        n, mean, adjusted = expected[r["courseid"]]
        assert r["n_grades"] == n and abs(r["mean_grade"] - mean) < 1e-9
        assert abs(r["adjusted_grade"] - adjusted) <= most


def test_matches_the_dense_solution_on_made_up_grades(spark):
    rng = random.Random(4)
    rows = []
    for student in range(150):
        for course in rng.sample(range(12), rng.randint(1, 5)):
            grade = min(5, max(2, round(rng.gauss(4 - course / 8 + (student % 3) / 2, 0.6))))
            rows += [(student, course, str(grade))] * rng.randint(1, 3)
    rows += [(1, 3, "2"), (1, 3, "5"), (None, 3, "2"), (1, None, "2"), (2, 3, "n/a"), (2, 3, None), (2, 99, "")]
    df = spark.createDataFrame(rows, "userid int, courseid int, namer_level string")
    observed = [(s, c, int(g)) for s, c, g in rows if s is not None and c is not None and g in ("2", "3", "4", "5")]
    _check(course_grading_severity(df).collect(), _dense(observed), 0.0005)
    _check(course_grading_severity(df, accuracy=1e-9).collect(), _dense(observed), 1e-9)


def test_matches_the_dense_solution_on_the_test_tables(spark, tables_dir):
    logs = read_logs(spark, tables_dir.replace("sf0.01", "sf0.001"))
    valid = logs.where(F.col("namer_level").isin("2", "3", "4", "5")).dropna(subset=["userid", "courseid"])
    observed = [(r[0], r[1], int(r[2])) for r in valid.select("userid", "courseid", "namer_level").distinct().collect()]
    _check(course_grading_severity(logs).collect(), _dense(observed), 0.0005)


def test_without_grades_there_are_no_courses(spark):
    df = spark.createDataFrame([(1, 2, None)], "userid int, courseid int, namer_level string")
    assert course_grading_severity(df).collect() == []
