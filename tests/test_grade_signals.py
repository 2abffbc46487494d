"""Effects of actions on grades against least squares with a constant for every course."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from coursepulse.plans.grade_signals import action_grade_effects
from coursepulse.schemas import ACTION_COUNT_COLUMNS

_SCHEMA = "courseid int, userid int, namer_level string, " + ", ".join(f"{a} int" for a in ACTION_COUNT_COLUMNS)


def _expected(rows):
    pairs = defaultdict(list)
    for r in rows:
        if r[0] is not None and r[1] is not None:
            pairs[r[:2]].append(r)
    used = []
    for (course, _), own in pairs.items():
        grades = {r[2] for r in own} & {"2", "3", "4", "5"}
        values = [[r[i] for r in own if r[i] is not None] for i in range(3, 7)]
        if len(grades) == 1 and all(values):
            used.append((course, int(grades.pop()), [np.mean(v) for v in values]))
    courses = sorted({u[0] for u in used})
    x, y = np.array([u[2] for u in used]), np.array([u[1] for u in used], float)
    for c in courses:
        own = [u[0] == c for u in used]
        x[own] -= x[own].mean(axis=0)
        y[own] -= y[own].mean()
    return np.linalg.lstsq(x, y, rcond=1e-8)[0], len(used)


def test_effects_equal_dense_least_squares(spark):
    rng = random.Random(5)

    def count(most):
        return None if rng.random() < 0.1 else rng.randrange(most)

    rows = [
        (rng.choice([1, 2, 3, None]), rng.randrange(60), rng.choice(["2", "3", "4", "5", "x", None]), *(count(m) for m in (9, 5, 7, 4)))
        for _ in range(400)
    ]
    rows += rows[:20]
    got = {r["action"]: r for r in action_grade_effects(spark.createDataFrame(rows, _SCHEMA)).collect()}
    effects, n = _expected(rows)
    assert n > 20 and list(got) == ACTION_COUNT_COLUMNS
    assert all(r["n_pairs"] == n for r in got.values())
    assert np.allclose([r["effect"] for r in got.values()], effects)


def test_equal_actions_share_their_effect(spark):
    rows = [(1, u, str(2 + u % 4), u % 4, u % 4, 3, 0) for u in range(12)]
    got = [r["effect"] for r in action_grade_effects(spark.createDataFrame(rows, _SCHEMA)).collect()]
    assert np.allclose(got, [0.5, 0.5, 0, 0])
    assert action_grade_effects(spark.createDataFrame([], _SCHEMA)).count() == 0
