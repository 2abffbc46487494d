"""The copy of the logs for outsiders, against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from coursepulse.plans.privacy import PROFILE_COLUMNS, pseudonymous_log_copy
from coursepulse.schemas import LOG_COLUMN_NAMES
from coursepulse.sources.tables import read_logs

SECRET = b"made up for the test"


def _check(source, copy):
    holders = defaultdict(set)
    for r in source:
        if r["userid"] is not None:
            holders[tuple(r[c] for c in PROFILE_COLUMNS)].add(r["userid"])

    def rest(row, blank):
        return tuple(None if blank and c in PROFILE_COLUMNS else row[c] for c in LOG_COLUMN_NAMES if c != "userid")

    expected = [(r["userid"], rest(r, len(holders[tuple(r[c] for c in PROFILE_COLUMNS)]) < 5)) for r in source]
    found = [(r["student"], rest(r, False)) for r in copy]
    # Each id has one token everywhere, and the rows of an id are those of its token.
    assert Counter(row for _, row in found) == Counter(row for _, row in expected)
    rows_of = [defaultdict(Counter), defaultdict(Counter)]
    for side, rows in zip(rows_of, (expected, found)):
        for who, row in rows:
            side[who][row] += 1
    assert rows_of[0][None] == rows_of[1][None]
    assert Counter(frozenset(c.items()) for c in rows_of[0].values()) == Counter(frozenset(c.items()) for c in rows_of[1].values())


@pytest.mark.parametrize("scale", ["tables_dir", "odd_dir"])
def test_copy_of_the_test_tables(spark, request, scale):
    logs = read_logs(spark, request.getfixturevalue(scale))
    copy = pseudonymous_log_copy(logs, SECRET)
    assert copy.columns == ["student", *(c for c in LOG_COLUMN_NAMES if c != "userid")]
    _check(logs.collect(), copy.collect())


def test_tokens_depend_on_the_secret_and_nothing_shows_it(spark, tables_dir):
    logs = read_logs(spark, tables_dir).limit(200)

    def tokens(secret):
        return {r[0] for r in pseudonymous_log_copy(logs, secret).select("student").collect()} - {None}

    assert tokens(SECRET) == tokens(SECRET) and not tokens(SECRET) & tokens(b"another")
    plan = pseudonymous_log_copy(logs, SECRET)._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonymous_log_copy(logs, b"")
