"""Exact copies against a plain dictionary of texts."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from coursepulse.llm.exact_copies import exact_copies

SCHEMA = "doc_id long, text string, digest string, kept int"


def _expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for text, ids in groups.items():
        top = max(ids, key=lambda i: (i is not None, i or 0))
        sha = hashlib.sha256(text.encode()).hexdigest()
        for i, doc_id in enumerate(ids):
            out.append((doc_id, top, len(ids), i == ids.index(top), sha))
    return sorted(out, key=repr)


def test_largest_id_of_equal_texts_stays(spark):
    rows = [(i, f"text {i % 7}") for i in range(60)]
    rows += [(100 + i, "the same") for i in range(300)]  # one text holds most rows
    rows += [(500, None), (501, ""), (502, " "), (503, "Text 1"), (504, "é"), (505, "é"), (-3, "below"), (-9, "below")]
    rows += [(600, "long " * 300_000), (601, "long " * 300_000), (602, "long " * 300_000 + "x")]
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(9)
    assert sorted((tuple(r) for r in exact_copies(df).collect()), key=repr) == _expected(rows)


def test_one_row_of_a_repeated_id_stays(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c"), (2, "b"), (2, "b")]
    df = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    assert sorted((tuple(r) for r in exact_copies(df).collect()), key=repr) == _expected(rows)


def test_empty_table_gives_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_that_share_a_digest_are_never_merged(spark):
    df = spark.createDataFrame([(1, "ab"), (2, "ac")], "doc_id long, text string")
    with pytest.raises(ValueError, match="share a digest"):
        exact_copies(df, digest=lambda text: F.substring(text, 1, 1))
