"""Personal data against plain pattern searches, and disguises by hand.  All identifiers are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from coursepulse.llm import queries
from coursepulse.llm.personal_data import KINDS, find_personal_data, mask_personal_data, masked, personal_spans, plain_spans


def searched(text):
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", m)] * all(int(x) <= 255 for x in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        checked = sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(d[::-1])) % 10 == 0
        found += [("card", m)] * (16 <= len(d) <= 19 and checked)
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return [(k, *m.span()) for k, m in found]


def test_plain_spans_equal_searches():
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "x", " ", "-", "+", "1", "22", "255", "256", "4111 1111 1111 1111", "(", ")", "é", "mail.org", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert plain_spans(text) == searched(text), text


def test_disguised_identifiers_map_back():
    for hidden, kind in [
        ("jane.doe (at) mail [dot] example [dot] org", "email"),
        ("jane at example dot org", "email"),
        ("jаne@exаmple.org", "email"),  # Cyrillic а
        ("plus four nine one five two five five five zero one zero", "phone"),
        ("10 dot 20 dot 30 dot 40", "ip"),
        ("４１１１ １１１１ １１１１ １１１１", "card"),
    ]:
        text = f"Ö write to {hidden}, soon. One dot here."
        spans = [s for s in personal_spans(text) if s.disguised]
        assert [(s.kind, text[s.start : s.end]) for s in spans if s.kind == kind] == [(kind, hidden)]
    for clean in ["look at example.com now", "one two three", "Version 2.0 at the dot", "she met me at noon on a dot matrix", "ντο"]:
        assert personal_spans(clean) == []


def test_each_disguise_is_found_in_a_text_of_its_own():
    for hidden, kind in [
        ("plus 1 415 555 0100", "phone"),
        ("+1 415 five 55 0100", "phone"),
        ("4111 1111 1111 111 one", "card"),
        ("10.20.30.four", "ip"),
        ("jane(at)example.org", "email"),
        ("jane@example dot org", "email"),
        ("jane@exаmple.org", "email"),  # Cyrillic а
    ]:
        assert masked(f"Use {hidden}, please.") == f"Use [{kind.upper()}], please.", hidden


def test_masks_cover_identifiers_disguised_in_part():
    for hidden, fragment, kind in [
        ("mаry@example.org", "ry@example.org", "email"),  # Cyrillic а
        ("jane (dot) doe@example.org", "doe@example.org", "email"),
        ("+1 415 555 01 two three", "+1 415 555 01", "phone"),
    ]:
        text = f"Use {hidden}, please."
        assert {(text[s.start : s.end], s.disguised) for s in personal_spans(text)} == {(hidden, True), (fragment, False)}
        assert masked(text) == f"Use [{kind.upper()}], please."


def test_tables_with_odd_rows(spark):
    rows = [(1, "a@b.org and +1 (202) 555-0100", 0), (None, None, 0), (2, "", 0), (2, "", 0), (3, "x" * 100_000 + " 10.0.0.1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    got = {(r[0], len(r[1])) for r in find_personal_data(docs).collect()}
    assert got == {(1, 2), (None, 0), (2, 0), (3, 1)}
    texts = [r["text"] for r in mask_personal_data(docs).collect()]
    assert texts == ["[EMAIL] and [PHONE]", None, "", "", "x" * 100_000 + " [IP]"]
    assert find_personal_data(docs.limit(0)).count() == mask_personal_data(docs.limit(0)).count() == 0
    assert masked("card 4111 1111 1111 1111.") == "card [CARD]." and len(KINDS) == 4


def test_counts_and_places_of_a_table(spark, tmp_path):
    texts = ["a@b.org, 10.0.0.1, +1 (202) 555-0100 and c@d.org", "jane at example dot org or x@y.org", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in queries.personal_data_job(spark, str(tmp_path)).collect()}
    places = {i: ",".join(":".join(map(str, s)) for s in plain_spans(t or "")) for i, t in enumerate(texts)}
    assert [got[i]["base_sha256"] for i in range(3)] == [hashlib.sha256(places[i].encode()).hexdigest() for i in range(3)]
    assert tuple(got[0])[1:5] == (2, 1, 0, 1) and got[0]["spans"] == places[0]
    assert got[1]["n_email"] == 2 and got[1]["spans"] == "email:0:23,email:27:34"
    assert tuple(got[2])[1:5] == (0, 0, 0, 0) and got[2]["spans"] == ""


@pytest.mark.parametrize("run", ["1", " ", "\n", "1.", "( ", " at", "a@", "+1 "])
def test_very_long_runs_take_linear_time(run):
    """A megabyte of one pattern takes seconds; with a search that is quadratic in its length it takes hours."""
    start = time.process_time()
    personal_spans(run * (1_000_000 // len(run)) + "one dot five plus 1")
    assert time.process_time() - start < 30
