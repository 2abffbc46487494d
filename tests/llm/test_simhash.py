"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import xxhash

from coursepulse.llm.simhash import fingerprint, fingerprint_links, simhash_groups


def plain_fingerprint(text, width=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_of_odd_texts():
    for t in ["", None, " \t\n", "One", "one two", "ÀB c\x0bd É e", "a " * 70_000, "x y z w"]:
        assert fingerprint(None if t is None else t.encode(), 3) & (1 << 64) - 1 == plain_fingerprint(t)


def test_links_equal_brute_force(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1}
    for v in list(values):
        near = v
        for _ in range(6):
            near ^= 1 << rng.randrange(64)
            values.add(near)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    for bits in (0, 1, 3, 5):
        found = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"), bits)
        expected = {
            (a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= bits
        }
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_groups_with_odd_rows(spark):
    # Made-up texts: copies, an empty text, a missing one, a missing id, a repeated row and a clashing column.
    text = "the quick brown fox jumps over the lazy dog near the river bank today"
    rows = [(7, text, 1), (3, text.upper(), 1), (None, text, 1), (9, "", 1), (8, None, 1), (5, "quite other words", 1), (5, "quite other words", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(map(tuple, simhash_groups(docs).collect()), key=repr)
    h = f"{plain_fingerprint(text):016x}"
    o = f"{plain_fingerprint('quite other words'):016x}"
    expected = [(7, h, 3), (3, h, 3), (None, h, 3), (9, "0" * 16, 8), (8, "0" * 16, 8), (5, o, 5), (5, o, 5)]
    assert got == sorted(expected, key=repr)
    assert simhash_groups(docs.limit(0)).count() == 0
