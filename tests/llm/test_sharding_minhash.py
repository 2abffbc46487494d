"""Shards against plain running sums, and fingerprints against true shares of common shingles."""

from __future__ import annotations

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from coursepulse.llm.minhash import likeness, neighbour_likeness, packed, text_bins
from coursepulse.llm.sharding import byte_shards


def made_up_rows(n, seed=4):
    rng = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(400)]
    rows = [(i * 3, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 200))), 0) for i in range(n)]
    return rows + [(None, "no id", 0), (6, None, 0), (9, "", 0), (9, "", 0), (12, "x" * 3000, 0)]


def test_shards_follow_running_sums(spark):
    rows = made_up_rows(200)
    got = byte_shards(spark.createDataFrame(rows, "doc_id long, text string, shard int"), shards=5).collect()
    data = [(i, (t or "").encode()) for i, t, _ in rows]
    assert sorted((r[:3] for r in map(tuple, got)), key=repr) == sorted(((i, len(t) + 8, zlib.crc32(t)) for i, t in data), key=repr)
    total, largest = sum(len(t) + 8 for _, t in data), max(len(t) + 8 for _, t in data)
    last = -1
    for shard in range(5):
        own = [r for r in got if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - total / 5) <= largest
        ids = [r["doc_id"] if r["doc_id"] is not None else -1 for r in sorted(own, key=lambda r: r["slot"])]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
    assert byte_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_neighbours_and_edited_texts(spark):
    rows = [r for r in made_up_rows(60) if r[0] not in (6, 9, 12)] + [(6, None, 0), (9, "", 0), (12, " \t", 0)]
    got = {r["doc_id"]: r for r in neighbour_likeness(spark.createDataFrame(rows, "doc_id long, text string, bins int")).collect()}
    data = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: -1 if r[0] is None else r[0])
    assert len(got) == len(data)
    for (i, t), (j, after) in zip(data, [*data[1:], data[0]]):
        q = len(t) // 4
        edited = t[: len(t) - q] + after[:q]
        r = got[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
        assert (edited != t) or r["fingerprint"] == r["edited_fingerprint"] and r["near_edited"] == 1
        assert (r["near_next"] == 1) if r["fingerprint"] == got[j]["fingerprint"] else r["near_next"] < 1
    assert neighbour_likeness(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_likeness_is_near_the_share_of_common_shingles(spark):
    rng = random.Random(9)

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    rows, truth = [], []
    for n in (3, 40, 300, 2000):
        for kept in (0.0, 0.3, 0.6, 0.9, 1.0):
            a = [f"{rng.random()}" for _ in range(n)]
            b = a[: int(n * kept)] + [f"{rng.random()}" for _ in range(n - int(n * kept))]
            rows.append((len(rows), " ".join(a), "\n" + "  ".join(b) + " "))
            truth.append(len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)))
    df = spark.createDataFrame(rows, "i int, a string, b string").select(
        "i", text_bins(F.col("a")).alias("a"), text_bins(F.col("b")).alias("b")
    )
    found = {r["i"]: r for r in df.select("i", likeness(F.col("a"), F.col("b")).alias("near"), packed(F.col("a")).alias("p")).collect()}
    errors = [abs(found[i]["near"] - t) for i, t in enumerate(truth)]
    assert max(errors) < 0.15 and sum(errors) / len(errors) < 0.03
    assert all(len(r["p"]) == 512 for r in found.values())
