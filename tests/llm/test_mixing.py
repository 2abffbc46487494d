"""Mixtures against their targets, plain water-filling and exact quotas."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from coursepulse.llm.mixing import draw_mixture, mixed_documents, split_quotas, target_words


def test_targets_share_the_excess():
    assert target_words([100, 100, 100]) == [200, 250 * 2 / 3, 250 / 3]
    assert target_words([]) == [] and target_words([0, 0]) == [0, 0]
    targets = target_words([10, 1000, 50, 3])
    assert abs(sum(targets) - 1.5 * 1063) < 1e-6 and all(t <= 2 * s for t, s in zip(targets, [10, 1000, 50, 3]))


def test_tree_keeps_quotas():
    quotas = [1000, 0, 7, 333]
    got = split_quotas(quotas, 12, seed=3)
    assert got.sum(axis=0).tolist() == quotas and (got >= 0).all()
    assert max(got.sum(axis=1)) - min(got.sum(axis=1)) <= 4
    assert np.array_equal(got, split_quotas(quotas, 12, seed=3))


def test_mixture_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randrange(0, 300), f"s{min(i % 7, 3)}" if i % 11 else None, 0) for i in range(900)]
    rows += [(None, "a b", "s1", 0), (4, None, "s2", 0), (8, "a  b\tc", "solo", 0), (8, "a  b\tc", "solo", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    drawn = draw_mixture(docs, shards=5)
    got = drawn.select("source", "mix.*", F.col("text")).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r["size"] == len((r["text"] or "").split())
        own = sum(d["words"] for d in r["draws"])
        assert own <= 2 * r["size"] and all(0 <= d["shard"] < 5 for d in r["draws"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += own
        target[r["source"]] = r["target"]
        assert r["source_size"] is not None
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert [target[s] for s in order] == target_words([sizes[s] for s in order])
    assert all(abs(taken[s] - target[s]) <= 2 for s in order)
    mixed = mixed_documents(drawn)
    assert mixed.columns == ["doc_id", "text", "source", "shard", "place"]
    words = [len((r["text"] or "").split()) for r in mixed.collect()]
    assert sum(words) == sum(taken.values())
    again = draw_mixture(docs.repartition(5), shards=5).select("doc_id", "mix").collect()
    assert sorted(map(repr, again)) == sorted(map(repr, drawn.select("doc_id", "mix").collect()))
    assert draw_mixture(docs.limit(0)).count() == 0


def test_shards_get_the_blocks_that_the_tree_deals_them(spark):
    """With equal documents in one source each shard's words follow from its quota of blocks."""
    docs = spark.createDataFrame([(i, "a b c d", "one") for i in range(8000)], "doc_id long, text string, source string")
    rows = draw_mixture(docs, shards=6).select(F.explode("mix.draws").alias("d")).groupBy("d.shard").agg(F.sum("d.words")).collect()
    words = dict(map(tuple, rows))
    assert sorted(words) == list(range(6)) and sum(words.values()) == 48_000
    assert all(abs(w - 8000) < 600 for w in words.values())
