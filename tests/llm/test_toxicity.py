"""Toxicity scores by accuracy on documents that the model was not fitted on."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from coursepulse.llm import queries
from coursepulse.llm.toxicity import SLOTS, ToxicityModel, fit, fit_toxicity, score_toxicity, text_terms


def test_pairs_of_terms_decide():
    # Made up: either word alone is clean, both together are toxic; no sum of single weights separates that well.
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(1200):
        insult, group = i % 2, i // 2 % 2
        words = [f"w{rng.randrange(80)}x" for _ in range(30)] + ["badword"] * insult + ["thosepeople"] * group
        texts.append(" ".join(words))
        labels.append(insult & group)
    terms = [text_terms(t) for t in texts]
    model = fit(terms[:800], np.array(labels[:800]))
    right = [(model.score(t) >= 0.5) == y for t, y in zip(texts[800:], labels[800:])]
    assert np.mean(right) > 0.98


def test_pairs_of_terms_that_say_nothing_alone():
    # Made up: toxic if exactly one of two words is there, so each word is as frequent in both labels.
    rng = random.Random(2)
    texts, labels = [], []
    for i in range(3000):
        first, second = i % 2, i // 2 % 2
        words = [f"w{rng.randrange(80)}x" for _ in range(30)] + ["badword"] * first + ["thosepeople"] * second
        texts.append(" ".join(words))
        labels.append(first ^ second)
    model = fit([text_terms(t) for t in texts[:2400]], np.array(labels[:2400]))
    right = [(model.score(t) >= 0.5) == y for t, y in zip(texts[2400:], labels[2400:])]
    assert np.mean(right) > 0.95


def test_score_is_the_sum_over_terms_and_pairs():
    rng = np.random.default_rng(3)
    model = ToxicityModel(0.3, rng.normal(0, 0.2, (SLOTS, 5)).astype(np.float32))
    for text in ("", "one", "Two words, two", "the quick brown fox jumps over the lazy dog"):
        rows = [model.table[t].astype(float) for t in text_terms(text)]
        raw = 0.3 + sum(r[0] for r in rows) + sum(a[1:] @ b[1:] for a, b in combinations(rows, 2))
        assert abs(model.score(text) - 1 / (1 + np.exp(-raw))) < 1e-9


def test_held_out_accuracy(spark, tables_dir):
    scored = queries.toxicity_job(spark, os.path.join(os.path.dirname(tables_dir), "sf0.1"))
    labels = spark.read.parquet(os.path.join(os.path.dirname(tables_dir), "sf0.1", "labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    hits = [r["predicted"] == r["toxic"] for r in rows]
    assert len(rows) > 300 and np.mean(hits) > 0.97
    assert np.mean([r["predicted"] for r in rows if r["toxic"] == 1]) > 0.9


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", 0), (None, None, 0), (2, "", 0), (2, "", 0)], "doc_id long, text string, toxicity int")
    none = spark.createDataFrame([(None, 1), (7, None), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, none)
    got = score_toxicity(docs, model)
    assert got.columns == ["doc_id", "text", "toxicity"] and [r["toxicity"] < 0.5 for r in got.collect()] == [True] * 4
    assert score_toxicity(docs.limit(0), model).count() == 0
    one = fit_toxicity(docs, spark.createDataFrame([(1, 1), (1, 0)], "doc_id long, toxic int"), F.col("doc_id") > 0)
    assert one.score("anything") > 0.5
