"""Toxicity scores from a factorization machine over hashed terms.

A term is a word in lower case or its first four or five letters, hashed to one
of a fixed number of slots.  The machine learns a weight for each slot and a
short vector whose inner products weigh pairs of terms, such as an insult beside
a mention of a group, which no sum of single weights can express.  Every term
takes part; those that tell the two labels apart alone have larger inputs, so
that the many others cannot drown them.  The model is fitted on a bounded sample
of labelled documents and goes to every task; texts are scored where they are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.parts import small_batches

MAX_LABELLED = 4000  # documents of each label that a model is fitted on
SLOTS = 1 << 18
FACTORS = 4
SURE_Z = 5.0  # standard errors between a term's shares in the two labels that give it the full input
LEAST_INPUT = 0.05  # of a term that says nothing alone, before inputs are scaled to a greatest one of 1
BATCH = 64
MAX_REMEMBERED = 50_000  # words
_WORD = re.compile(r"\w+")


def _slots(word: str) -> tuple[int, ...]:
    return tuple(crc32(t.encode()) % SLOTS for t in (word, word[:4] + "*", word[:5] + "**"))


def text_terms(text: str) -> np.ndarray:
    """Distinct slots of a text's terms, ascending."""
    return np.array(sorted(set().union(*map(_slots, set(_WORD.findall(text.lower()))))), np.int64)


def _logistic(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -500, 500)))


@dataclass
class ToxicityModel:
    """``table`` holds the weight of each slot, then its factors."""

    bias: float
    table: np.ndarray
    _known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str) -> float:
        """From 0 to 1; higher is likelier toxic."""
        if len(self._known) > MAX_REMEMBERED:
            self._known.clear()
        known, at = self._known, set()
        for w in set(_WORD.findall(text.lower())):
            found = known.get(w)
            if found is None:
                found = known[w] = _slots(w)
            at.update(found)
        own = self.table[sorted(at)].astype(np.float64)
        v = own[:, 1:]
        return float(_logistic(self.bias + own[:, 0].sum() + 0.5 * (v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum()))


def _inputs(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Input of each slot where a text has it, by how well it tells the labels apart alone."""
    n = np.array([(labels == 0).sum(), (labels == 1).sum()])
    seen = [np.bincount(np.concatenate([t for t, y in zip(texts, labels) if y == k]), minlength=SLOTS) for k in (0, 1)]
    share = [(s + 0.5) / (m + 1) for s, m in zip(seen, n)]
    both = (seen[0] + seen[1] + 1) / (n.sum() + 2)
    z = np.abs(share[1] - share[0]) / np.sqrt(both * (1 - both) * (1 / n).sum())
    inputs = np.clip((z / SURE_Z) ** 4, LEAST_INPUT, 1) * (seen[0] + seen[1] > 0)
    return (inputs / max(inputs.max(), LEAST_INPUT)).astype(np.float32)


@dataclass
class _Batch:
    """Texts as the slots they hold, ordered by text and by slot."""

    slots: np.ndarray  # distinct ones
    held: np.ndarray  # index in ``slots`` of each term, text after text
    text_starts: np.ndarray
    holders: np.ndarray  # index of the text of each term, slot after slot
    slot_starts: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray], labels: np.ndarray) -> _Batch:
        sizes = np.array([len(t) for t in texts])
        slots, held = np.unique(np.concatenate(texts), return_inverse=True)
        order = np.argsort(held, kind="stable")
        return cls(
            slots, held, np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), sizes)[order],
            np.searchsorted(held[order], np.arange(len(slots))), labels,
        )


def fit(texts: list[np.ndarray], labels: np.ndarray, passes: int = 25, decay: float = 1e-4, seed: int = 0) -> ToxicityModel:
    """Fit to the terms of documents and their labels, 0 or 1, by stochastic gradient descent.

    With one label only every text scores that label; without any, 0.  Texts
    without terms are left out: they say nothing about any.
    """
    single = {(t.tobytes(), int(y)): i for i, (t, y) in enumerate(zip(texts, labels)) if len(t)}
    texts, labels = [texts[i] for i in single.values()], labels[list(single.values())]  # copies would make chance terms look telling
    table = np.zeros((SLOTS, FACTORS + 1), np.float32)
    toxic = int(labels.sum())
    if toxic in (0, len(labels)):
        return ToxicityModel(500.0 if toxic else -500.0, table)
    inputs = _inputs(texts, labels)[:, None]
    rng = np.random.default_rng(seed)
    table[:, 1:] = rng.normal(0, 0.05, (SLOTS, FACTORS))
    bias = float(np.log(toxic / (len(labels) - toxic)))
    order = rng.permutation(len(texts))
    batches = [_Batch.of([texts[i] for i in order[a : a + BATCH]], labels[order[a : a + BATCH]]) for a in range(0, len(order), BATCH)]
    for done in range(passes):
        rate = 1 - done / passes
        for k in rng.permutation(len(batches)):
            b = batches[k]
            own, x = table[b.slots], inputs[b.slots]
            terms = (own * x)[b.held]
            sums = np.add.reduceat(terms, b.text_starts)
            squares = np.add.reduceat((terms[:, 1:] ** 2).sum(axis=1), b.text_starts)
            raw = bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
            error = ((_logistic(raw) - b.labels) / len(b.labels)).astype(np.float32)[:, None]
            slopes = np.add.reduceat(np.hstack([error, error * sums[:, 1:]])[b.holders], b.slot_starts)
            slopes[:, 1:] -= slopes[:, :1] * own[:, 1:] * x  # a term makes no pair with itself
            slopes *= x
            slopes /= max(1.0, float(np.sqrt((slopes**2).sum())))
            table[b.slots] = own - rate * (slopes + decay * own)
            bias -= rate * float(error.sum())
    return ToxicityModel(bias, table * inputs)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Fit on at most ``MAX_LABELLED`` documents of each label in ``labels`` (``id_col``, ``toxic``).

    ``usable`` is a condition on the labels' id.  The documents with the least
    hash of their id are taken, so every run and order of rows gives the same.
    Rows without an id or label are left out; an id with both labels is toxic.
    A text of any length comes to the driver as its distinct slots, at most 1 MB.
    """
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col("toxic").cast("int"))
    known = known.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & (F.lit(True) if usable is None else usable))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED) for y in (0, 1)]
    chosen = F.broadcast(sample[0].unionAll(sample[1]))  # at most twice MAX_LABELLED rows of two numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            terms = pa.array([text_terms(t or "").astype("<u4").tobytes() for t in b.column(2).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), terms], ["doc_id", "toxic", "terms"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(chosen, "doc_id").select("doc_id", "toxic", "text").mapInArrow(run, "doc_id long, toxic int, terms binary")
    found = rows.toArrow().sort_by([("doc_id", "ascending"), ("terms", "ascending")])
    return fit(
        [np.frombuffer(t, "<u4").astype(np.int64) for t in found["terms"].to_pylist()],
        found["toxic"].to_numpy().astype(np.int64),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the model's score of ``text_col`` as ``score_col``, which replaces one of that name.

    A NULL text counts as empty and scores what the model gives without terms.
    Rows that repeat are each scored; an empty table gives no rows; a text of any
    length is scored whole.
    """
    kept = docs.drop(score_col)
    at = kept.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            scores = pa.array([model.score(t or "") for t in b.column(at).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*b.columns, scores], [*b.schema.names, score_col])

    schema = kept.select("*", F.lit(0.0).alias(score_col)).schema
    return kept.mapInArrow(run, schema)
