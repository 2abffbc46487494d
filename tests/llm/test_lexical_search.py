"""Ranked search against scoring every document by the formula."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from coursepulse.llm import lexical_search
from coursepulse.llm.lexical_search import LOWER, TERM, UPPER, search_documents

DOCS, QUERIES = "doc_id long, text string, term string, shard int", "item_id long, text string, doc_id long"
FOLD = str.maketrans(UPPER, LOWER)


def _terms(text):
    return re.findall(TERM, (text or "").translate(FOLD))


def _expected(docs, queries, k=10):
    held = [(doc_id, _terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    out = []
    for item, text in queries:
        scores = dict.fromkeys(range(len(docs)), 0)
        for term in set(_terms(text)):
            df = sum(term in t for _, t in held)
            w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, (_, terms) in enumerate(held):
                if tf := terms.count(term):
                    m = 10 + 90 * len(terms) * n_docs // n_terms
                    scores[i] += w * (10**9 * tf // (1000 * tf + 8 * m))
        best = sorted((-s, docs[i][0] if docs[i][0] is not None else -math.inf, docs[i][0]) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(best, 1)]
    return sorted(out)


def _found(spark, docs, queries, parts=3):
    docs_df = spark.createDataFrame([(*d, "clash", 1) for d in docs], DOCS).repartition(parts)
    return sorted(tuple(r) for r in search_documents(docs_df, spark.createDataFrame([(*q, 1) for q in queries], QUERIES)).collect())


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    common = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(rng.choices(words, common, k=rng.randint(0, 120)))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)]  # equal scores
    queries = [(i, " ".join(rng.choices(words, common if i % 2 else None, k=rng.randint(1, 25)))) for i in range(30)]
    return docs, queries


def test_matches_scoring_every_document(spark, texts):
    assert _found(spark, *texts) == _expected(*texts)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " .,\n"), (4, "ÉCOLE école Straße don't x_y 3.14"), (5, "The THE the\x00the"),
            (6, "word " * 500_000 + "end"), (7, "thé"), (7, "thé"), (None, "thé"), (-8, "a" * 300_000)]
    queries = [(1, "The end"), (2, "école ÉCOLE"), (3, None), (4, "..."), (5, "THé x y 14"), (6, "nothing"), (-7, "don t " * 9)]
    assert _found(spark, docs, queries) == _expected(docs, queries)


def test_rows_that_repeat_a_query_are_one_query(spark):
    docs = [(1, "a b"), (2, "b c")]
    assert _found(spark, docs, [(1, "a"), (1, "c"), (None, "b")]) == _expected(docs, [(1, "a c")])


@pytest.mark.parametrize("docs,queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")]), ([], [])])
def test_nothing_to_find_gives_no_rows(spark, docs, queries):
    assert _found(spark, docs, queries) == []


def _lists(docs):
    """The term lists of one shard, as a search sees them."""
    shard = lexical_search._Shard(0)
    for doc_id, text in docs:
        shard.add(doc_id, text.encode())
    return shard


def test_common_terms_are_opened_only_where_their_blocks_allow(texts, monkeypatch):
    """A rare word decides; of the common word's blocks only those of the rare word's documents are read."""
    docs = [(i, "the " * (1 + i % 3) + ("rare " * 3 if i % 400 == 7 else "more")) for i in range(4000)]
    index = _lists(docs).blocks().to_pydict()
    read, decode = [], lexical_search._decode
    monkeypatch.setattr(lexical_search, "_decode", lambda data: read.append(len(data)) or decode(data))
    norms = np.full(len(docs), 100)

    def terms(word, weight):
        at = [i for i, t in enumerate(index["term"]) if t == word]
        first, last, documents = (np.array([index[c][i] for i in at]) for c in ("first", "last", "documents"))
        bounds = np.full(len(at), weight * 1000)
        return lexical_search._TermList(weight, first, last, bounds, documents, [index["data"][i] for i in at], norms)

    rare, the = terms("rare", 5000), terms("the", 1)
    best, _ = lexical_search.best_documents([the, rare], len(docs), 10)
    assert sorted(best.tolist()) == [i for i, _ in docs if i % 400 == 7]
    assert len(the.data) == 32 and sum(read) < sum(map(len, rare.data)) + 11 * max(map(len, the.data))


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 2**40, 5])
    data, starts = lexical_search._encode(values)
    assert lexical_search._decode(data.tobytes()).tolist() == values.tolist()
    assert starts[-1] == len(data)
