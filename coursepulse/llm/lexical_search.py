"""Ranked word search of a query table over all documents by Block-Max MaxScore.

Documents are indexed in shards of bounded size.  A term's list of documents is
cut into compressed blocks, each stored as a row with a bound on what it can
add to a score.  For a query, the lists that can lift a document into the best
``k`` on their own are read in full; the others are essential to nobody, so
their blocks are opened only for documents that the blocks' bounds still allow.
Each shard answers with its best ``k``, and these are merged.

A term found ``tf`` times in a document of ``n`` terms scores
``w * (10**9 * tf div (1000 * tf + 8 * m))`` with ``m = 10 + 90 * n * N div L``
and ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, where ``N`` documents
hold ``L`` terms and ``df`` of them hold this one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.ordered import FIRST, order_key
from coursepulse.llm.parts import PART_BYTES
from coursepulse.operators.ordering import top_k_per_group
from coursepulse.sources.sinks import materialize, store

BLOCK = 128
SHARD_TERMS = 2_000_000
QUERIES_AT_ONCE = 256

# A term is a run of letters, digits and anything beyond ASCII; only A to Z lose their case.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c >= 128 else 32 for c in range(256))

# Rows without a term describe their shard: ``data`` holds all ids, then all lengths.
INDEX = "shard long, term string, block int, documents long, occurrences long, first int, last int, most double, shortest double, data binary"


def _encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits, the last without the high bit; also where each number starts."""
    sizes = np.maximum(1, -(-np.frexp(values.astype(float))[1] // 7))
    starts = np.concatenate(([0], np.cumsum(sizes)))
    out = np.zeros(starts[-1], np.uint8)
    for i in range(sizes.max(initial=0)):
        long = sizes > i
        out[starts[:-1][long] + i] = (values[long] >> 7 * i & 127) | np.where(sizes[long] > i + 1, 128, 0)
    return out, starts


def _decode(data: bytes) -> np.ndarray:
    read = np.frombuffer(data, np.uint8)
    starts = np.concatenate(([0], np.flatnonzero(read < 128)[:-1] + 1))
    place = np.arange(len(read)) - np.repeat(starts, np.diff(starts, append=len(read)))
    return np.add.reduceat((read & 127).astype(np.int64) << 7 * place, starts)


def _term_counts(text: bytes, numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of a text's distinct terms and how often each occurs; a long text is counted in parts."""
    folded, start, parts = text.translate(_FOLD), 0, []
    while start < len(folded):
        end = folded.find(b" ", start + PART_BYTES)
        end = len(folded) if end < 0 else end
        words = folded[start:end].split()
        parts.append(np.unique(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), return_counts=True))
        start = end
    if len(parts) == 1:
        return parts[0]
    terms, places = np.unique(np.concatenate([p[0] for p in parts] or [[]]).astype(np.int64), return_inverse=True)
    found = np.zeros(len(terms), np.int64)
    np.add.at(found, places, np.concatenate([p[1] for p in parts] or [[]]).astype(np.int64))
    return terms, found


class _Shard:
    """Term counts of documents until there are enough for a shard."""

    def __init__(self, number: int):
        self.number = number
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.counts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, doc_id: int, text: bytes) -> None:
        counts = _term_counts(text, self.numbers)
        self.ids.append(doc_id)
        self.lengths.append(int(counts[1].sum()))
        self.counts.append(counts)
        self.size += len(counts[0]) + 1

    def blocks(self) -> pa.RecordBatch:
        lengths = np.array(self.lengths, np.int64)
        docs = np.repeat(np.arange(len(lengths)), [len(c[0]) for c in self.counts])
        terms, tf = (np.concatenate([c[i] for c in self.counts]).astype(np.int64) for i in (0, 1))
        order = np.argsort(terms, kind="stable")
        docs, terms, tf = docs[order], terms[order], tf[order]
        lists = np.flatnonzero(np.diff(terms, prepend=-1))
        place = np.arange(len(terms)) - np.repeat(lists, np.diff(lists, append=len(terms)))
        starts = np.flatnonzero(place % BLOCK == 0)
        gaps = np.diff(docs, prepend=0)
        gaps[starts] = 0
        data, bytes_at = _encode(np.column_stack((gaps, tf)).ravel())
        ends = np.append(starts[1:], len(terms))

        def over_blocks(how: np.ufunc, values: np.ndarray) -> np.ndarray:
            return how.reduceat(values, starts) if len(starts) else values

        words = pa.array(list(self.numbers), pa.binary()).cast(pa.string())
        cuts = bytes_at[2 * np.append(starts, len(terms))]
        whole = np.concatenate((np.array(self.ids, np.int64), lengths)).tobytes()
        columns = [
            np.full(len(starts) + 1, self.number),
            pa.concat_arrays([words.take(pa.array(terms[starts])), pa.nulls(1, pa.string())]),
            np.append(place[starts] // BLOCK, 0).astype(np.int32),
            np.append(ends - starts, np.count_nonzero(lengths)),
            np.append(over_blocks(np.add, tf), lengths.sum()),
            np.append(docs[starts], 0).astype(np.int32),
            np.append(docs[ends - 1] if len(starts) else docs, 0).astype(np.int32),
            np.append(over_blocks(np.maximum, tf), 0).astype(float),
            np.append(over_blocks(np.minimum, lengths[docs] / tf), 0.0),
            pa.array([*(data[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])), whole], pa.binary()),
        ]
        names = [field.split()[0] for field in INDEX.split(", ")]
        return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _index_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = count(TaskContext.get().partitionId() << 32)
    shard = _Shard(next(numbers))
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            shard.add(doc_id, text.as_py())
            if shard.size >= SHARD_TERMS:
                yield shard.blocks()
                shard = _Shard(next(numbers))
    if shard.ids:
        yield shard.blocks()


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The blocks of every shard, as rows of ``INDEX``."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.select(order_key(id_col).alias("doc_id"), text.alias("text")).mapInArrow(_index_documents, INDEX)


@dataclass
class _TermList:
    """A term's blocks in one shard, with the most that each can add to a score."""

    weight: int
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray
    documents: np.ndarray
    data: list[bytes]
    norms: np.ndarray

    @cached_property
    def most(self) -> int:
        return int(self.bounds.max())

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks and what the term adds to each."""
        gaps, tf = _decode(b"".join(self.data[b] for b in blocks)).reshape(-1, 2).T
        sizes = self.documents[blocks]
        passed = np.cumsum(gaps)
        begins = np.cumsum(sizes) - sizes
        docs = passed + np.repeat(self.first[blocks] - passed[begins], sizes)
        return docs, self.weight * (10**9 * tf // (1000 * tf + 8 * self.norms[docs]))

    @cached_property
    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        return self.read(np.arange(len(self.data)))

    def limits(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block that may hold each document, and the most the term can add to it."""
        block = np.minimum(np.searchsorted(self.last, docs), len(self.last) - 1)
        inside = (self.first[block] <= docs) & (docs <= self.last[block])
        return block, np.where(inside, self.bounds[block], 0)


def _least_of_best(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def best_documents(lists: list[_TermList], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all documents that may be among the best ``k``, ties included."""
    lists = sorted(lists, key=lambda x: -x.most)
    left = np.append(np.cumsum([x.most for x in lists][::-1])[::-1], 0)  # the most that a list and those after it add
    scores, least, read = np.zeros(n_docs, np.int64), 0, 0
    while read < len(lists) and left[read] >= least:
        docs, added = lists[read].whole
        scores[docs] += added
        read += 1
        if scores.max() > left[read]:
            least = _least_of_best(scores, k)
    docs = np.flatnonzero(scores + left[read] >= max(least, 1))
    scores = scores[docs]

    limits = [x.limits(docs) for x in lists[read:]]
    blocks = np.array([b for b, _ in limits], np.int64).reshape(-1, len(docs))
    bounds = np.array([b for _, b in limits], np.int64).reshape(-1, len(docs))
    for i, terms in enumerate(lists[read:]):
        alive = scores + bounds[i:].sum(axis=0) >= least
        docs, scores, blocks, bounds = docs[alive], scores[alive], blocks[:, alive], bounds[:, alive]
        wanted = np.unique(blocks[i][bounds[i] > 0])
        if len(wanted):
            held, added = terms.read(wanted)
            place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            scores = scores + np.where(held[place] == docs, added[place], 0)
            least = max(least, _least_of_best(scores, k))
    return docs, scores


def _search(k: int, n_docs: int, n_terms: int) -> Callable[[pa.Table], pa.Table]:
    """A function that gives the best ``k`` documents of one shard for each query of a block of them."""

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("term", "ascending"), ("block", "ascending")])  # the shard's own row comes last
        ids, lengths = np.frombuffer(rows["data"][-1].as_py(), np.int64).reshape(2, -1)
        starts = np.flatnonzero(rows["block"].to_numpy()[:-1] == 0)
        found: list[tuple[int, int, int]] = []
        if len(starts):
            norms = np.array([10 + 90 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)
            first, last, documents, most, shortest = (
                rows[c].to_numpy() for c in ("first", "last", "documents", "most", "shortest")
            )
            queries: dict[int, list[_TermList]] = defaultdict(list)
            for a, b in zip(starts, np.append(starts[1:], len(rows) - 1)):
                weight = rows["weight"][a].as_py()
                norm = 9 / most[a:b] + 90 * shortest[a:b] * n_docs / n_terms  # no document has less for one occurrence
                bounds = weight * (np.floor(10**9 / (1000 + 8 * norm)).astype(np.int64) + 1)
                data = rows["data"][a:b].to_pylist()
                terms = _TermList(weight, first[a:b], last[a:b], bounds, documents[a:b], data, norms)
                for query in rows["queries"][a].as_py():
                    queries[query].append(terms)
            for query, lists in queries.items():
                docs, scores = best_documents(lists, len(ids), k)
                best = np.lexsort((ids[docs], -scores))[:k]
                found += [(query, d, s) for d, s in zip(ids[docs[best]].tolist(), scores[best].tolist()) if s > 0]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return search


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each query: ``(<query_id_col>, rank, doc_id, score)``.

    Equal scores rank by ascending id, a NULL id first.  A NULL text holds no
    terms.  Documents that repeat an id are ranked one by one; rows that repeat
    a query's id are one query, and queries without an id are left out.  Other
    columns are not read.  Without documents, queries or a common term there
    are no rows.  Long texts are indexed whole.
    """
    index = store(index_documents(docs, id_col, text_col), "word_index")
    shards = F.col("term").isNull()
    size = index.df.where(shards).agg(F.sum("documents"), F.sum("occurrences")).first()
    n_docs, n_terms = size[0] or 0, size[1] or 0

    words = F.regexp_extract_all(F.translate(query_text_col, UPPER, LOWER), F.lit(TERM), 0)
    # Spark knows the size of a stored table, so it broadcasts the terms if they are few and leaves the index in place.
    asked = store(
        queries.where(F.col(query_id_col).isNotNull()).select(
            F.col(query_id_col).cast("long").alias("query"), F.explode(words).alias("term")
        ).distinct(),
        "query_terms",
    )
    parts = max(1, -(-asked.df.select("query").distinct().count() // QUERIES_AT_ONCE))
    dealt = asked.df.groupBy("term", F.pmod("query", F.lit(parts)).cast("int").alias("part")).agg(
        F.collect_list("query").alias("queries")
    )
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.sum("documents") + 1)))
    weights = index.df.join(asked.df.select("term"), "term", "left_semi").groupBy("term").agg(weight.alias("weight"))
    weighed = store(dealt.join(weights, "term"), "weighed_terms")
    lists = index.df.join(weighed.df, "term").withColumn("queries", F.when(F.col("block") == 0, F.col("queries")))
    whole = index.df.where(shards).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
        F.lit(None).cast("array<bigint>").alias("queries"),
        F.lit(None).cast("bigint").alias("weight"),
    )
    best = store(
        lists.unionByName(whole).groupBy("shard", "part").applyInArrow(
            _search(k, n_docs, n_terms), "query long, doc_id long, score long"
        ),
        "shard_answers",
    )
    ranked = top_k_per_group(best.df, ["query"], [F.desc("score"), F.asc("doc_id")], k)
    doc_id = F.when(F.col("doc_id") != FIRST, F.col("doc_id")).alias("doc_id")
    answers = materialize(ranked.select(F.col("query").alias(query_id_col), "rank", doc_id, "score"), "search_answers")
    for table in (index, asked, weighed, best):
        table.drop()
    return answers
