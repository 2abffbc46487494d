"""Mixing sources to target weights with a multivariate hypergeometric splitting tree.

Each source is to give a stated number of words.  Its documents are put in a
random order by the hash of their id and cut into blocks; the source is taken
whole as often as its target allows, and for the rest as many blocks as are
needed, the last of them in part.  That makes an exact quota of blocks for each
source and pass.  A binary tree over the output shards splits the quotas: each
half draws its number of blocks without replacement, until every shard has its
own.  Blocks are dealt out in their order, so shards never share one, and rows
are shuffled inside a shard.

Only numbers per source pass through the driver.  A document's share follows
from its hash and its source's numbers, so texts are never shuffled to decide.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.sources.sinks import store

WEIGHTS = (5.0, 2.0, 1.0)
BLOCKS = 1024  # for each source at most
DOCS_IN_BLOCK = 8  # at least, on average
MAX_BROADCAST_SOURCES = 10_000
_SPACE = r"\x20\x09-\x0D"
_HASH = 1 << 53


def target_words(sizes: Sequence[int], weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words for each source: ``share`` of all, by repeating weights, at most ``most`` times a source's size.

    What a source cannot take goes to the others by weight until none is above its limit.
    """
    w = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        level = rest / math.fsum(w[i] for i in free)
        full = {i for i in free if level * w[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else level * w[i]
        rest -= math.fsum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int = 0) -> np.ndarray:
    """How many blocks of each source every shard gets: ``shards`` rows that sum to ``quotas``."""
    out = np.zeros((shards, len(quotas)), np.int64)

    def split(low: int, high: int, own: np.ndarray) -> None:
        if high - low == 1:
            out[low] = own
            return
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        drawn, here = np.zeros_like(own), int(own.sum()) * (middle - low) // (high - low)
        rest = int(own.sum())
        for i, n in enumerate(own.tolist()):  # each source given those before it
            rest -= n
            drawn[i] = rng.hypergeometric(n, rest, here) if here and n else 0
            here -= int(drawn[i])
        split(low, middle, drawn)
        split(middle, high, own - drawn)

    split(0, shards, np.array(quotas, np.int64).reshape(-1))
    return out


def word_count(text: Column) -> Column:
    """Number of words, runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")


def _source_numbers(sized: DataFrame, weights: Sequence[float], share: float, most: float, shards: int, seed: int) -> list[tuple]:
    """For each source: words, target, whole passes, hash and words of the last document, blocks and their shards."""
    sources = sorted(
        (tuple(r) for r in sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()),
        key=lambda r: (r[0] is None, r[0] or ""),
    )
    targets = target_words([r[1] for r in sources], weights, share, most)
    passes = [min(math.floor(t / r[1]), math.floor(most)) if r[1] else 0 for r, t in zip(sources, targets)]
    rests = [round(t - p * r[1]) for r, t, p in zip(sources, targets, passes)]
    blocks = [max(1, min(BLOCKS, r[2] // DOCS_IN_BLOCK)) for r in sources]
    numbers = sized.sparkSession.createDataFrame(
        [(r[0], n, b) for r, n, b in zip(sources, rests, blocks)], "source string, rest long, blocks long"
    )
    dealt = _with_sources(sized.select("source", "size", "hash"), numbers).withColumn("block", _block("hash", "blocks"))

    # The last part pass ends inside one block of the source; only that block's documents are ordered.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("source", "rest", "block").agg(F.sum("size").alias("size")).withColumn(
        "before", F.coalesce(F.sum("size").over(before.partitionBy("source").orderBy("block")), F.lit(0))
    )
    last = F.col("before").between(F.lit(0), F.col("rest") - 1) & (F.col("before") + F.col("size") >= F.col("rest"))
    ends = totals.where(last).select(F.col("source").alias("of"), F.col("block").alias("end_block"), "before")
    inside = dealt.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("end_block")))
    units = inside.groupBy("source", "rest", "block", "before", "hash").agg(F.sum("size").alias("size"))
    units = units.withColumn(
        "at", F.col("before") + F.coalesce(F.sum("size").over(before.partitionBy("source").orderBy("hash")), F.lit(0))
    ).where((F.col("at") < F.col("rest")) & (F.col("at") + F.col("size") >= F.col("rest")))
    ended = {r[0]: r[1:] for r in units.select("source", "hash", (F.col("rest") - F.col("at")) / F.col("size"), "block").collect()}

    cuts = [ended.get(r[0], (-1, 0.0, -1)) for r in sources]
    quotas = [n * (p > k) for k in range(math.floor(most)) for n, p in zip(blocks, passes)] + [c[2] + 1 for c in cuts]
    ends_by_shard = split_quotas(quotas, shards, seed).cumsum(axis=0).T.tolist()
    return [
        (r[0], r[1], t, p, c[0], float(c[1]), b, [*ends_by_shard[i :: len(sources)][:p], ends_by_shard[i - len(sources)]])
        for i, (r, t, p, c, b) in enumerate(zip(sources, targets, passes, cuts, blocks))
    ]


def _block(hash_col: str, blocks_col: str) -> Column:
    return F.floor(F.col(hash_col) * F.col(blocks_col) / _HASH).cast("long")


def _with_sources(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """``rows`` joined to one row for each source; shipped to all tasks when the sources are few."""
    numbers = numbers.withColumnRenamed("source", "_source")
    few = numbers.count() <= MAX_BROADCAST_SOURCES
    return rows.join(F.broadcast(numbers) if few else numbers, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def draw_mixture(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    shards: int = 16,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with a struct column ``mix`` that says how the mixture takes each document.

    ``mix`` has ``size`` (words), ``source_size``, ``target`` (words wanted of
    the source) and ``draws``, one struct for each time the document is taken:
    ``words`` from its start, all but once for each source, the output
    ``shard`` and ``place``, by which rows are shuffled inside it.

    Sources are ordered by code point, NULL last, and weighed by ``weights`` in
    turn; see :func:`target_words`.  Rerunning gives the same draws.  A NULL
    text has no words, and a document without words is drawn like its
    neighbours in the order.  Rows with the same id in one source share one
    place in it.  An existing column ``mix`` is replaced; an empty table gives
    no rows.
    """
    size = word_count(F.col(text_col))
    hashed = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col).cast("long")), F.lit(_HASH))
    sized = store(
        docs.select(F.col(source_col).cast("string").alias("source"), size.alias("size"), hashed.alias("hash")), "source_sizes"
    )
    rows = _source_numbers(sized.df, weights, share, most, shards, seed)
    sized.drop()
    numbers = docs.sparkSession.createDataFrame(
        rows,
        "source string, source_size long, target double, passes int, last_hash long, last_part double, blocks long, "
        "shard_ends array<array<long>>",
    )
    keyed = docs.select(
        F.struct(*(F.col(c) for c in docs.columns if c != "mix")).alias("doc"),
        F.col(source_col).cast("string").alias("source"),
        size.alias("size"),
        hashed.alias("hash"),
    )
    joined = _with_sources(keyed, numbers).withColumn("block", _block("hash", "blocks"))

    def draw(k: Column) -> Column:
        part = F.when(k < F.col("passes"), 1.0).when(F.col("hash") < F.col("last_hash"), 1.0)
        part = part.when(F.col("hash") == F.col("last_hash"), F.col("last_part"))
        words = F.when(part == 1.0, F.col("size")).otherwise(F.round(part * F.col("size")).cast("long"))
        shard = F.size(F.filter(F.get(F.col("shard_ends"), k), lambda e: e <= F.col("block")))
        return F.when(
            part > 0, F.struct(words.alias("words"), shard.alias("shard"), F.xxhash64(F.lit(seed + 1), k, F.col("hash")).alias("place"))
        )

    draws = F.array_compact(F.transform(F.sequence(F.lit(0), F.col("passes")), draw)).alias("draws")
    return joined.select("doc.*", F.struct("size", "source_size", "target", draws).alias("mix"))


def mixed_documents(drawn: DataFrame, text_col: str = "text") -> DataFrame:
    """The mixture itself: a row for each draw of :func:`draw_mixture`, with its text and its ``shard`` and ``place``."""
    one = drawn.withColumn("_draw", F.explode("mix.draws"))
    begun = F.split(F.col(text_col), f"(?<=[^{_SPACE}])(?=[{_SPACE}])")  # words with the white space before them
    cut = F.array_join(F.slice(begun, F.lit(1), F.greatest(F.col("_draw.words"), F.lit(0)).cast("int")), "")
    text = F.when(F.col("_draw.words") < F.col("mix.size"), cut).otherwise(F.col(text_col))
    return one.withColumn(text_col, text).withColumns({"shard": F.col("_draw.shard"), "place": F.col("_draw.place")}).drop("mix", "_draw")
