"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; a bit is 1 if it is set in over half of the hashes
of the text's word shingles.  Two texts are linked when their fingerprints
differ in at most ``max_bits`` bits.

To find links without comparing all pairs, a fingerprint is cut into a ring of
``max_bits + 1`` segments.  If two fingerprints differ in at most ``max_bits``
bits, then some segment starts a chain in which the first ``l`` segments
differ in at most ``l - 1`` bits together, for every length ``l``.  So the
first segment is equal and the second differs in at most one bit: this makes an
equality key of two segments, once the copies of the key with one bit turned on
are listed.  The chain of three segments and then the whole fingerprint are
checked inside the join, so only true links leave it.

Equal fingerprints are one node of the graph of links, however many texts
share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.parts import small_batches
from coursepulse.operators.components import connected_components
from coursepulse.sources.sinks import materialize

BITS = 64
SHINGLE_SEED = 42
_CHUNK = 1 << 16  # shingles whose bits are unpacked at once


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the lower-cased text; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    ones, total = np.zeros(BITS, np.int64), len(words) - width + 1
    for at in range(0, total, _CHUNK):
        spans = zip(starts[at : min(total, at + _CHUNK)], ends[at + width - 1 :])
        hashes = np.array([digest(joined[a : b - 1], SHINGLE_SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``(id, fp)`` for each document; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            prints = [fingerprint(t, shingle_words) for t in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(prints, pa.int64())], ["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        run, "id long, fp long"
    )


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _chain_masks(max_bits: int) -> list[list[int]]:
    """For each start segment, the masks of the chains of one, two, ... segments."""
    m = max_bits + 1
    cuts = [BITS * i // m for i in range(m + 1)]
    segments = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(m)]
    return [list(accumulate((segments[(i + j) % m] for j in range(m)), lambda a, b: a | b)) for i in range(m)]


def fingerprint_links(prints: DataFrame, max_bits: int = 3, fp_col: str = "fp") -> DataFrame:
    """All pairs ``(a, b)`` of different fingerprints that differ in at most ``max_bits`` bits."""
    fp = F.col("fp")
    distinct = prints.select(F.col(fp_col).alias("fp")).where("fp IS NOT NULL").distinct()
    if max_bits < 1:
        return distinct.select(fp.alias("a"), fp.alias("b")).where(F.lit(False))

    keys, turned = [], []
    chains = _chain_masks(max_bits)
    for i, chain in enumerate(chains):
        key = fp.bitwiseAND(F.lit(_signed(chain[1])))
        keys.append(F.struct(F.lit(i).alias("start"), key.alias("key")))
        second = chain[1] & ~chain[0]
        for bit in (_signed(1 << n) for n in range(BITS) if second >> n & 1):
            off = fp.bitwiseAND(F.lit(bit)) == 0
            turned.append(F.when(off, F.struct(F.lit(i).alias("start"), key.bitwiseOR(F.lit(bit)).alias("key"))))

    def listed(entries: list[Column], name: str) -> DataFrame:
        entry = F.explode(F.array_compact(F.array(*entries))).alias("e")
        return distinct.select(fp.alias(name), entry).select(name, F.col("e.start"), F.col("e.key"))

    # Where the second segments are equal, both fingerprints list the same key; a < b keeps one of the two pairs.
    # Where they differ in one bit, only the fingerprint that lacks it lists the other's key.
    differ = F.col("a").bitwiseXOR(F.col("b"))
    third = F.lit(None).cast("long")
    for i, chain in enumerate(chains):
        third = F.when(F.col("start") == i, F.lit(_signed(chain[min(2, max_bits)]))).otherwise(third)
    close = (F.bit_count(differ.bitwiseAND(third)) <= min(2, max_bits)) & (F.bit_count(differ) <= max_bits)
    same_key = F.col("differs") | (F.col("a") < F.col("b"))
    probes = listed(keys, "a").withColumn("differs", F.lit(False)).unionAll(
        listed(turned, "a").withColumn("differs", F.lit(True))
    )
    index = listed(keys, "b").withColumnsRenamed({"start": "start_b", "key": "key_b"})
    found = probes.join(
        index, (F.col("start") == F.col("start_b")) & (F.col("key") == F.col("key_b")) & same_key & close
    )
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Near-duplicate group of each document: ``(doc_id, fingerprint, component_id)``.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the least id
    that links lead to, the document's own included.  Texts without words have
    fingerprint zero and link like any other.  Each input row gives one row,
    repeated rows too; a row with a NULL id joins its group but never names it,
    so its ``component_id`` is NULL only if no row of the group has an id.
    Other columns are not read; an empty table gives no rows.
    """
    prints = materialize(simhash_fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first"))
    groups = connected_components(fingerprint_links(prints, max_bits), "a", "b")
    linked = firsts.join(groups, firsts["fp"] == groups["node"])
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    moved = linked.join(least, "component").select(F.col("fp").alias("moved_fp"), "least")
    named = firsts.join(moved, firsts["fp"] == moved["moved_fp"], "left").select(
        "fp", F.coalesce("least", "first").alias("component_id")
    )
    return prints.join(named, "fp").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
