"""Document fingerprints by one-permutation MinHash, in built-in column functions only.

Each word shingle is hashed once.  The hash's top bits choose one of 256 bins
and each bin keeps its least hash.  An empty bin takes over the value of the
first filled bin in a random order of its own (optimal densification), which
is the same order for every text.  Of each value only the low eight bits are
stored, two hexadecimal digits; likeness corrects for those that agree by
chance.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.ordered import bucket_of, bucket_starts, order_key

BINS = 256
SHINGLE_WORDS = 5
_BIN_BITS = 8
_LOW = 63 - _BIN_BITS  # bits of a hash below its bin
_LONG = (1 << 63) - 1
_PROBES = 12  # bins looked up one by one before the rest of the order is ranked at once
_SPACES = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def text_bins(text: Column) -> Column:
    """The 256 values from 0 to 255 of a text's fingerprint; a NULL text counts as empty.

    A text of fewer than five words is one shingle, and so is one of none.
    """
    words = F.split(F.regexp_replace(F.coalesce(text, F.lit("")), f"^{_SPACES}|{_SPACES}$", ""), _SPACES)
    # The greatest hash of each bin marks an empty one: with it every bin has a least value.
    empty = _longs([((b + 1) << _LOW) - 1 for b in range(BINS)])
    rng = random.Random(BINS)
    orders = [rng.choices(range(BINS), k=BINS) for _ in range(_PROBES)]

    def shingles(hashes: Column) -> Column:
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(
            firsts,
            lambda h, i: F.xxhash64(h, *(F.get(hashes, i + n) for n in range(1, SHINGLE_WORDS))).bitwiseAND(F.lit(_LONG)),
        )

    def least(ordered: Column) -> Column:
        def first_of_bin(h: Column, i: Column) -> Column:
            return (i == 0) | (F.shiftright(h, _LOW) != F.shiftright(F.get(ordered, i - 1), _LOW))

        return F.transform(
            F.filter(ordered, first_of_bin),
            lambda h: F.when(h.bitwiseAND(F.lit((1 << _LOW) - 1)) != (1 << _LOW) - 1, h.bitwiseAND(F.lit(255)).cast("int")),
        )

    def densified(bins: Column) -> Column:
        def ranked(i: Column) -> Column:
            found = F.transform(bins, lambda v, j: F.when(v.isNotNull(), F.struct(F.xxhash64(i, j).alias("rank"), v.alias("v"))))
            return F.array_min(found)["v"]

        return F.transform(
            bins, lambda v, i: F.coalesce(v, *(F.get(bins, F.get(F.array(*map(F.lit, o)), i)) for o in orders), ranked(i))
        )

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    ordered = F.sort_array(F.concat(_let(hashed, shingles), empty))
    return _let(_let(ordered, least), densified)


def packed(bins: Column) -> Column:
    """The stored form: two hexadecimal digits for each bin."""
    return F.array_join(F.transform(bins, lambda v: F.lpad(F.lower(F.hex(v)), 2, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (Jaccard), from 0 to 1, of two texts' bins."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e))
    chance = 1 / 256
    return F.greatest((equal / BINS - chance) / (1 - chance), F.lit(0.0))


def with_next_document(docs: DataFrame, value: str, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``next``: the struct column ``value`` of the next row by id; after the last comes the first.

    A NULL id comes first; rows with one id follow the hash of ``value``.  Rows
    are dealt to buckets that follow the ids, and a bucket's first rows go to
    the bucket before it too, so each row is moved once.
    """
    keyed = docs.withColumn("_key", order_key(id_col)).withColumn("_tie", F.xxhash64(value))
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = bucket_starts(docs.select(order_key(id_col).alias("_key")), "_key", buckets)
    own = bucket_of(F.col("_key"), starts)
    is_start = F.array_contains(_longs(starts), F.col("_key"))
    place = F.struct(own.alias("bucket"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(own - 1, F.lit(len(starts))).alias("bucket"), F.lit(True).alias("guest"))
    dealt = keyed.withColumn("_place", F.explode(F.when(is_start, F.array(place, guest)).otherwise(F.array(place))))
    order = Window.partitionBy("_place.bucket").orderBy("_place.guest", "_key", "_tie")
    return dealt.withColumn("next", F.lead(value).over(order)).where(~F.col("_place.guest")).drop("_key", "_tie", "_place")


def neighbour_likeness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document, an edited copy of it, and compare it with both that and the next document.

    The edited text ends in the beginning of the next document (by id, the
    first after the last) instead of its own last quarter.  Returns ``(doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next)``.  A NULL text counts as empty, repeated rows and rows with a
    NULL id are documents like any other, other columns are not read, and an
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.struct(text.alias("text"), text_bins(text).alias("bins")).alias("own"))
    pairs = with_next_document(own, "own", "doc_id")
    n_chars = F.length("own.text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(
        F.substring(F.col("own.text"), F.lit(1), n_chars - quarter), F.substring(F.col("next.text"), F.lit(1), quarter)
    )
    compared = pairs.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "own.bins", F.col("next.bins").alias("next_bins")
    ).withColumn("edited_bins", text_bins(F.col("edited")))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        packed(F.col("bins")).alias("fingerprint"),
        packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next_bins")).alias("near_next"),
    )
