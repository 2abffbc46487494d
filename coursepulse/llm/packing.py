"""Packing documents into fixed-length token sequences by exact complements.

Documents become token pieces of at most ``capacity`` tokens.  How many pieces
have each length is a table of at most ``capacity`` rows, and the packing is
planned on it alone: for the longest piece left, look for one, two or three
lengths that fill the gap exactly and use that combination as often as the
counts allow; if there is none, put in the longest piece that fits and look
again.  The plan says which pieces of a length, by their number among the
pieces of that length, go where.  Spark numbers the pieces, in hash buckets
with the counts before each bucket added, so that no length meets in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursepulse.llm.parts import in_parts, small_batches
from coursepulse.sources.sinks import materialize

MAX_REMEMBERED = 600_000  # words; beyond that the memory starts anew
MAX_REMEMBERED_BYTES = 64
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


# Byte-level vocabularies write bytes without a visible character as those from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
_BYTE_SIGNS = {b: 256 + i for i, b in enumerate(_HIDDEN)}


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class WordTokenizer:
    """Token ids of texts for a tokenizer that drops white space and never joins across it."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}

    def _encode(self, words: list[bytes]) -> None:
        rest, tokenize = [], self.tokenizer.model.tokenize
        for w in words:
            text = w.decode()
            # Composed lower-case letters only are one run that reaches the model as it is, byte by byte.
            if text.isalpha() and text.islower() and is_normalized("NFC", text):
                self.known[w] = _packed([t.id for t in tokenize(w.decode("latin-1").translate(_BYTE_SIGNS))])
            else:
                rest.append(w)
        for w, e in zip(rest, self.tokenizer.encode_batch([w.decode() for w in rest], add_special_tokens=False)):
            self.known[w] = _packed(e.ids)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each UTF-8 text."""
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        # Lower-casing ASCII first changes no id, as the tokenizer does it anyway, but for special
        # tokens such as <|endoftext|>, which it looks for before that.
        split = [[w if b"<|" in w else w.lower() for w in t.split()] if b"<|" in t else t.lower().split() for t in texts]
        new = {w for words in split for w in words if w not in self.known}
        # A point or comma after a letter is a token run of its own.
        ended = [w for w in new if w[-1:] in (b".", b",") and w[:-1].decode()[-1:].isalpha()]
        self._encode(list(({b".", b","} | new.difference(ended) | {w[:-1] for w in ended}) - self.known.keys()))
        for w in ended:
            self.known[w] = self.known[w[:-1]] + self.known[w[-1:]]
        out = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for w in [w for w in new if len(w) > MAX_REMEMBERED_BYTES]:
            self.known.pop(w)
        return out


@cache
def _word_tokenizer(tokenizer_file: str) -> WordTokenizer:
    tokenizer = WordTokenizer(tokenizer_file)
    probe = "Ab c. é"
    if _packed(tokenizer.tokenizer.encode(probe, add_special_tokens=False).ids) != tokenizer.encode([probe.encode()])[0]:
        raise ValueError("this tokenizer does not encode words alone as it does in a text")
    return tokenizer


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces ``(doc_id, piece, start, length, ids_crc32)`` of each document's ids and ``end_id``."""
    end = _packed([end_id])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_tokenizer(tokenizer_file)
        for b in small_batches(batches):
            rows = []
            parts = in_parts([t or b"" for t in b.column(1).to_pylist()])
            for doc_id, ids in zip(b.column(0).to_pylist(), (ids for part in parts for ids in tokenizer.encode(part))):
                ids += end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).mapInArrow(run, _PIECES)


def _exact(left: np.ndarray, gap: int) -> list[int]:
    """One, two or three available lengths that sum to ``gap``, the longest first; else nothing."""
    if left[gap]:
        return [gap]

    def pair(total: int, most: int) -> list[int]:
        a = np.arange(max(total - most, 1), total // 2 + 1)
        fits = a[(left[a] > 0) & (left[total - a] > (a * 2 == total))]
        return [total - int(fits[0]), int(fits[0])] if len(fits) else []

    if found := pair(gap, gap - 1):
        return found
    for a in np.flatnonzero(left[: gap - 1])[::-1]:
        if 3 * a < gap:
            break
        left[a] -= 1
        found = pair(gap - int(a), int(a))
        left[a] += 1
        if found:
            return [int(a), *found]
    return []


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)``: that many sequences of these lengths, which use every piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            lengths, gap = [longest], capacity - longest
            left[longest] -= 1
            while gap:
                found = _exact(left, gap)
                if not found:
                    fitting = np.flatnonzero(left[: gap + 1])
                    if not len(fitting):
                        break
                    found = [int(fitting[-1])]
                for a in found:
                    left[a] -= 1
                lengths += found
                gap -= sum(found)
            used = {a: lengths.count(a) for a in lengths}
            more = min(int(left[a]) // n for a, n in used.items())
            for a, n in used.items():
                left[a] -= more * n
            plan.append((more + 1, lengths))
    return plan


def _ranges(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Columns: length, number of its first piece here, sequence of that piece, offset in each sequence."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in plan:
        offset = 0
        for a in lengths:
            rows.append((a, used.get(a, 0), sequence, offset))
            used[a] = used.get(a, 0) + times
            offset += a
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is from 1 to ``capacity``."""
    buckets = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = materialize(
        pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets))), "token_pieces"
    )
    sizes = stored.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    ranges = _ranges(packing_plan(totals, capacity))
    # One sorted key: the length in front, then the number among the pieces of that length.
    shift = 1 << 48
    keys = ranges[:, 0] * shift + ranges[:, 1]

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        stored.withColumn("number", F.row_number().over(within) - 1)
        .join(starts, ["length", "bucket"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number"))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small_batches(batches):
            number = b.column("number").to_numpy()
            at = np.searchsorted(keys, b.column("length").to_numpy() * shift + number, "right") - 1
            columns = [*b.columns[:5], pa.array(ranges[at, 2] + number - ranges[at, 1]), pa.array(ranges[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*b.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(place, f"{_PIECES}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens: one row for each piece.

    A document's ids are the tokenizer's, without special tokens, and then
    ``end_id``; only longer ones are cut, into pieces of ``capacity`` tokens,
    of which the last may be shorter.  Returns ``(doc_id, piece, start, length,
    ids_crc32, sequence_id, offset)``; the pieces of a sequence lie gapless
    from offset 0.  An empty or NULL text is the end token alone.  Repeated
    rows and rows with a NULL id are packed like any other, other columns are
    not read, and an empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), capacity)
