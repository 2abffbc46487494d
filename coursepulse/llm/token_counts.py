"""Token counts of whole texts for a SentencePiece BPE model, by a whole-token shortcut.

Merges never cross from a word into the space after it when no vocabulary
piece has a space mark behind another character, so a text's count is the sum
over its words, each with the spaces before it.  :func:`whole_tokens` checks
that for the model at hand and lists the words that encode alone as one token.
Those are counted by look-up; only the other words are merged, once per batch,
and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.parts import in_parts

SPACE_MARK = "▁"
MAX_REMEMBERED = 300_000  # words; beyond that the memory starts anew from the whole tokens
MAX_REMEMBERED_BYTES = 64  # longer words are merged each time
_UNITS = re.compile(rb"(?:^| )( *[^ ]+)")


def whole_tokens(model: spm.SentencePieceProcessor) -> set[bytes]:
    """Words that the model encodes as exactly one token when they stand after a space or at the start."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    crossing = [p for p in pieces if re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p)]
    if crossing or model.encode("a b") != model.encode("a") + model.encode("b"):
        raise ValueError("this model merges across spaces or normalises them; words cannot be counted alone")
    words = [p[1:] for p in pieces if p.startswith(SPACE_MARK) and SPACE_MARK not in p[1:] and len(p) > 1]
    return {w.encode() for w, ids in zip(words, model.encode(words, num_threads=1)) if len(ids) == 1}


class TokenCounter:
    """Counts tokens of UTF-8 texts; the same number as encoding each text whole."""

    def __init__(self, model_file: str):
        self.model = spm.SentencePieceProcessor(model_file=model_file)
        self.whole = dict.fromkeys(whole_tokens(self.model), 1)
        self.known = dict(self.whole)

    def _merged(self, text: bytes) -> int:
        return len(self.model.encode(text.decode()))

    def _units(self, text: bytes) -> tuple[list[bytes], int]:
        """Words with the spaces before them but one, and the tokens of what no word holds."""
        if SPACE_MARK.encode() in text or not text.strip(b" "):
            return [], self._merged(text)
        if b"  " not in text and text[:1] != b" " and text[-1:] != b" ":
            return text.split(b" "), 0
        tail = len(text) - len(text.rstrip(b" "))
        # A lone space mark is one token; the encoder adds one mark to what it is given.
        return _UNITS.findall(text), (self._merged(b" " * (tail - 1)) if tail > 1 else tail)

    def count(self, texts: list[bytes]) -> list[int]:
        units = [self._units(t) for t in texts]
        if len(self.known) > MAX_REMEMBERED:
            self.known = dict(self.whole)
        new = list({u for words, _ in units for u in words if u not in self.known})
        self.known.update(zip(new, map(len, self.model.encode([u.decode() for u in new], num_threads=1))))
        counts = [sum(map(self.known.__getitem__, words)) + rest for words, rest in units]
        for u in new:
            if len(u) > MAX_REMEMBERED_BYTES:
                del self.known[u]
        return counts


@cache
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def token_counts(
    docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row ``(doc_id, n_bytes, n_tokens, over_limit)`` for each document.

    Counts what the SentencePiece model in ``model_file`` gives for the whole
    text, without begin and end tokens.  ``over_limit`` says whether that is
    above ``limit``.  A NULL text counts as empty: 0 tokens.  NULL ids and
    repeated rows are kept as they are, other columns are not read, and an
    empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for b in batches:
            texts = [t or b"" for t in b.column(1).to_pylist()]
            counts = [n for part in in_parts(texts) for n in counter.count(part)]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary")).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
