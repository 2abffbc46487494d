"""Packed sequences against whole-text encoding and the rules of a packing."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from coursepulse.llm.packing import WordTokenizer, pack_documents, packing_plan


def test_plan_uses_every_piece_once():
    rng = random.Random(1)
    for capacity in (7, 40, 2048):
        counts = {n: rng.randrange(1, 9) for n in rng.sample(range(1, capacity + 1), min(capacity, 300))}
        plan = packing_plan(counts, capacity)
        used = defaultdict(int)
        for times, lengths in plan:
            assert times > 0 and sum(lengths) <= capacity
            for a in lengths:
                used[a] += times
        assert dict(used) == counts
    assert packing_plan({}, 5) == []


def test_exact_complements_fill_all_sequences():
    # 70+30, 60+25+15 and 50+20+20+10 leave no gap.
    assert sum(t for t, _ in packing_plan({70: 5, 30: 5, 60: 3, 25: 3, 15: 3, 50: 2, 20: 4, 10: 2}, 100)) == 10


def test_documents_round_trip(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    parts = ["The", "it's", "Wörter.", "\n", "  ", "42", "é", "語", "a.b,", "!!", "<|endoftext|>", "ΑΣ", "don't,", "x" * 80, "É", " "]
    texts = ["", None, " ", "word " * 900] + [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(150)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "a b", 0), (5, texts[5], 0)]
    capacity = 64
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), file, capacity).collect()
    tokenizer = Tokenizer.from_file(file)
    expected, total = [], 0
    for i, t, _ in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        for n, at in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[at : at + capacity], "<u4")
            expected.append((i, n, at, len(part), zlib.crc32(part.tobytes())))
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(expected, key=repr)
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= math.ceil(total / capacity) + 3
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), file).count() == 0


def test_special_tokens_count_in_their_own_case_only():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(file), WordTokenizer(file)
    for text in ("Go <|ENDOFTEXT|> On", "Go <|endoftext|> On", "A<|EndOfText|>, b"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert words.encode([text.encode()]) == [np.array(ids, "<u4").tobytes()]
