"""Token counts against encoding each text whole."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece as spm

from coursepulse.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_equal_whole_encoding(spark, model_file):
    rng = random.Random(3)
    parts = ["the", "Wörter", "\n", " ", "  ", "   ", "\t", "▁", "<s>", "</s>", "<unk>", "42", "é", "語", "x" * 90, ".", "\x00", "hello"]
    texts = ["", None, " ", "  ", "a", " a", "a ", "a  ", "  a  b   c    ", "▁", "a ▁ b", "x" * 200_000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "a b", 0), (1, None, 0)]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), model_file, limit=20)
    model = spm.SentencePieceProcessor(model_file=model_file)
    expected = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 20) for i, t, _ in rows]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), model_file).count() == 0
