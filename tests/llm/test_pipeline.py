"""The whole pipeline on a small table with odd rows: each stage keeps what it should."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline
from coursepulse.llm.personal_data import personal_spans


def test_stages(spark, tables_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    odd = spark.createDataFrame([(None, "no id", "en", "src1", 5), (7_000_001, None, None, None, None), (7_000_002, "", "en", None, 0)], docs.schema)
    docs = docs.unionAll(odd)
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    results = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables_dir).write.parquet(str(tmp_path / str(i)))
        docs_after = spark.read.parquet(str(tmp_path / str(i)))
        results.append((docs, docs_after))
        docs = docs_after
    before, clean = results[0]
    assert clean.columns == before.columns
    toxic = clean.join(labels.where("toxic = 1"), "doc_id").count()
    # With 51 toxic documents the model learns the frequent insults only.
    assert toxic <= 0.5 * labels.where("toxic = 1").count()
    assert before.join(labels.where("toxic = 0"), "doc_id").join(clean, "doc_id", "left_anti").count() <= 3
    _, single = results[1]
    texts = [r[0] for r in single.where("doc_id IS NOT NULL AND length(text) > 0").select("text").collect()]
    assert len(texts) == len(set(texts)) and single.where("doc_id IS NULL").count() == 1
    assert not any(personal_spans(t or "") for (t,) in results[2][1].select("text").collect())
    assert results[2][1].count() == single.count()
    words = [d.select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] for d in results[3]]
    assert abs(words[1] / words[0] - 1.5) < 0.02
    assert docs.where("piece = 0").count() == results[3][1].count()


def test_columns_of_any_name_and_repeated_ids_pass_all_stages(spark, tables_dir):
    names = ["mix", "shard", "place", "_toxicity", "toxicity", "size", "others"]
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet")).limit(60)
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    row = docs.first()
    texts = ["entirely different words stand here " * 9, "nothing of this is in the other text " * 9]
    repeated = spark.createDataFrame([(*(t if c == "text" else 9_000_000 if c == "doc_id" else row[c] for c in docs.columns),) for t in texts], docs.schema)
    found = docs.unionAll(repeated)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, tables_dir)
        assert found.columns == docs.columns, name
    rows = found.collect()
    assert rows and all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in names if r["doc_id"] != 9_000_000)
    assert len({r["text"] for r in rows if r["doc_id"] == 9_000_000 and r["text"].count("here") + r["text"].count("nothing") == 9}) <= 1
