"""Jobs over a folder of tables, each a thin use of one operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.exact_copies import exact_copies
from coursepulse.llm.lexical_search import search_documents
from coursepulse.llm.minhash import neighbour_likeness
from coursepulse.llm.mixing import draw_mixture
from coursepulse.llm.near_vectors import near_vectors
from coursepulse.llm.packing import pack_documents
from coursepulse.llm.personal_data import KINDS, find_personal_data
from coursepulse.llm.sharding import byte_shards
from coursepulse.llm.simhash import simhash_groups
from coursepulse.llm.token_counts import token_counts
from coursepulse.llm.toxicity import fit_toxicity, score_toxicity
from coursepulse.sources.tables import read_table


def near_duplicate_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """SimHash group of every document: shingles of three words, at most three differing bits."""
    return simhash_groups(read_table(spark, root, "documents"), shingle_words=3, max_bits=3)


def document_token_counts_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece token count of every document, and whether it is above 4,096."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(read_table(spark, root, "documents"), model, limit=4096)


def packed_sequences_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, root, "documents"), tokenizer, capacity=2048)


def balanced_shards_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document in one of 24 contiguous shards of near equal bytes."""
    return byte_shards(read_table(spark, root, "documents"), shards=24, overhead=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighed mixture of all sources takes of every document, and the shards they go to."""
    drawn = draw_mixture(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    taken = F.aggregate("mix.draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return drawn.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken.alias("taken"), F.col("mix.draws.shard").alias("shards"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""

    def listed(spans: Column) -> Column:
        place = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(place, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = F.col("found")
    counts = [count(kind) for kind in KINDS]
    plain = F.filter(found, lambda s: ~s["disguised"])
    return find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(found).alias("spans")
    )


def document_fingerprints_job(spark: SparkSession, root: str) -> DataFrame:
    """MinHash fingerprints of every document and its edited text, with their likeness."""
    return neighbour_likeness(read_table(spark, root, "documents"))


def held_out_document(doc_id: Column) -> Column:
    """True for the fifth of all ids whose labels no model may see."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels"), ~held_out_document(F.col("doc_id")))
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id", held_out_document(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def near_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of embeddings whose cosine is at least 0.93 within a label."""
    return near_vectors(read_table(spark, root, "embeddings"), least=0.93)


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """The document with the largest id of each group of equal texts."""
    return exact_copies(read_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def benchmark_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)
