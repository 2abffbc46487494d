"""Turns a table of raw documents into packed token sequences for training.

Toxic documents go, one of each group of near duplicates stays, personal data
is masked, sources are mixed to their target weights, and the result is packed.
Each stage is written as Parquet and read again by the next.

Columns beyond those of ``documents`` go along unchanged up to packing,
whatever their names.  A NULL text stays and counts as empty, and an empty table
gives no rows.  Ids name documents: of rows that repeat one, a single row passes
the search for near duplicates, that whose text has the least hash.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.llm.mixing import draw_mixture, mixed_documents
from coursepulse.llm.packing import pack_documents
from coursepulse.llm.personal_data import mask_personal_data
from coursepulse.llm.simhash import simhash_groups
from coursepulse.llm.toxicity import fit_toxicity, score_toxicity
from coursepulse.sources.sinks import materialize
from coursepulse.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, longer by as many underscores as it takes to be no column of ``docs``."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5 in a model of the table ``labels``."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = _unused(docs, "toxicity")
    return score_toxicity(docs, model, score_col=score).where(F.col(score) < 0.5).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each SimHash group; rows without an id stay, as no group can name them."""
    groups = simhash_groups(docs, shingle_words=3, max_bits=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    kept = docs.join(first, docs["doc_id"] == first["_kept"], "left_semi")
    place = _unused(docs, "place")
    same_id = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), F.xxhash64(*docs.columns))
    single = kept.withColumn(place, F.row_number().over(same_id)).where(F.col(place) == 1).select(docs.columns)
    return single.unionAll(docs.where("doc_id IS NULL"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with e-mail and IP addresses, card and phone numbers replaced by their kind."""
    return _with_length(mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target asks, dealt to shards and shuffled inside each."""
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in docs.columns if c not in ("doc_id", "text", "source")]
    # The mixture adds columns of its own, so all that it does not need travel in one.
    packed = docs.select("doc_id", "text", "source", F.struct(F.lit(0).alias("_"), *others).alias("others"))
    mixed = mixed_documents(draw_mixture(packed, shards=shards)).repartition(shards, "shard").sortWithinPartitions("shard", "place")
    return _with_length(mixed.select(*(F.col("others")[c].alias(c) if c in others else F.col(c) for c in docs.columns)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
