"""Exact copies of texts, found by combining digest groups in three steps.

Each task first combines its own copies of a text to one row.  These rows meet
in groups of a digest and a salt, so the copies of a very common text spread
over many tasks.  Last, the winners of all salts are combined for the whole
table.  All three steps group by the digest and the whole text, so a digest
alone never makes two texts equal.  Every step is built of Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.groups import join_groups
from coursepulse.sources.sinks import materialize, store


def sha256(text: Column) -> Column:
    """Lowercase hex digest of a text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def _text_groups(rows: DataFrame, salts: int) -> DataFrame:
    """One row for each text, without it: ``(digest, keep_id, group_size)``."""
    salted = rows.withColumn("salt", F.spark_partition_id() % salts)
    winners = salted.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    texts = winners.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    return texts.drop("text")


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 64,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """The row that stays of each group of equal texts: ``(doc_id, keep_id, group_size, kept, digest)``.

    Texts are equal when all their characters are.  Of equal texts the row with
    the largest id stays; if that id is repeated, one of its rows.  A NULL text
    counts as empty, a NULL id is below all others, other columns are not read,
    and an empty table gives no rows.  Whole texts are compared, however long.
    Should two different texts share a digest, the job fails and merges nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), digest(text).alias("digest"))
    groups = store(_text_groups(rows, salts), "text_groups")
    if not groups.df.groupBy("digest").count().where("count > 1").isEmpty():
        raise ValueError("different texts share a digest; choose a stronger one")

    places = store(rows.select("doc_id", "digest", F.monotonically_increasing_id().alias("row")), "text_digests")
    top = groups.df.select("digest", F.col("keep_id").alias("top_id"))
    stays = places.df.join(top, (places.df["digest"] == top["digest"]) & places.df["doc_id"].eqNullSafe(top["top_id"]))
    first = stays.groupBy(places.df["digest"]).agg(F.min("row").alias("keep_row"))
    named = store(groups.df.join(first, "digest"), "kept_texts")
    found = materialize(
        join_groups(places.df, named.df, "digest", "group_size").select(
            "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"
        ),
        "exact_copies",
    )
    for table in (groups, places, named):
        table.drop()
    return found
