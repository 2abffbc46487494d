"""Contiguous shards of near equal bytes from global prefix sums.

Documents are laid end to end in the order of their ids.  Each partition of
that order gives one total; the running sum of these few totals says where a
partition begins, and a running sum inside it where each document does.  The
line is cut at equal targets, and a document goes where its middle lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.ordered import bucket_of, bucket_starts, order_key
from coursepulse.sources.sinks import materialize, store


def byte_shards(
    docs: DataFrame, shards: int = 24, overhead: int = 8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard and place of every document: ``(doc_id, size, text_crc32, shard, slot)``.

    ``size`` is the text's UTF-8 bytes and ``overhead``; ``slot`` counts from 0
    inside the shard.  Shards follow the order of the ids and differ from the
    equal target by less than one document at each end.  A NULL text counts as
    empty, a NULL id comes first, repeated rows each take a slot, other columns
    are not read, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = store(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            order_key(id_col).alias("key"),
        ),
        "document_sizes",
    )
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = sized.df.withColumn("bucket", bucket_of(F.col("key"), bucket_starts(sized.df, "key", buckets)))

    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("bucket").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    begins = totals.select(  # at most one row for each bucket
        "bucket",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy(F.lit(0))).alias("all_bytes"),
    )
    order = Window.partitionBy("bucket").orderBy("key", "size", "text_crc32")
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    placed = materialize(
        dealt.join(F.broadcast(begins), "bucket").select(
            "doc_id",
            "size",
            "text_crc32",
            (F.col("rows_before") + F.row_number().over(order)).alias("number"),
            F.floor((middle - F.col("size")) * shards / (2 * F.col("all_bytes"))).cast("int").alias("shard"),
        ),
        "shards",
    )
    sized.drop()
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
