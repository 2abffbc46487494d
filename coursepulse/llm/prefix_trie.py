"""The prefix trie of conversations: what they share from their first turn on.

Conversations that begin with the same turns can share the work of reading
them.  Each distinct sequence of first turns is a node.  A running sum of turn
digests names the sequence up to every turn, so no conversation is ever held as
a whole, and grouping by these names gives the nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.forest_sums import subtree_sums
from coursepulse.llm.groups import join_groups
from coursepulse.sources.sinks import materialize, store

_WORD = r"[^\x20\x09-\x0D]+"
_NO_ENDS = hashlib.sha256().hexdigest()


def _named_prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation at each depth from 0: ``(conv_id, depth, prefix, before, words, weight, ends)``."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    known = turns.where("conv_id IS NOT NULL")
    ids = known.select(conv_id)
    if conversations is not None:
        ids = ids.unionAll(conversations.where("conv_id IS NOT NULL").select(conv_id))
    said = known.select(
        conv_id,
        F.lit(1).alias("said"),
        F.col("turn"),
        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256).alias("digest"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"),
    )
    tops = ids.distinct().select(
        "conv_id", F.lit(0).alias("said"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        F.lit("").alias("digest"), F.lit(0).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "digest")
    placed = tops.unionAll(said).withColumn("depth", F.row_number().over(order) - 1)
    # The digest of a turn and its depth gives five numbers of 32 bits; their running sums name the prefix.
    mixed = F.sha1(F.concat_ws(":", "depth", "digest").cast("binary"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def running(i: int) -> Column:
        return F.sum(F.conv(F.substring("mixed", 8 * i + 1, 8), 16, 10).cast("long")).over(so_far)

    named = placed.withColumn("mixed", mixed).withColumn("prefix", F.md5(F.concat_ws(":", *map(running, range(5))).cast("binary")))
    last = F.lead("said").over(order).isNull()
    length = F.count("*").over(Window.partitionBy("conv_id"))
    return named.select(
        "conv_id", "depth", "prefix", F.lag("prefix").over(order).alias("before"), "words",
        (length - F.col("depth")).alias("weight"), last.alias("ends"),
    )


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, whose rows follow each other in the order of the ids."""

    def result(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[], [], []]
        types = (pa.int64(), pa.int32(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["name", "depth", "ends_sha256"])

    node, digest = None, hashlib.sha256()
    for batch in batches:
        name, depth, conv_id = (batch[c].to_numpy() for c in ("name", "depth", "conv_id"))
        starts = [0, *np.flatnonzero((np.diff(name) != 0) | (np.diff(depth) != 0)) + 1, len(name)]
        done = []
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            ids = ",".join(map(str, conv_id[start:end].tolist())).encode()
            if node == (name[start], depth[start]):
                digest.update(b"," + ids)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (name[start], depth[start]), hashlib.sha256(ids)
        yield result(done)
    if node:
        yield result([(*node, digest.hexdigest())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_nodes: int = 10_000) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  ``conversations`` may name more ids, whose conversations are
    empty.  Turns follow their numbers, NULL first and equal ones by a digest of
    what they say; a NULL role or text counts as empty; repeated rows are turns
    of their own; rows without ``conv_id`` are left out.  Without conversations
    there are no rows.

    A node is named by its least member, ``conv_id``, and its ``depth``.
    Further columns: ``parent_conv_id``; ``n_convs``, its members;
    ``n_children``; ``n_leaves``, childless nodes in its subtree;
    ``saved_tokens``, the words of its subtree's turns that need no second
    reading; and ``ends_sha256`` of the members that end here.
    """
    prefixes = store(_named_prefixes(turns, conversations), "prefixes")
    grouped = prefixes.df.groupBy("prefix", "before", "depth", "words").agg(
        F.min("conv_id").alias("name"), F.count("*").alias("n_convs"), F.sum("weight").alias("weight")
    )
    found = store(grouped, "prefix_nodes")
    children = found.df.groupBy("before").agg(F.count("*").alias("n_children")).withColumnRenamed("before", "prefix")
    counted = store(found.df.join(children, "prefix", "left").fillna(0, ["n_children"]), "counted_nodes")
    parents = counted.df.where("n_children > 0").select(
        F.col("prefix").alias("before"), F.col("name").alias("above"), F.col("n_children").alias("siblings")
    )
    linked = join_groups(counted.df.where("before IS NOT NULL"), parents, "before", "siblings").drop("siblings")
    top = counted.df.where("before IS NULL").withColumn("above", F.lit(None).cast("long"))
    nodes = store(linked.unionByName(top), "trie_nodes")

    places = nodes.df.select("prefix", "name", "above", "n_convs")
    lineage = store(
        join_groups(prefixes.df.select("conv_id", "depth", "prefix", "ends"), places, "prefix", "n_convs").select(
            F.col("conv_id").alias("path"), "depth", "name", "above", "ends"
        ),
        "lineage",
    )
    own = nodes.df.select(
        F.col("name").alias("path"), "depth", "above", "weight",
        (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    sums = subtree_sums(own, lineage.df, ["leaves", "saved"], most_nodes).withColumnRenamed("path", "name")
    # A hash over a sorted list is one sequence; its rows stream through a task and are never gathered.
    ends = lineage.df.where("ends").select("name", "depth", F.col("path").alias("conv_id"))
    digests = ends.repartition("name", "depth").sortWithinPartitions("name", "depth", "conv_id").mapInArrow(
        _digest_ends, "name long, depth int, ends_sha256 string"
    )
    trie = materialize(
        nodes.df.join(sums, ["name", "depth"]).join(digests, ["name", "depth"], "left").select(
            F.col("name").alias("conv_id"),
            F.col("depth").cast("long").alias("depth"),
            F.col("above").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            F.col("leaves_sum").alias("n_leaves"),
            F.col("saved_sum").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"),
        ),
        "prefix_trie",
    )
    for table in (prefixes, found, counted, nodes, lineage):
        table.drop()
    return trie
