"""Near-duplicate embeddings from a forest of random-projection trees.

Equal vectors with one label are first folded into one.  Each tree splits space
again and again by a random direction at the middle of its values; vectors near
a split go to both sides, so near pairs seldom part, and several trees make up
for those that do.  The upper splits are fitted on a bounded sample and applied
to all vectors, which deals them to leaves.  Spark halves a leaf too large for
one task again and again; smaller ones are split on inside their task.  Vectors are compared only within leaves and labels, and
each leaf reports which of its vectors hang together, not its pairs.

Every link of a vector lies inside its component, so the links are counted
there and none is missed that joins a component.  Vectors within half the
linking angle of the component's first vector are all linked to each other and
need no comparison; only the others are compared, in pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.operators.components import connected_components
from coursepulse.sources.sinks import materialize

TREES = 4
OVERLAP = 0.05  # share of a node's vectors on either side of a split that go to both
LEAF = 512  # vectors compared at once
MAX_SAMPLE = 20_000  # vectors that the upper splits are fitted on
MAX_DEPTH = 8  # of the upper splits
TASK_ROWS = 50_000  # vectors of a leaf that go to one task
BLOCK = 1024  # members of a component compared with outer ones at once
MAX_BLOCK = 8 * BLOCK  # about as many members, and outer ones, go to one task


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit rows in double precision; shorter vectors are filled with zeros."""
    flat, sizes = vectors.flatten().to_numpy(zero_copy_only=False).astype(float), pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    out /= np.abs(out).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return out / np.linalg.norm(out, axis=1, keepdims=True)


class Tree:
    """The upper splits of one tree; node 1 is the root and node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        rng = np.random.default_rng([seed, depth])
        self.depth = depth
        self.directions = rng.normal(size=(1 << depth, sample.shape[1]))
        self.low, self.high = np.zeros(1 << depth), np.zeros(1 << depth)
        nodes = {1: np.arange(len(sample))}
        for n in range(1, 1 << depth):
            rows = nodes.pop(n)
            values = sample[rows] @ self.directions[n]
            if len(rows):
                self.low[n], self.high[n] = np.quantile(values, [0.5 - OVERLAP, 0.5 + OVERLAP])
            nodes[2 * n], nodes[2 * n + 1] = rows[values <= self.high[n]], rows[values >= self.low[n]]

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and their leaves; a row can be in several."""
        width = min(rows.shape[1], self.directions.shape[1])
        at, node = np.arange(len(rows)), np.ones(len(rows), np.int64)
        for _ in range(self.depth):
            values = np.einsum("ij,ij->i", rows[at, :width], self.directions[node, :width])
            left, right = values <= self.high[node], values >= self.low[node]
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return at, node


def _hanging_together(rows: np.ndarray, least: float) -> np.ndarray:
    """For each row the first row that links lead to."""
    near = rows @ rows.T >= least
    np.fill_diagonal(near, True)
    labels = np.arange(len(rows))
    while True:
        lower = np.where(near, labels, len(rows)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == labels).all():
            return labels
        labels = lower


def _leaf_edges(rows: np.ndarray, at: np.ndarray, least: float, rng: np.random.Generator) -> Iterator[tuple[int, int]]:
    if len(at) <= LEAF:
        first = at[_hanging_together(rows[at], least)]
        yield from ((int(a), int(b)) for a, b in zip(at, first) if a != b)
        return
    order = at[np.argsort(rows[at] @ rng.normal(size=rows.shape[1]), kind="stable")]
    over = int(OVERLAP * len(at))
    for half in (order[: len(at) // 2 + over], order[len(at) // 2 - over :]):
        yield from _leaf_edges(rows, half, least, rng)


def _halved(dealt: DataFrame) -> DataFrame:
    """``dealt`` with every leaf split by random directions until none has more than ``TASK_ROWS`` vectors."""
    level, key = 0, ["leaf", "label"]
    while True:
        stored = materialize(dealt, "leaves")
        large = stored.groupBy(*key).count().where(F.col("count") > TASK_ROWS).select(*key)
        if large.isEmpty():
            return stored

        def project(batches: Iterator[pa.RecordBatch], level: int = level) -> Iterator[pa.RecordBatch]:
            for b in batches:
                rows, tree = _matrix(b.column("embedding")), b.column("leaf").to_numpy() % TREES
                directions = [np.random.default_rng([level, t, TREES]).normal(size=rows.shape[1]) for t in range(TREES)]
                values = np.einsum("ij,ij->i", rows, np.array(directions)[tree])
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(values)], [*b.schema.names, "value"])

        valued = stored.mapInArrow(project, stored.withColumn("value", F.lit(0.0)).schema)
        # Parallel vectors have one value; a trace of their hash parts them, and the overlap keeps them linked.
        trace = F.pmod(F.xxhash64("rep"), F.lit(1 << 20)) / float(1 << 20) * 1e-9
        valued = valued.withColumn("value", F.col("value") + trace)
        cuts = valued.join(large, key, "left_semi").groupBy(*key).agg(
            F.percentile_approx("value", [0.5 - OVERLAP, 0.5 + OVERLAP], 1000).alias("cuts")
        )

        def half(side: int) -> Column:
            return F.pmod(F.xxhash64("leaf", F.lit(side)), F.lit(1 << 48)) * TREES + F.col("leaf") % TREES

        left, right = F.when(F.col("value") <= F.col("cuts")[1], half(0)), F.when(F.col("value") >= F.col("cuts")[0], half(1))
        leaves = F.when(F.col("cuts").isNull(), F.array("leaf")).otherwise(F.array_compact(F.array(left, right)))
        dealt = valued.join(cuts, key, "left").withColumn("leaf", F.explode(leaves)).select(*stored.columns)
        level += 1


def _joined(vectors: DataFrame, least: float) -> DataFrame:
    """Edges ``(a, b)`` between ``rep`` of vectors that hang together in some leaf."""
    largest = vectors.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    if not largest[0]:
        return vectors.select(F.col("rep").alias("a"), F.col("rep").alias("b"))
    depth = min(MAX_DEPTH, max(0, math.ceil(math.log2(largest[0] / LEAF))))
    part = F.pmod(F.xxhash64("rep"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 0.9 * MAX_SAMPLE / largest[1]))
    sample = vectors.where(part).select("rep", "embedding").toArrow().sort_by("rep").slice(0, MAX_SAMPLE)
    trees = [Tree(_matrix(sample["embedding"].combine_chunks()), depth, seed) for seed in range(TREES)] if depth else []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = _matrix(b.column("embedding"))
            for tree, grown in enumerate(trees):
                at, leaf = grown.leaves(rows)
                dealt = b.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * TREES + tree), *dealt.columns], ["leaf", *dealt.schema.names]
                )

    def compare(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("rep")
        ids, rows = leaf["rep"].to_numpy(), _matrix(leaf["embedding"].combine_chunks())
        rng = np.random.default_rng(int(leaf["leaf"][0].as_py()))
        edges = np.array(list(_leaf_edges(rows, np.arange(len(ids)), least, rng)), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[edges[:, 0]], "b": ids[edges[:, 1]]})

    narrow = vectors.select("rep", "label", "embedding")
    kind = narrow.schema["embedding"].dataType.simpleString()
    schema = f"leaf long, rep long, label {narrow.schema['label'].dataType.simpleString()}, embedding {kind}"
    dealt = narrow.mapInArrow(deal, schema) if depth else narrow.withColumn("leaf", F.lit(0).cast("long"))
    if largest[0] > LEAF << MAX_DEPTH:
        dealt = _halved(dealt)
    return dealt.groupBy("leaf", "label", F.size("embedding")).applyInArrow(compare, "a long, b long").distinct()


def _cosine(a: Column, b: Column) -> Column:
    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def _block_pairs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members and outer members, each dealt to blocks and copied to all pairs ``(block, outer_block)`` of theirs."""

    def blocks(size: str) -> Column:
        # Small components are spread over more tasks; in large ones larger blocks need fewer copies.
        return F.least(F.ceil(F.col(size) / BLOCK), F.greatest(F.lit(MAX_BLOCK // BLOCK), F.ceil(F.col(size) / MAX_BLOCK)))

    def own(size: str) -> Column:
        return F.pmod(F.xxhash64("rep"), blocks(size))

    def each(size: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks(size) - 1))

    columns = ("component", "rep", "copies", "embedding", "inner")
    dealt = members.where("has_outer").select(*columns, own("members").alias("block"), each("outers").alias("outer_block"))
    outer = members.where("NOT inner").select(*columns, own("outers").alias("outer_block"), each("members").alias("block"))
    return dealt, outer


def _outer_links(members: DataFrame, least: float) -> DataFrame:
    """``(rep, links)``: linked copies of other vectors where one of the two is an outer member; a ``rep`` can have several rows."""
    dealt, outer = _block_pairs(members)

    def compare(own: pa.Table, others: pa.Table) -> pa.Table:
        if not len(own) or not len(others):
            return pa.table({"rep": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        a, b = own["rep"].to_numpy(), others["rep"].to_numpy()
        rows, columns = _matrix(own["embedding"].combine_chunks()), _matrix(others["embedding"].combine_chunks()).T
        inner, copies, other_copies = own["inner"].to_numpy(), own["copies"].to_numpy(), others["copies"].to_numpy()
        of_own, of_others = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        for at in range(0, len(a), BLOCK):
            part = slice(at, at + BLOCK)
            near = (rows[part] @ columns >= least) & (a[part, None] != b[None, :])
            of_own[part] = near @ other_copies
            of_others += copies[part] @ near
        return pa.table({"rep": np.concatenate([a[inner], b]), "links": np.concatenate([of_own[inner], of_others])})

    keys = ("component", "block", "outer_block")
    return dealt.groupBy(*keys).cogroup(outer.groupBy(*keys)).applyInArrow(compare, "rep long, links long")


def near_vectors(
    vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links and component of each vector: ``(vec_id, n_links, component_id, kept)``.

    Vectors with equal labels are linked when their cosine is at least
    ``least``.  ``n_links`` counts the other rows linked directly, copies
    included, ``component_id`` is the least id that links lead to, and ``kept``
    marks the rows that have it.  A row links with nothing if its label, id or
    vector is NULL, or if the vector is empty, all zeros or holds a NULL or
    non-finite component.  Vectors of different lengths are not linked.
    Repeated rows link like other copies; other columns are not read, and an
    empty table gives no rows.
    """
    v = F.col("embedding")
    usable = F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("embedding")
    ).withColumn("usable", usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    folded = materialize(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors"
    )
    groups = connected_components(_joined(folded, least), "a", "b")

    grouped = folded.join(groups, folded["rep"] == groups["node"]).drop("node")
    first = grouped.where("rep = component").select(F.col("component").alias("of"), v.alias("center"))
    angle = math.cos(math.acos(least) / 2) + 1e-9
    near = grouped.join(first, grouped["component"] == first["of"]).withColumn("inner", _cosine(v, F.col("center")) >= angle)
    sizes = near.groupBy("component").agg(
        F.count("*").alias("members"),
        F.count_if(~F.col("inner")).alias("outers"),
        F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("inner_copies"),
        (~F.every("inner")).alias("has_outer"),
    )
    members = materialize(near.drop("center", "of").join(sizes, "component"), "vector_groups")
    compared = _outer_links(members, least)
    inside = members.select("rep", F.when(F.col("inner"), F.col("inner_copies") - F.col("copies")).otherwise(0).alias("links"))
    links = inside.unionAll(compared).groupBy("rep").agg(F.sum("links").alias("links"))
    named = members.select("rep", "component").join(links, "rep").withColumnRenamed("rep", "_rep")
    counted = folded.join(named, folded["rep"] == named["_rep"], "left").select(
        F.col("label").alias("_label"),
        v.alias("_embedding"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"),
    )
    linked = rows.where("usable").join(counted, (F.col("label") == F.col("_label")) & (v == F.col("_embedding")))
    alone = rows.where("NOT usable").withColumns({"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")})
    out = [t.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept")) for t in (linked, alone)]
    return reduce(DataFrame.unionAll, out)
