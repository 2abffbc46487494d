"""Totals over all subtrees of a forest by centroid decomposition.

Summing children into parents level by level takes as many steps as the deepest
path has nodes.  Here every part of the forest is cut at its centroid, the
lowest node with at least half of the part's weight below it.  The total under
the centroid is added to every node from there up to the part's top, the
subtrees below it become parts of their own, and so on.  Parts halve each time,
so the number of steps grows with the logarithm of the forest's size, whatever
its shape.  Parts of a bounded size are summed in one task each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.groups import join_groups
from coursepulse.sources.sinks import StoredTable, store

NODE = ["path", "depth"]


def _sum_upwards(values: Sequence[str]) -> Callable[[pa.Table], pa.Table]:
    """A function that adds, inside each part, every node's values to all nodes above it."""

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("depth", "ascending"), ("path", "ascending")])
        path, depth, above, top = (rows[c].to_numpy() for c in ("path", "depth", "above", "top_depth"))
        sums = np.column_stack([rows[v].to_numpy() for v in values])
        starts = [0, *np.flatnonzero(np.diff(depth)) + 1, len(depth)]
        for before, start, end in reversed(list(zip(starts, starts[1:], starts[2:]))):
            inner = start + np.flatnonzero(depth[start:end] > top[start:end])
            parents = before + np.searchsorted(path[before:start], above[inner].astype(np.int64))
            np.add.at(sums, parents, sums[inner])
        found = [rows[v + "_sum"].to_numpy() + sums[:, i] for i, v in enumerate(values)]
        return pa.table([path, depth, *found], [*NODE, *(v + "_sum" for v in values)])

    return add


def subtree_sums(nodes: DataFrame, lineage: DataFrame, values: Sequence[str], most_nodes: int = 10_000) -> DataFrame:
    """``(path, depth, <value>_sum ...)``: each node's ``values``, summed over it and all nodes below.

    A node is named by a path that runs through it and its depth on that path.
    ``nodes`` has ``path``, ``depth``, ``above`` (its parent's path, NULL at a
    root), the values, and ``weight``, which is at least 1 and at each node
    exceeds the sum of its children's.  ``lineage`` has, for each path of a node and
    each depth on it, the ``name`` of the node there and that of its parent,
    ``above``.  Parts of at most ``most_nodes`` nodes go to one task.
    """
    sums = {v: v + "_sum" for v in values}
    state = store(
        nodes.select(*NODE, "above", "weight", *values, *(F.lit(0).cast("long").alias(s) for s in sums.values()),
                     F.lit("").alias("part"), F.lit(0).alias("top_depth")),
        "forest_parts",
    )
    columns = state.df.columns
    small: list[StoredTable] = []
    summed: list[StoredTable] = []
    while True:
        sizes = store(state.df.groupBy("part").agg(F.count("*").alias("nodes"), F.max("weight").alias("total")), "part_sizes")
        sized = join_groups(state.df, sizes.df, "part", "nodes")
        small.append(store(sized.where(F.col("nodes") <= most_nodes).select(columns), "small_parts"))
        if sizes.df.where(F.col("nodes") > most_nodes).isEmpty():
            break
        cut = _cut_at_centroids(sized.where(F.col("nodes") > most_nodes), lineage, sums)
        summed.append(store(cut.df.where("centroid").select(*NODE, *sums.values()), "centroid_sums"))
        following = store(cut.df.where("NOT centroid").select(columns), "forest_parts")
        for table in (cut, state, sizes):
            table.drop()
        state = following

    rest = small[0].df
    for table in small[1:]:
        rest = rest.unionAll(table.df)
    tasks = max(1, rest.count() // most_nodes)
    schema = ", ".join(["path long", "depth int", *(f"{s} long" for s in sums.values())])
    found = rest.groupBy(F.pmod(F.xxhash64("part"), F.lit(tasks))).applyInArrow(_sum_upwards(values), schema)
    for table in summed:
        found = found.unionAll(table.df)
    result = store(found, "subtree_sums")
    for table in (*small, *summed, state, sizes):
        table.drop()
    return result.df


def _cut_at_centroids(sized: DataFrame, lineage: DataFrame, sums: dict[str, str]) -> StoredTable:
    """All nodes with the totals below their part's centroid added on its way to the top, and their next part."""
    # Two subtrees cannot both hold half of the weight, so these nodes are the way from the centroid to the top.
    on_way = 2 * F.col("weight") >= F.col("total")
    lowest = F.max(F.struct("depth", "path", "weight", "nodes"))
    centroids = store(
        sized.where(on_way).groupBy("part").agg(lowest.alias("c")).select(
            "part", F.col("c.depth").alias("c_depth"), F.col("c.path").alias("c_path"),
            F.col("c.weight").alias("c_weight"), F.col("c.nodes").alias("size"),
        ),
        "centroids",
    )
    next_on_path = lineage.select("path", (F.col("depth") - 1).alias("c_depth"), F.col("name").alias("child"), F.col("above").alias("over"))
    below = F.coalesce((F.col("depth") > F.col("c_depth")) & (F.col("over") == F.col("c_path")), F.lit(False))
    placed = store(
        join_groups(sized, centroids.df, "part", "size").join(next_on_path, ["path", "c_depth"], "left").select(
            "*", below.alias("below"), ((F.col("depth") == F.col("c_depth")) & (F.col("path") == F.col("c_path"))).alias("centroid")
        ),
        "placed_nodes",
    )
    totals = store(
        placed.df.where("below OR centroid").groupBy("part").agg(
            F.max("size").alias("all_nodes"), *(F.sum(v).alias("under_" + v) for v in sums)
        ),
        "centroid_totals",
    )
    climbs = on_way & ~F.col("below")
    added = {s: F.col(s) + F.when(climbs, F.col("under_" + v)).otherwise(0) for v, s in sums.items()}
    child_depth = F.col("c_depth") + 1
    cut = store(
        join_groups(placed.df, totals.df, "part", "all_nodes").withColumns({
            **added,
            "weight": F.col("weight") - F.when(climbs, F.col("c_weight")).otherwise(0),
            "part": F.when(F.col("below"), F.concat_ws("/", "child", child_depth)).otherwise(F.col("part")),
            "top_depth": F.when(F.col("below"), child_depth).otherwise(F.col("top_depth")),
        }),
        "cut_parts",
    )
    for table in (centroids, placed, totals):
        table.drop()
    return cut
