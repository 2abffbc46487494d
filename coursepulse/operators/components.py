"""Connected components of a graph by alternating star contraction.

Every node is moved next to the least node among its neighbours, first over
its larger neighbours and then over its smaller ones, until each component is
a star around its least node.  The number of rounds grows with the logarithm
of the graph's size, not with its diameter, so long chains resolve in a few
rounds; the loop ends only when a round changes nothing.

Both steps are a hash aggregation (each node's least neighbour) joined back to
the edges.  The edge count never grows beyond the input's, a node with very
many edges is pre-aggregated map-side, and adaptive execution can split its
join.  Each round's edges are stored in the shared work folder, and the ones
before them are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.sources.sinks import StoredTable, store


def _larger_to_least(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its least neighbour or itself."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them (edges run from larger to smaller)."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("long"))).first())


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Rows ``(node, component)`` for each node of the edge list that has a neighbour.

    ``src`` and ``dst`` share one orderable type; ``component`` is the least
    node of the component.  Edges with a NULL end, loops and repeats add
    nothing, and a graph without edges gives no rows.
    """
    u, v = F.col(src), F.col(dst)
    stars: StoredTable = store(
        edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), "component_edges"
    )
    before = _digest(stars.df)
    while before[0]:
        after = store(_smaller_to_least(_larger_to_least(stars.df)), "component_edges")
        stars.drop()
        stars, now = after, _digest(after.df)
        if now == before:
            break
        before = now
    roots = stars.df.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.df.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Component labels for both node kinds of the edge list ``(left, right)``.

    Returns ``(left_labels, right_labels)`` with columns ``(left, component)``
    and ``(right, component)``, where ``component`` is the least ``left`` id of
    the node's component.  NULL ends are ignored.
    """

    def node(kind: int, name: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(name).cast("long").alias("id"))

    pairs = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    labels = connected_components(pairs.select(node(0, left).alias("l"), node(1, right).alias("r")), "l", "r")

    def side(kind: int, name: str) -> DataFrame:
        return labels.where(F.col("node.kind") == kind).select(
            F.col("node.id").cast(edges.schema[name].dataType).alias(name),
            F.col("component.id").cast(edges.schema[left].dataType).alias("component"),
        )

    return side(0, left), side(1, right)
