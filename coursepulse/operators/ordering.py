"""Ordered selections: top-k with explicit NULL order and ties, per-group arg-max.

Every ranking here spells out the NULL order of each sort key and finishes
with tie-breaking keys, so the answer is one fixed set of rows whatever the
partitioning.  ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``:
each task keeps its own best k rows and only those are merged, with no full
sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k inside each group (``row_number`` under ``order``).

    Spark plans a group-limit below the window (``WindowGroupLimit``), so each
    task drops rows beyond rank k before the shuffle's sort finishes.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_column, F.row_number().over(w))
    return ranked.where(F.col(rank_column) <= F.lit(k))


def arg_max_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    tie_key: str,
) -> DataFrame:
    """For each group, the row with the greatest non-NULL ``value``, ties to the smallest ``tie_key``.

    Returns the group columns, ``tie_key`` and ``value``.  Implemented as one
    hash aggregation over a (value, -tie) ordering key instead of a sort.
    """
    candidates = df.where(F.col(value).isNotNull() & F.col(tie_key).isNotNull())
    best = F.max(F.struct(F.col(value).alias("v"), (-F.col(tie_key).cast("long")).alias("t")))
    agg = candidates.groupBy(*group).agg(best.alias("_best"))
    return agg.select(
        *group,
        (-F.col("_best.t")).cast(df.schema[tie_key].dataType).alias(tie_key),
        F.col("_best.v").alias(value),
    )
