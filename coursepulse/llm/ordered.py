"""Dealing rows into buckets that follow an order, for running totals and neighbours over a whole table."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST = -(1 << 63)


def order_key(id_col: str) -> Column:
    """The id as a sort key; a NULL id comes first."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(FIRST))


def bucket_starts(df: DataFrame, key: str, buckets: int) -> list[int]:
    """Ascending keys, each found in ``df``, that cut it into at most ``buckets`` parts of about equal rows.

    The first is the least key.  An empty table gives one start.
    """
    cuts = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.min(key).alias("least"), F.percentile_approx(key, cuts or [0.5], 50 * buckets).alias("cuts")).first()
    return [FIRST] if row["least"] is None else sorted({row["least"], *row["cuts"][: len(cuts)]})


def bucket_of(key: Column, starts: list[int]) -> Column:
    """Number of the last start that is not above ``key``, looked up in two steps."""
    step = max(1, math.isqrt(len(starts)))
    groups = [starts[i : i + step] for i in range(0, len(starts), step)]

    def passed(values: Column) -> Column:
        return F.size(F.filter(values, lambda s: s <= key))

    group = F.greatest(passed(F.array(*(F.lit(g[0]) for g in groups))), F.lit(1))
    within = F.element_at(F.array(*(F.array(*map(F.lit, g)) for g in groups)), group)
    return ((group - 1) * step + F.greatest(passed(within), F.lit(1)) - 1).cast("int")
