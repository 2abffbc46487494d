"""Joining rows with the one row of their group when a group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join on ``key``, which is unique in ``groups``; ``size`` counts a group's rows.

    Groups with more than a thousandth of all rows, of which there are fewer
    than a thousand, are broadcast, so their rows stay where they are.  Only
    the rows of smaller groups move.  Both tables are read more than once and
    should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * SHARE > total
    few = F.broadcast(groups.where(large))
    rest = rows.join(few.select(key), key, "left_anti").join(groups.where(~large), key)
    return rows.join(few, key).unionAll(rest)
