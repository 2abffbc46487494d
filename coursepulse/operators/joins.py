"""Joins of the large log table with its dimensions.

No side is hinted: Spark broadcasts a dimension below its byte threshold and
adaptive execution re-plans the join once the real sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_department(logs: DataFrame, depts: DataFrame, how: str = "inner") -> DataFrame:
    """Log rows joined to ``departments`` on ``depart = id``; adds ``name``.

    ``depts`` is the id/name dimension.  Rows with a NULL or unknown ``depart``
    drop out of an inner join.
    """
    dim = depts.select(F.col("id").alias("_dept_id"), F.col("name"))
    joined = logs.join(dim, logs["depart"] == dim["_dept_id"], how)
    return joined.drop("_dept_id")
