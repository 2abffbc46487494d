"""Writing tables to Parquet and reading them back.

Tables are never updated in place: a job writes to a fresh location, and the
output committer publishes the files only when every task succeeded, so a
failed job leaves nothing behind to read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coursepulse.session import new_work_path


def file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new ``path``; fails if the path exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


@dataclass(frozen=True)
class StoredTable:
    """A table this process wrote below the shared work folder, and its place."""

    df: DataFrame
    path: str

    def drop(self) -> None:
        """Delete the files; call it once no later step reads them."""
        fs, place = file_system(self.df.sparkSession, self.path)
        fs.delete(place, True)


def store(df: DataFrame, label: str) -> StoredTable:
    """Write ``df`` to a fresh folder under the shared work folder.

    The input is computed once, and the lineage of what follows starts at a
    stored table, which also survives the loss of executors.
    """
    spark = df.sparkSession
    path = write_table(df, new_work_path(spark, label))
    return StoredTable(spark.read.schema(df.schema).parquet(path), path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Like :func:`store`, for a table that the returned result still reads."""
    return store(df, label).df
