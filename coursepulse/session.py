"""Session defaults and the shared work folder.

Jobs that store tables or cut lineage write below the folder that the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a fresh private folder, so tests and notebooks work out of the box while
a cluster job never writes to a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every coursepulse session should carry.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "1",
    "spark.ui.enabled": "false",
    # Streaming state (newest version per course-student-week key) grows with
    # the logs; RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each batch commit uploads only the changed keys, not a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def cluster_settings(total_cores: int, partitions_per_core: int = 3) -> dict[str, str]:
    """Settings for a cluster session reading very large logs.

    Shuffles start with a few partitions per core and adaptive execution
    merges the small ones towards the advisory size, so a stage neither
    spills from oversized partitions nor drowns in tiny tasks.  Scans split
    files into parts of at most 256 MiB; a skewed join partition more than
    five times the median (and over 256 MiB) is split at run time.
    """
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(max(total_cores * partitions_per_core, 200)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "coursepulse") -> SparkSession:
    """Build (or reuse) a local session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_PRIVATE_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    app = sc.applicationId
    if app in _PRIVATE_ROOTS:
        return _PRIVATE_ROOTS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    private = tempfile.mkdtemp(prefix="coursepulse-")
    sc.setCheckpointDir(private)
    _PRIVATE_ROOTS[app] = private
    return private


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, never-used path below the shared folder for one job's output."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/coursepulse/{label}-{uuid.uuid4().hex}"
