"""Spark session helpers and the shared work folder.

Iterative jobs (k-means steps, graph rounds) cut their lineage by writing
tables into the folder the cluster names in ``spark.checkpoint.dir``; that
folder must be on shared storage so a lost executor never takes a round's
output with it.  Only a local-mode session without that setting gets a
private temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Keeps the state of streams on local disk instead of the executors' heap.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "orrery", driver_memory: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session configured the way the library expects: UTC, AQE, Arrow, RocksDB stream state, no UI.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir``; it can only be set when
    the session is built, never on a running one.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job snapshots.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a fresh temporary folder
    is created and registered; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage; iterative jobs write their rounds there")
    root = tempfile.mkdtemp(prefix="orrery-checkpoint-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, uniquely named folder under the checkpoint root; the first write makes it."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
