"""Session helpers: a configured SparkSession for command-line runs, and the
shared work folder used for checkpoints and intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "poiscope", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution (partition coalescing and skew-join
    splitting), UTC session time, Arrow transfer and the RocksDB state store,
    which keeps streaming state larger than memory on local disk with
    checkpointed changelogs.

    On a cluster the master and resources come from ``spark-submit``; pass
    ``master`` only for local runs.  Size ``shuffle_partitions`` so a
    partition holds a few hundred MB at the target scale; adaptive execution
    coalesces the small ones.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Checkpoints of shared subsets are reclaimed once nothing refers to them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a folder under its SQL warehouse; on a
    cluster the setting is required."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/poiscope-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a
    DataFrame reading it.  Used where one derived subset feeds several
    branches of a plan (a self-join, or a fit followed by labelling): the
    source table is scanned once instead of once per branch, and the lineage
    is cut, so a lost executor re-reads the checkpoint rather than the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
