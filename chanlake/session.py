"""Spark session settings and the shared working folder of warehouse jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the warehouse relies on: UTC session clock, adaptive execution
# (runtime broadcast of small join sides, skew splitting, partition
# coalescing) and Arrow transfer for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state (one entry per message or image) lives in RocksDB on
    # local disk, checkpointed with the query, instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "chanlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs that write intermediate tables or stream checkpoints put them below
    this folder, so every executor sees them and a lost executor's work can
    be recomputed from them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/chanlake/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write below the shared checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/chanlake/rdd")
