"""Spark session settings and the shared working folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs rely on: UTC clock, adaptive execution (coalescing small shuffle
# partitions and splitting skewed ones at run time), ANSI arithmetic left on.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "snappy",
    # Streaming state kept in RocksDB off the JVM heap, checkpointed as change logs.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerline", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Local work folders chosen for sessions without ``spark.checkpoint.dir``, per SparkContext.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this names shared storage every executor can reach. Only when it is unset
    (a local session, as in tests) is a fresh local folder created, once per SparkContext,
    and registered as the context's checkpoint directory; the setting itself cannot be
    changed on a running session.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="ledgerline-")
        spark.sparkContext.setCheckpointDir(_LOCAL_WORK_DIRS[key])
    return _LOCAL_WORK_DIRS[key]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared work folder for one run's layers."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
