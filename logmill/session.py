"""Session construction and the shared working folder for job outputs.

Jobs that write intermediate or final datasets place them under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage every executor can reach.  A local
session without one gets a fresh temporary folder; a cluster session without one is an error, because a
machine-local folder would be invisible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def make_session(master: str | None = None, app_name: str = "logmill", conf: dict | None = None,
                 rocksdb_state: bool = False) -> SparkSession:
    """Build (or reuse) a session with adaptive execution on and the UI off.

    ``rocksdb_state=True`` keeps streaming state in RocksDB on local disk instead of the JVM heap, for
    stateful queries whose state (for example an all-time vocabulary) outgrows executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new temporary folder only for a local session without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder when running on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="logmill-ckpt-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's output called ``name``."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}{name}-{uuid.uuid4().hex[:12]}"
