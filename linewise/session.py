"""Spark session settings and the shared folder for checkpoints and state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for date arithmetic, adaptive execution to
# coalesce small shuffle partitions and split skewed join partitions, and the
# RocksDB state store, which keeps large streaming state (every distinct
# listener of every track) on local disk and checkpoints it incrementally. A
# streaming checkpoint must keep the provider it was created with.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Plans print binary literals in hex; this masks 16- to 32-byte ones, such
    # as an AES key, in explain() output and logged plans.
    "spark.sql.redaction.string.regex": "0x[0-9A-Fa-f]{32,64}",
}


def build_session(app_name: str = "linewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Creates (or returns) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep progress and
    state there. A local session without the setting gets a fresh temporary
    folder; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="linewise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under :func:`checkpoint_root` for one run's state."""
    return f"{checkpoint_root(spark)}/linewise/{purpose}/{uuid.uuid4().hex}"
