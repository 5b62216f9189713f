"""Session helpers: building a session and locating shared storage.

Jobs that write tables (quarantine, model store, stream checkpoints and
sinks) write below one shared folder.  On a cluster that folder is the one
named by ``spark.checkpoint.dir``; the helpers read it from the session and
only choose a folder themselves when the session has none (local runs and
tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC session time, adaptive execution
# (coalescing, skew-join splitting, runtime broadcast decisions), Arrow, and
# RocksDB for streaming state (keeps large de-duplication state off the heap).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Uses the folder configured as ``spark.checkpoint.dir`` (not the
    per-application subfolder Spark creates inside it, so saved models
    outlive one application), else the context's checkpoint folder.  Only a
    local session without either gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder is not
    visible to executors.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs write checkpoints and tables there")
        current = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of one job, below the shared folder."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def model_store(spark: SparkSession, base_dir: str) -> str:
    """Where saved classifiers live by catalog name: ``tessera.model.store``, else a folder for each table folder."""
    configured = spark.conf.get("tessera.model.store", None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_dir(spark)}/tessera/models/{uuid.uuid5(uuid.NAMESPACE_URL, base_dir.rstrip('/')).hex}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")
