"""Session settings and the shared working folder.

Every job computes in UTC: dates and hours are cut from UTC instants, and text
stamps are rendered in UTC. Jobs that write intermediate or output tables take
their folder from the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so date/hour buckets are UTC buckets."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a temporary folder, the same one
    as long as the process runs.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    return _local_dir()


@cache
def _local_dir() -> str:
    return tempfile.mkdtemp(prefix="adtally-")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/rdd")
    return base


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let streaming state outgrow memory: use RocksDB unless the session names another provider."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    if "HDFSBacked" in spark.conf.get(setting, "HDFSBacked"):
        spark.conf.set(setting, ROCKSDB)


#: Bytes of rows that travel to and from a Python process together.
BATCH_BYTES = 4 << 20


def send_small_batches(spark: SparkSession) -> None:
    """Keep long texts from filling memory on their way to Python: batches are bounded in bytes, not in
    rows alone, unless the session names another bound."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, str(BATCH_BYTES))


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/adtally/{name}/{uuid.uuid4().hex}"


def builder(app: str = "adtally", master: str | None = None) -> SparkSession.Builder:
    """Session builder with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and splits
    skewed join partitions (one job may carry a large share of all events).
    Streaming deduplication state lives in RocksDB, so it can outgrow memory.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b
