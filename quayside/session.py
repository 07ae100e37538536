"""Session construction and shared working folders.

Jobs receive an existing ``SparkSession`` and never depend on how it was
started.  ``build_session`` is a convenience for command-line use and tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: dates and timestamps are read without a zone
# shift, casts fail loudly, and adaptive execution re-plans shuffles at run time
# (partition coalescing and skewed-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Settings for the streaming jobs, applied before a query first starts (they
# are fixed in its checkpoint afterwards): state in RocksDB on executor-local
# disk with changelog checkpoints, so large keyed state does not live on the
# heap and each batch uploads only its changes.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = 8,
                  app_name: str = "quayside", extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended and the streaming settings (plus ``extra_conf``).

    Pass ``master=None`` and ``shuffle_partitions=None`` under ``spark-submit``,
    so the cluster's own master and partition count stay in force.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **STREAMING_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Folder on shared storage for intermediate and published job output.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a private folder of its own, because every
    executor of a local session shares one file system.
    """
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running jobs")
    root = tempfile.mkdtemp(prefix="quayside-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        root = shared_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(f"{root}/checkpoints")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run.

    The folder is kept: DataFrames returned by a job read it lazily.
    """
    return f"{shared_root(spark)}/quayside-work/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
