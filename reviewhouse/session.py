"""Spark session settings and the shared work folder.

The warehouse relies on adaptive query execution for its runtime choices:
AQE measures each shuffle stage and only then turns a join into a broadcast
join (``autoBroadcastJoinThreshold``), splits skewed join partitions and
coalesces small ones.  That is the size check behind every small-side join
here; no code hard-codes a broadcast of data whose size grows with input.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins keyed by (review_id, x) may reuse a partitioning by review_id alone.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Additional settings for a large cluster reading tens of terabytes.  Many
# shuffle partitions that AQE coalesces at run time keep every reduce task
# near the advisory size whatever the input; RocksDB keeps streaming state
# (deduplication keys) off the JVM heap and spills it to local disk.
CLUSTER_CONF: dict[str, str] = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Settings that only take effect when the session starts its own JVM.
LAUNCH_CONF: dict[str, str] = {
    "spark.driver.memory": "8g",
    # Per-document plans (keyphrases) pipeline many aggregates and joins in
    # one task; small pages keep each operator's first allocation small.
    "spark.buffer.pageSize": "2m",
}


def build_session(
    app_name: str = "reviewhouse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(LAUNCH_CONF)
    conf.update(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage; a machine-local
    folder would vanish with the executor that wrote it.  Only a local
    session without the setting gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an hdfs:// or s3a:// folder) before running jobs "
                "that store intermediate tables"
            )
        configured = tempfile.mkdtemp(prefix="reviewhouse-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder under the shared folder, for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
