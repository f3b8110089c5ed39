"""Session settings and the shared folder that jobs write into.

Jobs never create their own session: they use the caller's.  ``build_session``
is a convenience for scripts and tests with the settings the jobs are tuned for.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  AQE re-plans joins and partition counts from
# runtime sizes and splits skewed join partitions; the RocksDB state store keeps
# streaming state off the JVM heap, which matters once it holds every user.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "reelrank", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the recommended settings (for scripts and tests).

    In local mode the driver JVM is the only executor, so its heap is the
    memory every task shares.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    On a cluster this must be a shared file system that survives executor loss.
    When nothing is set and Spark runs in local mode, the machine is the whole
    cluster, so a fresh local folder is created and registered; on a real
    cluster an unset folder is an error rather than a silent local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-checkpoints-"))
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared checkpoint folder.

    Jobs write their tables, stream checkpoints and inboxes below it; every run
    gets a new one, so nothing written earlier is ever overwritten or removed.
    """
    root = checkpoint_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, leaf: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)
