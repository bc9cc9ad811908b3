"""Spark session settings and the shared work folder.

``get_session`` builds a session with the settings these jobs are tuned for:
adaptive execution with skew-join splitting, UTC session time, Arrow batches
for the few Python steps, and the RocksDB state store for streaming state that
outgrows memory.  On a cluster, pass the cluster's own master and sizes.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # In a nested JSON object, too, the last of a repeated member counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None,
    app_name: str = "stockflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with this library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered as the checkpoint folder; on a cluster the setting
    is required, because a machine-local folder would not survive the loss of
    that machine.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="stockflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the shared checkpoint folder and cut its lineage.

    The folder comes from the session (see :func:`checkpoint_root`), so a lost
    executor never sends the computation back to its sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be used by Python code."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


__all__ = [
    "DEFAULT_CONF", "checkpoint_root", "get_session", "is_local_path", "local_path",
    "reliable_checkpoint", "work_dir",
]
