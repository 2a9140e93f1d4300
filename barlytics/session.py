"""Spark session setup and the shared directory for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Set to true when a file: path is a mount shared by all cluster nodes.
SHARED_MOUNT_KEY = "spark.barlytics.sharedMount"

_SINGLE_NODE_MASTER_PATTERN = (
    r"local(-cluster)?(\[.*\])?|spark://(localhost|127\.0\.0\.1):\d+"
)

# These settings never affect results. Adaptive execution handles skew in joins that are too large
# to broadcast, the cleaner removes checkpoints that are no longer referenced, and RocksDB keeps
# streaming state on disk rather than on the heap.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "barlytics",
    master: str | None = None,
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the library's defaults, overridden by ``config``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder. A cluster
    of several machines may name a ``file:`` path only if it declares that a shared mount.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        if shared_dir.startswith("file:") and not _has_shared_filesystem(spark):
            raise RuntimeError(
                f"{shared_dir} is local to each machine; name a shared file system in"
                f" {CHECKPOINT_DIR_KEY}, or set {SHARED_MOUNT_KEY}=true for a shared mount"
            )
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlytics-"))
    return sc.getCheckpointDir()


def _has_shared_filesystem(spark: SparkSession) -> bool:
    has_shared_mount = spark.conf.get(SHARED_MOUNT_KEY, "false") == "true"
    return has_shared_mount or bool(
        re.fullmatch(_SINGLE_NODE_MASTER_PATTERN, spark.sparkContext.master)
    )


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    # Re-alias the columns to avoid ambiguous references in a later join with the source.
    return df.toDF(*df.columns).checkpoint()


def write_pass(df: DataFrame, path: str) -> DataFrame:
    """Materialize the state of an iteration by writing it to a new directory and reading it back.

    Use this instead of `materialize` in loops. A checkpoint inherits its plan's size estimate, and
    joins multiply these estimates, so their number of digits can double with every iteration until
    planning takes longer than execution.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
