"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "meterline") -> SparkSession:
    """A session configured the way the jobs expect.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed shuffle partitions; UTC keeps any time-zone dependent
    rendering stable (the jobs themselves compute dates arithmetically);
    streaming state lives in RocksDB, off the JVM heap, so per-home state
    of many homes does not pressure executor memory.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


_LOCAL_ROOTS: dict[str, str] = {}
_SCRATCH: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh folder of its own (one per application).
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="meterline-ckpt-"))
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    _SCRATCH.add(path)
    return path


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Free the space of a step that is no longer read; only paths that ``scratch_path`` gave in this process."""
    if path not in _SCRATCH:
        raise ValueError(f"{path} is not a scratch path of this process")
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(found, True)
    _SCRATCH.remove(path)
