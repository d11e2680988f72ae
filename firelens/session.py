"""Session helpers: building a session and choosing where jobs write.

Jobs that persist data (sample tables, quarantine tables, saved models, CSV
exports, streaming state) write below the shared folder that the cluster names
in ``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh private temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Keeps the state of streams on executor disks instead of in their heaps.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Shuffle partitions of a local session when none is given: a few per core of a laptop or test machine.
LOCAL_SHUFFLE_PARTITIONS = 8


def build_session(master: str = "local[*]", app_name: str = "firelens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session tuned for these jobs.

    Adaptive execution re-plans joins and partition counts from runtime sizes
    (small sides are broadcast only after their measured size is known), skew
    handling splits hot partitions, and the window group limit is raised so that
    per-tile top-n sampling stays a partial top-k before the shuffle.

    ``shuffle_partitions`` is the starting number of shuffle partitions, which
    adaptive execution only ever merges. A local session without one gets a
    small default; a cluster session keeps the cluster's own setting, which
    should be sized to the largest shuffle (about its bytes / 128 MB).
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.optimizer.windowGroupLimitThreshold", "5000")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    )
    if shuffle_partitions is None and master.startswith("local"):
        shuffle_partitions = LOCAL_SHUFFLE_PARTITIONS
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only in local mode.

    On a cluster the folder must be shared storage named by the cluster in
    ``spark.checkpoint.dir``; a machine-local folder would lose data with its
    executor, so a missing setting outside local mode is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running jobs that persist data")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firelens-ckpt-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared root folder for job outputs (the parent of Spark's checkpoint folder)."""
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    ckpt = ensure_checkpoint_dir(spark)
    return ckpt.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the output root for one job run."""
    return f"{output_root(spark)}/firelens/{name}-{uuid.uuid4().hex[:12]}"
