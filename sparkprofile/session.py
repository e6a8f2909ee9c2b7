"""Session construction and the shared working folder.

Jobs that write (history, reports, compacted tables, streaming checkpoints)
place their output under the shared folder the cluster names in
``spark.checkpoint.dir``. That folder is read from the session; a local default
is only set by :func:`build_session` when nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "sparkprofile",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the profiling jobs expect.

    UTC session time so that run dates and calendar buckets are UTC, adaptive
    execution for runtime re-planning of shuffles and skew, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if none is set."""
    current = configured_checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; a cluster needs a shared folder for job output"
        )
    local = tempfile.mkdtemp(prefix="sparkprofile-checkpoints-")
    spark.conf.set(CHECKPOINT_DIR_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None."""
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output.

    Read from the session; only a local-mode session without one gets a
    private folder (see :func:`ensure_checkpoint_dir`), a cluster session
    without one fails loudly.
    """
    return ensure_checkpoint_dir(spark).rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/sparkprofile/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the reloaded plan.

    Used by iterative operators so that each round starts from stored data
    rather than an ever-growing plan; survives executor loss because the data
    lives in the shared folder, not on executor disks.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
