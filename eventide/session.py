"""Session-level helpers: time zone and the shared folder for checkpoints and results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times and arrival times are UTC instants, and window labels are
    rendered in UTC, so every query runs with a UTC session clock.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder that the cluster names for checkpoints.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder set
    on the SparkContext).  Only when neither is set, as in a local session, a
    fresh folder is created and registered so later calls agree on it.
    """
    context = _context(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None) or (context.getCheckpointDir() if context else None)
    if not root:
        if context is None or not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="eventide-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; ``None`` for a Spark Connect session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root, for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used between chained passes that would otherwise recompute the whole
    upstream plan for every downstream use (and after an executor loss).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_result(df, name: str):
    """Write a query's result as a Parquet table under the checkpoint root and return the written table.

    What the write shuffled is of no use afterwards, so Spark drops those files at once.
    Otherwise they stay on the executors' disks until the driver collects garbage.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, name), spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    return spark.read.parquet(path)
