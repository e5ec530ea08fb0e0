"""Spark session settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, Arrow for the few pandas hand-offs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpointed intermediates are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "delayscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (callers may override)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Models, stream checkpoints and materialised intermediates live below it,
    so that every executor sees them and they survive the loss of a machine.
    On a cluster it must be configured (spark.checkpoint.dir). Only a
    single-machine local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
        return root.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="delayscope-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir or call "
        "sparkContext.setCheckpointDir() before running jobs that write state")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def new_work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder that no other call gets."""
    return f"{work_path(spark, *parts)}-{uuid.uuid4().hex}"


def ensure_settings(spark: SparkSession) -> None:
    """Settings the results depend on.

    Timestamps in the order data carry no zone and are meant as UTC; a JSON
    object that repeats a key is still an object.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
