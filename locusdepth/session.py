"""Spark session settings and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from measured sizes, and splits skewed join partitions
# even where the split costs one more shuffle (joins followed by a group-by
# on the join keys), so a hot genome bin is spread over several tasks.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "locusdepth",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, so tests and laptop runs
    work without configuration while cluster jobs never fall back to a
    machine-local path.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="locusdepth-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under :func:`shared_dir` for one run."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
