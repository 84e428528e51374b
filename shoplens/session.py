"""Session-level helpers: the shared folder for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``). On a cluster it must be set by the operator,
    because every executor has to reach it. Only a local-mode session without
    one gets a fresh temporary folder, which is then registered with Spark.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_KEY} to a folder every executor can reach before running this job"
        )
    local = tempfile.mkdtemp(prefix="shoplens-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the shared checkpoint folder for job output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/shoplens-{name}-{uuid.uuid4().hex[:12]}"
