"""Filesystem checks through Hadoop's FileSystem API, so any Spark-supported
store (local, HDFS, object stores) is handled the same way."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's Hadoop FileSystem.

    Without a JVM gateway (a remote session) the check falls back to
    resolving the path as a file source, which fails for a missing path.
    """
    jvm = getattr(spark.sparkContext, "_jvm", None) if _has_context(spark) else None
    if jvm is None:
        try:
            spark.read.format("binaryFile").load(path)
            return True
        except AnalysisException:
            return False
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _has_context(spark: SparkSession) -> bool:
    try:
        spark.sparkContext
    except Exception:
        return False
    return True


SAVE_MODES = ("error", "errorifexists", "overwrite", "ignore")


def check_save_targets(spark: SparkSession, paths: list[str], mode: str) -> bool:
    """Decide, before anything is written, whether a multi-part save may go ahead.

    Returns True when all parts should be written, False when ``mode`` is
    ``ignore`` and some part already exists (then nothing is written), and
    raises when ``mode`` is ``error`` and any part exists.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unsupported save mode {mode!r}; use one of {SAVE_MODES}")
    if mode == "overwrite":
        return True
    existing = [p for p in paths if path_exists(spark, p)]
    if not existing:
        return True
    if mode == "ignore":
        return False
    raise FileExistsError(f"refusing to overwrite existing output: {', '.join(existing)}")
