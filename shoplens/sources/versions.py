"""Folders that are replaced as a whole: versions below one path, switched by one marker file.

A new version is written beside the old ones and counts only once its marker
exists, so readers see either all of it or the version before, also when the
writer breaks off halfway. Old versions stay until someone removes them. Only
one writer at a time may use a path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

_MARKER = "_COMPLETE"


def _versions(spark: SparkSession, pattern: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(status.getPath()) for status in found or [])


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version; nothing is created yet."""
    root = path.rstrip("/")
    taken = _versions(spark, f"{root}/version-*")
    number = int(taken[-1].rsplit("-", 1)[1]) + 1 if taken else 1
    return f"{root}/version-{number:08d}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a written version the current one."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{version}/{_MARKER}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest complete version, or None."""
    complete = _versions(spark, f"{path.rstrip('/')}/version-*/{_MARKER}")
    return complete[-1].rsplit("/", 1)[0] if complete else None
