"""Folders that runs of jobs leave their tables in, on any storage that Spark reaches.

Every attempt writes to a folder of its own and marks it when all is written.
Nothing is replaced or removed: a run that was stopped leaves an unmarked
folder behind, which later runs ignore.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DONE = "_DONE"


def _path(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, folder: str) -> bool:
    path, files = _path(spark, folder)
    return files.exists(path)


def stored_bytes(spark: SparkSession, folder: str) -> int:
    """Size of a file, or of all that a folder holds; 0 if it doesn't exist."""
    path, files = _path(spark, folder)
    return files.getContentSummary(path).getLength() if files.exists(path) else 0


def folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders in ``folder``, sorted; none if it doesn't exist."""
    path, files = _path(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()) if files.exists(path) else []


def new_attempt(base: str) -> str:
    return f"{base.rstrip('/')}/{uuid.uuid4().hex}"


def mark_done(spark: SparkSession, attempt: str) -> None:
    path, files = _path(spark, f"{attempt}/{DONE}")
    files.create(path, True).close()


def finished_attempt(spark: SparkSession, base: str) -> str | None:
    """The folder of an attempt under ``base`` that wrote everything, if there is one."""
    attempts = [f"{base.rstrip('/')}/{name}" for name in folders(spark, base)]
    return next((a for a in attempts if exists(spark, f"{a}/{DONE}")), None)
