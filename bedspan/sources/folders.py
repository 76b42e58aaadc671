"""Hadoop file system utilities for listing paths, marker files and scratch directories."""

import functools
import re
import tempfile
import time
import uuid
from collections.abc import Sequence
from typing import Self

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_work_folder_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path that every executor can reach, inside the session's `spark.checkpoint.dir`.

    Only a local session may leave that unset; it then works in a temporary folder that lasts as
    long as the process.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = _temporary_root().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class ScratchFolder:
    """Context manager for a scratch directory that is deleted on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._path = new_work_folder_path(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path inside the scratch directory."""
        return f"{self._path}/{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in `folder` matching a glob pattern; empty if the folder does not exist."""
    return [status.getPath().toString() for status in _glob(spark, folder, pattern)]


def measure(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, path
    ), _get_filesystem_and_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


def set_increasing_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set increasing modification times so that file streams process the files in order."""
    now = int(time.time())
    for age_seconds, path in enumerate(reversed(paths)):
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.setTimes(hadoop_path, (now - age_seconds) * 1000, -1)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. The path must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    fs, glob_path = _get_filesystem_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(glob_path) or []


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` via the JVM, as PySpark has no file system API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@functools.cache
def _temporary_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="bedspan-", ignore_cleanup_errors=True)
