"""Small file-system operations on the cluster's Hadoop file system.

Spark writes data; these helpers only check for, list and rename folders so
that a job can stage its output and swap it in once complete.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, jsrc = _fs_and_path(spark, src)
    jdst = spark._jvm.org.apache.hadoop.fs.Path(dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files and folders that match a glob pattern."""
    fs, jpath = _fs_and_path(spark, pattern)
    return [str(f.getPath().toString()) for f in fs.globStatus(jpath) or []]


def discard_own(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder that the calling job made in this run."""
    fs, jpath = _fs_and_path(spark, folder)
    fs.delete(jpath, True)
