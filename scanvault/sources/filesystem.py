"""Small file-system helpers on the cluster's Hadoop file system.

Paths may be local, HDFS or object-store URIs; whatever Spark can read and write.
These helpers only list, rename or remove paths the calling job has just written.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def default_uri(spark: SparkSession) -> str:
    """The file system that paths without a scheme lie on."""
    return spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of one folder (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created itself in the same run (a staging folder)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def single_csv_file(spark: SparkSession, staging: str, target: str) -> None:
    """Move the one part file of a ``coalesce(1)`` CSV write in ``staging`` to ``target``.

    The rename is the commit: a reader never sees a half-written ``target``.
    """
    parts = [n for n in list_names(spark, staging) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if not rename(spark, f"{staging}/{parts[0]}", target):
        raise RuntimeError(f"could not move {staging}/{parts[0]} to {target}")
    remove_own(spark, staging)
