"""Small metadata operations on any Hadoop file system (local, HDFS, object stores).

Only listings and existence checks run on the driver; data never passes through it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when ``path`` does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files directly in ``path``, in name order."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isFile())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not exist yet."""
    fs, hsource = _fs_and_path(spark, source)
    _, htarget = _fs_and_path(spark, target)
    fs.mkdirs(htarget.getParent())
    if fs.exists(htarget) or not fs.rename(hsource, htarget):
        raise OSError(f"cannot move {source} to {target}")


def delete(spark: SparkSession, path: str) -> bool:
    """Remove a folder that the caller made, with its content; False if there is none."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.delete(p, True))
