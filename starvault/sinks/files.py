"""File-system steps that Spark's writers do not offer: existence checks and renames.

They go through the Hadoop FileSystem of the path, so they work on any URI the cluster
can read (HDFS, object stores, local files). A rename is atomic on HDFS and local file
systems; on object stores it is a copy, which is why callers rename only folders that
are complete.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def newest(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """The entry of ``folder`` last changed among those named ``prefix...``; None if there is none."""
    fs, p = _fs_and_path(spark, folder)
    found = [s for s in fs.listStatus(p) if s.getPath().getName().startswith(prefix)] if fs.exists(p) else []
    return str(max(found, key=lambda s: s.getModificationTime()).getPath()) if found else None


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (whose parent must exist); raise if the move fails."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)
