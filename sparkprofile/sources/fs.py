"""File-system queries through the Hadoop FileSystem the session is configured with.

These work alike on local disks, HDFS and object stores, because they go through
the same Hadoop configuration Spark itself uses.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the direct children of a folder, sorted by name."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        out.append((status.getPath().getName(), bool(status.isDirectory())))
    return sorted(out)


def list_data_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """(name, bytes, modification time in ms) of a folder's own files, hidden ones and markers left out."""
    fs, hpath = _fs_and_path(spark, folder)
    found = [(s.getPath().getName(), int(s.getLen()), int(s.getModificationTime())) for s in fs.listStatus(hpath) if not s.isDirectory()]
    return sorted(f for f in found if f[0][0] not in "._")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` completed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def is_unfinished(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` broke off: its working folder is there, the marker of success is not."""
    return path_exists(spark, f"{folder.rstrip('/')}/_temporary") and not is_committed(spark, folder)
