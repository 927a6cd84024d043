"""Small helpers for written tables on the cluster's file system.

Listing goes through the Hadoop file-system API of the session, so the same
code works on HDFS, object stores and local folders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_children(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of sub-folders ``prefix*`` of ``folder`` whose write job committed.

    A Spark write marks a committed output folder with a ``_SUCCESS`` file;
    folders left by an interrupted write lack it and are not listed.
    """
    path, fs = _fs(spark, folder)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    names = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    path, fs = _fs(spark, folder)
    fs.delete(path, True)
