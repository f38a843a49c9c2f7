"""Small file-system helpers over Hadoop's FileSystem API.

They go through the session's Hadoop configuration, so the same code works
on a local disk, HDFS or an object store. Only metadata calls and tiny marker
files pass through the Spark driver; data is always read and written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a directory; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """True when a Hadoop glob pattern (``*``, ``{a,b}``, ...) matches at least one path."""
    fs, p = _fs_path(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files in a directory written by Spark (no markers or hidden files)."""
    fs, p = _fs_path(spark, path)
    return sorted(
        str(s.getPath().getName())
        for s in fs.listStatus(p)
        if s.isFile() and not str(s.getPath().getName()).startswith(("_", "."))
    )


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``; fails when ``dst`` exists or the move is refused."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def write_string(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file; fails when it exists."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_string(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")
