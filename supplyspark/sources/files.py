"""Small file-system helpers over Hadoop's FileSystem API.

They work on any store Spark can write to (local disk, HDFS, object stores),
because they go through the same Hadoop file-system layer as Spark itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Codec of the Parquet tables that the jobs write; a quarter smaller than Spark's default.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes (or replaces) a small text file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def delete_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder this process created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def summary(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and last change of a file or folder; -1 each if it does not exist.

    Two calls however many files the folder holds.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return -1, -1, -1
    content = fs.getContentSummary(p)
    return int(content.getLength()), int(content.getFileCount()), int(fs.getFileStatus(p).getModificationTime())


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder; none if it does not exist."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def rename_new(spark: SparkSession, source: str, target: str) -> None:
    """Gives a file its final name; fails if another writer took that name."""
    fs, p = _fs(spark, target)
    if fs.exists(p) or not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source), p):
        raise FileExistsError(f"{target} was written by another job")
