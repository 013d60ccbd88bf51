"""Reading corpus tables and cutting lineage in shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from supplyspark.operators.keys import with_dense_key
from supplyspark.session import work_root
from supplyspark.sources.files import COMPRESSION


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the checkpoint folder and read from there.

    The folder is the session's ``spark.checkpoint.dir``, which all executors
    share, so the rows outlive any executor. Only a local session without that
    setting gets a temporary folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{work_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The same rows, written once as Parquet under the shared work folder.

    They take less room than with :func:`saved`, and Spark knows their size when it
    plans a join, so it can send few rows to a large table instead of shuffling both.
    """
    path = f"{work_root(df.sparkSession)}/written-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """The rows with their place in the order of ``df`` as column ``name``, from ``start``.

    They are written in that order under the shared work folder and numbered by
    file and place in the file, so no task sees more than its own rows.
    """
    path = f"{work_root(df.sparkSession)}/numbered-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return with_dense_key(df.sparkSession.read.parquet(path), name, start)
