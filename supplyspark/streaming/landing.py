"""Streaming reads of landing folders and exactly-once batch writers.

Files landing in a folder are read with Spark's file source, oldest first,
a bounded number per micro-batch. Progress is kept in a checkpoint folder,
so a restarted query resumes with the first uncommitted batch. Each batch
writes its output to its own ``batch_id=<n>`` folder with overwrite, so a
batch replayed after a failure replaces its own earlier attempt instead of
adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from supplyspark.sources import files

BATCH_COL = "batch_id"


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame over the Parquet files landing in ``landing_dir``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true").parquet(landing_dir))


def batch_path(output: str, batch_id: int) -> str:
    return f"{output.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(output, batch_id))


def run_to_end(stream_writer, checkpoint: str, stop_after_batches: int | None = None,
               path: str | None = None, state_partitions: int | None = None) -> None:
    """Runs a query over the files landed so far, then stops.

    With ``stop_after_batches`` the query is stopped from outside once that
    many batches have completed, as an operator or a failure would stop it;
    running again with the same checkpoint resumes where it left off.
    ``state_partitions`` sets how many partitions a stateful query keeps its
    state in; it is read when the query first starts and then fixed by the
    checkpoint. The session's own setting is restored once the query has
    started (a streaming query plans with a copy of the session).
    """
    writer = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    spark = stream_writer._spark
    # Batches without new rows would only move the watermark; expired state
    # is cleared with the next batch of rows instead.
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        query = writer.start(path) if path is not None else writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    if stop_after_batches is None:
        query.awaitTermination()
        return
    while query.isActive:
        done = sum(1 for p in query.recentProgress if p.get("numInputRows", 0) > 0)
        if done >= stop_after_batches:
            query.stop()
            break
        query.awaitTermination(0.1)
    if query.exception() is not None:
        raise query.exception()


def read_output(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The rows written so far, without the batch column."""
    if not files.exists(spark, output):
        return spark.createDataFrame([], schema)
    out = spark.read.parquet(output)
    return (out.drop(BATCH_COL) if BATCH_COL in out.columns else out).select(*schema.fieldNames())
