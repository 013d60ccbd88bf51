"""Dense surrogate keys 1..N without funnelling rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_FILE = "_key_file"
_ROW = "_key_row"


def with_dense_key(staged: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Adds ``key`` numbering the rows of ``staged`` start..start+N-1, as the first column.

    ``staged`` must be a plain scan of a written Parquet table. A row's
    position is its file and its index within the file (Parquet's row-index
    metadata), which stays the same however the files are split into tasks,
    however many executors there are and however often a task is retried.
    One pass counts rows per file; a running sum over those counts (one row
    per file, so small even for very large tables) gives each file its
    offset in writing order, which is broadcast back to the scan; it is no
    larger than the file listing that planning any scan needs. The rows
    themselves are not shuffled, and no task sees more than its own split.
    """
    cols = staged.columns
    located = staged.select(F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_ROW),
                            *cols)
    counts = located.groupBy(_FILE).agg(F.count(F.lit(1)).alias("_rows"))
    # Files are numbered from 00000; of more than 100,000 files the longer names come later.
    running = Window.orderBy(F.length(_FILE), _FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_FILE, F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    return (located.join(F.broadcast(offsets), _FILE)
            .select((F.col("_offset") + F.col(_ROW) + F.lit(start)).cast("long").alias(key), *cols))


def with_running_total(staged: DataFrame, rank: str, measure: str, before: str) -> DataFrame:
    """Adds each row's place in a written, sorted table and the sum of ``measure`` over all rows before it.

    Each file is summed on its own and starts from the sum of the files before it,
    so no task sees more than one file. ``measure`` must not be null.
    """
    cols = staged.columns
    located = staged.select(F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_ROW), *cols)
    earlier = Window.orderBy(F.length(_FILE), _FILE).rowsBetween(Window.unboundedPreceding, -1)
    files = located.groupBy(_FILE).agg(F.count(F.lit(1)).alias("_rows"), F.sum(measure).alias("_sum")).select(
        _FILE, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_rows", "_sum")))
    above = Window.partitionBy(_FILE).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, -1)
    return located.join(F.broadcast(files), _FILE).select(
        *cols, (F.col("_rows_before") + F.col(_ROW) + 1).cast("long").alias(rank),
        (F.col("_sum_before") + F.coalesce(F.sum(measure).over(above), F.lit(0))).alias(before))
