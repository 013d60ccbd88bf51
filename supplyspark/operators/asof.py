"""Values as they stood on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def with_latest(rows: DataFrame, events: DataFrame, by: str, day: str, value: str) -> DataFrame:
    """``rows`` with the ``value`` of the latest event of the same ``by`` up to and including their ``day``.

    ``events`` has the three columns and one row per ``by`` and ``day``; a row
    before the first event gets null. Rows and events are sorted together once per
    ``by``, so no row is paired with events it doesn't use. Sum rows per ``by`` and
    day first: then even a key with most of the data has no more rows than there
    are days.
    """
    both = rows.withColumn("_row", F.lit(1)).unionByName(
        events.select(by, day, value).withColumn("_row", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(by).orderBy(day, "_row").rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).filter("_row = 1").drop("_row")
