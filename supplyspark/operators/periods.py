"""Calendar-based aggregation helpers: spines, trailing windows, period offsets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "FullDate") -> DataFrame:
    """One row per day in [start, end]; its size is set by the calendar, not the data."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name))


def month_index(d: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return F.year(d) * 12 + F.month(d) - 1


def month_label(index: Column) -> Column:
    """``yyyy-MM`` label of a :func:`month_index`."""
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


def month_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """(MonthIndex, YearMonth) for every month from ``start`` to ``end``."""
    first, last = start.year * 12 + start.month - 1, end.year * 12 + end.month - 1
    return spark.range(first, last + 1).select(F.col("id").alias("MonthIndex"),
                                               month_label(F.col("id")).alias("YearMonth"))


def trailing_sums(daily: DataFrame, keys: list[str], day: str, measures: list[str], days: int) -> DataFrame:
    """Sums of ``measures`` over the trailing ``days`` calendar days ending on each day.

    ``daily`` has one row per (keys, day). Each row is sent to the ``days``
    days whose window contains it and summed there: a fixed fan-out of the
    daily series that needs no ordered window and so no single-partition
    sort. Output has one row per (keys, target day) reached by any row.
    """
    spread = daily.select(*keys, day, F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_off"), *measures) \
        .select(*keys, F.date_add(F.col(day), F.col("_off")).alias(day), *measures)
    return spread.groupBy(*keys, day).agg(*[F.sum(m).alias(m) for m in measures])
