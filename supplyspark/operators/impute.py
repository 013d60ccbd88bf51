"""Filling missing values: from a whole-column median or from a lookup table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F


#: Values that are sorted at once, and ranges that more of them are counted in.
SORTED_AT_ONCE, RANGES = 10_000, 1_000


def column_median(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-null values (mean of the middle two), or None.

    Values are counted in equal ranges between the smallest and the largest, and
    only the range that holds the middle is looked into further, until it holds one
    value or few rows. So no task holds all values, however many differ.
    """
    values = df.select(F.col(col).alias("v")).filter("v IS NOT NULL")
    within, rank, total = values, None, None
    while True:
        n, least, most = within.agg(F.count("v"), F.min("v"), F.max("v")).first()
        if n == 0:
            return None
        if rank is None:
            rank, total = (n - 1) // 2, n
        if least == most or n <= SORTED_AT_ONCE:
            lower = least if least == most else sorted(r.v for r in within.collect())[rank]
            break
        place = F.floor((F.col("v") - F.lit(least)).cast("double") / (float(most - least) / RANGES))
        for at, rows in sorted(map(tuple, within.groupBy(place).count().collect())):
            if rank < rows:
                within = within.filter(place == at)
                break
            rank -= rows
    if total % 2:
        return float(lower)
    up_to, following = values.agg(F.count_if(F.col("v") <= F.lit(lower)), F.min(F.when(F.col("v") > F.lit(lower), F.col("v")))).first()
    return float(lower) if up_to > total // 2 else (float(lower) + float(following)) / 2


def round_half_up(value: float | None) -> int | None:
    return None if value is None else int(math.floor(value + 0.5))


def impute_median(df: DataFrame, col: str, as_int: bool = True) -> DataFrame:
    """Fills nulls in ``col`` with the column's exact median (rounded half up if
    ``as_int``); an all-null column stays null."""
    median = column_median(df, col)
    fill = round_half_up(median) if as_int else median
    filled = F.coalesce(F.col(col), F.lit(fill).cast(df.schema[col].dataType if not as_int else "int"))
    return df.withColumn(col, filled.cast("int") if as_int else filled)


def impute_from_lookup(df: DataFrame, lookup: DataFrame, on: str, col: str, source_col: str) -> DataFrame:
    """Fills nulls in ``col`` from ``source_col`` of the ``lookup`` rows with the same ``on``.

    A left join: every row of ``df`` pairs with each matching lookup row (so
    a key listed twice in the lookup doubles its rows) and stays null when
    nothing matches; a null key matches nothing. ``source_col`` is not kept.
    """
    joined = df.join(lookup.select(on, F.col(source_col).alias("_fill")), on, "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("_fill")).cast(df.schema[col].dataType)) \
        .select(*df.columns)
