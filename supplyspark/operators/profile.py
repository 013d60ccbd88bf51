"""Data-quality profiles: row, null-cell and duplicate-row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from supplyspark.functions.measures import percent


def _null_cells(cols: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in cols], F.lit(0).cast("long"))


def row_hashes(cols: list[str]) -> list[Column]:
    """96 bits that stand for a whole row, in two columns.

    Spark's hashes skip nulls, so what is null goes in as well.
    """
    cells = [*(F.col(c).isNull() for c in cols), *cols]
    return [F.xxhash64(*cells).alias("_h1"), F.hash(*cells).alias("_h2")]


def quality_summary(df: DataFrame, table: str, label: str = "Table") -> DataFrame:
    """One row: ``label``, RowCount, NullCount, DuplicateRows.

    Rows that are equal in every column (nulls equal) form one group, which the
    map-side partial aggregate collapses early even when one row is repeated very
    often. Only :func:`row_hashes` are shuffled, not the rows: among a billion rows,
    two different ones share them with a chance of about one in 10^11.
    DuplicateRows is the row count minus the number of groups.
    """
    cols = df.columns
    rows = df.select(*row_hashes(cols), _null_cells(cols).alias("_nulls"))
    groups = rows.groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"), F.sum("_nulls").alias("_nulls"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("RowCount"),
        F.coalesce(F.sum("_nulls"), F.lit(0)).cast("long").alias("NullCount"),
        F.count(F.lit(1)).cast("long").alias("_groups"),
    ).select(F.lit(table).alias(label), "RowCount", "NullCount",
             (F.col("RowCount") - F.col("_groups")).alias("DuplicateRows"))


def null_cell_count(df: DataFrame) -> int:
    """Null cells over all columns of ``df``."""
    return int(df.agg(F.coalesce(F.sum(_null_cells(df.columns)), F.lit(0))).first()[0])


def duplicate_row_count(df: DataFrame) -> int:
    """Rows equal in every column (nulls equal) to an earlier row."""
    return int(quality_summary(df, "t").first()["DuplicateRows"])


def _content(df: DataFrame) -> tuple:
    """The row count, and sums over all rows that the order of rows doesn't change."""
    first, second = row_hashes(df.columns)
    return tuple(df.select(first, second).agg(
        F.count(F.lit(1)), F.bit_xor("_h1"), F.sum(F.col("_h1").cast("decimal(38,0)")), F.sum("_h2")).first())


def compare_rows(left: DataFrame, right: DataFrame) -> tuple[int, int, int]:
    """Rows of each side, and how many stand on one side only, repeats counted.

    Equal tables are known by their content sums, without a shuffle; only others are
    compared row by row.
    """
    one, other = _content(left), _content(right)
    differing = 0
    if one != other:
        sides = left.withColumn("_side", F.lit(1)).unionByName(right.withColumn("_side", F.lit(-1)))
        surplus = sides.groupBy(*left.columns).agg(F.sum("_side").alias("_n"))
        differing = int(surplus.agg(F.coalesce(F.sum(F.abs("_n")), F.lit(0))).first()[0])
    return one[0], other[0], differing


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _value(df: DataFrame, name: str) -> list[Column]:
    """A value as a number or as text, the other one null.

    Times and decimals of up to 18 digits go by their hash: that of a single value of
    up to eight bytes is one-to-one, so they are told apart exactly.
    """
    kind, value = df.schema[name].dataType, F.col(name)
    number, text = F.lit(None), F.lit(None)
    if isinstance(kind, T.IntegralType):
        number = value
    elif isinstance(kind, T.DateType):
        number = F.unix_date(value)
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)) or (isinstance(kind, T.DecimalType) and kind.precision <= 18):
        number = F.when(value.isNotNull(), F.xxhash64(value))
    else:
        text = value
    return [number.cast("long").alias("_number"), text.cast("string").alias("_text")]


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: Rows, Nulls, NullPct and distinct non-null values (exact).

    Each column becomes a narrow (column, value) scan that reads only that
    column; the scans are unioned and counted per (column, value) in one
    aggregation, whose partial step collapses repeated values before the
    single shuffle. Columns go by their number and values by :func:`_value`, so
    that a task holds little more than two numbers for each. Columns of an empty
    table get a row of zeros.
    """
    cells = union_all([df.select(F.lit(i).alias("_column"), *_value(df, c)) for i, c in enumerate(df.columns)])
    per_value = cells.groupBy("_column", "_number", "_text").agg(F.count(F.lit(1)).alias("_n"))
    filled = F.coalesce(F.col("_number").isNotNull() | F.col("_text").isNotNull(), F.lit(False))
    g = per_value.groupBy("_column").agg(
        F.sum("_n").cast("long").alias("Rows"),
        F.coalesce(F.sum(F.when(~filled, F.col("_n"))), F.lit(0)).cast("long").alias("Nulls"),
        F.count_if(filled).cast("long").alias("DistinctValues"))
    names = df.sparkSession.createDataFrame([*enumerate(df.columns)], "_column int, ColumnName string")
    counts = ["Rows", "Nulls", "DistinctValues"]
    g = names.join(g, "_column", "left").select(
        "ColumnName", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts])
    return g.select(F.lit(table).alias("TableName"), "ColumnName", "Rows", "Nulls",
                    percent(F.col("Nulls"), F.col("Rows")).alias("NullPct"), "DistinctValues")
