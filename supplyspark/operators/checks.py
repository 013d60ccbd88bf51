"""Integrity checks as jobs that count violations instead of rejecting writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _stack(wide: DataFrame, names: list[str], value_cols: list[str], label: str, out: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{v}`" for n, v in zip(names, value_cols))
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as ({label}, {out})")


def count_nulls(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(TableName, ColumnName, Violations): null values per required column, one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = _stack(wide, cols, [f"_n{i}" for i in range(len(cols))], "ColumnName", "Violations")
    return long.select(F.lit(table).alias("TableName"), "ColumnName", F.col("Violations").cast("long"))


def key_repeats(df: DataFrame, table: str, col: str) -> DataFrame:
    """(TableName, KeyColumn, NullKeys, RepeatedValues, RepeatedRows) for one key column.

    Counting per value first lets the partial aggregate absorb a value that
    fills much of the table.
    """
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    repeated = F.col(col).isNotNull() & (F.col("_n") > 1)
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("NullKeys"),
        F.count_if(repeated).cast("long").alias("RepeatedValues"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("long").alias("RepeatedRows"),
    ).select(F.lit(table).alias("TableName"), F.lit(col).alias("KeyColumn"), "NullKeys", "RepeatedValues",
             "RepeatedRows")


def surrogate_key_repeats(df: DataFrame, table: str, key: str) -> DataFrame:
    """The same as :func:`key_repeats` for a surrogate key, of which few values or none repeat.

    A bitmap for each range of keys tells whether the range holds as many different
    keys as rows. Keys stand together in the files, so there is little to shuffle.
    Only ranges where that fails, or where keys are null, are counted key by key.
    """
    span = F.bitmap_bucket_number(F.col(key))
    different = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position(F.col(key))))
    ranges = df.groupBy(span.alias("_range")).agg(F.count(F.lit(1)).alias("_n"), different.alias("_keys"))
    doubtful = F.broadcast(ranges.filter("_range IS NULL OR _n > _keys").select("_range"))
    return key_repeats(df.select(key).join(doubtful, span.eqNullSafe(F.col("_range")), "left_semi"), table, key)


def orphans(child: DataFrame, child_table: str, col: str, parent: DataFrame, parent_table: str,
            parent_col: str | None = None) -> DataFrame:
    """Child rows whose non-null reference matches no parent row.

    The child is first reduced to one row per referenced value with its row
    count, so the join moves distinct values, not rows.
    """
    parent_col = parent_col or col
    per_value = child.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ids = parent.select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    joined = per_value.join(ids, col, "left")
    orphan = F.col(col).isNotNull() & F.col("_found").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("OrphanRows"),
        F.count_if(orphan).cast("long").alias("OrphanValues"),
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("NullRows"),
    ).select(F.lit(child_table).alias("ChildTable"), F.lit(col).alias("ChildColumn"),
             F.lit(parent_table).alias("ParentTable"), "OrphanRows", "OrphanValues", "NullRows")


def text_lengths(df: DataFrame, table: str, limits: dict[str, int]) -> DataFrame:
    """(TableName, ColumnName, MaxLength, Violations, Longest) per text column, one pass.

    Lengths count characters (code points), not bytes; nulls never violate.
    """
    cols = list(limits)
    aggs = []
    for i, c in enumerate(cols):
        n = F.char_length(F.col(c))
        aggs += [F.count_if(n > F.lit(limits[c])).alias(f"_v{i}"), F.max(n).alias(f"_l{i}")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', {limits[c]}, `_v{i}`, `_l{i}`" for i, c in enumerate(cols))
    long = wide.selectExpr(f"stack({len(cols)}, {parts}) as (ColumnName, MaxLength, Violations, Longest)")
    return long.select(F.lit(table).alias("TableName"), "ColumnName", F.col("MaxLength").cast("int"),
                       F.col("Violations").cast("long"), F.col("Longest").cast("int"))
