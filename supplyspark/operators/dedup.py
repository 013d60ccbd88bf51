"""Deduplication: keep-first per key, and distinct whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def keep_first(df: DataFrame, keys: list[str], order_by: str, drop_order: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order_by``.

    Expressed as an aggregate of ``min(struct(order_by, ...))`` rather than a
    window, so a key holding a large share of the rows is collapsed by the
    map-side partial aggregate before the shuffle instead of being sorted in
    one task. Rows tied on ``order_by`` are resolved by the remaining columns,
    which makes the result independent of partitioning and read order.
    """
    rest = [c for c in df.columns if c not in keys and c != order_by]
    picked = df.groupBy(*keys).agg(F.min(F.struct(order_by, *rest)).alias("_first"))
    keep = rest if drop_order else [order_by, *rest]
    out = picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in keep])
    return out.select(*[c for c in df.columns if c in keys or c in keep])


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    Same aggregate form as :func:`keep_first`; remaining ties are broken by the
    other columns, so only exact repeats are interchangeable.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order_by, *rest)).alias("_last"))
    return picked.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in (*order_by, *rest)]) \
        .select(*df.columns)


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns by default), nulls comparing equal."""
    return (df.select(*cols) if cols else df).distinct()
