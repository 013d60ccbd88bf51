"""A dimension that keeps past attributes with the days on which they held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from supplyspark.functions.dates import date_from_key
from supplyspark.plans.kpis import MONEY_SUM
from supplyspark.rules import DEFAULT_RULES
from supplyspark.sources.tables import TableSet


def apply_extract(tables: TableSet, name: str, extract: DataFrame, day: dt.date, natural_id: str,
                  beginning: dt.date = DEFAULT_RULES.calendar_start) -> bool:
    """Brings a history up to the ``extract`` of ``day``; False if nothing changed.

    ``extract`` has one row per ``natural_id``. Where an attribute differs from the
    open version (nulls being equal), that version ends the day before and a new one
    starts. A new id is valid from the ``beginning``, so that earlier facts find it.
    An id that the extract lacks keeps its open version. Only files with a version
    that ends are rewritten, and applying an extract again changes nothing.
    """
    attributes = [c for c in extract.columns if c != natural_id]
    columns = [natural_id, "ValidFrom", "ValidTo", *attributes]
    if name not in tables.names():
        tables.replace(name, extract.select(
            natural_id, F.lit(beginning).alias("ValidFrom"), F.lit(None).cast("date").alias("ValidTo"), *attributes))
        tables.commit()
        return True
    still_open = tables.read(name).filter("ValidTo IS NULL").select(
        natural_id, F.struct("ValidFrom", *attributes).alias("_old"))
    same = F.lit(True)
    for column in attributes:
        same &= F.col(column).eqNullSafe(F.col(f"_old.{column}"))
    changed = tables.stage(extract.join(still_open, natural_id, "left").filter(F.col("_old").isNull() | ~same))
    if changed.isEmpty():
        tables.drop_staged()
        return False
    started = changed.select(natural_id, F.when(F.col("_old").isNull(), F.lit(beginning)).otherwise(F.lit(day)).alias("ValidFrom"),
                             F.lit(None).cast("date").alias("ValidTo"), *attributes)
    replaced = changed.filter("_old IS NOT NULL").select(natural_id, "_old.*")
    ended = replaced.withColumn("ValidTo", F.lit(day - dt.timedelta(days=1))).select(*columns)
    tables.swap(name, started.union(ended), gone=replaced.select(natural_id, "ValidFrom"))
    tables.commit()
    return True


def revenue_by_version(history: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Every customer version with the orders and revenue of its days.

    Orders are summed per customer and day first, so a customer with many orders
    brings no more rows to the versions than there are days.
    """
    days = star["fact_orders"].groupBy("CustomerKey", "OrderDateKey").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("Revenue").alias("_revenue"))
    days = days.join(star["dim_customer"].select("CustomerKey", "CustomerID"), "CustomerKey").select(
        "CustomerID", date_from_key(F.col("OrderDateKey")).alias("_day"), "_orders", "_revenue")
    within = (F.col("_day") >= F.col("ValidFrom")) & (F.col("ValidTo").isNull() | (F.col("_day") <= F.col("ValidTo")))
    totals = history.select("CustomerID", "ValidFrom", "ValidTo").join(days, "CustomerID").filter(within).groupBy(
        "CustomerID", "ValidFrom").agg(F.sum("_orders").alias("_orders"), F.sum("_revenue").alias("_revenue"))
    return history.join(totals, ["CustomerID", "ValidFrom"], "left").select(
        *history.columns, F.coalesce("_orders", F.lit(0)).cast("long").alias("Orders"),
        F.coalesce("_revenue", F.lit(0)).cast(MONEY_SUM).alias("Revenue"))
