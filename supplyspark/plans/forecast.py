"""Demand forecasts from past orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from supplyspark.operators.dedup import latest_per_key
from supplyspark.operators.periods import month_index, month_label

HISTORY_START = dt.date(2022, 1, 1)
LAST_KNOWN = dt.date(2024, 9, 30)
#: Months that a product's usual demand is taken from.
MEMORY_MONTHS = 24
#: Single orders count up to the quantity that this share of all orders stays within.
USUAL_SHARE = 0.99


def demand_forecast_by_product(raw_orders: DataFrame, start: dt.date = HISTORY_START, last_known: dt.date = LAST_KNOWN,
                               months: int = 3) -> DataFrame:
    """Units per product for the months after ``last_known``, next to what was ordered and to the mean of a year.

    The forecast is the product's mean month of the last two years, with unusually
    large orders cut to a usual size, times how the calendar month compares with the
    mean month of all products in the whole years before. Each order counts once, as
    it landed last. Orders after ``last_known`` are only used for ActualUnits. All
    sums of a product come from one aggregate.
    """
    next_month = last_known.year * 12 + last_known.month
    orders = latest_per_key(raw_orders, ["OrderID"], ["IngestedAt"]).select(
        "ProductID", "OrderDate", "Quantity", month_index(F.col("OrderDate")).alias("_month")).filter(
        (F.col("OrderDate") >= F.lit(start)) & (F.col("_month") < next_month + months))
    known = orders.filter(F.col("_month") < next_month)
    usual_most = known.agg(F.expr(f"percentile_disc({USUAL_SHARE}) WITHIN GROUP (ORDER BY Quantity)")).first()[0] or 0
    usual = F.greatest(F.least("Quantity", F.lit(usual_most)), F.lit(0))
    factors = _season(known.withColumn("_usual", usual), start, last_known)

    def units(quantity, first: int, count: int):
        return F.coalesce(F.sum(F.when(F.col("_month").between(first, first + count - 1), quantity)), F.lit(0))

    ahead = range(next_month, next_month + months)
    products = orders.filter("ProductID IS NOT NULL").groupBy("ProductID").agg(
        F.count_if(F.col("_month") < next_month).alias("_known"), units(F.col("Quantity"), next_month - 12, 12).alias("_year"),
        units(usual, next_month - MEMORY_MONTHS, MEMORY_MONTHS).alias("_usual"),
        *(units(F.col("Quantity"), m, 1).alias(f"_{m}") for m in ahead))
    lines = F.explode(F.array(*(F.struct(F.lit(m).alias("month"), F.col(f"_{m}").alias("units"), F.lit(factors.get(m % 12, 1.0)).alias("factor"))
                                for m in ahead)))
    return products.filter("_known > 0").select("ProductID", "_year", "_usual", lines.alias("_line")).select(
        "ProductID", month_label(F.col("_line.month")).alias("YearMonth"), F.col("_line.units").cast("long").alias("ActualUnits"),
        (F.col("_year") / F.lit(12.0)).alias("BaselineUnits"),
        (F.col("_usual") / F.lit(float(MEMORY_MONTHS)) * F.col("_line.factor")).alias("ForecastUnits"))


def _season(known: DataFrame, start: dt.date, last_known: dt.date) -> dict[int, float]:
    """How each calendar month (0 to 11) compares with the mean month, over all whole years between two dates."""
    years = F.year("OrderDate").between(start.year + (start > dt.date(start.year, 1, 1)), last_known.year - 1)
    sums = known.filter(years).groupBy((F.col("_month") % 12).alias("m")).agg(F.sum("_usual").alias("units")).collect()
    total = sum(r.units for r in sums)
    return {r.m: 12 * r.units / total for r in sums} if total else {}
