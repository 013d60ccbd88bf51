"""What goods and shipping cost: margins, supplier reliability, freight and stock value.

Purchases and freight charges land again when they are received or corrected.
Everything here counts each of them once, by :func:`current_purchases` and
:func:`current_charges`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from supplyspark.functions.dates import date_from_key, date_key, in_range, year_month
from supplyspark.operators.asof import with_latest
from supplyspark.operators.dedup import latest_per_key
from supplyspark.plans.kpis import MONEY_SUM, shipped_units, stock_risk_as_of
from supplyspark.plans.star import carrier_names
from supplyspark.rules import DEFAULT_RULES, Rules

YEAR_END = dt.date(2024, 12, 31)


def current_purchases(purchases: DataFrame) -> DataFrame:
    """Each purchase as it landed last."""
    return latest_per_key(purchases, ["PurchaseID"], ["IngestedAt"])


def current_charges(freight: DataFrame) -> DataFrame:
    """Each freight charge as it landed last."""
    return latest_per_key(freight, ["ChargeID"], ["IngestedAt"])


def _sum(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(MONEY_SUM)


def _count(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def _lead_time() -> Column:
    """Days from purchase to receipt; null if not received, or received before it was bought."""
    days = F.datediff("ReceivedDate", "PurchaseDate")
    return F.when(days >= 0, days)


P90 = "percentile_disc(0.9) WITHIN GROUP (ORDER BY _days)"


def gross_margin_by_month_category(star: dict[str, DataFrame], purchases: DataFrame) -> DataFrame:
    """Revenue, cost of goods and margin, each order at the latest cost known on its day.

    Orders are summed per product and day before they meet the costs.
    """
    days = (star["fact_orders"].groupBy("ProductKey", "OrderDateKey").agg(
        F.count(F.lit(1)).alias("Orders"), F.sum("Quantity").alias("Units"), F.sum("Revenue").alias("Revenue"))
        .join(star["dim_product"].select("ProductKey", "ProductID", "Category"), "ProductKey")
        .withColumn("Day", date_from_key(F.col("OrderDateKey"))))
    received = current_purchases(purchases).filter("ProductID IS NOT NULL AND ReceivedDate IS NOT NULL AND UnitCost IS NOT NULL")
    costs = latest_per_key(received.select("ProductID", F.col("ReceivedDate").alias("Day"), "PurchaseID", "UnitCost"),
                           ["ProductID", "Day"], ["PurchaseID"])
    costed = F.col("UnitCost").isNotNull()
    months = with_latest(days, costs, "ProductID", "Day", "UnitCost").groupBy(
        year_month(F.col("Day")).alias("YearMonth"), "Category").agg(
        _count(F.col("Orders")).alias("Orders"), _sum("Revenue").alias("Revenue"),
        _count(F.when(costed, F.col("Orders"))).alias("CostedOrders"), _sum(F.when(costed, F.col("Revenue"))).alias("CostedRevenue"),
        _sum(F.col("Units") * F.col("UnitCost")).alias("Cost"))
    margin = F.lit(100.0) * (F.col("CostedRevenue") - F.col("Cost")).cast("double") / F.col("CostedRevenue").cast("double")
    return months.withColumn("GrossMarginPct", F.when(F.col("CostedRevenue") != 0, margin))


def supplier_on_time_rate(purchases: DataFrame, as_of: dt.date = YEAR_END) -> DataFrame:
    """Share of due purchases each supplier delivered by the promised day; open ones are late."""
    due = current_purchases(purchases).filter(F.col("PromisedDate") <= F.lit(as_of))
    late = F.datediff("ReceivedDate", "PromisedDate")
    return due.groupBy("SupplierID").agg(
        F.count(F.lit(1)).alias("Due"), F.count_if(late <= 0).alias("OnTime"), F.count_if(F.col("ReceivedDate").isNull()).alias("Open"),
        F.avg(F.when(late > 0, late)).alias("AvgDaysLate")).select(
        "SupplierID", "Due", "OnTime", "Open", (F.lit(100.0) * F.col("OnTime") / F.col("Due")).alias("OnTimePct"), "AvgDaysLate")


def supplier_lead_time_trend(purchases: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Mean and 90th-percentile lead time per supplier country and month of purchase."""
    countries = suppliers.groupBy("SupplierID").agg(F.min("Country").alias("Country"))
    bought = current_purchases(purchases).withColumn("_days", _lead_time()).join(countries, "SupplierID", "left")
    return bought.groupBy("Country", F.date_format("PurchaseDate", "yyyy-MM").alias("YearMonth")).agg(
        F.count(F.lit(1)).alias("Purchases"), F.count("_days").alias("Received"), F.avg("_days").alias("MeanLeadTime"),
        F.expr(P90).cast("int").alias("P90LeadTime"))


def reorder_point_review(star: dict[str, DataFrame], inventory: DataFrame, purchases: DataFrame,
                         as_of: dt.date = dt.date(2024, 6, 30), window_days: int = 90) -> DataFrame:
    """Whether each position's reorder point covers what is shipped while a purchase is on its way."""
    received = current_purchases(purchases).filter(F.col("ReceivedDate") <= F.lit(as_of)).withColumn("_days", _lead_time())
    lead = received.groupBy("ProductID").agg(F.expr(P90).cast("int").alias("LeadTimeDays"))
    shipped = shipped_units(star, as_of - dt.timedelta(days=window_days - 1), as_of)
    stock = stock_risk_as_of(inventory, as_of).select("WarehouseID", "ProductID", "ReorderPoint")
    review = stock.join(shipped, ["WarehouseID", "ProductID"], "left").join(lead, "ProductID", "left").select(
        "WarehouseID", "ProductID", "ReorderPoint", F.coalesce("_units", F.lit(0)).cast("long").alias("UnitsShipped90"), "LeadTimeDays")
    demand = (F.col("UnitsShipped90") * F.col("LeadTimeDays")).cast("double") / window_days
    verdict = (F.when(F.col("ReorderPoint").isNull() | F.col("LeadTimeDemand").isNull(), "unknown")
               .when(F.col("ReorderPoint") < F.col("LeadTimeDemand"), "too low").otherwise("enough"))
    return review.withColumn("LeadTimeDemand", demand).withColumn("Verdict", verdict)


def carrier_cost_per_shipment(shipments: DataFrame, freight: DataFrame) -> DataFrame:
    """Freight cost by carrier and customer region.

    Shipments and charges are reduced to one row per ShipmentID each and matched in
    full, so every charge with a ShipmentID is counted once, also if no shipment has it.
    """
    named = shipments.join(carrier_names(shipments), F.col("Carrier").eqNullSafe(F.col("RawCarrier")), "left")
    sent = named.filter("ShipmentID IS NOT NULL").groupBy("ShipmentID").agg(
        F.min("CarrierName").alias("CarrierName"), F.min("Region").alias("Region"))
    billed = current_charges(freight).filter("ShipmentID IS NOT NULL").groupBy("ShipmentID").agg(F.sum("Amount").alias("_cost"))
    costs = sent.join(billed, "ShipmentID", "full").groupBy("CarrierName", "Region").agg(
        F.count(F.lit(1)).alias("Shipments"), F.count("_cost").alias("ChargedShipments"), _sum("_cost").alias("FreightCost"))
    each = F.col("FreightCost").cast("double") / F.col("ChargedShipments")
    return costs.withColumn("CostPerShipment", F.when(F.col("ChargedShipments") > 0, each))


def inventory_value_fifo(inventory: DataFrame, purchases: DataFrame, as_of: dt.date = YEAR_END) -> DataFrame:
    """Value of each product's stock at what its latest purchases cost, as the oldest goods leave first.

    Purchases are summed per day to find the day on which the stock runs out;
    single purchases are looked at on that day only.
    """
    stock = stock_risk_as_of(inventory, as_of).groupBy("ProductID").agg(_count(F.col("StockLevel")).alias("StockUnits"))
    layers = current_purchases(purchases).filter(
        (F.col("ReceivedDate") <= F.lit(as_of)) & (F.col("Quantity") > 0) & F.col("UnitCost").isNotNull() & F.col("ProductID").isNotNull())
    value = F.col("Quantity") * F.col("UnitCost")
    days = layers.groupBy("ProductID", "ReceivedDate").agg(F.sum("Quantity").alias("Units"), F.sum(value).alias("Value"))
    later = Window.partitionBy("ProductID").orderBy(F.desc("ReceivedDate")).rowsBetween(Window.unboundedPreceding, -1)
    needed = F.col("StockUnits") - F.coalesce(F.sum("Units").over(later), F.lit(0))
    used = days.join(stock, "ProductID").withColumn("Needed", needed).filter("Needed > 0")
    whole = used.filter("Units <= Needed").select("ProductID", "Units", "Value")
    greater = Window.partitionBy("ProductID", "ReceivedDate").orderBy(F.desc("PurchaseID")).rowsBetween(Window.unboundedPreceding, -1)
    last_day = layers.join(used.filter("Units > Needed").select("ProductID", "ReceivedDate", "Needed"), ["ProductID", "ReceivedDate"])
    units = F.least(F.col("Quantity").cast("long"), F.col("Needed") - F.coalesce(F.sum("Quantity").over(greater), F.lit(0)))
    partly = last_day.withColumn("Units", units).filter("Units > 0").select("ProductID", "Units", (F.col("Units") * F.col("UnitCost")).alias("Value"))
    costed = whole.union(partly).groupBy("ProductID").agg(F.sum("Units").alias("_units"), F.sum("Value").alias("_value"))
    return stock.join(costed, "ProductID", "left").select(
        "ProductID", "StockUnits", F.coalesce("_units", F.lit(0)).cast("long").alias("CostedUnits"),
        F.coalesce("_value", F.lit(0)).cast(MONEY_SUM).alias("StockValue"))


def judged_purchases(purchases: DataFrame, star: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current purchases with the keys of their supplier, product and day, or the Reason why they can't be loaded.

    A supplier or product with several dimension rows gives its smallest key, so no
    purchase and no amount repeats.
    """
    suppliers = star["dim_supplier"].groupBy("SupplierID").agg(F.min("SupplierKey").alias("SupplierKey"))
    products = star["dim_product"].groupBy("ProductID").agg(F.min("ProductKey").alias("ProductKey"))
    joined = current_purchases(purchases).join(suppliers, "SupplierID", "left").join(products, "ProductID", "left")
    reason = (F.when(F.col("SupplierKey").isNull(), "unknown supplier").when(F.col("ProductKey").isNull(), "unknown product")
              .when(~in_range(F.col("PurchaseDate"), rules.calendar_start, rules.calendar_end), "date outside calendar")
              .when(F.col("Quantity").isNull() | F.col("UnitCost").isNull(), "missing measure"))
    return joined.select("PurchaseID", date_key(F.col("PurchaseDate")).cast("int").alias("PurchaseDateKey"), "SupplierKey", "ProductKey",
                         "Quantity", "UnitCost", (F.col("Quantity") * F.col("UnitCost")).cast(MONEY_SUM).alias("Amount"), reason.alias("Reason"))


def judged_freight(freight: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Current charges with the key of one row of their shipment, or the Reason why they can't be loaded."""
    shipments = star["fact_shipments"].groupBy("ShipmentID").agg(F.min("ShipmentKey").alias("ShipmentKey"))
    reason = F.when(F.col("ShipmentKey").isNull(), "unknown shipment").when(F.col("Amount").isNull(), "missing measure")
    return current_charges(freight).join(shipments, "ShipmentID", "left").select(
        "ChargeID", "ShipmentKey", "ChargeType", "Amount", reason.alias("Reason"))
