"""Reports on how orders, stock and sales developed: restatements, stock movements and product classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from supplyspark.functions.dates import in_range, year_month
from supplyspark.operators.dedup import latest_per_key
from supplyspark.operators.keys import with_running_total
from supplyspark.plans.kpis import MONEY_SUM
from supplyspark.rules import DEFAULT_RULES, Rules
from supplyspark.sources.store import TableStore


def revenue_restatement_by_month(orders: DataFrame, rules: Rules = DEFAULT_RULES, closing_day: int = 6) -> DataFrame:
    """Each month's orders and revenue as known when the month closed, and as known now.

    ``orders`` are cleaned orders. A month closes at 00:00 on the ``closing_day`` of
    the next one. Of an order's rows the latest landed counts, at either moment; it
    belongs to the month of its own date. LateRevenue comes from orders that had not
    landed at all when their month closed.
    """
    rest = [c for c in orders.columns if c not in ("OrderID", "IngestedAt")]
    versions = Window.partitionBy("OrderID").orderBy("IngestedAt", *rest)
    seen = orders.select(
        "OrderDate", "Revenue", "IngestedAt", F.lead("IngestedAt").over(versions).alias("_replaced"),
        F.min("IngestedAt").over(Window.partitionBy("OrderID")).alias("_first"))
    closing = F.add_months(F.trunc("OrderDate", "month"), 1).cast("timestamp_ntz") + F.expr(f"INTERVAL {closing_day - 1} DAYS")
    seen = seen.filter(in_range(F.col("OrderDate"), rules.calendar_start, rules.calendar_end)).withColumn("_closing", closing)
    now = F.col("_replaced").isNull()
    closed = (F.col("IngestedAt") < F.col("_closing")) & (now | (F.col("_replaced") >= F.col("_closing")))

    def revenue(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col("Revenue"))), F.lit(0)).cast(MONEY_SUM)

    return seen.filter(now | closed).groupBy(year_month(F.col("OrderDate")).alias("YearMonth")).agg(
        F.count_if(closed).alias("ClosedOrders"), revenue(closed).alias("ClosedRevenue"), F.count_if(now).alias("Orders"),
        revenue(now).alias("Revenue"), revenue(now & (F.col("_first") >= F.col("_closing"))).alias("LateRevenue"))


def stock_movement_reconciliation(inventory: DataFrame, raw_orders: DataFrame, raw_shipments: DataFrame,
                                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each stock change between two snapshots against the units shipped in between.

    Shipped units are summed per warehouse, product and day. Days and snapshots of a
    position then stand in one order, in which a running total gives the units
    between any two snapshots without pairing snapshots with shipments.
    """
    at = ["WarehouseID", "ProductID"]
    counted = latest_per_key(inventory.filter("StockLevel IS NOT NULL").select(*at, "InventoryDate", "IngestedAt", "StockLevel"),
                             [*at, "InventoryDate"], ["IngestedAt", "StockLevel"])
    orders = latest_per_key(raw_orders, ["OrderID"], ["IngestedAt"]).select("OrderID", "ProductID", "OrderDate", "Quantity")
    sent = latest_per_key(raw_shipments, ["ShipmentID"], ["IngestedAt"]).select("OrderID", "WarehouseID", "ShipDate")
    ship_day = F.coalesce("ShipDate", F.date_add("OrderDate", rules.ship_fill_days))
    left = sent.join(orders, "OrderID").groupBy("OrderID", *at, "Quantity").agg(F.min(ship_day).alias("Day")).filter("Day IS NOT NULL")
    moved = left.groupBy(*at, "Day").agg(F.sum("Quantity").alias("Units")).withColumn("_snapshot", F.lit(0))
    snapshots = counted.drop("IngestedAt").withColumns({"Day": F.to_date("InventoryDate"), "_snapshot": F.lit(1)})
    so_far = Window.partitionBy(*at).orderBy("Day", "_snapshot", "InventoryDate").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(F.sum("Units").over(so_far), F.lit(0))
    lines = snapshots.unionByName(moved, allowMissingColumns=True).withColumn("_total", total).filter("_snapshot = 1")
    previous = Window.partitionBy(*at).orderBy("InventoryDate")
    return lines.select(
        *at, "InventoryDate", F.lag("InventoryDate").over(previous).alias("PreviousDate"), F.lag("StockLevel").over(previous).alias("StockBefore"),
        "StockLevel", (F.col("_total") - F.lag("_total").over(previous)).alias("UnitsShipped")).filter("PreviousDate IS NOT NULL").withColumn(
        "Difference", F.col("StockLevel") - F.col("StockBefore") + F.col("UnitsShipped"))


def product_abc_classes(star: dict[str, DataFrame], store: TableStore, year: int = 2024, limits: tuple[int, int] = (80, 95)) -> DataFrame:
    """Products ranked by revenue and classed A, B or C by the share that better ones hold.

    The ranking is written in order and numbered by file, so no task holds all products.
    """
    in_year = F.col("OrderDateKey").between(year * 10_000 + 101, year * 10_000 + 1231)
    sold = star["fact_orders"].filter(in_year).groupBy("ProductKey").agg(F.sum("Revenue").alias("Revenue"))
    products = sold.join(star["dim_product"].select("ProductKey", "ProductID"), "ProductKey").groupBy("ProductID").agg(
        F.sum("Revenue").cast(MONEY_SUM).alias("Revenue"))
    ranked = store.stage("product_ranking", products.orderBy(F.desc("Revenue"), "ProductID"))
    total = ranked.agg(F.sum("Revenue")).first()[0] or 0
    placed = with_running_total(ranked, "Rank", "Revenue", "_better")
    share = F.lit(100) * F.col("_better").cast(MONEY_SUM)
    a, b = (F.lit(total * limit) for limit in limits)
    label = F.when(share < a, "A").when(share < b, "B").otherwise("C") if total > 0 else F.lit("C")
    up_to = F.lit(100.0) * (F.col("_better") + F.col("Revenue")).cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return placed.select("ProductID", "Revenue", "Rank", up_to.alias("CumulativePct"), label.alias("Class"))
