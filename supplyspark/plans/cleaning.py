"""Cleaning stage: raw extracts to cleaned tables.

Every function is a pure DataFrame -> DataFrame transformation; nothing is
computed until a caller writes or collects the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from supplyspark.functions.labels import region_from_country
from supplyspark.functions.measures import clip_lower, elapsed_days, sla_flag
from supplyspark.operators.dedup import keep_first
from supplyspark.operators.impute import impute_from_lookup, impute_median
from supplyspark.operators.profile import quality_summary, union_all
from supplyspark.rules import DEFAULT_RULES, Rules
from supplyspark.schemas import CLEAN_COLUMNS


def _landing(extract: DataFrame) -> list[str]:
    """The landing time, for extracts that have one."""
    return [c for c in extract.columns if c == "IngestedAt"]


def clean_customers(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per customer id, from its first line in the extract.

    The stated region is discarded: the region follows from the country alone.
    """
    first = keep_first(raw.select("CustomerID", "SourceLine", "Segment", "Country"),
                       ["CustomerID"], "SourceLine")
    return first.select("CustomerID", "Segment", "Country",
                        region_from_country(F.col("Country"), rules).alias("Region"))


def clean_suppliers(raw: DataFrame) -> DataFrame:
    """Fills missing lead times with the whole-table median, rounded half up."""
    return impute_median(raw.select("SupplierID", "ProductID", "Country", "LeadTimeDays"), "LeadTimeDays")


def clean_orders(raw_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Fills missing unit prices from the product list price and adds revenue.

    Each order pairs with every product row of its id (left join), so a
    product listed twice doubles its orders, as the load semantics require.
    Revenue is the exact decimal product, kept at two decimals.
    """
    priced = impute_from_lookup(raw_orders, products, "ProductID", "UnitPrice", "BasePrice")
    return priced.select(
        "OrderID", "OrderDate", "CustomerID", "ProductID", "Quantity", "UnitPrice",
        (F.col("Quantity") * F.col("UnitPrice")).cast("decimal(18,2)").alias("Revenue"), *_landing(raw_orders))


def repaired_dates(order_date, ship, delivery, rules: Rules = DEFAULT_RULES):
    """Ship and delivery dates after imputation and repair, in that order.

    A missing ship date becomes the order date plus ``ship_fill_days``; a
    missing delivery the ship date plus ``delivery_fill_days``; a delivery
    strictly before shipping becomes the ship date plus ``delivery_repair_days``.
    """
    ship_filled = F.coalesce(ship, F.date_add(order_date, rules.ship_fill_days))
    delivery_filled = F.coalesce(delivery, F.date_add(ship_filled, rules.delivery_fill_days))
    delivery_fixed = (F.when(delivery_filled < ship_filled,
                             F.date_add(ship_filled, rules.delivery_repair_days))
                      .otherwise(delivery_filled))
    return ship_filled, delivery_filled, delivery_fixed


def shipments_with_orders(raw_shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Each shipment paired with every cleaned order row of its id (left join)."""
    return raw_shipments.join(orders.select("OrderID", "OrderDate", "CustomerID"), "OrderID", "left")


def clean_shipments(raw_shipments: DataFrame, orders: DataFrame, customers: DataFrame,
                    rules: Rules = DEFAULT_RULES, keep_order_date: bool = False) -> DataFrame:
    """Repairs dates, computes transit days and region, and flags on-time delivery.

    ``orders`` and ``customers`` are the cleaned tables; ``keep_order_date``
    keeps the paired order's date for order-to-delivery reports. The join to orders
    shuffles shipments by OrderID; the join to customers by CustomerID, where
    adaptive execution splits a customer holding a large share of shipments.
    """
    paired = shipments_with_orders(raw_shipments, orders)
    ship, _, delivery = repaired_dates(F.col("OrderDate"), F.col("ShipDate"), F.col("DeliveryDate"), rules)
    dated = paired.select(
        "ShipmentID", "OrderID", "WarehouseID", ship.alias("ShipDate"), delivery.alias("DeliveryDate"),
        "Carrier", *_landing(raw_shipments), "CustomerID", "OrderDate")
    regions = customers.select("CustomerID", "Region")
    with_region = dated.join(regions, "CustomerID", "left")
    days = elapsed_days(F.col("ShipDate"), F.col("DeliveryDate"))
    return with_region.select(
        "ShipmentID", "OrderID", "WarehouseID", "ShipDate", "DeliveryDate", "Carrier", *_landing(raw_shipments),
        days.cast("int").alias("DeliveryDays"), "CustomerID", "Region",
        sla_flag(days, F.col("Region"), rules).alias("OnTimeFlag"),
        *(["OrderDate"] if keep_order_date else []))


def clean_inventory(raw: DataFrame) -> DataFrame:
    """Clips negative stock to zero; the snapshot keeps its time of day."""
    return raw.select("WarehouseID", "ProductID", clip_lower(F.col("StockLevel"), 0).alias("StockLevel"),
                      "ReorderPoint", "InventoryDate", *_landing(raw))


QUALITY_TABLES = [("Customers", "customers"), ("Suppliers", "suppliers"), ("Orders", "orders"),
                  ("Shipments", "shipments"), ("Inventory", "inventory")]


def quality_report(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Row, null-cell and duplicate-row counts of the five cleaned tables."""
    return union_all([quality_summary(cleaned[key].select(*(c for c in CLEAN_COLUMNS[key] if c in cleaned[key].columns)), label)
                      for label, key in QUALITY_TABLES])
