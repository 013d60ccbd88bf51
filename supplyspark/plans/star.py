"""Star schema: dimensions, calendar and the three fact loads with their rejects.

Each fact is judged in one pass: every cleaned row is joined to the dimensions
once and carries either its keys or the first reason why it can't be loaded.
:func:`loaded_rows` and :func:`rejected_rows` split the result. The joins keep
rows without a match and need no distinct lists of ids, so Spark can split a
customer or product that holds a large share of all rows, rejected ones too. A
row that meets several dimension rows of its id is loaded once for each, but
rejected only once: rows are numbered before the joins, or, where all dimensions are
short, only the match with the first row of each id is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from supplyspark.functions.dates import calendar_columns, date_key, in_range
from supplyspark.functions.labels import carrier_match_key
from supplyspark.rules import DEFAULT_RULES, Rules
from supplyspark.schemas import STAR_COLUMNS


def dim_customer(customers: DataFrame) -> DataFrame:
    """Distinct cleaned customer rows (one per customer id); key added on write."""
    return customers.select("CustomerID", "Segment", "Country", "Region").distinct()


def dim_product(products: DataFrame) -> DataFrame:
    """Distinct product rows; an id listed with two prices gets two rows."""
    return products.select("ProductID", "Category", "BasePrice").distinct()


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """Distinct cleaned supplier rows; a supplier of two products gets two rows."""
    return suppliers.select("SupplierID", "ProductID", "Country", "LeadTimeDays").distinct()


def dim_warehouse(warehouses: DataFrame) -> DataFrame:
    return warehouses.select("WarehouseID", "WarehouseName", "Region").distinct()


def carrier_names(shipments: DataFrame, carrier_col: str = "Carrier") -> DataFrame:
    """(RawCarrier, CarrierName): each spelling with the canonical name of its group.

    Spellings equal after lower-casing and removing trailing spaces form a
    group named by its smallest spelling in code-point order; null maps to null.
    """
    spellings = shipments.select(F.col(carrier_col).alias("RawCarrier")).distinct()
    keyed = spellings.withColumn("_ck", carrier_match_key(F.col("RawCarrier")))
    names = (keyed.filter(F.col("_ck").isNotNull()).groupBy("_ck")
             .agg(F.min("RawCarrier").alias("CarrierName")))
    return keyed.join(names, "_ck", "left").select("RawCarrier", "CarrierName")


def dim_carrier(shipments: DataFrame, carrier_col: str = "Carrier") -> DataFrame:
    """One row per carrier group, plus one null name if any carrier is missing."""
    return carrier_names(shipments, carrier_col).select("CarrierName").distinct()


def dim_date(spark: SparkSession, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every day of the calendar with its twenty attributes."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(rules.calendar_start), F.lit(rules.calendar_end), F.expr("interval 1 day"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


_ROW = "_row"


def _numbered(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_ROW, F.monotonically_increasing_id())


def _with_repeats(dim: DataFrame, natural_id: str, key: str) -> DataFrame:
    """The id and key of a short dimension; ``_repeats_<key>`` tells all rows of an id but the first."""
    first = F.min(key).over(Window.partitionBy(natural_id))
    return dim.select(natural_id, key, (F.col(key) != first).alias(f"_repeats_{key}"))


def loaded_rows(judged: DataFrame, fact: str) -> DataFrame:
    """The rows of a judged table that enter ``fact``, without the fact's own surrogate key."""
    return judged.filter(F.col("Reason").isNull()).select(*FACT_COLUMNS[fact])


def _verdict(joined: DataFrame, fact: str, cleaned: list[str], keys: dict[str, Column], reason: Column) -> DataFrame:
    """A judged table: what ``fact`` stores, the Reason, and of rejected rows all ``cleaned`` columns.

    Loaded rows are null in columns that only rejects need, which keeps the written table small.
    """
    stored = FACT_COLUMNS[fact]
    kept = [F.col(c) if c in stored else F.when(reason.isNotNull(), F.col(c)).alias(c) for c in (*cleaned, *({_ROW} & set(joined.columns)))]
    return joined.select(*kept, *(keys.get(c, F.col(c)).alias(c) for c in stored if c not in cleaned), reason.alias("Reason"))


def rejected_rows(judged: DataFrame, cleaned: list[str]) -> DataFrame:
    """Each rejected row once, as its ``cleaned`` columns and the Reason."""
    rejected = judged.filter(F.col("Reason").isNotNull())
    return (rejected.dropDuplicates([_ROW]) if _ROW in judged.columns else rejected).select(*cleaned, "Reason")


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out


# Attributes of the shipped order row stored with each shipment fact row, so
# reports on shipments need no join back to the (equally large) order fact.
ORDER_ATTRIBUTES = ["OrderDateKey", "ProductKey", "Quantity"]

# Stored columns of each fact but for its own surrogate key.
FACT_COLUMNS = {
    "fact_orders": STAR_COLUMNS["fact_orders"][1:],
    "fact_shipments": STAR_COLUMNS["fact_shipments"][1:] + ORDER_ATTRIBUTES,
    "fact_inventory": STAR_COLUMNS["fact_inventory"][1:],
}


def judged_orders(orders: DataFrame, dim_cust: DataFrame, dim_prod: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleaned orders with their keys, or the Reason why they can't be loaded.

    Reasons, first that applies: unknown customer, unknown product, date
    outside calendar, missing measure.
    """
    joined = (_numbered(orders)
              .join(dim_cust.select("CustomerID", "CustomerKey"), "CustomerID", "left")
              .join(dim_prod.select("ProductID", "ProductKey"), "ProductID", "left"))
    reason = _first_reason([
        (F.col("CustomerKey").isNull(), "unknown customer"),
        (F.col("ProductKey").isNull(), "unknown product"),
        (~in_range(F.col("OrderDate"), rules.calendar_start, rules.calendar_end), "date outside calendar"),
        (F.col("Quantity").isNull() | F.col("UnitPrice").isNull() | F.col("Revenue").isNull(),
         "missing measure"),
    ])
    return _verdict(joined, "fact_orders", orders.columns, {"OrderDateKey": date_key(F.col("OrderDate")).cast("int")}, reason)


def judged_shipments(shipments: DataFrame, fact_ord: DataFrame, dim_wh: DataFrame, dim_car: DataFrame,
                     rules: Rules = DEFAULT_RULES, carrier_col: str = "CarrierName") -> DataFrame:
    """Cleaned shipments with their keys and their order's attributes, or the Reason why they can't be loaded.

    ``shipments`` is the staged cleaned table (carrier column ``carrier_col``).
    Warehouses and carriers are short, fixed lists; the order link shuffles on
    OrderID. Reasons: unknown order, unknown warehouse, unknown carrier, date
    outside calendar.
    """
    carriers = (dim_car.filter(F.col("CarrierName").isNotNull())
                .select(carrier_match_key(F.col("CarrierName")).alias("_ck"), "CarrierKey"))
    joined = (_numbered(shipments)
              .join(fact_ord.select("OrderID", "OrderKey", *ORDER_ATTRIBUTES), "OrderID", "left")
              .withColumn("_ck", carrier_match_key(F.col(carrier_col)))
              .join(dim_wh.select("WarehouseID", "WarehouseKey"), "WarehouseID", "left")
              .join(carriers, "_ck", "left"))
    dates_ok = (in_range(F.col("ShipDate"), rules.calendar_start, rules.calendar_end)
                & in_range(F.col("DeliveryDate"), rules.calendar_start, rules.calendar_end))
    reason = _first_reason([
        (F.col("OrderKey").isNull(), "unknown order"),
        (F.col("WarehouseKey").isNull(), "unknown warehouse"),
        (F.col("CarrierKey").isNull(), "unknown carrier"),
        (~dates_ok, "date outside calendar"),
    ])
    return _verdict(joined, "fact_shipments", shipments.columns, {
        "ShipDateKey": date_key(F.col("ShipDate")).cast("int"), "DeliveryDateKey": date_key(F.col("DeliveryDate")).cast("int")}, reason)


def judged_inventory(inventory: DataFrame, dim_prod: DataFrame, dim_wh: DataFrame, dim_sup: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged snapshots with their keys, or the Reason why they can't be loaded.

    ``inventory`` is the staged table (StockQuantity, ReorderLevel and
    InventoryDate as a date). A snapshot is repeated for every supplier row of
    its product, so products without a supplier are rejected. Reasons: unknown
    product, unknown warehouse, no supplier, date outside calendar, missing
    measure.
    """
    joined = (inventory
              .join(_with_repeats(dim_prod, "ProductID", "ProductKey"), "ProductID", "left")
              .join(_with_repeats(dim_wh, "WarehouseID", "WarehouseKey"), "WarehouseID", "left")
              .join(_with_repeats(dim_sup.filter(F.col("ProductID").isNotNull()), "ProductID", "SupplierKey"), "ProductID", "left"))
    reason = _first_reason([
        (F.col("ProductKey").isNull(), "unknown product"),
        (F.col("WarehouseKey").isNull(), "unknown warehouse"),
        (F.col("SupplierKey").isNull(), "no supplier"),
        (~in_range(F.col("InventoryDate"), rules.calendar_start, rules.calendar_end), "date outside calendar"),
        (F.col("StockQuantity").isNull(), "missing measure"),
    ])
    # All matches of a snapshot have the same reason, and exactly one of them repeats no id.
    repeats = F.greatest(*(F.coalesce(f"_repeats_{key}", F.lit(False)) for key in ("ProductKey", "WarehouseKey", "SupplierKey")))
    return _verdict(joined.filter(reason.isNull() | ~repeats), "fact_inventory", inventory.columns, {"DateKey": date_key(F.col("InventoryDate")).cast("int")}, reason)


def stage_shipments(clean: DataFrame) -> DataFrame:
    """Typed staging of cleaned shipments: the carrier column becomes CarrierName."""
    return clean.withColumnRenamed("Carrier", "CarrierName")


def stage_inventory(clean: DataFrame) -> DataFrame:
    """Typed staging of cleaned snapshots: renamed measures, the snapshot as a date."""
    return clean.select("WarehouseID", "ProductID", F.col("StockLevel").alias("StockQuantity"),
                        F.col("ReorderPoint").alias("ReorderLevel"),
                        F.to_date("InventoryDate").alias("InventoryDate"), *(c for c in clean.columns if c == "IngestedAt"))
