"""Declared schemas of the raw extracts and of the loaded star schema."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _schema(
        ("CustomerID", T.LongType()), ("Segment", T.StringType()), ("Country", T.StringType()),
        ("Region", T.StringType()), ("SourceLine", T.LongType())),
    "raw_products": _schema(
        ("ProductID", T.LongType()), ("Category", T.StringType()), ("BasePrice", MONEY)),
    "raw_suppliers": _schema(
        ("SupplierID", T.LongType()), ("ProductID", T.LongType()), ("Country", T.StringType()),
        ("LeadTimeDays", T.IntegerType())),
    "raw_warehouses": _schema(
        ("WarehouseID", T.LongType()), ("WarehouseName", T.StringType()), ("Region", T.StringType())),
    "raw_orders": _schema(
        ("OrderID", T.LongType()), ("OrderDate", T.DateType()), ("CustomerID", T.LongType()),
        ("ProductID", T.LongType()), ("Quantity", T.IntegerType()), ("UnitPrice", MONEY),
        ("IngestedAt", T.TimestampNTZType())),
    "raw_shipments": _schema(
        ("ShipmentID", T.LongType()), ("OrderID", T.LongType()), ("WarehouseID", T.LongType()),
        ("ShipDate", T.DateType()), ("DeliveryDate", T.DateType()), ("Carrier", T.StringType()),
        ("IngestedAt", T.TimestampNTZType())),
    "raw_inventory": _schema(
        ("WarehouseID", T.LongType()), ("ProductID", T.LongType()), ("StockLevel", T.IntegerType()),
        ("ReorderPoint", T.IntegerType()), ("InventoryDate", T.TimestampNTZType()),
        ("IngestedAt", T.TimestampNTZType())),
}

# Extracts of what purchases and shipping cost. The star schema needs none of them.
COST_SCHEMAS: dict[str, T.StructType] = {
    "raw_purchases": _schema(
        ("PurchaseID", T.LongType()), ("SupplierID", T.LongType()), ("ProductID", T.LongType()),
        ("PurchaseDate", T.DateType()), ("PromisedDate", T.DateType()), ("ReceivedDate", T.DateType()),
        ("Quantity", T.IntegerType()), ("UnitCost", MONEY), ("IngestedAt", T.TimestampNTZType())),
    "raw_freight": _schema(
        ("ChargeID", T.LongType()), ("ShipmentID", T.LongType()), ("ChargeType", T.StringType()),
        ("Amount", MONEY), ("IngestedAt", T.TimestampNTZType())),
}

# Short names of the seven extracts, as the cleaning stage reports them.
TABLE_NAMES = {
    "customers": "raw_customers", "products": "raw_products", "suppliers": "raw_suppliers",
    "warehouses": "raw_warehouses", "orders": "raw_orders", "shipments": "raw_shipments",
    "inventory": "raw_inventory",
}

# Own id columns of each extract: a row without them cannot be loaded.
REQUIRED_IDS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("CustomerID",),
    "raw_products": ("ProductID",),
    "raw_suppliers": ("SupplierID", "ProductID"),
    "raw_warehouses": ("WarehouseID",),
    "raw_orders": ("OrderID",),
    "raw_shipments": ("ShipmentID",),
    "raw_inventory": ("WarehouseID", "ProductID"),
}

# Text columns of the extracts that land in length-limited warehouse columns.
TEXT_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_customers": ("Segment", "Country", "Region"),
    "raw_products": ("Category",),
    "raw_suppliers": ("Country",),
    "raw_warehouses": ("WarehouseName", "Region"),
    "raw_shipments": ("Carrier",),
}

# Column lists of the cleaned tables.
CLEAN_COLUMNS: dict[str, list[str]] = {
    "customers": ["CustomerID", "Segment", "Country", "Region"],
    "products": ["ProductID", "Category", "BasePrice"],
    "suppliers": ["SupplierID", "ProductID", "Country", "LeadTimeDays"],
    "warehouses": ["WarehouseID", "WarehouseName", "Region"],
    "orders": ["OrderID", "OrderDate", "CustomerID", "ProductID", "Quantity", "UnitPrice",
               "Revenue", "IngestedAt"],
    "shipments": ["ShipmentID", "OrderID", "WarehouseID", "ShipDate", "DeliveryDate", "Carrier",
                  "IngestedAt", "DeliveryDays", "CustomerID", "Region", "OnTimeFlag"],
    "inventory": ["WarehouseID", "ProductID", "StockLevel", "ReorderPoint", "InventoryDate",
                  "IngestedAt"],
}

# Star schema: column lists, surrogate key and natural id per table.
STAR_COLUMNS: dict[str, list[str]] = {
    "dim_customer": ["CustomerKey", "CustomerID", "Segment", "Country", "Region"],
    "dim_product": ["ProductKey", "ProductID", "Category", "BasePrice"],
    "dim_supplier": ["SupplierKey", "SupplierID", "ProductID", "Country", "LeadTimeDays"],
    "dim_warehouse": ["WarehouseKey", "WarehouseID", "WarehouseName", "Region"],
    "dim_carrier": ["CarrierKey", "CarrierName"],
    "dim_date": ["DateKey", "FullDate", "DayNumber", "DayName", "DayOfWeek", "DayOfYear",
                 "WeekNumber", "MonthNumber", "MonthName", "QuarterNumber", "Year", "YearMonth",
                 "YearQuarter", "IsWeekend", "IsMonthStart", "IsMonthEnd", "IsQuarterStart",
                 "IsQuarterEnd", "IsYearStart", "IsYearEnd"],
    "fact_orders": ["OrderKey", "OrderID", "OrderDateKey", "CustomerKey", "ProductKey", "Quantity",
                    "UnitPrice", "Revenue"],
    "fact_shipments": ["ShipmentKey", "ShipmentID", "OrderKey", "ShipDateKey", "DeliveryDateKey",
                       "WarehouseKey", "CarrierKey", "DeliveryDays", "OnTimeFlag"],
    "fact_inventory": ["InventoryKey", "DateKey", "ProductKey", "WarehouseKey", "SupplierKey",
                       "StockQuantity", "ReorderLevel"],
}

STAR_KEYS: dict[str, str] = {
    "dim_customer": "CustomerKey", "dim_product": "ProductKey", "dim_supplier": "SupplierKey",
    "dim_warehouse": "WarehouseKey", "dim_carrier": "CarrierKey", "dim_date": "DateKey",
    "fact_orders": "OrderKey", "fact_shipments": "ShipmentKey", "fact_inventory": "InventoryKey",
}

STAR_NATURAL_IDS: dict[str, str] = {
    "dim_customer": "CustomerID", "dim_product": "ProductID", "dim_supplier": "SupplierID",
    "dim_warehouse": "WarehouseID", "fact_orders": "OrderID", "fact_shipments": "ShipmentID",
}

# Columns the star schema declares nullable; every other column is required.
STAR_NULLABLE: dict[str, tuple[str, ...]] = {
    "dim_customer": ("Segment", "Country", "Region"),
    "dim_product": ("Category", "BasePrice"),
    "dim_supplier": ("Country", "LeadTimeDays"),
    "dim_warehouse": ("WarehouseName", "Region"),
    "dim_carrier": ("CarrierName",),
    "fact_shipments": ("DeliveryDays", "OnTimeFlag"),
    "fact_inventory": ("ReorderLevel",),
}

STAR_TABLES = list(STAR_COLUMNS)
