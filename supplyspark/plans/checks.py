"""Integrity checks of the raw extracts and the loaded star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from supplyspark.operators.checks import count_nulls, key_repeats, orphans, surrogate_key_repeats, text_lengths
from supplyspark.operators.profile import union_all
from supplyspark.rules import DEFAULT_RULES, Rules
from supplyspark.schemas import STAR_COLUMNS, STAR_KEYS, STAR_NATURAL_IDS, STAR_NULLABLE, STAR_TABLES, TEXT_COLUMNS

# Raw references: (child table, column, parent table).
RAW_REFERENCES = [
    ("raw_orders", "CustomerID", "raw_customers"),
    ("raw_orders", "ProductID", "raw_products"),
    ("raw_suppliers", "ProductID", "raw_products"),
    ("raw_shipments", "OrderID", "raw_orders"),
    ("raw_shipments", "WarehouseID", "raw_warehouses"),
    ("raw_inventory", "ProductID", "raw_products"),
    ("raw_inventory", "WarehouseID", "raw_warehouses"),
]

# References of the star schema: (child table, column, parent table).
STAR_REFERENCES = [
    ("fact_orders", "OrderDateKey", "dim_date"),
    ("fact_orders", "CustomerKey", "dim_customer"),
    ("fact_orders", "ProductKey", "dim_product"),
    ("fact_shipments", "OrderKey", "fact_orders"),
    ("fact_shipments", "ShipDateKey", "dim_date"),
    ("fact_shipments", "DeliveryDateKey", "dim_date"),
    ("fact_shipments", "WarehouseKey", "dim_warehouse"),
    ("fact_shipments", "CarrierKey", "dim_carrier"),
    ("fact_inventory", "DateKey", "dim_date"),
    ("fact_inventory", "ProductKey", "dim_product"),
    ("fact_inventory", "WarehouseKey", "dim_warehouse"),
    ("fact_inventory", "SupplierKey", "dim_supplier"),
]


def required_columns(table: str) -> list[str]:
    return [c for c in STAR_COLUMNS[table] if c not in STAR_NULLABLE.get(table, ())]


def check_not_null(star: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every required column of the nine star tables."""
    return union_all([count_nulls(star[t], t, required_columns(t)) for t in STAR_TABLES])


def check_primary_key(star: dict[str, DataFrame]) -> DataFrame:
    """Null and repeated values of each surrogate key and natural id."""
    frames = []
    for t in STAR_TABLES:
        frames.append(surrogate_key_repeats(star[t], t, STAR_KEYS[t]))
        if t in STAR_NATURAL_IDS:
            frames.append(key_repeats(star[t], t, STAR_NATURAL_IDS[t]))
    return union_all(frames)


def check_foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Orphan references between the raw extracts."""
    return union_all([orphans(raw[child], child, col, raw[parent], parent)
                      for child, col, parent in RAW_REFERENCES])


def check_type_bounds(raw: dict[str, DataFrame], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Text values longer than the warehouse schema allows."""
    return union_all([text_lengths(raw[t], t, {c: rules.limit_for(c) for c in cols})
                      for t, cols in TEXT_COLUMNS.items()])


def check_star_foreign_keys(star: dict[str, DataFrame]) -> DataFrame:
    """Fact rows, and their different keys, that point to no row of the referenced star table."""
    found = union_all([orphans(star[child], child, col, star[parent], parent, STAR_KEYS[parent])
                       for child, col, parent in STAR_REFERENCES])
    return found.select(F.col("ChildTable").alias("TableName"), F.col("ChildColumn").alias("ColumnName"), "ParentTable",
                        "OrphanRows", F.col("OrphanValues").alias("OrphanKeys"))


class IntegrityError(RuntimeError):
    pass


def integrity_report(star: dict[str, DataFrame]) -> DataFrame:
    """(Check, TableName, ColumnName, Violations) for the loaded star schema.

    Nulls in required columns come from the data (a supplier row without a
    product, say) and are reported; a null or repeated surrogate key would be
    a load error, which :func:`assert_keys_unique` turns into an exception.
    References count the rows whose key is missing from the table it points to.
    """
    nulls = check_not_null(star).select(F.lit("not null").alias("Check"), "TableName", "ColumnName", "Violations")
    keys = check_primary_key(star).select(
        F.lit("unique key").alias("Check"), "TableName", F.col("KeyColumn").alias("ColumnName"),
        (F.col("NullKeys") + F.col("RepeatedRows")).alias("Violations"))
    references = check_star_foreign_keys(star).select(
        F.lit("reference").alias("Check"), "TableName", "ColumnName", F.col("OrphanRows").alias("Violations"))
    return nulls.unionByName(keys).unionByName(references)


def assert_keys_unique(report: DataFrame) -> None:
    """Raises if a surrogate key of the star schema is null or repeated."""
    keys = set(STAR_KEYS.values())
    bad = [r for r in report.filter("Check = 'unique key' AND Violations > 0").collect() if r.ColumnName in keys]
    if bad:
        raise IntegrityError(f"surrogate keys are not unique: {bad}")
