"""Load-stage jobs: dimensions, facts, rejects and the whole warehouse build."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplyspark.operators.profile import union_all
from supplyspark.plans.checks import assert_keys_unique
from supplyspark.plans.warehouse import FACT_REJECTS, STEPS, CsvWarehouse, Warehouse
from supplyspark.schemas import STAR_COLUMNS, STAR_TABLES

DIMENSIONS = ["dim_customer", "dim_product", "dim_supplier", "dim_warehouse", "dim_carrier", "dim_date"]
FACTS = ["fact_orders", "fact_shipments", "fact_inventory"]


def _star(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return Warehouse(spark, source_dir).table(name).select(*STAR_COLUMNS[name])


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: distinct cleaned customers with a surrogate key."""
    return _star(spark, source_dir, "dim_customer")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: distinct product rows with a surrogate key."""
    return _star(spark, source_dir, "dim_product")


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension: distinct cleaned supplier rows with a surrogate key."""
    return _star(spark, source_dir, "dim_supplier")


def dim_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse dimension: distinct warehouse rows with a surrogate key."""
    return _star(spark, source_dir, "dim_warehouse")


def dim_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carrier dimension: carrier spellings merged by case and trailing spaces."""
    return _star(spark, source_dir, "dim_carrier")


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact: cleaned orders keyed to customers, products and order day."""
    return _star(spark, source_dir, "fact_orders")


def fact_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment fact: cleaned shipments keyed to orders, warehouses, carriers and days."""
    return _star(spark, source_dir, "fact_shipments")


def fact_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory fact: snapshots repeated per supplier of the product."""
    return _star(spark, source_dir, "fact_inventory")


def fact_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows the fact loads did not load, counted by fact and first reason."""
    return (Warehouse(spark, source_dir).rejects().groupBy("FactTable", "Reason")
            .agg(F.count(F.lit(1)).alias("Rows")))


def _summary(spark: SparkSession, w: Warehouse, tables: list[str], with_rejects: bool = True) -> DataFrame:
    rows = []
    for name in tables:
        rejected = w.rows(FACT_REJECTS[name]) if name in FACT_REJECTS else 0
        rows.append((name, w.rows(name), rejected) if with_rejects else (name, w.rows(name)))
    schema = "TableName string, Rows bigint" + (", Rejected bigint" if with_rejects else "")
    return spark.createDataFrame(rows, schema)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleans the raw tables and loads the star schema; rows and rejects per table.

    Integrity checks run after loading and are written as the table
    ``integrity_report``; a null or repeated surrogate key raises. Every run
    builds all tables anew.
    """
    w = Warehouse(spark, source_dir)
    w.renew(list(STEPS))
    w.build()
    assert_keys_unique(w.table("integrity_report"))
    return _summary(spark, w, STAR_TABLES)


def build_warehouse_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole run from a folder of CSV extracts: rows, rejects and null cells per star table.

    Cleans the extracts, writes the cleaned tables and the quality report as CSV,
    and loads the star schema from those files. Every run builds all tables anew.
    """
    w = CsvWarehouse(spark, source_dir, namespace="from-csv")
    w.renew(list(STEPS))
    w.build()
    assert_keys_unique(w.table("integrity_report"))
    nulls = union_all([w.table(name).agg(F.lit(name).alias("TableName"), F.coalesce(F.sum(
        sum((F.col(c).isNull().cast("long") for c in STAR_COLUMNS[name]), F.lit(0))), F.lit(0)).alias("NullCells")) for name in STAR_TABLES])
    return _summary(spark, w, STAR_TABLES).join(nulls, "TableName")


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages the cleaned tables and loads the five dimensions and the calendar."""
    w = Warehouse(spark, source_dir)
    w.clean_all()
    w.renew(["stage_shipments", "stage_inventory", *DIMENSIONS])
    w.ensure("stage_shipments")
    w.ensure("stage_inventory")
    for name in DIMENSIONS:
        w.ensure(name)
    return _summary(spark, w, DIMENSIONS, with_rejects=False)


def load_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the order, shipment and inventory facts, orders first."""
    w = Warehouse(spark, source_dir)
    w.renew(FACTS)
    for name in FACTS:
        w.ensure(name)
    return _summary(spark, w, FACTS)


class BuildStopped(RuntimeError):
    """Raised by :func:`stop_after` to interrupt a build after a table write."""


def stop_after(writes: int):
    """A write hook that interrupts a build once ``writes`` tables are written."""
    seen: list[str] = []

    def hook(name: str) -> None:
        seen.append(name)
        if len(seen) >= writes:
            raise BuildStopped(f"stopped after writing {name}")
    return hook


def resume_failed_build(spark: SparkSession, source_dir: str, stop_at: int = 12) -> DataFrame:
    """Interrupts a fresh warehouse build after ``stop_at`` table writes, then
    restarts it on the same input; returns the summary of the finished build.

    The restart reuses the tables the first attempt finished and rebuilds the
    rest, ending with the same tables as an uninterrupted build.
    """
    namespace = f"resume-{uuid.uuid4().hex[:8]}"
    try:
        Warehouse(spark, source_dir, namespace=namespace, on_write=stop_after(stop_at)).build()
    except BuildStopped:
        pass
    w = Warehouse(spark, source_dir, namespace=namespace)
    w.build()
    return _summary(spark, w, STAR_TABLES)
