"""Cleaning-stage jobs: cleaned tables, the quality report and rule diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyspark.plans import diagnostics
from supplyspark.plans.warehouse import CLEANED_TABLES, Warehouse
from supplyspark.schemas import CLEAN_COLUMNS, TABLE_NAMES


def _clean(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return Warehouse(spark, source_dir).table(f"clean_{table}").select(*CLEAN_COLUMNS[table])


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the cleaned customers: first row per id, region from country."""
    return _clean(spark, source_dir, "customers")


def clean_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the cleaned suppliers: missing lead times get the median."""
    return _clean(spark, source_dir, "suppliers")


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the cleaned orders: prices filled from the list price, revenue added."""
    return _clean(spark, source_dir, "orders")


def clean_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the cleaned shipments: repaired dates, transit days, region, on-time flag."""
    return _clean(spark, source_dir, "shipments")


def clean_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the cleaned inventory snapshots with negative stock clipped."""
    return _clean(spark, source_dir, "inventory")


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes and returns the quality report of the five cleaned tables."""
    return Warehouse(spark, source_dir).table("quality_report")


def clean_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs the whole cleaning stage and reports rows read and written per table.

    Every run writes all cleaned tables anew.
    """
    w = Warehouse(spark, source_dir)
    w.clean_all(renew=True)
    rows = []
    for table in CLEANED_TABLES:
        rows_in = w.raw(TABLE_NAMES[table]).count()
        rows.append((table, rows_in, w.store.rows(f"clean_{table}")))
    return spark.createDataFrame(rows, "Table string, RowsIn bigint, RowsOut bigint")


def on_time_by_region_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time share of cleaned shipments by customer region and carrier."""
    return diagnostics.on_time_by_region_carrier(Warehouse(spark, source_dir).table("clean_shipments"))


def median_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact median supplier lead time used for filling, and how much it fills."""
    return diagnostics.median_lead_time(Warehouse(spark, source_dir).raw("raw_suppliers"))


def region_label_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each raw customer region spelling standardizes."""
    w = Warehouse(spark, source_dir)
    return diagnostics.region_label_mapping(w.raw("raw_customers"), w.rules)


def carrier_name_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which canonical carrier each raw spelling maps to."""
    return diagnostics.carrier_name_mapping(Warehouse(spark, source_dir).raw("raw_shipments"))


def shipment_repair_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How shipment dates were imputed or repaired, per raw carrier spelling."""
    w = Warehouse(spark, source_dir)
    return diagnostics.shipment_repair_summary(w.raw("raw_shipments"), w.table("clean_orders"), w.rules)

