"""Report jobs over purchases and freight charges next to the loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from supplyspark.operators.profile import union_all
from supplyspark.plans import costs
from supplyspark.plans.warehouse import Warehouse


def gross_margin_by_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost of goods and gross margin by month and product category."""
    w = Warehouse(spark, source_dir)
    star = {name: w.table(name) for name in ("fact_orders", "dim_product")}
    return costs.gross_margin_by_month_category(star, w.raw("raw_purchases"))


def supplier_on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of due purchases each supplier delivered on time, as of the end of 2024."""
    return costs.supplier_on_time_rate(Warehouse(spark, source_dir).raw("raw_purchases"))


def supplier_lead_time_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead times per supplier country and month."""
    w = Warehouse(spark, source_dir)
    return costs.supplier_lead_time_trend(w.raw("raw_purchases"), w.raw("raw_suppliers"))


def reorder_point_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether reorder points cover the demand during a supplier lead time, as of 2024-06-30."""
    w = Warehouse(spark, source_dir)
    star = {name: w.table(name) for name in ("fact_shipments", "dim_warehouse", "dim_product")}
    return costs.reorder_point_review(star, w.table("clean_inventory"), w.raw("raw_purchases"))


def carrier_cost_per_shipment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight cost in total and per shipment, by carrier and customer region."""
    w = Warehouse(spark, source_dir)
    return costs.carrier_cost_per_shipment(w.table("clean_shipments"), w.raw("raw_freight"))


def inventory_value_fifo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of the stock on hand per product at purchase cost, as of the end of 2024."""
    w = Warehouse(spark, source_dir)
    return costs.inventory_value_fifo(w.table("clean_inventory"), w.raw("raw_purchases"))


def load_cost_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes a purchase fact, a freight fact and their rejects next to the star; rows and amounts by outcome.

    The star's own tables stay as they are, and a rerun replaces the written ones.
    """
    w = Warehouse(spark, source_dir)
    star = {name: w.table(name) for name in ("dim_supplier", "dim_product", "fact_shipments")}
    judged = {"purchases": (costs.judged_purchases(w.raw("raw_purchases"), star), "PurchaseKey"),
              "freight": (costs.judged_freight(w.raw("raw_freight"), star), "ChargeKey")}
    outcomes = []
    for name, (rows, key) in judged.items():
        rows = w.store.stage(f"{name}_judged", rows)
        loaded = w.store.write(f"fact_{name}", rows.filter("Reason IS NULL").drop("Reason"), key=key)
        rejected = w.store.write(f"fact_{name}_rejects", rows.filter("Reason IS NOT NULL"))
        w.store.drop_stage(f"{name}_judged")
        for part, outcome in ((loaded, F.lit("loaded")), (rejected, F.col("Reason"))):
            outcomes.append(part.groupBy(outcome.alias("Outcome")).agg(
                F.count(F.lit(1)).alias("Rows"), F.coalesce(F.sum("Amount"), F.lit(0)).cast("decimal(38,2)").alias("Amount"))
                .select(F.lit(name).alias("FactTable"), "Outcome", "Rows", "Amount"))
    return union_all(outcomes)
