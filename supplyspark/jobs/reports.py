"""Report jobs: KPIs over the loaded warehouse and reports over cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from supplyspark.plans import cleaning, forecast, history, kpis
from supplyspark.plans.warehouse import Warehouse


def _star(w: Warehouse, *names: str) -> dict[str, DataFrame]:
    return {n: w.table(n) for n in names}


def _w(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def executive_overview_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, orders, units, shipments and on-time share, 2022 to 2024."""
    return kpis.executive_overview_monthly(spark, _star(_w(spark, source_dir), "fact_orders", "fact_shipments"))


def revenue_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue by day of week, with the weekend flag."""
    return kpis.revenue_by_weekday(_star(_w(spark, source_dir), "fact_orders", "dim_date"))


def revenue_by_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and units by month and product category."""
    return kpis.revenue_by_month_category(_star(_w(spark, source_dir), "fact_orders", "dim_customer", "dim_product"))


def revenue_rollup_region_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by region and segment with region subtotals and a grand total."""
    return kpis.revenue_rollup_region_segment(
        _star(_w(spark, source_dir), "fact_orders", "dim_customer", "dim_product"))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, units, revenue and first and last order day per customer."""
    return kpis.revenue_by_customer(_star(_w(spark, source_dir), "fact_orders", "dim_customer", "dim_product"))


def customer_segment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, ordering customers and revenue per region and segment."""
    return kpis.customer_segment_mix(_star(_w(spark, source_dir), "fact_orders", "dim_customer"))


def top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue customers of each region."""
    return kpis.top_customers_by_revenue(_star(_w(spark, source_dir), "fact_orders", "dim_customer", "dim_product"))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products by units in each category."""
    return kpis.top_products_per_category(_star(_w(spark, source_dir), "fact_orders", "dim_customer", "dim_product"))


def revenue_period_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with month-, quarter- and year-to-date totals."""
    return kpis.revenue_period_to_date(spark, _star(_w(spark, source_dir), "fact_orders"))


def revenue_period_over_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the previous month and the previous year."""
    return kpis.revenue_period_over_period(spark, _star(_w(spark, source_dir), "fact_orders"))


def rolling_30_day_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders over the trailing 30 days, for each day of 2022 to 2024."""
    return kpis.rolling_30_day_revenue(spark, _star(_w(spark, source_dir), "fact_orders"))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month (HyperLogLog++)."""
    return kpis.approx_distinct_customers_by_month(
        _star(_w(spark, source_dir), "fact_orders", "dim_customer", "dim_product"))


def approx_order_value_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of order revenue per product category."""
    return kpis.approx_order_value_quantiles_by_category(
        _star(_w(spark, source_dir), "fact_orders", "dim_customer", "dim_product"))


def _ship_star(spark, source_dir, *extra):
    return _star(_w(spark, source_dir), "fact_shipments", "dim_carrier", "dim_warehouse", *extra)


def on_time_delivery_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time delivery percentage by month of shipping."""
    return kpis.on_time_delivery_by_month(_ship_star(spark, source_dir))


def on_time_delivery_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-time delivery percentage per shipping warehouse."""
    return kpis.on_time_delivery_by_warehouse(_ship_star(spark, source_dir))


def shipment_performance_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, late shipments, transit statistics and days to ship per carrier."""
    return kpis.shipment_performance_by_carrier(_ship_star(spark, source_dir))


def approx_transit_percentiles_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile transit days per carrier."""
    return kpis.approx_transit_percentiles_by_carrier(_ship_star(spark, source_dir))


def carrier_on_time_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly on-time percentage per carrier against the previous month."""
    return kpis.carrier_on_time_month_over_month(_ship_star(spark, source_dir))


def rolling_28_day_on_time_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing 28-day on-time percentage per carrier and ship day."""
    return kpis.rolling_28_day_on_time_by_carrier(_ship_star(spark, source_dir))


def warehouse_throughput_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments, orders, units and on-time shipments per warehouse and month."""
    return kpis.warehouse_throughput_by_month(_ship_star(spark, source_dir))


def late_shipment_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cleaned shipment that missed its service level, with the days over."""
    w = _w(spark, source_dir)
    return kpis.late_shipment_detail(w.table("clean_shipments"), w.rules)


def cross_region_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments by customer region and shipping-warehouse region."""
    w = _w(spark, source_dir)
    return kpis.cross_region_shipments(w.table("clean_shipments"), w.raw("raw_warehouses"))


def order_to_delivery_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipping and to delivery per customer region."""
    w = _w(spark, source_dir)
    pairs = cleaning.clean_shipments(w.raw("raw_shipments"), w.table("clean_orders"), w.table("clean_customers"),
                                     w.rules, keep_order_date=True)
    return kpis.order_to_delivery_by_region(pairs)


def order_fulfillment_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: shipments, delivered shipments, status and first ship day."""
    w = _w(spark, source_dir)
    return kpis.order_fulfillment_status(w.raw("raw_orders"), w.raw("raw_shipments"))


def stock_risk_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock status and shortfall per warehouse and product on 2024-06-30."""
    return kpis.stock_risk_as_of(_w(spark, source_dir).table("clean_inventory"))


def stock_risk_summary_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock-out, low and healthy positions and total shortfall per warehouse."""
    w = _w(spark, source_dir)
    return kpis.stock_risk_summary_by_warehouse(kpis.stock_risk_as_of(w.table("clean_inventory")),
                                                w.raw("raw_warehouses"))


def reorder_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-stock and low positions with the fastest supplier and expected arrival."""
    w = _w(spark, source_dir)
    return kpis.reorder_candidates(kpis.stock_risk_as_of(w.table("clean_inventory")), w.table("dim_supplier"))


def average_stock_by_warehouse_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average stock on hand per warehouse and month."""
    return kpis.average_stock_by_warehouse_month(_w(spark, source_dir).table("clean_inventory"))


def negative_stock_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw snapshots with negative stock per warehouse, and the deficit."""
    return kpis.negative_stock_report(_w(spark, source_dir).raw("raw_inventory"))


def supplier_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the supplier join drops or repeats snapshots, by suppliers per product."""
    w = _w(spark, source_dir)
    return kpis.supplier_fanout_report(w.table("clean_inventory"), w.table("dim_supplier"))


def inventory_turnover_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover and days of inventory per product for 2024."""
    w = _w(spark, source_dir)
    return kpis.inventory_turnover_by_product(_star(w, "fact_orders", "dim_product"), w.table("clean_inventory"))


def inventory_turnover_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-wide turnover and days of inventory per year, 2022 to 2024."""
    w = _w(spark, source_dir)
    return kpis.inventory_turnover_by_year(spark, _star(w, "fact_orders"), w.table("clean_inventory"))


def inventory_turnover_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover and days of inventory per warehouse for 2024, units via shipments."""
    w = _w(spark, source_dir)
    return kpis.inventory_turnover_by_warehouse(_star(w, "fact_orders", "fact_shipments", "dim_warehouse"),
                                                w.table("clean_inventory"))


def supplier_lead_time_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead-time statistics per supplier country."""
    return kpis.supplier_lead_time_by_country(_w(spark, source_dir).table("dim_supplier"))


def supplier_risk_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk score per supplier and product."""
    w = _w(spark, source_dir)
    return kpis.supplier_risk_score(_star(w, "dim_supplier", "fact_shipments", "dim_product"),
                                    w.table("clean_inventory"))


def price_band_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order prices outside 90% to 110% of list price, per category."""
    w = _w(spark, source_dir)
    return kpis.price_band_violations(w.raw("raw_orders"), w.raw("raw_products"))


def stock_cover_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of stock cover per warehouse and product on 2024-06-30, from 90 days of shipments."""
    w = _w(spark, source_dir)
    return kpis.stock_cover_as_of(_star(w, "fact_shipments", "dim_warehouse", "dim_product"),
                                  w.table("clean_inventory"))


def revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue as known at its closing and as known now."""
    return history.revenue_restatement_by_month(_w(spark, source_dir).table("clean_orders"))


def stock_movement_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock changes between snapshots against the units shipped."""
    w = _w(spark, source_dir)
    return history.stock_movement_reconciliation(w.table("clean_inventory"), w.raw("raw_orders"), w.raw("raw_shipments"))


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products classed by their share of 2024 revenue."""
    w = _w(spark, source_dir)
    return history.product_abc_classes(_star(w, "fact_orders", "dim_product"), w.store)


def demand_forecast_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast and ordered units per product for the last quarter of 2024."""
    return forecast.demand_forecast_by_product(_w(spark, source_dir).raw("raw_orders"))
