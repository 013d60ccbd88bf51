"""Runnable jobs. Each takes ``(spark, source_dir)``, the folder of raw extracts,
and returns its result as a DataFrame; tables it must write go under the work
folder (see :func:`supplyspark.session.work_root`).

``JOBS`` lists every job by name, for the command line and for tests.
"""

from supplyspark.jobs import checks, cleaning, costs, io, reports, star

JOBS = {
    # cleaning stage
    "clean_customers": cleaning.clean_customers,
    "clean_suppliers": cleaning.clean_suppliers,
    "clean_orders": cleaning.clean_orders,
    "clean_shipments": cleaning.clean_shipments,
    "clean_inventory": cleaning.clean_inventory,
    "quality_report": cleaning.quality_report,
    "clean_all_tables": cleaning.clean_all_tables,
    "on_time_by_region_carrier": cleaning.on_time_by_region_carrier,
    "median_lead_time": cleaning.median_lead_time,
    "region_label_mapping": cleaning.region_label_mapping,
    "carrier_name_mapping": cleaning.carrier_name_mapping,
    "shipment_repair_summary": cleaning.shipment_repair_summary,
    # load stage
    "dim_customer": star.dim_customer,
    "dim_product": star.dim_product,
    "dim_supplier": star.dim_supplier,
    "dim_warehouse": star.dim_warehouse,
    "dim_carrier": star.dim_carrier,
    "fact_orders": star.fact_orders,
    "fact_shipments": star.fact_shipments,
    "fact_inventory": star.fact_inventory,
    "fact_rejects": star.fact_rejects,
    "load_dimensions": star.load_dimensions,
    "load_facts": star.load_facts,
    "build_warehouse": star.build_warehouse,
    "resume_failed_build": star.resume_failed_build,
    # ingestion, export and layout
    "ingest_raw_with_schema": io.ingest_raw_with_schema,
    "export_cleaned_csv": io.export_cleaned_csv,
    "write_partitioned_facts": io.write_partitioned_facts,
    # checks and profiles
    "check_not_null": checks.check_not_null,
    "check_primary_key": checks.check_primary_key,
    "check_foreign_keys": checks.check_foreign_keys,
    "check_type_bounds": checks.check_type_bounds,
    "raw_quality_profile": checks.raw_quality_profile,
    "column_null_profile": checks.column_null_profile,
    "conflicting_natural_keys": checks.conflicting_natural_keys,
    "late_arrival_profile": checks.late_arrival_profile,
    # reports
    "executive_overview_monthly": reports.executive_overview_monthly,
    "revenue_by_weekday": reports.revenue_by_weekday,
    "revenue_by_month_category": reports.revenue_by_month_category,
    "revenue_rollup_region_segment": reports.revenue_rollup_region_segment,
    "revenue_by_customer": reports.revenue_by_customer,
    "customer_segment_mix": reports.customer_segment_mix,
    "top_customers_by_revenue": reports.top_customers_by_revenue,
    "top_products_per_category": reports.top_products_per_category,
    "revenue_period_to_date": reports.revenue_period_to_date,
    "revenue_period_over_period": reports.revenue_period_over_period,
    "rolling_30_day_revenue": reports.rolling_30_day_revenue,
    "approx_distinct_customers_by_month": reports.approx_distinct_customers_by_month,
    "approx_order_value_quantiles_by_category": reports.approx_order_value_quantiles_by_category,
    "on_time_delivery_by_month": reports.on_time_delivery_by_month,
    "on_time_delivery_by_warehouse": reports.on_time_delivery_by_warehouse,
    "shipment_performance_by_carrier": reports.shipment_performance_by_carrier,
    "approx_transit_percentiles_by_carrier": reports.approx_transit_percentiles_by_carrier,
    "carrier_on_time_month_over_month": reports.carrier_on_time_month_over_month,
    "rolling_28_day_on_time_by_carrier": reports.rolling_28_day_on_time_by_carrier,
    "warehouse_throughput_by_month": reports.warehouse_throughput_by_month,
    "late_shipment_detail": reports.late_shipment_detail,
    "cross_region_shipments": reports.cross_region_shipments,
    "order_to_delivery_by_region": reports.order_to_delivery_by_region,
    "order_fulfillment_status": reports.order_fulfillment_status,
    "stock_risk_as_of": reports.stock_risk_as_of,
    "stock_risk_summary_by_warehouse": reports.stock_risk_summary_by_warehouse,
    "reorder_candidates": reports.reorder_candidates,
    "stock_cover_as_of": reports.stock_cover_as_of,
    "average_stock_by_warehouse_month": reports.average_stock_by_warehouse_month,
    "negative_stock_report": reports.negative_stock_report,
    "supplier_fanout_report": reports.supplier_fanout_report,
    "inventory_turnover_by_product": reports.inventory_turnover_by_product,
    "inventory_turnover_by_year": reports.inventory_turnover_by_year,
    "inventory_turnover_by_warehouse": reports.inventory_turnover_by_warehouse,
    "supplier_lead_time_by_country": reports.supplier_lead_time_by_country,
    "supplier_risk_score": reports.supplier_risk_score,
    "price_band_violations": reports.price_band_violations,
    "revenue_restatement_by_month": reports.revenue_restatement_by_month,
    "stock_movement_reconciliation": reports.stock_movement_reconciliation,
    "product_abc_classes": reports.product_abc_classes,
    "demand_forecast_by_product": reports.demand_forecast_by_product,
    # purchases and freight
    "gross_margin_by_month_category": costs.gross_margin_by_month_category,
    "supplier_on_time_rate": costs.supplier_on_time_rate,
    "supplier_lead_time_trend": costs.supplier_lead_time_trend,
    "reorder_point_review": costs.reorder_point_review,
    "carrier_cost_per_shipment": costs.carrier_cost_per_shipment,
    "inventory_value_fifo": costs.inventory_value_fifo,
    "load_cost_facts": costs.load_cost_facts,
}
