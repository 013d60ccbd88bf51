"""Reference SQL (DuckDB dialect) by job name, over views named like the raw tables.

Jobs whose output holds surrogate keys or approximations have no entry: SQL
cannot state their exact values.
"""

from supplyspark.plans import checks_sql, cleaning_sql, costs_sql, history_sql, star_sql

REFERENCE_SQL = {
    "clean_customers": cleaning_sql.CLEAN_CUSTOMERS_SQL,
    "clean_suppliers": cleaning_sql.CLEAN_SUPPLIERS_SQL,
    "clean_orders": cleaning_sql.CLEAN_ORDERS_SQL,
    "clean_shipments": cleaning_sql.CLEAN_SHIPMENTS_SQL,
    "clean_inventory": cleaning_sql.CLEAN_INVENTORY_SQL,
    "quality_report": cleaning_sql.QUALITY_REPORT_SQL,
    "on_time_by_region_carrier": cleaning_sql.ON_TIME_BY_REGION_CARRIER_SQL,
    "median_lead_time": cleaning_sql.MEDIAN_LEAD_TIME_SQL,
    "region_label_mapping": cleaning_sql.REGION_LABEL_MAPPING_SQL,
    "carrier_name_mapping": cleaning_sql.CARRIER_NAME_MAPPING_SQL,
    "shipment_repair_summary": cleaning_sql.SHIPMENT_REPAIR_SUMMARY_SQL,
    "clean_all_tables": star_sql.CLEAN_ALL_TABLES_SQL,
    "fact_rejects": star_sql.FACT_REJECTS_SQL,
    "load_dimensions": star_sql.LOAD_DIMENSIONS_SQL,
    "load_facts": star_sql.LOAD_FACTS_SQL,
    "build_warehouse": star_sql.BUILD_WAREHOUSE_SQL,
    "resume_failed_build": star_sql.BUILD_WAREHOUSE_SQL,
    "check_foreign_keys": checks_sql.CHECK_FOREIGN_KEYS_SQL,
    "check_type_bounds": checks_sql.CHECK_TYPE_BOUNDS_SQL,
    "raw_quality_profile": checks_sql.RAW_QUALITY_PROFILE_SQL,
    "column_null_profile": checks_sql.COLUMN_NULL_PROFILE_SQL,
    "conflicting_natural_keys": checks_sql.CONFLICTING_NATURAL_KEYS_SQL,
    "late_arrival_profile": checks_sql.LATE_ARRIVAL_PROFILE_SQL,
    "executive_overview_monthly": star_sql.EXECUTIVE_OVERVIEW_MONTHLY_SQL,
    "revenue_by_weekday": star_sql.REVENUE_BY_WEEKDAY_SQL,
    "revenue_by_month_category": star_sql.REVENUE_BY_MONTH_CATEGORY_SQL,
    "revenue_rollup_region_segment": star_sql.REVENUE_ROLLUP_REGION_SEGMENT_SQL,
    "revenue_by_customer": star_sql.REVENUE_BY_CUSTOMER_SQL,
    "customer_segment_mix": star_sql.CUSTOMER_SEGMENT_MIX_SQL,
    "top_customers_by_revenue": star_sql.TOP_CUSTOMERS_BY_REVENUE_SQL,
    "top_products_per_category": star_sql.TOP_PRODUCTS_PER_CATEGORY_SQL,
    "revenue_period_to_date": star_sql.REVENUE_PERIOD_TO_DATE_SQL,
    "revenue_period_over_period": star_sql.REVENUE_PERIOD_OVER_PERIOD_SQL,
    "rolling_30_day_revenue": star_sql.ROLLING_30_DAY_REVENUE_SQL,
    "on_time_delivery_by_month": star_sql.ON_TIME_DELIVERY_BY_MONTH_SQL,
    "on_time_delivery_by_warehouse": star_sql.ON_TIME_DELIVERY_BY_WAREHOUSE_SQL,
    "shipment_performance_by_carrier": star_sql.SHIPMENT_PERFORMANCE_BY_CARRIER_SQL,
    "carrier_on_time_month_over_month": star_sql.CARRIER_ON_TIME_MONTH_OVER_MONTH_SQL,
    "rolling_28_day_on_time_by_carrier": star_sql.ROLLING_28_DAY_ON_TIME_BY_CARRIER_SQL,
    "warehouse_throughput_by_month": star_sql.WAREHOUSE_THROUGHPUT_BY_MONTH_SQL,
    "late_shipment_detail": star_sql.LATE_SHIPMENT_DETAIL_SQL,
    "cross_region_shipments": star_sql.CROSS_REGION_SHIPMENTS_SQL,
    "order_to_delivery_by_region": star_sql.ORDER_TO_DELIVERY_BY_REGION_SQL,
    "order_fulfillment_status": star_sql.ORDER_FULFILLMENT_STATUS_SQL,
    "stock_risk_as_of": star_sql.STOCK_RISK_AS_OF_SQL,
    "stock_risk_summary_by_warehouse": star_sql.STOCK_RISK_SUMMARY_BY_WAREHOUSE_SQL,
    "reorder_candidates": star_sql.REORDER_CANDIDATES_SQL,
    "average_stock_by_warehouse_month": star_sql.AVERAGE_STOCK_BY_WAREHOUSE_MONTH_SQL,
    "negative_stock_report": star_sql.NEGATIVE_STOCK_REPORT_SQL,
    "supplier_fanout_report": star_sql.SUPPLIER_FANOUT_REPORT_SQL,
    "inventory_turnover_by_product": star_sql.INVENTORY_TURNOVER_BY_PRODUCT_SQL,
    "inventory_turnover_by_year": star_sql.INVENTORY_TURNOVER_BY_YEAR_SQL,
    "inventory_turnover_by_warehouse": star_sql.INVENTORY_TURNOVER_BY_WAREHOUSE_SQL,
    "supplier_lead_time_by_country": star_sql.SUPPLIER_LEAD_TIME_BY_COUNTRY_SQL,
    "supplier_risk_score": star_sql.SUPPLIER_RISK_SCORE_SQL,
    "price_band_violations": star_sql.PRICE_BAND_VIOLATIONS_SQL,
    "ingest_raw_with_schema": checks_sql.INGEST_RAW_WITH_SCHEMA_SQL,
    "export_cleaned_csv": star_sql.EXPORT_CLEANED_CSV_SQL,
    "write_partitioned_facts": star_sql.WRITE_PARTITIONED_FACTS_SQL,
    "check_not_null": star_sql.CHECK_NOT_NULL_SQL,
    "check_primary_key": star_sql.CHECK_PRIMARY_KEY_SQL,
    "stock_cover_as_of": star_sql.STOCK_COVER_AS_OF_SQL,
    "gross_margin_by_month_category": costs_sql.GROSS_MARGIN_BY_MONTH_CATEGORY_SQL,
    "supplier_on_time_rate": costs_sql.SUPPLIER_ON_TIME_RATE_SQL,
    "supplier_lead_time_trend": costs_sql.SUPPLIER_LEAD_TIME_TREND_SQL,
    "reorder_point_review": costs_sql.REORDER_POINT_REVIEW_SQL,
    "carrier_cost_per_shipment": costs_sql.CARRIER_COST_PER_SHIPMENT_SQL,
    "inventory_value_fifo": costs_sql.INVENTORY_VALUE_FIFO_SQL,
    "revenue_restatement_by_month": history_sql.REVENUE_RESTATEMENT_BY_MONTH_SQL,
    "stock_movement_reconciliation": history_sql.STOCK_MOVEMENT_RECONCILIATION_SQL,
    "product_abc_classes": history_sql.PRODUCT_ABC_CLASSES_SQL,
    "load_cost_facts": costs_sql.LOAD_COST_FACTS_SQL,
}
