"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each statement reads the raw tables as views named after them and uses the
jobs' default parameters (``strata.defaults``).  The statements live beside
the code of their jobs; this module only indexes them by job name.  The
test suite runs each job on Spark and its statement on DuckDB over the same
tables and compares the rows.
"""

from strata.operators import changes
from strata.plans import behaviour, enrich, gold, layers, masking, profiling, purchasing, quality, revenue, silver

ORACLES: dict[str, str] = {
    "latest_order_versions": silver.LATEST_ORDER_VERSIONS_SQL,
    "orders_silver_refresh": silver.ORDERS_SILVER_SQL,
    "customer_silver_refresh": silver.CUSTOMER_SILVER_SQL,
    "lineitem_silver_refresh": silver.LINEITEM_SILVER_SQL,
    "customer_ltv_gold": gold.CUSTOMER_LTV_SQL,
    "daily_sales_gold": gold.DAILY_SALES_SQL,
    "full_layer_refresh": layers.FULL_LAYER_REFRESH_SQL,
    "revenue_reconciliation": gold.REVENUE_RECONCILIATION_SQL,
    "bronze_row_counts": profiling.BRONZE_ROW_COUNTS_SQL,
    "customers_by_country": profiling.CUSTOMERS_BY_COUNTRY_SQL,
    "customers_by_segment": profiling.CUSTOMERS_BY_SEGMENT_SQL,
    "orders_by_status": profiling.ORDERS_BY_STATUS_SQL,
    "orders_by_quarter": profiling.ORDERS_BY_QUARTER_SQL,
    "top_products_by_quantity": profiling.TOP_PRODUCTS_BY_QUANTITY_SQL,
    "top_suppliers_by_revenue": profiling.TOP_SUPPLIERS_BY_REVENUE_SQL,
    "top_recent_customers": profiling.TOP_RECENT_CUSTOMERS_SQL,
    "top_recent_product_suppliers": profiling.TOP_RECENT_PRODUCT_SUPPLIERS_SQL,
    "order_status_distribution": profiling.ORDER_STATUS_DISTRIBUTION_SQL,
    "segment_distribution": profiling.SEGMENT_DISTRIBUTION_SQL,
    "priority_distribution": profiling.PRIORITY_DISTRIBUTION_SQL,
    "null_counts": quality.NULL_COUNTS_SQL,
    "duplicate_order_keys": quality.DUPLICATE_ORDER_KEYS_SQL,
    "duplicate_customer_keys": quality.DUPLICATE_CUSTOMER_KEYS_SQL,
    "duplicate_line_keys": quality.DUPLICATE_LINE_KEYS_SQL,
    "orphan_counts": quality.ORPHAN_COUNTS_SQL,
    "range_violations": quality.RANGE_VIOLATIONS_SQL,
    "ship_before_order": quality.SHIP_BEFORE_ORDER_SQL,
    "data_quality_report": quality.DATA_QUALITY_REPORT_SQL,
    "text_length_violations": quality.TEXT_LENGTH_VIOLATIONS_SQL,
    "customer_sensitive": masking.CUSTOMER_SENSITIVE_SQL,
    "role_masked_customers": masking.ANALYST_MASKED_CUSTOMERS_SQL,
    "phone_validation": enrich.PHONE_VALIDATION_SQL,
    "phone_normalization": enrich.PHONE_NORMALIZATION_SQL,
    "email_validation": enrich.EMAIL_VALIDATION_SQL,
    "formatted_daily_revenue": enrich.FORMATTED_DAILY_REVENUE_SQL,
    "order_year_quarters": enrich.ORDER_YEAR_QUARTERS_SQL,
    "line_discount_percent": enrich.LINE_DISCOUNT_PERCENT_SQL,
    "order_comment_sentiment": enrich.ORDER_COMMENT_SENTIMENT_SQL,
    "balance_projection": enrich.BALANCE_PROJECTION_SQL,
    "shipment_distances": enrich.SHIPMENT_DISTANCES_SQL,
    "shipment_delay_by_mode": enrich.SHIPMENT_DELAY_BY_MODE_SQL,
    "customer_cohort_retention": behaviour.COHORT_RETENTION_SQL,
    "customer_history": behaviour.CUSTOMER_HISTORY_SQL,
    "products_bought_together": behaviour.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "order_total_reconciliation": behaviour.ORDER_TOTAL_RECONCILIATION_SQL,
    "revenue_restatements": revenue.REVENUE_RESTATEMENTS_SQL,
    "gross_margin_report": revenue.GROSS_MARGIN_SQL,
    "purchase_plan": purchasing.PURCHASE_PLAN_SQL,
    "order_change_capture": changes.ORDER_CHANGE_CAPTURE_SQL,
    "pending_change_counts": changes.PENDING_CHANGE_COUNTS_SQL,
}
