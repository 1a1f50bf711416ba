"""Physical plans of the jobs: no Python evaluation and no Cartesian
product or nested-loop join anywhere."""

import re

import pytest

from strata import jobs
from tests.support import data_dir

FORBIDDEN = re.compile(r"EvalPython|PythonUDF|CartesianProduct|BroadcastNestedLoopJoin|InPandas")

# Jobs whose work happens inside their call (writes, streams) are covered by
# their own tests; these return a lazy plan to inspect.
LAZY_JOBS = [
    "latest_order_versions", "orders_silver", "customer_silver", "lineitem_silver",
    "customer_ltv", "daily_sales", "revenue_reconciliation", "approx_daily_distinct_customers",
    "landing_file_inventory", "load_reconciliation", "upsert_row_counts",
    "bronze_row_counts", "customers_by_country", "customers_by_segment", "orders_by_status", "orders_by_quarter",
    "top_products_by_quantity", "top_suppliers_by_revenue", "top_recent_customers", "top_recent_product_suppliers",
    "order_status_distribution", "segment_distribution", "priority_distribution", "latest_daily_sales",
    "null_counts", "duplicate_order_keys", "duplicate_customer_keys", "duplicate_line_keys", "orphan_counts",
    "range_violations", "ship_before_order", "data_quality_report", "text_length_violations",
    "role_masked_customers", "customer_public_view", "customer_summary_view", "daily_sales_report_view",
    "phone_validation", "phone_normalization", "email_validation", "formatted_daily_revenue",
    "order_year_quarters", "line_discount_percent", "order_comment_sentiment", "balance_projection",
    "shipment_distances", "shipment_delay_by_mode", "rfm_metrics", "rfm_scores", "rfm_quantile_scores", "rfm_segment_counts",
    "retention_metrics", "order_count_distribution", "order_change_capture", "pending_change_counts",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_cross_join(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.findall(plan), name


def test_rfm_totals_run_once(spark):
    df = jobs.rfm_scores(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Subquery subquery") <= 2


def test_current_versions_limit_before_shuffle(spark):
    plan = jobs.latest_order_versions(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("target", ["orders", "lineitem", "customer"])
def test_landed_file_parse_runs_once_without_shuffle(spark, target):
    from strata.sources import landing as L

    landing = spark.read.parquet(f"{data_dir('sf0.001')}/landing_files.parquet")
    plan = L.load_files(landing, target)._jdf.queryExecution().executedPlan().toString()
    assert not FORBIDDEN.findall(plan)
    assert "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1
