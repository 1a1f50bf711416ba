"""Gold tables: customer lifetime value and the daily sales summary.

Both aggregate orders silver, which holds one row per order key, so a
count of rows per group equals the count of distinct order keys and no
distinct aggregation (and its extra shuffle) is needed for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.defaults import AS_OF, date_sql
from strata.functions import expressions as X
from strata.plans.current import CURRENT_ORDERS_SQL, mean_cents_sql
from strata.plans.silver import CUSTOMER_SILVER_SQL, RUN_TS_SQL

GOLD_MONEY = "decimal(15,2)"


def mean_cents(total: Column, n: Column, dtype: str = GOLD_MONEY) -> Column:
    """Exact mean of a decimal sum over ``n`` values, rounded half away from
    zero to cents (NULL when there are no values)."""
    return F.when(n > 0, F.round(total / n, 2)).cast(dtype)


def order_stats_by_customer(orders: DataFrame) -> DataFrame:
    """Per non-NULL o_custkey: order count, spend, priced count and order
    date range.  Partial aggregation runs before the shuffle, so a customer
    with a large share of orders costs one row per task."""
    return (
        orders.filter(F.col("o_custkey").isNotNull())
        .groupBy("o_custkey")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("o_totalprice").alias("_spent"),
            F.count("o_totalprice").alias("_priced"),
            F.min("o_orderdate").alias("first_order_date"),
            F.max("o_orderdate").alias("last_order_date"),
        )
    )


def customer_ltv(customer_silver: DataFrame, orders_silver: DataFrame, as_of: dt.date, run_ts) -> DataFrame:
    """One row per silver customer with its lifetime order statistics,
    spending tier and activity flag (last order within 90 days of
    ``as_of``).  Orders naming no customer are ignored."""
    stats = order_stats_by_customer(orders_silver)
    cust = customer_silver.select("c_custkey", "c_name", "c_nation_name", "c_region_name", "c_mktsegment")
    joined = cust.join(stats, cust["c_custkey"] == stats["o_custkey"], "left")
    spent = F.col("_spent").cast(GOLD_MONEY)
    return joined.select(
        "c_custkey", "c_name", "c_nation_name", "c_region_name", "c_mktsegment",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        spent.alias("total_spent"),
        mean_cents(F.col("_spent"), F.col("_priced")).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").cast("bigint").alias("customer_tenure_days"),
        X.customer_tier(spent).alias("customer_tier"),
        (F.col("last_order_date") >= F.date_sub(F.lit(as_of).cast("date"), 90)).alias("is_active"),
        F.lit(run_ts).cast("timestamp_ntz").alias("load_timestamp"),
    )


def daily_sales(orders_silver: DataFrame, run_ts) -> DataFrame:
    """One row per order date (NULL dates form one row): distinct orders and
    customers, revenue and order-value statistics."""
    d = F.col("summary_date")
    agg = (
        orders_silver.select(F.col("o_orderdate").alias("summary_date"), "o_orderkey", "o_custkey", "o_totalprice")
        .groupBy("summary_date")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("o_custkey").alias("total_customers"),
            F.sum("o_totalprice").alias("_revenue"),
            F.count("o_totalprice").alias("_priced"),
            F.min("o_totalprice").alias("_min"),
            F.max("o_totalprice").alias("_max"),
        )
    )
    return agg.select(
        "summary_date",
        F.year(d).alias("order_year"), F.month(d).alias("order_month"), F.quarter(d).alias("order_quarter"),
        F.col("total_orders").cast("bigint"), F.col("total_customers").cast("bigint"),
        F.col("_revenue").cast(GOLD_MONEY).alias("total_revenue"),
        mean_cents(F.col("_revenue"), F.col("_priced")).alias("avg_order_value"),
        F.col("_min").cast(GOLD_MONEY).alias("min_order_value"),
        F.col("_max").cast(GOLD_MONEY).alias("max_order_value"),
        F.lit(run_ts).cast("timestamp_ntz").alias("load_timestamp"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
AS_OF_SQL = date_sql(AS_OF)

# Lifetime value per silver customer over the current orders.
CUSTOMER_LTV_SQL = f"""
WITH c AS ({CUSTOMER_SILVER_SQL}),
s AS (SELECT o_custkey, count(*) AS n, sum(o_totalprice) AS spent, count(o_totalprice) AS priced,
        min(o_orderdate) AS first_d, max(o_orderdate) AS last_d
      FROM {CURRENT_ORDERS_SQL} WHERE o_custkey IS NOT NULL GROUP BY o_custkey)
SELECT c.c_custkey, c.c_name, c.c_nation_name, c.c_region_name, c.c_mktsegment,
  coalesce(s.n, 0) AS total_orders, CAST(s.spent AS DECIMAL(15,2)) AS total_spent,
  {mean_cents_sql('s.spent', 's.priced')} AS avg_order_value,
  s.first_d AS first_order_date, s.last_d AS last_order_date,
  datediff('day', s.first_d, s.last_d) AS customer_tenure_days,
  CASE WHEN s.spent >= 500000 THEN 'VIP' WHEN s.spent >= 200000 THEN 'GOLD' WHEN s.spent >= 100000 THEN 'SILVER'
       WHEN s.spent >= 50000 THEN 'BRONZE' ELSE 'STANDARD' END AS customer_tier,
  s.last_d >= {AS_OF_SQL} - 90 AS is_active,
  {RUN_TS_SQL} AS load_timestamp
FROM c LEFT JOIN s ON c.c_custkey = s.o_custkey
"""

# Sales per order date over the current orders.
DAILY_SALES_SQL = f"""
SELECT o_orderdate AS summary_date, year(o_orderdate) AS order_year, month(o_orderdate) AS order_month,
  quarter(o_orderdate) AS order_quarter, count(*) AS total_orders, count(DISTINCT o_custkey) AS total_customers,
  CAST(sum(o_totalprice) AS DECIMAL(15,2)) AS total_revenue,
  {mean_cents_sql('sum(o_totalprice)', 'count(o_totalprice)')} AS avg_order_value,
  CAST(min(o_totalprice) AS DECIMAL(15,2)) AS min_order_value,
  CAST(max(o_totalprice) AS DECIMAL(15,2)) AS max_order_value,
  {RUN_TS_SQL} AS load_timestamp
FROM {CURRENT_ORDERS_SQL}
GROUP BY o_orderdate
"""

# Order revenue of silver against both gold tables.
REVENUE_RECONCILIATION_SQL = f"""
WITH o AS (SELECT * FROM {CURRENT_ORDERS_SQL}),
c AS ({CUSTOMER_SILVER_SQL}),
t AS (SELECT
  CAST(coalesce((SELECT sum(o_totalprice) FROM o), 0) AS DECIMAL(22,2)) AS silver_revenue,
  CAST(coalesce((SELECT sum(total_revenue) FROM ({DAILY_SALES_SQL})), 0) AS DECIMAL(22,2)) AS daily_gold_revenue,
  CAST(coalesce((SELECT sum(total_spent) FROM ({CUSTOMER_LTV_SQL})), 0) AS DECIMAL(22,2)) AS ltv_gold_revenue,
  CAST(coalesce((SELECT sum(o_totalprice) FROM o WHERE NOT EXISTS
    (SELECT 1 FROM c WHERE c.c_custkey = o.o_custkey)), 0) AS DECIMAL(22,2)) AS unmatched_revenue)
SELECT *, daily_gold_revenue = silver_revenue AND ltv_gold_revenue + unmatched_revenue = silver_revenue AS is_balanced
FROM t
"""
