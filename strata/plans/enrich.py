"""Column enrichments applied to whole tables: validators, formatters,
labels, percentages, distances, sentiment and balance projections.

Each job adds columns with built-in expressions (see
``strata.functions.expressions``) inside one projection of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import expressions as X
from strata.operators.hot_keys import spread_left_join
from strata.plans.current import (
    CURRENT_CUSTOMERS_SQL, CURRENT_LINES_SQL, CURRENT_ORDERS_SQL,
    current_customers, current_orders, distinct_suppliers, nations,
)
from strata.plans.gold import DAILY_SALES_SQL
from strata.plans.masking import CUSTOMER_SENSITIVE_SQL
from strata.plans.silver import LINEITEM_SILVER_SQL


def phone_validation(customers: DataFrame) -> DataFrame:
    return customers.select("c_custkey", "c_phone", X.is_valid_phone("c_phone").alias("is_valid_phone"))


def phone_normalization(customers: DataFrame) -> DataFrame:
    return customers.select("c_custkey", "c_phone", X.formatted_phone("c_phone").alias("formatted_phone"))


def email_validation(sensitive: DataFrame) -> DataFrame:
    return sensitive.select("c_custkey", "email", X.is_valid_email("email").alias("is_valid_email"))


def formatted_daily_revenue(daily: DataFrame) -> DataFrame:
    return daily.select("summary_date", "total_revenue", X.currency("total_revenue").alias("formatted_revenue"))


def order_year_quarters(orders_silver: DataFrame) -> DataFrame:
    return orders_silver.select("o_orderkey", "o_orderdate", X.year_quarter("o_orderdate").alias("year_quarter"))


def line_discount_percent(lines: DataFrame) -> DataFrame:
    return lines.select(
        "l_orderkey", "l_linenumber", X.discount_percent("l_extendedprice", "l_discount").alias("discount_percent"))


def order_comment_sentiment(orders_silver: DataFrame) -> DataFrame:
    return orders_silver.filter(F.col("o_comment").isNotNull()).select(
        "o_orderkey", "o_comment", X.sentiment("o_comment").alias("sentiment"))


def balance_projection(customers: DataFrame, rate: float = 0.05, years: float = 10, compounds: int = 12) -> DataFrame:
    return customers.select("c_custkey", "c_acctbal",
                            X.future_value("c_acctbal", rate, years, compounds).alias("future_value"))


def shipment_distances(lines: DataFrame, supplier_accounts: DataFrame, order_header: DataFrame,
                       cust_accounts: DataFrame, geo_nation: DataFrame) -> DataFrame:
    """Great-circle distance between the supplier's and the customer's
    nation for every current line.

    Each line needs its order's customer's nation.  Instead of carrying
    customer rows to the lines, orders are first reduced to (order key,
    customer nation key) by joining current orders with current customers,
    where the orders of a large customer are spread over tasks;
    that narrow table then meets the lines on the order key.  Nation points
    come from the 25-row nation table, broadcast.
    """
    nat = nations(geo_nation, ["n_nationkey", "n_name", "n_lat", "n_lon"])
    sups = distinct_suppliers(supplier_accounts, ["s_nationkey"])
    orders = current_orders(order_header, ["o_orderkey", "o_custkey"])
    cust = current_customers(cust_accounts, ["c_custkey", "c_nationkey"])
    order_nation = spread_left_join(orders, cust, "o_custkey", "c_custkey", "o_orderkey").select(
        "o_orderkey", F.col("c_nationkey").alias("_cust_nation"))
    sn = nat.select(F.col("n_nationkey").alias("_sk"), F.col("n_name").alias("supplier_nation"),
                    F.col("n_lat").alias("_slat"), F.col("n_lon").alias("_slon"))
    cn = nat.select(F.col("n_nationkey").alias("_ck"), F.col("n_name").alias("customer_nation"),
                    F.col("n_lat").alias("_clat"), F.col("n_lon").alias("_clon"))
    lines = lines.select("l_orderkey", "l_linenumber", "l_suppkey")
    joined = (
        lines.join(sups, lines["l_suppkey"] == sups["s_suppkey"], "left")
        .join(order_nation, F.col("l_orderkey") == order_nation["o_orderkey"], "left")
        .join(F.broadcast(sn), F.col("s_nationkey") == F.col("_sk"), "left")
        .join(F.broadcast(cn), F.col("_cust_nation") == F.col("_ck"), "left")
    )
    return joined.select("l_orderkey", "l_linenumber", "supplier_nation", "customer_nation",
                         X.haversine_km("_slat", "_slon", "_clat", "_clon").alias("distance_km"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PHONE_VALIDATION_SQL = f"""
SELECT c_custkey, c_phone, coalesce(regexp_full_match(c_phone, '[0-9]{{2}}-[0-9]{{3}}-[0-9]{{3}}-[0-9]{{4}}'), false)
  AS is_valid_phone
FROM {CURRENT_CUSTOMERS_SQL}
"""

PHONE_NORMALIZATION_SQL = f"""
WITH c AS (SELECT c_custkey, c_phone, regexp_replace(c_phone, '[^0-9]', '', 'g') AS d FROM {CURRENT_CUSTOMERS_SQL})
SELECT c_custkey, c_phone,
  CASE WHEN c_phone IS NULL OR c_phone = '' THEN NULL
       WHEN length(d) = 10 THEN '(' || substr(d, 1, 2) || ') ' || substr(d, 3, 3) || '-' || substr(d, 6, 5)
       WHEN length(d) = 11 THEN '+' || substr(d, 1, 1) || ' (' || substr(d, 2, 2) || ') ' || substr(d, 4, 3) || '-'
            || substr(d, 7, 5)
       ELSE c_phone END AS formatted_phone
FROM c
"""

EMAIL_VALIDATION_SQL = f"""
SELECT c_custkey, email,
  coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}'), false) AS is_valid_email
FROM ({CUSTOMER_SENSITIVE_SQL})
"""

FORMATTED_DAILY_REVENUE_SQL = f"""
SELECT summary_date, total_revenue, '$' || format('{{:,.2f}}', total_revenue) AS formatted_revenue
FROM ({DAILY_SALES_SQL})
"""

ORDER_YEAR_QUARTERS_SQL = f"""
SELECT o_orderkey, o_orderdate, CAST(year(o_orderdate) AS VARCHAR) || '-Q' || CAST(quarter(o_orderdate) AS VARCHAR)
  AS year_quarter
FROM {CURRENT_ORDERS_SQL}
"""

# amount / price is the discount itself, so the percentage is discount x 100.
LINE_DISCOUNT_PERCENT_SQL = f"""
SELECT l_orderkey, l_linenumber,
  CASE WHEN l_extendedprice IS NULL OR l_extendedprice = 0 THEN NULL WHEN l_discount IS NULL THEN 0
       ELSE CAST(l_discount * 100 AS DECIMAL(5,2)) END AS discount_percent
FROM {CURRENT_LINES_SQL}
"""


def _hits_sql(words, text: str) -> str:
    return " + ".join(f"(CASE WHEN contains({text}, '{w}') THEN 1 ELSE 0 END)" for w in words)


ORDER_COMMENT_SENTIMENT_SQL = f"""
WITH o AS (SELECT o_orderkey, o_comment, lower(o_comment) AS t FROM {CURRENT_ORDERS_SQL} WHERE o_comment IS NOT NULL)
SELECT o_orderkey, o_comment,
  CASE WHEN ({_hits_sql(X.POSITIVE_WORDS, 't')}) > ({_hits_sql(X.NEGATIVE_WORDS, 't')}) THEN 'POSITIVE'
       WHEN ({_hits_sql(X.NEGATIVE_WORDS, 't')}) > ({_hits_sql(X.POSITIVE_WORDS, 't')}) THEN 'NEGATIVE'
       ELSE 'NEUTRAL' END AS sentiment
FROM o
"""

BALANCE_PROJECTION_SQL = f"""
SELECT c_custkey, c_acctbal,
  CASE WHEN c_acctbal IS NULL OR c_acctbal <= 0 THEN NULL
       ELSE CAST(c_acctbal AS DOUBLE) * pow(1.0 + 0.05 / 12.0, 12.0 * 10.0) END AS future_value
FROM {CURRENT_CUSTOMERS_SQL}
"""

SHIPMENT_DISTANCES_SQL = f"""
WITH s AS (SELECT DISTINCT s_suppkey, s_nationkey FROM supplier_accounts),
oc AS (SELECT o.o_orderkey, c.c_nationkey FROM {CURRENT_ORDERS_SQL} o
       LEFT JOIN {CURRENT_CUSTOMERS_SQL} c ON o.o_custkey = c.c_custkey)
SELECT l_orderkey, l_linenumber, supplier_nation, customer_nation,
  2 * 6371.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END))
    AS distance_km
FROM (SELECT l.l_orderkey, l.l_linenumber, sn.n_name AS supplier_nation, cn.n_name AS customer_nation,
  pow(sin((radians(cn.n_lat) - radians(sn.n_lat)) / 2), 2)
  + cos(radians(sn.n_lat)) * cos(radians(cn.n_lat)) * pow(sin((radians(cn.n_lon) - radians(sn.n_lon)) / 2), 2) AS h
FROM {CURRENT_LINES_SQL} l
LEFT JOIN s ON l.l_suppkey = s.s_suppkey
LEFT JOIN oc ON l.l_orderkey = oc.o_orderkey
LEFT JOIN geo_nation sn ON s.s_nationkey = sn.n_nationkey
LEFT JOIN geo_nation cn ON oc.c_nationkey = cn.n_nationkey)
"""


def shipment_delay_by_mode(lineitem_silver: DataFrame) -> DataFrame:
    """Delivery performance per ship mode and ship month: lines shipped,
    lines with a known delay, average and worst delay (receipt minus commit,
    in days; negative is early) and lines received after their commit date.
    Lines without a ship date form the row with a NULL month."""
    delay = F.col("l_ship_delay_days")
    return (
        lineitem_silver.groupBy("l_shipmode", F.trunc("l_shipdate", "month").alias("ship_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(delay).alias("lines_with_delay"),
            F.avg(delay).cast("double").alias("avg_delay_days"),
            F.max(delay).alias("max_delay_days"),
            F.count_if(delay > 0).alias("late_lines"),
        )
    )


SHIPMENT_DELAY_BY_MODE_SQL = f"""
SELECT l_shipmode, CAST(date_trunc('month', l_shipdate) AS DATE) AS ship_month, count(*) AS lines,
  count(l_ship_delay_days) AS lines_with_delay, avg(l_ship_delay_days) AS avg_delay_days,
  max(l_ship_delay_days) AS max_delay_days, count(*) FILTER (WHERE l_ship_delay_days > 0) AS late_lines
FROM ({LINEITEM_SILVER_SQL}) GROUP BY 1, 2
"""
