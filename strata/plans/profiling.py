"""Profiles of the raw tables: who the customers are, how orders split by
status and quarter, best sellers, top suppliers and recent top customers.

Each profile starts from current versions (one row per key) and joins
inner, so rows without a match drop out.  Ranked outputs break ties on the
group keys, NULLs last, so the cut of a top-k is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import expressions as X
from strata.operators.distribution import value_distribution
from strata.plans.gold import AS_OF_SQL
from strata.plans.current import (
    CURRENT_CUSTOMERS_SQL, CURRENT_LINES_SQL, CURRENT_ORDERS_SQL, DISTINCT_OFFERS_SQL, DISTINCT_PARTS_SQL,
    DISTINCT_SUPPLIERS_SQL,
    current_customers, current_lines, current_orders, distinct_parts, distinct_suppliers,
    nations, regions,
)


def _desc_then_keys(metric: str, keys) -> list[Column]:
    return [F.col(metric).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, (total / n).cast("double"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``row_count`` of every table, sorted by name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def customers_by_country(cust_accounts: DataFrame, geo_nation: DataFrame, geo_region: DataFrame) -> DataFrame:
    cust = current_customers(cust_accounts, ["c_custkey", "c_nationkey", "c_acctbal"])
    nat = nations(geo_nation, ["n_nationkey", "n_name", "n_regionkey"])
    reg = regions(geo_region, ["r_regionkey", "r_name"])
    joined = cust.join(nat, cust["c_nationkey"] == nat["n_nationkey"]).join(reg, F.col("n_regionkey") == reg["r_regionkey"])
    return (
        joined.groupBy(F.col("n_name").alias("country"), F.col("r_name").alias("region"))
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.avg("c_acctbal").cast("double").alias("avg_account_balance"),
            F.sum("c_acctbal").alias("total_account_balance"),
        )
        .orderBy(F.col("customer_count").desc(), "country", "region")
    )


def customers_by_segment(cust_accounts: DataFrame) -> DataFrame:
    cust = current_customers(cust_accounts, ["c_custkey", "c_acctbal", "c_mktsegment"])
    return (
        cust.groupBy("c_mktsegment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.avg("c_acctbal").cast("double").alias("avg_account_balance"),
            F.min("c_acctbal").alias("min_account_balance"),
            F.max("c_acctbal").alias("max_account_balance"),
        )
        .orderBy(F.col("customer_count").desc(), F.col("c_mktsegment").asc_nulls_last())
    )


def orders_by_status(order_header: DataFrame) -> DataFrame:
    orders = current_orders(order_header, ["o_orderkey", "o_orderstatus", "o_totalprice"])
    return (
        orders.groupBy("o_orderstatus")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("o_totalprice").alias("total_revenue"),
            F.avg("o_totalprice").cast("double").alias("avg_order_value"),
            F.min("o_totalprice").alias("min_order_value"),
            F.max("o_totalprice").alias("max_order_value"),
        )
        .select("o_orderstatus", X.status_description("o_orderstatus").alias("status_description"),
                "order_count", "total_revenue", "avg_order_value", "min_order_value", "max_order_value")
        .orderBy(F.col("order_count").desc(), F.col("o_orderstatus").asc_nulls_last())
    )


def orders_by_quarter(order_header: DataFrame) -> DataFrame:
    orders = current_orders(order_header, ["o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"])
    d = F.col("o_orderdate")
    return (
        orders.groupBy(F.year(d).alias("order_year"), F.quarter(d).alias("order_quarter"))
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.count_distinct("o_custkey").alias("unique_customers"),
            F.sum("o_totalprice").alias("total_revenue"),
            F.avg("o_totalprice").cast("double").alias("avg_order_value"),
        )
        .orderBy(F.col("order_year").desc_nulls_last(), F.col("order_quarter").desc_nulls_last())
    )


def top_products_by_quantity(order_line: DataFrame, part_catalog: DataFrame, n: int = 10) -> DataFrame:
    lines = current_lines(order_line, ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_extendedprice"])
    parts = distinct_parts(part_catalog, ["p_name", "p_brand", "p_type"])
    joined = lines.join(parts, lines["l_partkey"] == parts["p_partkey"])
    keys = ["product_name", "brand", "type"]
    return (
        joined.groupBy(F.col("p_name").alias("product_name"), F.col("p_brand").alias("brand"), F.col("p_type").alias("type"))
        .agg(
            F.sum("l_quantity").alias("total_quantity_sold"),
            F.count_distinct("l_orderkey").alias("order_count"),
            F.sum("l_extendedprice").alias("total_revenue"),
        )
        .orderBy(*_desc_then_keys("total_quantity_sold", keys))
        .limit(n)
    )


def top_suppliers_by_revenue(order_line: DataFrame, supplier_accounts: DataFrame, geo_nation: DataFrame,
                             part_supply: DataFrame, n: int = 10) -> DataFrame:
    lines = current_lines(order_line, ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_extendedprice"])
    sups = distinct_suppliers(supplier_accounts, ["s_name", "s_nationkey"])
    nat = nations(geo_nation, ["n_nationkey", "n_name"])
    offers = part_supply.select("ps_partkey", "ps_suppkey", "ps_supplycost").distinct()
    joined = (
        lines.join(offers, (lines["l_partkey"] == offers["ps_partkey"]) & (lines["l_suppkey"] == offers["ps_suppkey"]))
        .join(sups, F.col("l_suppkey") == sups["s_suppkey"])
        .join(nat, F.col("s_nationkey") == nat["n_nationkey"])
    )
    keys = ["supplier_name", "nation"]
    return (
        joined.groupBy(F.col("s_name").alias("supplier_name"), F.col("n_name").alias("nation"))
        .agg(
            F.count_distinct("l_orderkey").alias("order_count"),
            F.sum("l_extendedprice").alias("total_revenue"),
            F.avg("ps_supplycost").cast("double").alias("avg_supply_cost"),
        )
        .orderBy(*_desc_then_keys("total_revenue", keys))
        .limit(n)
    )


def top_recent_customers(order_header: DataFrame, cust_accounts: DataFrame, geo_nation: DataFrame,
                         as_of: dt.date, n: int = 100, min_revenue: int = 100000) -> DataFrame:
    """Customers (grouped by name and nation) with the most revenue from
    orders dated on or after ``as_of`` minus two years.

    Orders are aggregated per customer before the join, so only one row per
    customer meets the customer table; each order has one customer, so
    per-customer order counts add up to distinct order counts per group.
    """
    since = F.add_months(F.lit(as_of).cast("date"), -24)
    orders = current_orders(order_header, ["o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"])
    per_cust = (
        orders.filter(F.col("o_orderdate") >= since)
        .groupBy("o_custkey")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("o_totalprice").alias("_rev"), F.count("o_totalprice").alias("_priced"))
    )
    cust = current_customers(cust_accounts, ["c_custkey", "c_name", "c_nationkey"])
    nat = nations(geo_nation, ["n_nationkey", "n_name"])
    joined = per_cust.join(cust, per_cust["o_custkey"] == cust["c_custkey"]).join(nat, F.col("c_nationkey") == nat["n_nationkey"])
    keys = ["customer_name", "nation"]
    return (
        joined.groupBy(F.col("c_name").alias("customer_name"), F.col("n_name").alias("nation"))
        .agg(F.sum("_n").alias("total_orders"), F.sum("_rev").alias("total_revenue"), F.sum("_priced").alias("_priced"))
        .filter(F.col("total_revenue") > F.lit(min_revenue))
        .select(*keys, "total_orders", F.col("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
                _mean(F.col("total_revenue"), F.col("_priced")).alias("avg_order_value"))
        .orderBy(*_desc_then_keys("total_revenue", keys))
        .limit(n)
    )


def top_recent_product_suppliers(order_header: DataFrame, order_line: DataFrame, part_catalog: DataFrame,
                                 supplier_accounts: DataFrame, geo_nation: DataFrame, as_of: dt.date,
                                 n: int = 50) -> DataFrame:
    """Product and supplier pairs ranked by undiscounted revenue of lines
    whose order is dated on or after ``as_of`` minus one year."""
    since = F.add_months(F.lit(as_of).cast("date"), -12)
    recent = current_orders(order_header, ["o_orderkey", "o_orderdate"]).filter(F.col("o_orderdate") >= since)
    lines = current_lines(order_line, ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity",
                                       "l_extendedprice"])
    parts = distinct_parts(part_catalog, ["p_name", "p_brand"])
    sups = distinct_suppliers(supplier_accounts, ["s_name", "s_nationkey"])
    nat = nations(geo_nation, ["n_nationkey", "n_name"])
    joined = (
        lines.join(recent.select("o_orderkey"), lines["l_orderkey"] == recent["o_orderkey"], "left_semi")
        .join(parts, F.col("l_partkey") == parts["p_partkey"])
        .join(sups, F.col("l_suppkey") == sups["s_suppkey"])
        .join(nat, F.col("s_nationkey") == nat["n_nationkey"])
    )
    keys = ["product_name", "brand", "supplier_name", "supplier_nation"]
    return (
        joined.groupBy(F.col("p_name").alias("product_name"), F.col("p_brand").alias("brand"),
                       F.col("s_name").alias("supplier_name"), F.col("n_name").alias("supplier_nation"))
        .agg(F.sum("l_quantity").alias("total_quantity"), F.sum("l_extendedprice").alias("total_revenue"))
        .orderBy(*_desc_then_keys("total_revenue", keys))
        .limit(n)
    )


def order_status_distribution(order_header: DataFrame) -> DataFrame:
    return value_distribution(current_orders(order_header, ["o_orderkey", "o_orderstatus"]), "o_orderstatus")


def priority_distribution(order_header: DataFrame) -> DataFrame:
    return value_distribution(current_orders(order_header, ["o_orderkey", "o_orderpriority"]), "o_orderpriority")


def segment_distribution(cust_accounts: DataFrame) -> DataFrame:
    return value_distribution(current_customers(cust_accounts, ["c_custkey", "c_mktsegment"]), "c_mktsegment")


def latest_daily_sales(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows of the daily summary with the latest dates."""
    return daily.filter(F.col("summary_date").isNotNull()).orderBy(F.col("summary_date").desc()).limit(n)


def table_sizes(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows and stored bytes of each ``(schema_name, table_name)`` table,
    measured from its files: rows counted per file, file sizes taken once
    per file.  Largest first."""
    parts = []
    for (schema_name, table_name), df in tables.items():
        per_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path").agg(
            F.count(F.lit(1)).alias("rows"), F.first("file_size").alias("size"))
        parts.append(per_file.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        ).select(F.lit(schema_name).alias("schema_name"), F.lit(table_name).alias("table_name"), "row_count", "bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    size_mb = F.round(F.col("bytes").cast("decimal(20,0)") / F.lit(1048576), 2).cast("double")
    return out.select("schema_name", "table_name", "row_count", "bytes", size_mb.alias("size_mb")).orderBy(
        F.col("bytes").desc(), "schema_name", "table_name")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _pct_sql(count: str, total: str) -> str:
    """100 x count / total rounded half away from zero to 2 places."""
    return f"CAST((2 * ({count}) * 10000 + ({total})) // (2 * ({total})) AS DOUBLE) / 100"


def _distribution_sql(column: str, rows: str) -> str:
    return (f"SELECT {column}, count(*) AS count, {_pct_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage "
            f"FROM {rows} GROUP BY {column}")


BRONZE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in schemas.RAW_TABLES)

CUSTOMERS_BY_COUNTRY_SQL = f"""
SELECT n.n_name AS country, r.r_name AS region, count(DISTINCT c.c_custkey) AS customer_count,
  avg(c.c_acctbal) AS avg_account_balance, sum(c.c_acctbal) AS total_account_balance
FROM {CURRENT_CUSTOMERS_SQL} c JOIN geo_nation n ON c.c_nationkey = n.n_nationkey
JOIN geo_region r ON n.n_regionkey = r.r_regionkey
GROUP BY n.n_name, r.r_name
"""

CUSTOMERS_BY_SEGMENT_SQL = f"""
SELECT c_mktsegment, count(*) AS customer_count, avg(c_acctbal) AS avg_account_balance,
  min(c_acctbal) AS min_account_balance, max(c_acctbal) AS max_account_balance
FROM {CURRENT_CUSTOMERS_SQL} GROUP BY c_mktsegment
"""

ORDERS_BY_STATUS_SQL = f"""
SELECT o_orderstatus,
  CASE o_orderstatus WHEN 'F' THEN 'Final' WHEN 'O' THEN 'Ordered' WHEN 'P' THEN 'Pending' ELSE 'Unknown' END
    AS status_description,
  count(*) AS order_count, sum(o_totalprice) AS total_revenue, avg(o_totalprice) AS avg_order_value,
  min(o_totalprice) AS min_order_value, max(o_totalprice) AS max_order_value
FROM {CURRENT_ORDERS_SQL} GROUP BY o_orderstatus
"""

ORDERS_BY_QUARTER_SQL = f"""
SELECT year(o_orderdate) AS order_year, quarter(o_orderdate) AS order_quarter, count(*) AS order_count,
  count(DISTINCT o_custkey) AS unique_customers, sum(o_totalprice) AS total_revenue,
  avg(o_totalprice) AS avg_order_value
FROM {CURRENT_ORDERS_SQL} GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT p.p_name AS product_name, p.p_brand AS brand, p.p_type AS type, sum(l.l_quantity) AS total_quantity_sold,
  count(DISTINCT l.l_orderkey) AS order_count, sum(l.l_extendedprice) AS total_revenue
FROM {CURRENT_LINES_SQL} l JOIN {DISTINCT_PARTS_SQL} p ON l.l_partkey = p.p_partkey
GROUP BY 1, 2, 3
ORDER BY total_quantity_sold DESC NULLS LAST, product_name ASC NULLS LAST, brand ASC NULLS LAST, type ASC NULLS LAST
LIMIT 10
"""

TOP_SUPPLIERS_BY_REVENUE_SQL = f"""
SELECT s.s_name AS supplier_name, n.n_name AS nation, count(DISTINCT l.l_orderkey) AS order_count,
  sum(l.l_extendedprice) AS total_revenue, avg(ps.ps_supplycost) AS avg_supply_cost
FROM {CURRENT_LINES_SQL} l
JOIN {DISTINCT_SUPPLIERS_SQL} s ON l.l_suppkey = s.s_suppkey
JOIN geo_nation n ON s.s_nationkey = n.n_nationkey
JOIN {DISTINCT_OFFERS_SQL} ps ON l.l_partkey = ps.ps_partkey AND l.l_suppkey = ps.ps_suppkey
GROUP BY 1, 2
ORDER BY total_revenue DESC NULLS LAST, supplier_name ASC NULLS LAST, nation ASC NULLS LAST
LIMIT 10
"""

TOP_RECENT_CUSTOMERS_SQL = f"""
SELECT c.c_name AS customer_name, n.n_name AS nation, count(DISTINCT o.o_orderkey) AS total_orders,
  sum(o.o_totalprice) AS total_revenue, avg(o.o_totalprice) AS avg_order_value
FROM {CURRENT_ORDERS_SQL} o JOIN {CURRENT_CUSTOMERS_SQL} c ON o.o_custkey = c.c_custkey
JOIN geo_nation n ON c.c_nationkey = n.n_nationkey
WHERE o.o_orderdate >= {AS_OF_SQL} - INTERVAL 2 YEAR
GROUP BY 1, 2
HAVING sum(o.o_totalprice) > 100000
ORDER BY total_revenue DESC NULLS LAST, customer_name ASC NULLS LAST, nation ASC NULLS LAST
LIMIT 100
"""

TOP_RECENT_PRODUCT_SUPPLIERS_SQL = f"""
SELECT p.p_name AS product_name, p.p_brand AS brand, s.s_name AS supplier_name, n.n_name AS supplier_nation,
  sum(l.l_quantity) AS total_quantity, sum(l.l_extendedprice) AS total_revenue
FROM {CURRENT_ORDERS_SQL} o JOIN {CURRENT_LINES_SQL} l ON o.o_orderkey = l.l_orderkey
JOIN {DISTINCT_PARTS_SQL} p ON l.l_partkey = p.p_partkey
JOIN {DISTINCT_SUPPLIERS_SQL} s ON l.l_suppkey = s.s_suppkey
JOIN geo_nation n ON s.s_nationkey = n.n_nationkey
WHERE o.o_orderdate >= {AS_OF_SQL} - INTERVAL 1 YEAR
GROUP BY 1, 2, 3, 4
ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST, brand ASC NULLS LAST,
  supplier_name ASC NULLS LAST, supplier_nation ASC NULLS LAST
LIMIT 50
"""

ORDER_STATUS_DISTRIBUTION_SQL = _distribution_sql("o_orderstatus", CURRENT_ORDERS_SQL)
SEGMENT_DISTRIBUTION_SQL = _distribution_sql("c_mktsegment", CURRENT_CUSTOMERS_SQL)
PRIORITY_DISTRIBUTION_SQL = _distribution_sql("o_orderpriority", CURRENT_ORDERS_SQL)
