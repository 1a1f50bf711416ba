"""What sales earn, and how reported revenue changed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.hot_keys import spread_left_join
from strata.operators.versions import latest_versions
from strata.plans.current import (
    CURRENT_CUSTOMERS_SQL, CURRENT_LINES_SQL, CURRENT_ORDERS_SQL, DISTINCT_OFFERS_SQL, current_customers, current_lines,
    current_orders,
)
from strata.plans.silver import customer_silver, line_prices

LEVELS = {0: "nation", 1: "region", 3: "year", 7: "total"}  # by which of the three grouping columns are rolled up


def revenue_restatements(order_header: DataFrame) -> DataFrame:
    """How late and corrected orders changed each order month's count and
    revenue, by the calendar month in which the change became known.

    ``total_orders`` and ``total_revenue`` are what was known at the end of
    ``known_month``; ``orders_change`` and ``revenue_change`` say what that
    month changed.  Orders without a date form one month of their own.

    An order's last version in a calendar month adds to its order month, and
    takes away what its version before had added.  These changes are summed
    per pair of months, so only that small table is put in order of time."""
    known = order_header.withColumn("known_month", F.trunc("landed_at", "month"))
    versions = latest_versions(known, [*schemas.ORDER_KEY, "known_month"],
                               columns=["o_orderkey", "known_month", "o_orderdate", "o_totalprice"])
    value = F.struct(F.trunc("o_orderdate", "month").alias("order_month"), F.lit(1).alias("orders"),
                     F.coalesce("o_totalprice", F.lit(0)).cast("decimal(12,2)").alias("revenue"))
    in_time = Window.partitionBy("o_orderkey").orderBy("known_month")
    pairs = versions.select("o_orderkey", "known_month", value.alias("new")).withColumn("old", F.lag("new").over(in_time))
    taken = F.struct(F.col("old.order_month").alias("order_month"), F.lit(-1).alias("orders"),
                     (-F.col("old.revenue")).cast("decimal(12,2)").alias("revenue"))
    steps = pairs.select("known_month", F.explode(F.array_compact(F.array("new", F.when(F.col("old").isNotNull(), taken)))).alias("step"))
    changes = steps.groupBy("step.order_month", "known_month").agg(
        F.sum("step.orders").alias("orders_change"), F.sum("step.revenue").cast("decimal(22,2)").alias("revenue_change"))
    so_far = Window.partitionBy("order_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "order_month", "known_month", F.sum("orders_change").over(so_far).alias("total_orders"),
        F.sum("revenue_change").over(so_far).cast("decimal(22,2)").alias("total_revenue"), "orders_change", "revenue_change",
    ).where("orders_change <> 0 OR revenue_change <> 0")


def gross_margin(order_line: DataFrame, order_header: DataFrame, cust_accounts: DataFrame, geo_nation: DataFrame,
                 geo_region: DataFrame, part_supply: DataFrame) -> DataFrame:
    """Revenue, supply cost and margin per order year and customer nation,
    with subtotals per region, per year and overall (``level``).

    A line costs its quantity at the price of its part and supplier's offer.
    Lines without a net price or an offer are counted in ``uncosted_lines``
    and left out of the amounts.  An unknown year, region or nation is NULL
    and a group of its own; columns that a level doesn't use are NULL too."""
    customers = customer_silver(current_customers(cust_accounts, schemas.CUSTOMER_NAMES), geo_nation, geo_region, None).select(
        "c_custkey", F.col("c_region_name").alias("region"), F.col("c_nation_name").alias("nation"))
    orders = current_orders(order_header, ["o_orderkey", "o_custkey", "o_orderdate"])
    buyers = spread_left_join(orders, customers, "o_custkey", "c_custkey", "o_orderkey").select(
        "o_orderkey", F.year("o_orderdate").alias("order_year"), "region", "nation")
    offers = part_supply.select("ps_partkey", "ps_suppkey", "ps_supplycost").distinct()
    lines = current_lines(order_line, [*schemas.LINE_KEY, "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount", "l_tax"])
    sold = (
        lines.join(buyers, lines["l_orderkey"] == buyers["o_orderkey"], "left")
        .join(offers, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")), "left")
        .select("order_year", "region", "nation", line_prices("l_extendedprice", "l_discount", "l_tax")[0].alias("net"),
                (F.col("l_quantity") * F.col("ps_supplycost")).alias("cost"))
    )
    costed = F.col("net").isNotNull() & F.col("cost").isNotNull()
    by_nation = sold.groupBy("order_year", "region", "nation").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~costed).alias("uncosted"),
        F.sum(F.when(costed, F.col("net"))).alias("net"), F.sum(F.when(costed, F.col("cost"))).alias("cost"))
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind)
    level = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])
    rolled = by_nation.rollup("order_year", "region", "nation").agg(
        F.grouping_id().cast("int").alias("rolled_up"), total("lines", "bigint").alias("line_count"), total("uncosted", "bigint").alias("uncosted_lines"),
        total("net", "decimal(22,2)").alias("net_revenue"), total("cost", "decimal(26,4)").alias("supply_cost"))
    margin = (F.col("net_revenue") - F.col("supply_cost")).cast("decimal(26,4)")
    rate = F.when(F.col("net_revenue") != 0, margin.cast("double") / F.col("net_revenue").cast("double") * 100)
    return rolled.select(level[F.col("rolled_up")].alias("level"), "order_year", "region", "nation", "line_count", "uncosted_lines",
                         "net_revenue", "supply_cost", margin.alias("gross_margin"), rate.alias("margin_rate"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# The state at the end of every month is built in full, and compared with the month before.
REVENUE_RESTATEMENTS_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', landed_at) AS DATE) AS known_month FROM order_header),
known AS (
  SELECT known_month, CAST(date_trunc('month', o_orderdate) AS DATE) AS order_month, o_totalprice, row_number() OVER (
    PARTITION BY known_month, o_orderkey ORDER BY landed_at DESC, source_file DESC) AS place
  FROM months JOIN order_header ON landed_at < known_month + INTERVAL 1 MONTH WHERE o_orderkey IS NOT NULL),
sums AS (SELECT known_month, order_month, count(*) AS n, coalesce(sum(o_totalprice), 0) AS s FROM known WHERE place = 1 GROUP BY 1, 2),
states AS (
  SELECT o.order_month, m.known_month, coalesce(n, 0) AS n, coalesce(s, 0) AS s
  FROM (SELECT DISTINCT order_month FROM known) o CROSS JOIN months m
  LEFT JOIN sums ON sums.known_month = m.known_month AND sums.order_month IS NOT DISTINCT FROM o.order_month),
steps AS (
  SELECT *, n - coalesce(lag(n) OVER w, 0) AS dn, s - coalesce(lag(s) OVER w, 0) AS ds
  FROM states WINDOW w AS (PARTITION BY order_month ORDER BY known_month))
SELECT order_month, known_month, n AS total_orders, CAST(s AS DECIMAL(22,2)) AS total_revenue, dn AS orders_change,
  CAST(ds AS DECIMAL(22,2)) AS revenue_change
FROM steps WHERE dn <> 0 OR ds <> 0
"""

_AMOUNTS = """count(*) AS line_count, count(*) FILTER (net IS NULL OR cost IS NULL) AS uncosted_lines,
  CAST(coalesce(sum(net) FILTER (cost IS NOT NULL), 0) AS DECIMAL(22,2)) AS net_revenue,
  CAST(coalesce(sum(cost) FILTER (net IS NOT NULL), 0) AS DECIMAL(26,4)) AS supply_cost FROM sold"""

GROSS_MARGIN_SQL = f"""
WITH sold AS (
  SELECT year(o_orderdate) AS order_year, r_name AS region, n_name AS nation,
    CAST(round(l_extendedprice * (1 - l_discount), 2) AS DECIMAL(12,2)) AS net, l_quantity * ps_supplycost AS cost
  FROM {CURRENT_LINES_SQL} l
  LEFT JOIN {CURRENT_ORDERS_SQL} o ON l_orderkey = o_orderkey
  LEFT JOIN {CURRENT_CUSTOMERS_SQL} c ON o_custkey = c_custkey
  LEFT JOIN geo_nation ON c_nationkey = n_nationkey
  LEFT JOIN geo_region ON n_regionkey = r_regionkey
  LEFT JOIN {DISTINCT_OFFERS_SQL} s ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey),
levels AS (
  SELECT 'nation' AS level, order_year, region, nation, {_AMOUNTS} GROUP BY order_year, region, nation
  UNION ALL SELECT 'region', order_year, region, NULL, {_AMOUNTS} GROUP BY order_year, region
  UNION ALL SELECT 'year', order_year, NULL, NULL, {_AMOUNTS} GROUP BY order_year
  UNION ALL SELECT 'total', NULL, NULL, NULL, {_AMOUNTS})
SELECT *, CAST(net_revenue - supply_cost AS DECIMAL(26,4)) AS gross_margin,
  CASE WHEN net_revenue <> 0 THEN CAST(net_revenue - supply_cost AS DOUBLE) / CAST(net_revenue AS DOUBLE) * 100 END AS margin_rate
FROM levels
"""
