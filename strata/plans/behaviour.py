"""How customers and baskets develop: monthly cohorts, the history of customer
details, parts ordered together, and order prices against their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.plans.current import CURRENT_LINES_SQL, CURRENT_ORDERS_SQL, current_lines, current_orders
from strata.plans.silver import line_prices

DETAILS = [c for c in schemas.CUSTOMER_NAMES if c != "c_custkey"]


def cohort_retention(order_header: DataFrame) -> DataFrame:
    """Per month of first order and month of activity: how many customers of
    the cohort ordered, their share of the cohort, and what they spent.

    Orders are reduced to one row per customer and month first; a cohort's
    size is its activity in its own month, as all its customers ordered then."""
    orders = current_orders(order_header, ["o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"])
    months = (
        orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL")
        .groupBy("o_custkey", F.trunc("o_orderdate", "month").alias("month"))
        .agg(F.sum("o_totalprice").alias("spent"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("o_custkey")))
    )
    after = F.months_between("month", "cohort_month").cast("int")
    active = months.groupBy("cohort_month", after.alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").cast("decimal(22,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size") * 100).alias("retention_rate"), "revenue")


def customer_history(cust_accounts: DataFrame) -> DataFrame:
    """One row per period in which a customer's details stayed the same, with
    its start, its end (NULL while it lasts) and whether it is current."""
    landing = Window.partitionBy("c_custkey", "landed_at").orderBy(F.desc("source_file"))
    versions = (
        cust_accounts.where("c_custkey IS NOT NULL").withColumn("_place", F.row_number().over(landing))
        .where("_place = 1").select("c_custkey", *DETAILS, "landed_at")
    )
    in_time = Window.partitionBy("c_custkey").orderBy("landed_at")
    details = F.struct(*DETAILS)
    begins = F.lag(details).over(in_time).isNull() | ~F.lag(details).over(in_time).eqNullSafe(details)
    periods = versions.withColumn("_begins", begins).where("_begins")
    return periods.select(
        "c_custkey", F.row_number().over(in_time).cast("bigint").alias("period_no"), *DETAILS,
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_time).alias("valid_to"),
        F.lead(F.lit(True)).over(in_time).isNull().alias("is_current"))


def products_bought_together(order_line: DataFrame) -> DataFrame:
    """Pairs of parts that orders hold together, with the lift over chance.

    Pairs form within an order, which has a handful of lines; both sides of
    the join keep the lines' partitioning by order."""
    held = (
        current_lines(order_line, ["l_orderkey", "l_linenumber", "l_partkey"])
        .where("l_partkey IS NOT NULL").select("l_orderkey", "l_partkey").distinct()
    )
    a, b = (held.select("l_orderkey", F.col("l_partkey").alias(name)) for name in ("part_a", "part_b"))
    pairs = (
        a.join(b, "l_orderkey").where("part_a < part_b")
        .groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = held.groupBy("l_partkey").agg(F.count(F.lit(1)).alias("n"))
    n = held.agg(F.count_distinct("l_orderkey").alias("n")).scalar()
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("l_partkey").alias(f"part_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"part_{side}")
    lift = F.col("orders_together").cast("double") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("part_a", "part_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def order_total_reconciliation(order_header: DataFrame, order_line: DataFrame) -> DataFrame:
    """Each order's price against the sum of its lines' final prices.  Prices
    may differ by a cent per line, as every line is rounded."""
    orders = current_orders(order_header, ["o_orderkey", "o_totalprice"]).withColumn("_order", F.lit(True))
    lines = current_lines(order_line, ["l_orderkey", "l_linenumber", "l_extendedprice", "l_discount", "l_tax"])
    final = line_prices("l_extendedprice", "l_discount", "l_tax")[1]
    totals = lines.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.when(F.count(final) == F.count(F.lit(1)), F.sum(final)).cast("decimal(22,2)").alias("line_total"))
    both = orders.join(totals, F.col("o_orderkey") == F.col("l_orderkey"), "full").select(
        F.coalesce("o_orderkey", "l_orderkey").alias("order_key"), F.col("o_totalprice").alias("order_price"),
        F.coalesce("_lines", F.lit(0).cast("bigint")).alias("line_count"), "line_total",
        (F.col("o_totalprice") - F.col("line_total")).cast("decimal(22,2)").alias("difference"), "_order")
    result = (
        F.when(F.col("_order").isNull(), "no order").when(F.col("line_count") == 0, "no lines")
        .when(F.col("difference").isNull(), "unknown")
        .when(F.abs("difference") * 100 <= F.col("line_count"), "balanced").otherwise("different")
    )
    return both.withColumn("result", result).drop("_order")


# ---------------------------------------------------------------- reference SQL (DuckDB)

COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT o_custkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS m, o_totalprice
           FROM {CURRENT_ORDERS_SQL} WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
c AS (SELECT o_custkey, min(m) AS cohort_month FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_after, cohort_size,
  count(DISTINCT o_custkey) AS active_customers,
  CAST(count(DISTINCT o_custkey) AS DOUBLE) / cohort_size * 100 AS retention_rate,
  CAST(sum(o_totalprice) AS DECIMAL(22,2)) AS revenue
FROM o JOIN c USING (o_custkey) JOIN s USING (cohort_month) GROUP BY 1, 2, 3
"""

CUSTOMER_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM cust_accounts WHERE c_custkey IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY c_custkey, landed_at ORDER BY source_file DESC) = 1),
t AS (SELECT *, ({', '.join(DETAILS)}) IS NOT DISTINCT FROM lag(({', '.join(DETAILS)})) OVER w AS same,
        row_number() OVER w AS n FROM v WINDOW w AS (PARTITION BY c_custkey ORDER BY landed_at)),
p AS (SELECT *, sum(CASE WHEN n > 1 AND same THEN 0 ELSE 1 END) OVER (PARTITION BY c_custkey ORDER BY landed_at) AS period
      FROM t),
g AS (SELECT c_custkey, CAST(period AS BIGINT) AS period_no, {', '.join(f'any_value({c}) AS {c}' for c in DETAILS)},
        min(landed_at) AS valid_from FROM p GROUP BY 1, 2)
SELECT *, lead(valid_from) OVER w AS valid_to, period_no = max(period_no) OVER (PARTITION BY c_custkey) AS is_current
FROM g WINDOW w AS (PARTITION BY c_custkey ORDER BY period_no)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH h AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM {CURRENT_LINES_SQL} WHERE l_partkey IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM h GROUP BY p),
t AS (SELECT a.p AS part_a, b.p AS part_b, count(*) AS k FROM h a JOIN h b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2)
SELECT part_a, part_b, k AS orders_together, x.n AS orders_a, y.n AS orders_b,
  CAST(k AS DOUBLE) * (SELECT count(DISTINCT o) FROM h) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM t JOIN n x ON part_a = x.p JOIN n y ON part_b = y.p
"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH l AS (SELECT l_orderkey, CAST(round(l_extendedprice * (1 - l_discount) * (1 + l_tax), 2) AS DECIMAL(12,2)) AS f
           FROM {CURRENT_LINES_SQL}),
t AS (SELECT l_orderkey, count(*) AS n, CASE WHEN count(f) = count(*) THEN sum(f) END AS s FROM l GROUP BY 1),
j AS (SELECT o.o_orderkey AS k, coalesce(o.o_orderkey, t.l_orderkey) AS order_key, o_totalprice AS order_price,
        coalesce(n, 0) AS line_count, CAST(s AS DECIMAL(22,2)) AS line_total,
        CAST(o_totalprice - s AS DECIMAL(22,2)) AS difference
      FROM {CURRENT_ORDERS_SQL} o FULL JOIN t ON o.o_orderkey = t.l_orderkey)
SELECT order_key, order_price, line_count, line_total, difference,
  CASE WHEN k IS NULL THEN 'no order' WHEN line_count = 0 THEN 'no lines' WHEN difference IS NULL THEN 'unknown'
       WHEN abs(difference) <= 0.01 * line_count THEN 'balanced' ELSE 'different' END AS result
FROM j
"""
