"""What to buy from which supplier to cover another year of the same sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.plans.current import CURRENT_LINES_SQL, CURRENT_ORDERS_SQL, current_lines, current_orders

QUANTITY = "decimal(22,2)"


def yearly_demand(order_line: DataFrame, order_header: DataFrame, as_of: dt.date) -> DataFrame:
    """Units of each part ordered in the year before ``as_of``, where above 0."""
    day = F.lit(as_of)
    orders = current_orders(order_header, ["o_orderkey", "o_orderdate"]).filter(
        (F.col("o_orderdate") >= F.add_months(day, -12)) & (F.col("o_orderdate") < day))
    lines = current_lines(order_line, ["l_orderkey", "l_linenumber", "l_partkey", "l_quantity"]).filter(F.col("l_partkey").isNotNull())
    sold = lines.join(orders, lines["l_orderkey"] == orders["o_orderkey"], "left_semi")
    return sold.groupBy(F.col("l_partkey").alias("part_key")).agg(F.sum("l_quantity").cast(QUANTITY).alias("demand")).filter("demand > 0")


def purchase_plan(order_line: DataFrame, order_header: DataFrame, part_supply: DataFrame, as_of: dt.date) -> DataFrame:
    """Per part and supplier, the units to buy and their cost.

    Each part comes from its cheapest offer as far as that goes, then from the
    next.  What all offers together can't cover is a row without a supplier, so
    a part's quantities add up to its demand."""
    demand = yearly_demand(order_line, order_header, as_of)
    offers = part_supply.filter("ps_availqty > 0 AND ps_supplycost IS NOT NULL").select(
        F.col("ps_partkey").alias("part_key"), F.col("ps_suppkey").alias("supplier_key"),
        F.col("ps_availqty").cast(QUANTITY).alias("available"), F.col("ps_supplycost").cast("decimal(12,2)").alias("unit_cost")).distinct()
    # the demand without a supplier comes after all offers and takes what is left
    rest = demand.select("part_key", F.lit(None).cast("bigint").alias("supplier_key"), F.col("demand").alias("available"), F.lit(None).cast("decimal(12,2)").alias("unit_cost"))
    choices = offers.join(demand.select("part_key"), "part_key", "left_semi").unionByName(rest).join(demand, "part_key")
    cheaper = Window.partitionBy("part_key").orderBy(F.asc_nulls_last("unit_cost"), "supplier_key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("demand") - F.coalesce(F.sum("available").over(cheaper), F.lit(0))
    bought = choices.withColumn("quantity", F.least("available", left).cast(QUANTITY)).filter("quantity > 0")
    return bought.select("part_key", "supplier_key", "quantity", "unit_cost", (F.col("quantity") * F.col("unit_cost")).cast("decimal(26,4)").alias("total_cost"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

PURCHASE_PLAN_SQL = f"""
WITH demand AS (
  SELECT l_partkey AS part_key, sum(l_quantity) AS demand
  FROM {CURRENT_LINES_SQL} AS l JOIN {CURRENT_ORDERS_SQL} AS o ON l_orderkey = o_orderkey
  WHERE o_orderdate >= DATE '2024-01-01' AND o_orderdate < DATE '2025-01-01' AND l_partkey IS NOT NULL
  GROUP BY 1 HAVING sum(l_quantity) > 0),
offers AS (
  SELECT *, sum(ps_availqty) OVER (PARTITION BY ps_partkey ORDER BY ps_supplycost, ps_suppkey) AS reach
  FROM (SELECT DISTINCT ps_partkey, ps_suppkey, ps_availqty, ps_supplycost FROM part_supply
        WHERE ps_availqty > 0 AND ps_supplycost IS NOT NULL)),
bought AS (
  SELECT part_key, ps_suppkey AS supplier_key, least(ps_availqty, demand - (reach - ps_availqty)) AS quantity, ps_supplycost AS unit_cost
  FROM demand JOIN offers ON part_key = ps_partkey WHERE reach - ps_availqty < demand
  UNION ALL
  SELECT part_key, NULL, demand - coalesce(reach, 0), NULL
  FROM demand LEFT JOIN (SELECT ps_partkey, max(reach) AS reach FROM offers GROUP BY 1) ON part_key = ps_partkey
  WHERE demand > coalesce(reach, 0))
SELECT part_key, supplier_key, quantity, unit_cost, quantity * unit_cost AS total_cost FROM bought
"""
