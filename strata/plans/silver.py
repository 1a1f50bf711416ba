"""Silver tables: current version per key, enriched, with audit columns.

Each ``*_silver`` function maps current bronze rows to silver rows; each
``refresh_*`` function reduces raw exports to current versions and upserts
them into a (possibly empty) silver table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.defaults import RUN_TS, ts_sql
from strata.functions import expressions as X
from strata.operators.merge import marked_upsert, upsert, upsert_counts
from strata.operators.versions import latest_versions
from strata.plans.current import (
    CURRENT_CUSTOMERS_SQL, CURRENT_LINES_SQL, CURRENT_ORDERS_SQL,
    current_customers, current_lines, current_orders, distinct_parts, distinct_suppliers,
    nations, regions,
)

TS = "timestamp_ntz"


def _ts(value) -> Column:
    """A timestamp literal, or a column given as is (per-row batch times)."""
    if isinstance(value, Column):
        return value.cast(TS)
    return F.lit(value).cast(TS)


# ---------------------------------------------------------------- orders

def orders_silver(orders: DataFrame, run_ts, last_updated_at=None, extra=()) -> DataFrame:
    """Silver rows of orders carrying the nine order columns and
    ``source_file``: readable status, date parts, priority rank, clerk number,
    and audit timestamps (``first_loaded_at`` = ``run_ts``,
    ``last_updated_at`` = ``last_updated_at`` or ``run_ts``)."""
    d = F.col("o_orderdate")
    last = run_ts if last_updated_at is None else last_updated_at
    return orders.select(
        "o_orderkey", "o_custkey", "o_orderstatus",
        X.status_description("o_orderstatus").alias("o_orderstatus_desc"),
        "o_totalprice", "o_orderdate",
        F.year(d).alias("o_order_year"), F.month(d).alias("o_order_month"),
        F.quarter(d).alias("o_order_quarter"),
        "o_orderpriority", X.priority_rank("o_orderpriority").alias("o_priority_rank"),
        "o_clerk", X.clerk_id("o_clerk").alias("o_clerk_id"),
        "o_shippriority", "o_comment", "source_file",
        _ts(run_ts).alias("first_loaded_at"), _ts(last).alias("last_updated_at"),
        *extra,
    )


# Orders keep the file that first brought them and when that was.
ORDERS_KEEP = ("source_file", "first_loaded_at")


def empty_like(df: DataFrame) -> DataFrame:
    """An empty table with the columns of ``df``.  ``limit(0)`` becomes an
    empty relation in the optimizer, so a merge into it plans as an insert."""
    return df.limit(0)


def refresh_orders_silver(order_header: DataFrame, run_ts, target: DataFrame | None = None) -> DataFrame:
    """Upsert the current orders into ``target`` (empty when None)."""
    return upsert(*_orders_merge_inputs(order_header, run_ts, target), schemas.ORDER_KEY, ORDERS_KEEP)


def _orders_merge_inputs(order_header, run_ts, target):
    source = orders_silver(current_orders(order_header, schemas.ORDER_NAMES + ["source_file", "landed_at"]), run_ts)
    if target is None:
        target = empty_like(source)
    return target, source


def refresh_orders_silver_counts(order_header: DataFrame, run_ts, target: DataFrame | None = None) -> DataFrame:
    """Rows inserted, updated and processed by :func:`refresh_orders_silver`."""
    target, source = _orders_merge_inputs(order_header, run_ts, target)
    return upsert_counts(marked_upsert(target, source, schemas.ORDER_KEY, ORDERS_KEEP))


def upsert_loaded_orders(target: DataFrame, loaded: DataFrame, run_ts, marked: bool = False) -> DataFrame:
    """Merge typed bronze order records (``load_order_files`` rows) into
    orders silver at ``run_ts``.

    Per key the record that landed last wins (then greatest file name, then
    highest record number).  Matched rows keep ``source_file`` and
    ``first_loaded_at``; new rows take their file name and ``run_ts``.
    """
    src = latest_versions(
        loaded, schemas.ORDER_KEY, order=("landed_at", "source_file", "record_no"),
        columns=schemas.ORDER_NAMES + ["source_file"],
    )
    source = orders_silver(src, run_ts)
    m = marked_upsert(target, source, schemas.ORDER_KEY, ORDERS_KEEP)
    return m if marked else m.drop("_matched")


# ---------------------------------------------------------------- customers

def customer_silver(customers: DataFrame, geo_nation: DataFrame, geo_region: DataFrame, run_ts,
                    extra=()) -> DataFrame:
    """Customers with nation and region names; customers whose nation key is
    NULL or unknown keep NULL names.  Text is copied unchanged."""
    nat = nations(geo_nation, ["n_nationkey", "n_name", "n_regionkey"])
    reg = regions(geo_region, ["r_regionkey", "r_name"])
    joined = (
        customers.join(nat, customers["c_nationkey"] == nat["n_nationkey"], "left")
        .join(reg, F.col("n_regionkey") == reg["r_regionkey"], "left")
    )
    return joined.select(
        "c_custkey", "c_name", "c_address", "c_nationkey",
        F.col("n_name").alias("c_nation_name"), F.col("n_regionkey").alias("c_regionkey"),
        F.col("r_name").alias("c_region_name"),
        "c_phone", "c_acctbal", "c_mktsegment", "c_comment",
        _ts(run_ts).alias("load_timestamp"),
        *extra,
    )


def refresh_customer_silver(cust_accounts: DataFrame, geo_nation: DataFrame, geo_region: DataFrame, run_ts,
                            target: DataFrame | None = None) -> DataFrame:
    source = customer_silver(current_customers(cust_accounts, schemas.CUSTOMER_NAMES), geo_nation, geo_region, run_ts)
    if target is None:
        target = empty_like(source)
    return upsert(target, source, schemas.CUSTOMER_KEY)


# ---------------------------------------------------------------- lines

def line_prices(ext, disc, tax):
    """Net and final price, each computed exactly in decimal and rounded
    once to cents (half away from zero)."""
    e, d, t = F.col(ext), F.col(disc), F.col(tax)
    net = F.round(e * (F.lit(1) - d), 2).cast("decimal(12,2)")
    final = F.round(e * (F.lit(1) - d) * (F.lit(1) + t), 2).cast("decimal(12,2)")
    return net, final


def lineitem_silver(lines: DataFrame, part_catalog: DataFrame, supplier_accounts: DataFrame, run_ts,
                    extra=()) -> DataFrame:
    """Lines with part name and type, supplier name, net and final price and
    ship delay (receipt minus commit, in days).

    Part and supplier tables grow with the data, so they are not forced to
    broadcast; the adaptive planner broadcasts them while small and splits
    skewed partitions (the large distributor's lines) when they are not.
    """
    parts = distinct_parts(part_catalog, ["p_name", "p_type"])
    sups = distinct_suppliers(supplier_accounts, ["s_name"])
    joined = (
        lines.join(parts, lines["l_partkey"] == parts["p_partkey"], "left")
        .join(sups, F.col("l_suppkey") == sups["s_suppkey"], "left")
    )
    net, final = line_prices("l_extendedprice", "l_discount", "l_tax")
    return joined.select(
        "l_orderkey", "l_linenumber", "l_partkey",
        F.col("p_name").alias("l_part_name"), F.col("p_type").alias("l_part_type"),
        "l_suppkey", F.col("s_name").alias("l_supplier_name"),
        "l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_linestatus",
        "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment",
        net.alias("l_net_price"), final.alias("l_final_price"),
        F.datediff("l_receiptdate", "l_commitdate").cast("bigint").alias("l_ship_delay_days"),
        _ts(run_ts).alias("load_timestamp"),
        *extra,
    )


def refresh_lineitem_silver(order_line: DataFrame, part_catalog: DataFrame, supplier_accounts: DataFrame, run_ts,
                            target: DataFrame | None = None, current=current_lines) -> DataFrame:
    source = lineitem_silver(current(order_line, schemas.LINE_NAMES), part_catalog, supplier_accounts, run_ts)
    if target is None:
        target = empty_like(source)
    return upsert(target, source, schemas.LINE_KEY)


# ---------------------------------------------------------------- reference SQL (DuckDB)
RUN_TS_SQL = ts_sql(RUN_TS)

# Orders silver from the current orders, upserted into an empty table.
ORDERS_SILVER_SQL = f"""
SELECT o_orderkey, o_custkey, o_orderstatus,
  CASE o_orderstatus WHEN 'F' THEN 'Final' WHEN 'O' THEN 'Ordered' WHEN 'P' THEN 'Pending' ELSE 'Unknown' END
    AS o_orderstatus_desc,
  o_totalprice, o_orderdate, year(o_orderdate) AS o_order_year, month(o_orderdate) AS o_order_month,
  quarter(o_orderdate) AS o_order_quarter, o_orderpriority,
  CASE WHEN o_orderpriority = '1-URGENT' THEN 1 WHEN o_orderpriority = '2-HIGH' THEN 2
       WHEN o_orderpriority = '3-MEDIUM' THEN 3 WHEN o_orderpriority LIKE '4-NOT%SPECIFIED' THEN 4
       WHEN o_orderpriority = '5-LOW' THEN 5 ELSE 0 END AS o_priority_rank,
  o_clerk, TRY_CAST(replace(o_clerk, 'Clerk#', '') AS INTEGER) AS o_clerk_id,
  o_shippriority, o_comment, source_file,
  {RUN_TS_SQL} AS first_loaded_at, {RUN_TS_SQL} AS last_updated_at
FROM {CURRENT_ORDERS_SQL}
"""

# Customer silver: current customers with nation and region names.
CUSTOMER_SILVER_SQL = f"""
SELECT c.c_custkey, c.c_name, c.c_address, c.c_nationkey, n.n_name AS c_nation_name,
  n.n_regionkey AS c_regionkey, r.r_name AS c_region_name, c.c_phone, c.c_acctbal, c.c_mktsegment,
  c.c_comment, {RUN_TS_SQL} AS load_timestamp
FROM {CURRENT_CUSTOMERS_SQL} c
LEFT JOIN geo_nation n ON c.c_nationkey = n.n_nationkey
LEFT JOIN geo_region r ON n.n_regionkey = r.r_regionkey
"""

# Line silver: current lines with part and supplier names, prices, delay.
LINEITEM_SILVER_SQL = f"""
SELECT l.l_orderkey, l.l_linenumber, l.l_partkey, p.p_name AS l_part_name, p.p_type AS l_part_type,
  l.l_suppkey, s.s_name AS l_supplier_name, l.l_quantity, l.l_extendedprice, l.l_discount, l.l_tax,
  l.l_returnflag, l.l_linestatus, l.l_shipdate, l.l_commitdate, l.l_receiptdate, l.l_shipinstruct,
  l.l_shipmode, l.l_comment,
  CAST(round(l.l_extendedprice * (1 - l.l_discount), 2) AS DECIMAL(12,2)) AS l_net_price,
  CAST(round(l.l_extendedprice * (1 - l.l_discount) * (1 + l.l_tax), 2) AS DECIMAL(12,2)) AS l_final_price,
  datediff('day', l.l_commitdate, l.l_receiptdate) AS l_ship_delay_days,
  {RUN_TS_SQL} AS load_timestamp
FROM {CURRENT_LINES_SQL} l
LEFT JOIN (SELECT DISTINCT p_partkey, p_name, p_type FROM part_catalog) p ON l.l_partkey = p.p_partkey
LEFT JOIN (SELECT DISTINCT s_suppkey, s_name FROM supplier_accounts) s ON l.l_suppkey = s.s_suppkey
"""

# The current orders, all eleven raw columns.
LATEST_ORDER_VERSIONS_SQL = f"SELECT * FROM {CURRENT_ORDERS_SQL}"
