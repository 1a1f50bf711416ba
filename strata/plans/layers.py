"""Full refresh of every layer: three silver tables, then two gold tables.

Each table is read at its current version, upserted and written as a new
version, so a rerun with the same inputs changes only audit timestamps.
Gold starts only after all silver writes are done, and reads silver back
from what was written, which also cuts the lineage between the layers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.merge import upsert
from strata.plans import gold, silver
from strata.plans.current import CURRENT_CUSTOMERS_SQL, CURRENT_LINES_SQL, CURRENT_ORDERS_SQL, current_lines_in_place
from strata.sources.tables import RawTables
from strata.sources.warehouse import Warehouse, run_together

SILVER_TABLES = ["orders_silver", "customer_silver", "lineitem_silver"]
GOLD_TABLES = ["customer_ltv", "daily_sales_summary"]


def refresh_silver(raw: RawTables, wh: Warehouse, run_ts, tables=SILVER_TABLES) -> dict[str, DataFrame]:
    """Upsert the current raw versions into each silver table and write the
    results.  The three tables do not depend on each other, so their jobs
    are submitted together and share the cluster."""
    builders = {
        "orders_silver": lambda: silver.refresh_orders_silver(
            raw.order_header, run_ts, wh.read("silver", "orders_silver")),
        "customer_silver": lambda: silver.refresh_customer_silver(
            raw.cust_accounts, raw.geo_nation, raw.geo_region, run_ts, wh.read("silver", "customer_silver")),
        "lineitem_silver": lambda: silver.refresh_lineitem_silver(
            raw.order_line, raw.part_catalog, raw.supplier_accounts, run_ts, wh.read("silver", "lineitem_silver"),
            current_lines_in_place),
    }
    chosen = [name for name in SILVER_TABLES if name in tables]
    return _write_together(wh, "silver", {name: builders[name] for name in chosen})


def _write_together(wh: Warehouse, layer: str, builders) -> dict[str, DataFrame]:
    """Build and write independent tables of one layer together."""
    return run_together({name: (lambda n=name, b=build: wh.write(b(), layer, n)) for name, build in builders.items()})


def refresh_gold(wh: Warehouse, as_of: dt.date, run_ts, tables=GOLD_TABLES) -> dict[str, DataFrame]:
    """Upsert the gold tables from the written silver tables; the two are
    independent and written together."""
    orders = wh.read("silver", "orders_silver")
    customers = wh.read("silver", "customer_silver") if "customer_ltv" in tables else None

    def ltv():
        fresh = gold.customer_ltv(customers, orders, as_of, run_ts)
        target = wh.read("gold", "customer_ltv")
        return fresh if target is None else upsert(target, fresh, ["c_custkey"])

    def daily():
        fresh = gold.daily_sales(orders, run_ts)
        target = wh.read("gold", "daily_sales_summary")
        return fresh if target is None else upsert(target, fresh, ["summary_date"], null_safe=True)

    builders = {"customer_ltv": ltv, "daily_sales_summary": daily}
    return _write_together(wh, "gold", {name: builders[name] for name in GOLD_TABLES if name in tables})


def full_layer_refresh(spark: SparkSession, raw_base: str, warehouse_root: str, as_of: dt.date, run_ts) -> DataFrame:
    """Refresh all five tables and return ``table_name`` and ``row_count``
    of each after the run."""
    raw = RawTables(spark, raw_base)
    wh = Warehouse(spark, warehouse_root)
    written = refresh_silver(raw, wh, run_ts)
    written.update(refresh_gold(wh, as_of, run_ts))
    return table_row_counts(written)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Row counts after a full refresh into empty tables: one row per current
# order, customer and line, per current customer again in gold, and per
# distinct order date (NULL included) in the daily summary.
FULL_LAYER_REFRESH_SQL = f"""
SELECT 'orders_silver' AS table_name, count(*) AS row_count FROM {CURRENT_ORDERS_SQL}
UNION ALL SELECT 'customer_silver', count(*) FROM {CURRENT_CUSTOMERS_SQL}
UNION ALL SELECT 'lineitem_silver', count(*) FROM {CURRENT_LINES_SQL}
UNION ALL SELECT 'customer_ltv', count(*) FROM {CURRENT_CUSTOMERS_SQL}
UNION ALL SELECT 'daily_sales_summary', count(DISTINCT coalesce(CAST(o_orderdate AS VARCHAR), 'none'))
  FROM {CURRENT_ORDERS_SQL}
"""
