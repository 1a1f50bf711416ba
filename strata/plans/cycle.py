"""The scheduled refresh cycle: apply what landed since the last cycle to the
silver tables, then to gold.

The warehouse keeps a high-water mark for each raw table: up to when its
landed rows are in silver, and which silver version gold was last made from.
A cycle reads only rows that landed after the mark.  Its marks are written
last, so a cycle that failed halfway is made up by the next one: rows applied
twice change nothing, and gold compares with the silver version that it knows.

Bronze for a cycle is the raw export rows plus the records of accepted landed
files; both carry ``source_file`` and ``landed_at``, so current versions are
chosen the same way for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.merge import upsert
from strata.operators.versions import latest_versions
from strata.plans import gold, incremental, silver
from strata.sources import landing as L
from strata.sources.tables import RawTables
from strata.sources.warehouse import Warehouse, run_together

EXPORTS = {
    "orders": ("order_header", schemas.ORDER_KEY, schemas.ORDER_NAMES),
    "customer": ("cust_accounts", schemas.CUSTOMER_KEY, schemas.CUSTOMER_NAMES),
    "lineitem": ("order_line", schemas.LINE_KEY, schemas.LINE_NAMES),
}
SILVER_OF = {"orders": "orders_silver", "customer": "customer_silver", "lineitem": "lineitem_silver"}
MARKS = "table_name string, landed_until timestamp_ntz, silver_version long, as_of date"


def bronze_between(raw: RawTables, kind: str, after, until) -> DataFrame:
    """Export rows and accepted landed records of one table with a key, landed
    after ``after`` (None: from the first on) and at or before ``until``.

    The landing time limits the files before they are parsed.  Of several
    records with one key in a file the last counts."""
    table, keys, names = EXPORTS[kind]
    landed_at = F.col("landed_at")
    due = landed_at <= F.lit(until).cast("timestamp_ntz")
    if after is not None:
        due = due & (landed_at > F.lit(after).cast("timestamp_ntz"))
    columns = [*names, "source_file", "landed_at"]
    records = L.load_files(raw.landing_files.filter(due), kind)
    landed = latest_versions(records, [*keys, "source_file"], order=("landed_at", "record_no"), columns=columns)
    filled = F.lit(True)
    for key in keys:
        filled = filled & F.col(key).isNotNull()
    return raw.table(table).select(*columns).filter(due & filled).unionByName(landed)


def _refresh_silver(raw: RawTables, kind: str, bronze: DataFrame, target: DataFrame | None, until) -> DataFrame:
    if kind == "orders":
        return silver.refresh_orders_silver(bronze, until, target)
    if kind == "customer":
        return silver.refresh_customer_silver(bronze, raw.geo_nation, raw.geo_region, until, target)
    return silver.refresh_lineitem_silver(bronze, raw.part_catalog, raw.supplier_accounts, until, target)


def _refresh_gold(wh: Warehouse, bronze: dict[str, DataFrame], marks: dict, as_of, until) -> None:
    """Recompute what changed orders and customers touch: the customers and
    days that orders left or entered.  All of lifetime value is computed anew
    when ``as_of`` moves on, as it counts from that date."""
    orders, customers = wh.read("silver", "orders_silver"), wh.read("silver", "customer_silver")
    ltv, daily = wh.read("gold", "customer_ltv"), wh.read("gold", "daily_sales_summary")
    known = marks.get("orders")
    before = known and wh.read("silver", "orders_silver", below=known["silver_version"] + 1)
    if before is not None:
        landed = latest_versions(bronze["orders"], schemas.ORDER_KEY, columns=["o_orderkey", "o_custkey", "o_orderdate"])
        changed = incremental.changed_orders(before, landed)

    def new_ltv() -> DataFrame:
        if ltv is not None and before is not None and known["as_of"] == as_of:
            touched = incremental.touched_customers(changed, bronze["customer"])
            return incremental.refresh_ltv(ltv, customers, orders, touched, as_of, until)
        fresh = gold.customer_ltv(customers, orders, as_of, until)
        return fresh if ltv is None else upsert(ltv, fresh, ["c_custkey"])

    def new_daily() -> DataFrame:
        if daily is None or before is None:
            fresh = gold.daily_sales(orders, until)
            return fresh if daily is None else upsert(daily, fresh, ["summary_date"], null_safe=True)
        days = incremental.touched_days(changed)
        kept = orders.join(days, orders["o_orderdate"].eqNullSafe(days["summary_date"]), "left_semi")
        return upsert(daily, gold.daily_sales(kept, until), ["summary_date"], null_safe=True)

    run_together({
        "customer_ltv": lambda: wh.write(new_ltv(), "gold", "customer_ltv"),
        "daily_sales_summary": lambda: wh.write(new_daily(), "gold", "daily_sales_summary"),
    })


def refresh_cycle(raw: RawTables, wh: Warehouse, since, until, as_of) -> DataFrame:
    """Run one cycle up to ``until`` and return ``table_name``, ``refreshed``
    and ``row_count`` of the five tables.

    It starts from the stored marks; ``since`` serves for silver tables that
    another job has filled and that have none.  A missing table is built from
    all rows.  A silver table for which nothing landed stays as it is."""
    stored = wh.read("control", "landed_marks")
    marks = {r["table_name"]: r.asDict() for r in stored.collect()} if stored is not None else {}
    bronze, refreshed, tasks = {}, {}, {}
    for kind, name in SILVER_OF.items():
        target = wh.read("silver", name)
        after = None if target is None else marks[kind]["landed_until"] if kind in marks else since
        bronze[kind] = bronze_between(raw, kind, after, until)
        refreshed[name] = target is None or not bronze[kind].isEmpty()
        if refreshed[name]:
            tasks[name] = lambda k=kind, n=name, t=target: wh.write(_refresh_silver(raw, k, bronze[k], t, until), "silver", n)
    run_together(tasks)
    _refresh_gold(wh, bronze, marks, as_of, until)
    refreshed["customer_ltv"] = refreshed["daily_sales_summary"] = True
    # a cycle for an earlier time doesn't move a mark back
    reached = [(k, max(until, marks[k]["landed_until"]) if k in marks else until, wh.latest_version("silver", n), as_of) for k, n in SILVER_OF.items()]
    wh.write(raw.spark.createDataFrame(reached, MARKS).coalesce(1), "control", "landed_marks")

    parts = [
        wh.read("silver" if name in SILVER_OF.values() else "gold", name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit(done).alias("refreshed"), "row_count")
        for name, done in refreshed.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
