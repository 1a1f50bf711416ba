"""Job catalog: every warehouse job as a function of a Spark session and the
folder holding the raw tables.

Each function reads the raw tables it needs from ``base`` (lazily), runs
its job and returns the result DataFrame.  Jobs that write tables take an
output folder; when none is given they write under the session's
checkpoint folder (``spark.checkpoint.dir``), which a cluster points at
shared storage.  Defaults of the date parameters are those the reports are
usually run with; pass others as keyword arguments.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.defaults import AS_OF, CHANGES_FROM, CHANGES_TO, CHURN_DATE, LATER_TS, MASTER_TS, PLAN_DATE, RUN_TS
from strata.operators.changes import pending_changes, table_changes
from strata.operators.merge import upsert_counts
from strata.plans import analytics as A
from strata.plans import behaviour as B
from strata.plans import enrich as E
from strata.plans import gold as G
from strata.plans import churn, gate, layers, masking, profiling as P, purchasing, quality as Q, reports as R, revenue, stored
from strata.plans import silver as S
from strata.plans.current import current_customers, current_lines, current_orders
from strata.plans.cycle import refresh_cycle
from strata.plans.master import refresh_master_data
from strata.session import checkpoint_root, tune
from strata.sources import landing as L
from strata.sources.quarantine import log_rejected_files
from strata.sources.tables import RawTables
from strata.sources.warehouse import Warehouse, run_together, save_table
from strata.streaming import exports, landed
from strata.streaming.runner import table_stream


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder.

    When the session names no checkpoint folder, one is set below the
    session's warehouse folder, which is shared storage on a cluster."""
    root = checkpoint_root(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_root(spark) or root
    return f"{root.rstrip('/')}/strata/{job}-{uuid.uuid4().hex}"


def _raw(spark: SparkSession, base: str) -> RawTables:
    raw = RawTables(spark, base)
    tune(spark, raw.size())
    return raw


# ---------------------------------------------------------------- silver / gold

def latest_order_versions(spark, base):
    return current_orders(_raw(spark, base).order_header)


def orders_silver(spark, base, run_ts=RUN_TS):
    """Orders silver as a plan (current orders, derived columns), unwritten."""
    return S.refresh_orders_silver(_raw(spark, base).order_header, run_ts)


def customer_silver(spark, base, run_ts=RUN_TS):
    raw = _raw(spark, base)
    return S.refresh_customer_silver(raw.cust_accounts, raw.geo_nation, raw.geo_region, run_ts)


def lineitem_silver(spark, base, run_ts=RUN_TS):
    raw = _raw(spark, base)
    return S.refresh_lineitem_silver(raw.order_line, raw.part_catalog, raw.supplier_accounts, run_ts)


def daily_sales(spark, base, run_ts=RUN_TS):
    """The daily summary as a plan over orders silver, unwritten."""
    return G.daily_sales(orders_silver(spark, base, run_ts), run_ts)


def customer_ltv(spark, base, as_of=AS_OF, run_ts=RUN_TS):
    return G.customer_ltv(customer_silver(spark, base, run_ts), orders_silver(spark, base, run_ts), as_of, run_ts)


def _refresh(spark, base, run_ts, silver_tables, gold_tables=(), as_of=AS_OF, warehouse_root=None):
    wh = Warehouse(spark, warehouse_root or work_dir(spark, "warehouse"))
    written = layers.refresh_silver(_raw(spark, base), wh, run_ts, silver_tables)
    if gold_tables:
        written.update(layers.refresh_gold(wh, as_of, run_ts, gold_tables))
    return written


def orders_silver_refresh(spark, base, run_ts=RUN_TS, warehouse_root=None):
    """Upsert the current orders into the orders silver table of the
    warehouse at ``warehouse_root`` and return the table as written."""
    return _refresh(spark, base, run_ts, ["orders_silver"], warehouse_root=warehouse_root)["orders_silver"]


def customer_silver_refresh(spark, base, run_ts=RUN_TS, warehouse_root=None):
    return _refresh(spark, base, run_ts, ["customer_silver"], warehouse_root=warehouse_root)["customer_silver"]


def lineitem_silver_refresh(spark, base, run_ts=RUN_TS, warehouse_root=None):
    return _refresh(spark, base, run_ts, ["lineitem_silver"], warehouse_root=warehouse_root)["lineitem_silver"]


def customer_ltv_gold(spark, base, as_of=AS_OF, run_ts=RUN_TS, warehouse_root=None):
    """Refresh orders and customer silver, then upsert lifetime value into
    the customer_ltv gold table, and return the gold table as written."""
    return _refresh(spark, base, run_ts, ["orders_silver", "customer_silver"], ["customer_ltv"], as_of,
                    warehouse_root)["customer_ltv"]


def daily_sales_gold(spark, base, run_ts=RUN_TS, warehouse_root=None):
    """Refresh orders silver, then upsert the daily summary into the
    daily_sales_summary gold table, and return it as written."""
    return _refresh(spark, base, run_ts, ["orders_silver"], ["daily_sales_summary"],
                    warehouse_root=warehouse_root)["daily_sales_summary"]


def full_layer_refresh(spark, base, as_of=AS_OF, run_ts=RUN_TS, warehouse_root=None):
    root = warehouse_root or work_dir(spark, "warehouse")
    return layers.full_layer_refresh(spark, base, root, as_of, run_ts)


def revenue_reconciliation(spark, base, as_of=AS_OF, run_ts=RUN_TS):
    """Order revenue of silver against both gold tables: daily revenue must
    equal silver revenue, and customer revenue plus the revenue of orders
    naming no current customer must equal it too."""
    raw = _raw(spark, base)
    orders = S.refresh_orders_silver(raw.order_header, run_ts)
    customers = S.refresh_customer_silver(raw.cust_accounts, raw.geo_nation, raw.geo_region, run_ts)
    daily = G.daily_sales(orders, run_ts)
    ltv = G.customer_ltv(customers, orders, as_of, run_ts)
    money = "decimal(22,2)"
    zero = F.lit(0).cast(money)
    silver_rev = orders.agg(F.coalesce(F.sum("o_totalprice"), zero).cast(money).alias("v")).select("v").scalar()
    daily_rev = daily.agg(F.coalesce(F.sum("total_revenue"), zero).cast(money).alias("v")).select("v").scalar()
    ltv_rev = ltv.agg(F.coalesce(F.sum("total_spent"), zero).cast(money).alias("v")).select("v").scalar()
    unmatched = (
        orders.join(customers.select("c_custkey"), orders["o_custkey"] == F.col("c_custkey"), "left_anti")
        .agg(F.coalesce(F.sum("o_totalprice"), zero).cast(money).alias("v")).select("v").scalar()
    )
    one = spark.range(1).select(
        silver_rev.alias("silver_revenue"), daily_rev.alias("daily_gold_revenue"),
        ltv_rev.alias("ltv_gold_revenue"), unmatched.alias("unmatched_revenue"))
    return one.withColumn("is_balanced", (F.col("daily_gold_revenue") == F.col("silver_revenue"))
                          & ((F.col("ltv_gold_revenue") + F.col("unmatched_revenue")) == F.col("silver_revenue")))


def approx_daily_distinct_customers(spark, base, rsd: float = 0.01):
    """Daily order counts with a HyperLogLog estimate of distinct customers:
    a fixed-size sketch per day and task instead of shuffling every
    (day, customer) pair as an exact distinct count must."""
    orders = current_orders(_raw(spark, base).order_header, ["o_orderkey", "o_custkey", "o_orderdate"])
    return orders.groupBy(F.col("o_orderdate").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.approx_count_distinct("o_custkey", rsd).cast("bigint").alias("approx_customers"),
    )


# ---------------------------------------------------------------- loads

def load_order_files(spark, base, out=None):
    """Typed bronze orders from the landed orders files, written with their
    quarantine list under ``out``."""
    return L.load_to_bronze(_raw(spark, base).landing_files, "orders", out or work_dir(spark, "load_orders"))


def load_line_files(spark, base, out=None):
    return L.load_to_bronze(_raw(spark, base).landing_files, "lineitem", out or work_dir(spark, "load_lines"))


def load_customer_files(spark, base, out=None):
    return L.load_to_bronze(_raw(spark, base).landing_files, "customer", out or work_dir(spark, "load_customers"))


def load_reference_files(spark, base, out=None):
    """Typed bronze rows of the landed region, nation, supplier, part and
    offer files, written with their quarantine lists under ``out``.  Returns
    all records with their fields as texts."""
    files = _raw(spark, base).intake_files
    return L.as_texts(L.load_reference_tables(files, out or work_dir(spark, "load_reference")))


def master_data_refresh(spark, base, silver_ts=LATER_TS, run_ts=MASTER_TS, warehouse_root=None):
    """Apply the landed reference files to the reference tables and correct
    the names they change in silver; returns line silver.  A warehouse
    without silver gets it first, built at ``silver_ts``."""
    raw = _raw(spark, base)
    root = warehouse_root or work_dir(spark, "warehouse")
    wh = Warehouse(spark, root)
    missing = [name for name in ("customer_silver", "lineitem_silver") if wh.latest_version("silver", name) is None]
    layers.refresh_silver(raw, wh, silver_ts, missing)
    return refresh_master_data(raw, raw.intake_files, wh, f"{root}/landed", run_ts)["lineitem_silver"]


def rejected_landing_files(spark, base, out=None):
    """The quarantine list of every landed file a load rejects, written
    under ``out``."""
    return save_table(L.rejected_files(_raw(spark, base).landing_files), out or work_dir(spark, "quarantine"))


def landing_file_inventory(spark, base):
    return L.file_inventory(_raw(spark, base).landing_files)


def load_reconciliation(spark, base):
    return L.load_reconciliation(_raw(spark, base).landing_files)


def orders_silver_upsert_from_files(spark, base, run_ts0=RUN_TS, run_ts1=LATER_TS, warehouse_root=None):
    """Merge the records of the landed orders files into orders silver (as
    built at ``run_ts0``) at ``run_ts1``, write the merged table as a new
    version and return it."""
    raw = _raw(spark, base)
    wh = Warehouse(spark, warehouse_root or work_dir(spark, "warehouse"))
    target = wh.read("silver", "orders_silver") or wh.write(
        S.refresh_orders_silver(raw.order_header, run_ts0), "silver", "orders_silver")
    merged = S.upsert_loaded_orders(target, L.load_files(raw.landing_files, "orders"), run_ts1)
    return wh.write(merged, "silver", "orders_silver")


def upsert_row_counts(spark, base, run_ts0=RUN_TS, run_ts1=LATER_TS):
    raw = _raw(spark, base)
    target = S.refresh_orders_silver(raw.order_header, run_ts0)
    return upsert_counts(S.upsert_loaded_orders(target, L.load_files(raw.landing_files, "orders"), run_ts1, marked=True))


# ---------------------------------------------------------------- profiling

def bronze_row_counts(spark, base):
    raw = _raw(spark, base)
    return P.row_counts({name: raw.table(name) for name in schemas.RAW_TABLES})


def customers_by_country(spark, base):
    raw = _raw(spark, base)
    return P.customers_by_country(raw.cust_accounts, raw.geo_nation, raw.geo_region)


def customers_by_segment(spark, base):
    return P.customers_by_segment(_raw(spark, base).cust_accounts)


def orders_by_status(spark, base):
    return P.orders_by_status(_raw(spark, base).order_header)


def orders_by_quarter(spark, base):
    return P.orders_by_quarter(_raw(spark, base).order_header)


def top_products_by_quantity(spark, base, n=10):
    raw = _raw(spark, base)
    return P.top_products_by_quantity(raw.order_line, raw.part_catalog, n)


def top_suppliers_by_revenue(spark, base, n=10):
    raw = _raw(spark, base)
    return P.top_suppliers_by_revenue(raw.order_line, raw.supplier_accounts, raw.geo_nation, raw.part_supply, n)


def top_recent_customers(spark, base, as_of=AS_OF, n=100):
    raw = _raw(spark, base)
    return P.top_recent_customers(raw.order_header, raw.cust_accounts, raw.geo_nation, as_of, n)


def top_recent_product_suppliers(spark, base, as_of=AS_OF, n=50):
    raw = _raw(spark, base)
    return P.top_recent_product_suppliers(raw.order_header, raw.order_line, raw.part_catalog,
                                          raw.supplier_accounts, raw.geo_nation, as_of, n)


def order_status_distribution(spark, base):
    return P.order_status_distribution(_raw(spark, base).order_header)


def segment_distribution(spark, base):
    return P.segment_distribution(_raw(spark, base).cust_accounts)


def priority_distribution(spark, base):
    return P.priority_distribution(_raw(spark, base).order_header)


def latest_daily_sales(spark, base, run_ts=RUN_TS, n=10):
    return P.latest_daily_sales(daily_sales(spark, base, run_ts), n)


def table_sizes(spark, base, as_of=AS_OF, run_ts=RUN_TS, warehouse_root=None):
    raw = _raw(spark, base)
    root = warehouse_root or work_dir(spark, "warehouse")
    layers.full_layer_refresh(spark, base, root, as_of, run_ts).collect()
    wh = Warehouse(spark, root)
    tables = {("bronze", name): raw.table(name) for name in schemas.RAW_TABLES}
    for name in layers.SILVER_TABLES:
        tables[("silver", name)] = wh.read("silver", name)
    for name in layers.GOLD_TABLES:
        tables[("gold", name)] = wh.read("gold", name)
    return P.table_sizes(tables)


# ---------------------------------------------------------------- quality

def null_counts(spark, base):
    raw = _raw(spark, base)
    return Q.null_counts({t: (raw.table(t), cols) for t, cols in Q.NULL_CHECKED.items()})


def duplicate_order_keys(spark, base):
    return Q.duplicate_keys(_raw(spark, base).order_header, ["o_orderkey"])


def duplicate_customer_keys(spark, base):
    return Q.duplicate_keys(_raw(spark, base).cust_accounts, ["c_custkey"])


def duplicate_line_keys(spark, base):
    return Q.duplicate_keys(_raw(spark, base).order_line, ["l_orderkey", "l_linenumber"])


def orphan_counts(spark, base):
    raw = _raw(spark, base)
    return Q.orphan_counts(raw.order_header, raw.cust_accounts, raw.order_line, raw.part_catalog, raw.geo_nation)


def range_violations(spark, base):
    raw = _raw(spark, base)
    return Q.range_violations(raw.order_header, raw.order_line)


def ship_before_order(spark, base):
    raw = _raw(spark, base)
    return Q.ship_before_order(raw.order_line, raw.order_header)


def data_quality_report(spark, base):
    raw = _raw(spark, base)
    return Q.data_quality_report(raw.order_header, raw.cust_accounts, raw.order_line, raw.part_catalog, raw.geo_nation)


def text_length_violations(spark, base):
    raw = _raw(spark, base)
    return Q.text_length_violations({t: raw.table(t) for t in schemas.TEXT_WIDTHS})


# ---------------------------------------------------------------- masking, reports

def customer_sensitive(spark, base, out=None):
    raw = _raw(spark, base)
    df = masking.customer_sensitive(raw.cust_accounts, raw.geo_nation, raw.geo_region)
    return save_table(df, out or work_dir(spark, "customer_sensitive"))


def role_masked_customers(spark, base, role="analyst"):
    raw = _raw(spark, base)
    return masking.role_masked_customers(masking.customer_sensitive(raw.cust_accounts, raw.geo_nation, raw.geo_region), role)


def customer_public_view(spark, base):
    raw = _raw(spark, base)
    return R.customer_public(masking.customer_sensitive(raw.cust_accounts, raw.geo_nation, raw.geo_region))


def customer_summary_view(spark, base, as_of=AS_OF, run_ts=RUN_TS):
    return R.customer_summary(customer_ltv(spark, base, as_of, run_ts))


def daily_sales_report_view(spark, base, run_ts=RUN_TS):
    return R.daily_sales_report(daily_sales(spark, base, run_ts))


def shared_report_export(spark, base, export_root=None, run_ts=RUN_TS):
    raw = _raw(spark, base)
    public = R.customer_public(masking.customer_sensitive(raw.cust_accounts, raw.geo_nation, raw.geo_region))
    daily = R.daily_sales_report(daily_sales(spark, base, run_ts))
    root = export_root or work_dir(spark, "exports")
    return R.export_shared({"customer_public": public, "daily_sales_summary": daily}, root)


# ---------------------------------------------------------------- enrichment

def phone_validation(spark, base):
    return E.phone_validation(current_customers(_raw(spark, base).cust_accounts, ["c_custkey", "c_phone"]))


def phone_normalization(spark, base):
    return E.phone_normalization(current_customers(_raw(spark, base).cust_accounts, ["c_custkey", "c_phone"]))


def email_validation(spark, base):
    raw = _raw(spark, base)
    return E.email_validation(masking.customer_sensitive(raw.cust_accounts, raw.geo_nation, raw.geo_region))


def formatted_daily_revenue(spark, base, run_ts=RUN_TS):
    return E.formatted_daily_revenue(daily_sales(spark, base, run_ts))


def order_year_quarters(spark, base, run_ts=RUN_TS):
    return E.order_year_quarters(orders_silver(spark, base, run_ts))


def line_discount_percent(spark, base):
    return E.line_discount_percent(
        current_lines(_raw(spark, base).order_line, [*schemas.LINE_KEY, "l_extendedprice", "l_discount"]))


def order_comment_sentiment(spark, base, run_ts=RUN_TS):
    return E.order_comment_sentiment(orders_silver(spark, base, run_ts))


def balance_projection(spark, base, rate=0.05, years=10, compounds=12):
    cust = current_customers(_raw(spark, base).cust_accounts, ["c_custkey", "c_acctbal"])
    return E.balance_projection(cust, rate, years, compounds)


def shipment_delay_by_mode(spark, base, run_ts=RUN_TS):
    return E.shipment_delay_by_mode(lineitem_silver(spark, base, run_ts))


def shipment_distances(spark, base):
    raw = _raw(spark, base)
    return E.shipment_distances(current_lines(raw.order_line, [*schemas.LINE_KEY, "l_suppkey"]), raw.supplier_accounts,
                                raw.order_header, raw.cust_accounts, raw.geo_nation)


# ---------------------------------------------------------------- analytics

def rfm_metrics(spark, base, as_of=AS_OF):
    raw = _raw(spark, base)
    return A.rfm_metrics(current_customers(raw.cust_accounts), current_orders(raw.order_header), as_of)


def rfm_scores(spark, base, as_of=AS_OF):
    return A.rfm_scores(rfm_metrics(spark, base, as_of)).select("c_custkey", "r_score", "f_score", "m_score", "rfm_score")


def rfm_quantile_scores(spark, base, as_of=AS_OF):
    return A.rfm_quantile_scores(rfm_metrics(spark, base, as_of))


def rfm_segmentation(spark, base, as_of=AS_OF, out=None):
    raw = _raw(spark, base)
    df = A.rfm_segmentation(current_customers(raw.cust_accounts), current_orders(raw.order_header), as_of)
    return save_table(df, out or work_dir(spark, "customer_rfm_scores"))


def rfm_segment_counts(spark, base, as_of=AS_OF):
    raw = _raw(spark, base)
    return A.rfm_segment_counts(A.rfm_segmentation(current_customers(raw.cust_accounts), current_orders(raw.order_header), as_of))


def monthly_sales_trend(spark, base, out=None):
    df = A.monthly_sales_trend(current_orders(_raw(spark, base).order_header))
    return save_table(df, out or work_dir(spark, "monthly_sales_trend"))


def product_performance(spark, base, run_ts=RUN_TS, n=100, out=None):
    raw = _raw(spark, base)
    df = A.product_performance(lineitem_silver(spark, base, run_ts), current_orders(raw.order_header), n)
    return save_table(df, out or work_dir(spark, "top_products_performance"))


def customer_retention(spark, base, out=None):
    df = A.customer_retention(current_orders(_raw(spark, base).order_header))
    return save_table(df, out or work_dir(spark, "customer_retention"))


def retention_metrics(spark, base):
    return A.retention_metrics(A.customer_retention(current_orders(_raw(spark, base).order_header)))


def order_count_distribution(spark, base):
    return A.order_count_distribution(A.customer_retention(current_orders(_raw(spark, base).order_header)))


def analytics_batch_run(spark, base, as_of=AS_OF, run_ts=RUN_TS, out_root=None):
    """Run the four customer and sales analyses, replacing their saved
    tables, and report the rows each saved table holds.  The analyses are
    independent, so their jobs are submitted together."""
    root = (out_root or work_dir(spark, "analytics")).rstrip("/")
    raw = _raw(spark, base)
    saved = run_together({
        "customer_rfm_scores": lambda: save_table(
            A.rfm_segmentation(current_customers(raw.cust_accounts), current_orders(raw.order_header), as_of), f"{root}/customer_rfm_scores"),
        "monthly_sales_trend": lambda: save_table(A.monthly_sales_trend(current_orders(raw.order_header)), f"{root}/monthly_sales_trend"),
        "top_products_performance": lambda: save_table(
            A.product_performance(lineitem_silver(spark, base, run_ts), current_orders(raw.order_header)),
            f"{root}/top_products_performance"),
        "customer_retention": lambda: save_table(A.customer_retention(current_orders(raw.order_header)), f"{root}/customer_retention"),
    })
    return layers.table_row_counts(saved)


def stored_layer_reports(spark, warehouse_root, as_of=AS_OF, out=None):
    """Save the reports over the silver and gold tables that are stored at
    ``warehouse_root``; no raw export is read."""
    tune(spark)
    return stored.save_reports(Warehouse(spark, warehouse_root), as_of, out or work_dir(spark, "reports"))


def gold_drift_audit(spark, warehouse_root, as_of=AS_OF):
    """Stored gold rows that differ from what stored silver yields."""
    tune(spark)
    return stored.gold_drift(Warehouse(spark, warehouse_root), as_of)


def stored_versions(spark, warehouse_root):
    """Every stored version of the silver and gold tables, with its size."""
    tune(spark)
    return stored.table_versions(Warehouse(spark, warehouse_root))


def purchase_plan(spark, base, as_of=PLAN_DATE, out=None):
    """Save and return what to buy from whom for another year of the same sales."""
    raw = _raw(spark, base)
    plan = purchasing.purchase_plan(raw.order_line, raw.order_header, raw.part_supply, as_of)
    return save_table(plan, out or work_dir(spark, "purchase_plan"))


def customer_churn_risk(spark, base, as_of=CHURN_DATE, out=None):
    """Save and return how likely each ordering customer is to stop."""
    orders = current_orders(_raw(spark, base).order_header, ["o_custkey", "o_orderdate"])
    return save_table(churn.churn_risk(orders, as_of), out or work_dir(spark, "customer_churn_risk"))


# ---------------------------------------------------------------- behaviour and change capture

def customer_cohort_retention(spark, base):
    return B.cohort_retention(_raw(spark, base).order_header)


def customer_history(spark, base, out=None):
    """Write the history of customer details to ``out`` and return it."""
    return save_table(B.customer_history(_raw(spark, base).cust_accounts), out or work_dir(spark, "customer_history"))


def products_bought_together(spark, base):
    return B.products_bought_together(_raw(spark, base).order_line)


def order_total_reconciliation(spark, base):
    raw = _raw(spark, base)
    return B.order_total_reconciliation(raw.order_header, raw.order_line)


def silver_quality_gate(spark, base, run_ts=RUN_TS, warehouse_root=None):
    """Let clean customers, orders and lines into silver, put the others into
    quarantine, and return what is there with its reasons."""
    return gate.pass_gate(_raw(spark, base), Warehouse(spark, warehouse_root or work_dir(spark, "warehouse")), run_ts)


def revenue_restatements(spark, base):
    return revenue.revenue_restatements(_raw(spark, base).order_header)


def gross_margin_report(spark, base):
    raw = _raw(spark, base)
    return revenue.gross_margin(raw.order_line, raw.order_header, raw.cust_accounts, raw.geo_nation, raw.geo_region, raw.part_supply)


def order_change_capture(spark, base, t1=CHANGES_FROM, t2=CHANGES_TO):
    return table_changes(_raw(spark, base).order_header, schemas.ORDER_KEY, schemas.ORDER_NAMES, t1, t2)


def raw_changes(raw: RawTables, t1, t2) -> dict[str, DataFrame]:
    """Changes of the three exported tables between two instants."""

    return {
        "orders": table_changes(raw.order_header, schemas.ORDER_KEY, schemas.ORDER_NAMES, t1, t2),
        "customer": table_changes(raw.cust_accounts, schemas.CUSTOMER_KEY, schemas.CUSTOMER_NAMES, t1, t2),
        "lineitem": table_changes(raw.order_line, schemas.LINE_KEY, schemas.LINE_NAMES, t1, t2),
    }


def pending_change_counts(spark, base, t1=CHANGES_FROM, t2=CHANGES_TO):
    return pending_changes(raw_changes(_raw(spark, base), t1, t2))


# ---------------------------------------------------------------- streams and incremental runs

def _stream_dirs(spark, job: str, root=None, checkpoint=None) -> tuple[str, str]:
    base = work_dir(spark, job)
    return root or f"{base}/tables", checkpoint or f"{base}/checkpoint"


def order_file_ingest_stream(spark, base, out=None, checkpoint=None, files_per_batch=None):
    _raw(spark, base)
    out, checkpoint = _stream_dirs(spark, "order_file_ingest", out, checkpoint)
    stream = table_stream(spark, base, "landing_files", files_per_batch=files_per_batch)
    bronze, _ = landed.ingest_order_files(stream, out, checkpoint)
    if bronze is None:
        return L.load_files(spark.createDataFrame([], schemas.LANDING_SCHEMA), "orders")
    return bronze


def incremental_orders_silver(spark, base, run_ts0=RUN_TS, root=None, checkpoint=None):
    raw = _raw(spark, base)
    root, checkpoint = _stream_dirs(spark, "incremental_orders_silver", root, checkpoint)
    return landed.incremental_orders_silver(raw, table_stream(spark, base, "landing_files"), root, checkpoint, run_ts0)


def incremental_customer_silver(spark, base, run_ts0=RUN_TS, root=None, checkpoint=None):
    raw = _raw(spark, base)
    root, checkpoint = _stream_dirs(spark, "incremental_customer_silver", root, checkpoint)
    return landed.incremental_customer_silver(raw, table_stream(spark, base, "landing_files"), root, checkpoint, run_ts0)


def incremental_lines_silver(spark, base, run_ts0=RUN_TS, root=None, checkpoint=None):
    raw = _raw(spark, base)
    root, checkpoint = _stream_dirs(spark, "incremental_lines_silver", root, checkpoint)
    return landed.incremental_lines_silver(raw, table_stream(spark, base, "landing_files"), root, checkpoint, run_ts0)


def incremental_customer_ltv(spark, base, as_of=AS_OF, run_ts0=RUN_TS, root=None, checkpoint=None):
    raw = _raw(spark, base)
    root, checkpoint = _stream_dirs(spark, "incremental_customer_ltv", root, checkpoint)
    return landed.incremental_customer_ltv(raw, table_stream(spark, base, "landing_files"), root, checkpoint, as_of, run_ts0)


def incremental_daily_sales(spark, base, run_ts0=RUN_TS, root=None, checkpoint=None):
    raw = _raw(spark, base)
    root, checkpoint = _stream_dirs(spark, "incremental_daily_sales", root, checkpoint)
    return landed.incremental_daily_sales(raw, table_stream(spark, base, "landing_files"), root, checkpoint, run_ts0)


def order_stream_to_silver(spark, base, root=None, checkpoint=None, files_per_batch=None):
    _raw(spark, base)
    root, checkpoint = _stream_dirs(spark, "order_stream_to_silver", root, checkpoint)
    stream = table_stream(spark, base, "order_header", files_per_batch=files_per_batch)
    return exports.stream_orders_to_silver(stream, root, checkpoint)


def customer_stream_to_silver(spark, base, root=None, checkpoint=None, files_per_batch=None):
    raw = _raw(spark, base)
    root, checkpoint = _stream_dirs(spark, "customer_stream_to_silver", root, checkpoint)
    stream = table_stream(spark, base, "cust_accounts", files_per_batch=files_per_batch)
    return exports.stream_customers_to_silver(stream, raw.geo_nation, raw.geo_region, root, checkpoint)


def line_stream_to_silver(spark, base, root=None, checkpoint=None, files_per_batch=None):
    raw = _raw(spark, base)
    root, checkpoint = _stream_dirs(spark, "line_stream_to_silver", root, checkpoint)
    stream = table_stream(spark, base, "order_line", files_per_batch=files_per_batch)
    return exports.stream_lines_to_silver(stream, raw.part_catalog, raw.supplier_accounts, root, checkpoint)


def streaming_daily_sales(spark, base, root=None, checkpoint=None, files_per_batch=None):
    _raw(spark, base)
    root, checkpoint = _stream_dirs(spark, "streaming_daily_sales", root, checkpoint)
    stream = table_stream(spark, base, "order_header", files_per_batch=files_per_batch)
    return exports.stream_daily_sales(stream, root, checkpoint)


def quarantine_history(spark, base, until=None, log_root=None):
    """Bring the quarantine log at ``log_root`` up to ``until`` (by default
    the last landed file) and return all of it."""
    raw = _raw(spark, base)
    files = raw.landing_files.unionByName(raw.intake_files)
    return log_rejected_files(files, log_root or work_dir(spark, "quarantine_log"), until)


def hourly_refresh_cycle(spark, base, since=CHANGES_TO, until=LATER_TS, as_of=AS_OF, warehouse_root=None):
    """One scheduled cycle up to ``until``: apply the export rows and files
    that landed since the last cycle to each silver table that has any, then
    refresh what they touch in both gold tables.  ``since`` is where a
    warehouse without marks of an earlier cycle starts.

    Returns one row per table: ``table_name``, ``refreshed`` and the
    ``row_count`` it holds after the cycle."""
    raw = _raw(spark, base)
    root = warehouse_root or work_dir(spark, "warehouse")
    return refresh_cycle(raw, Warehouse(spark, root), since, until, as_of)
