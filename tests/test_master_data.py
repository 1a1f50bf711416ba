"""Reference tables kept current by files, and the names silver took from them."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from strata import jobs
from strata.operators.merge import upsert
from strata.plans import master, silver
from strata.sources.tables import RawTables
from strata.sources.warehouse import Warehouse
from tests.support import assert_same_rows, data_dir, spark_rows
from tests.test_landing import brute_force, landing_rows


def expected_table(scale, kind):
    """The table after its files, record by record in plain Python."""
    name, keys = master.REFERENCE_TABLES[kind]
    table = pq.read_table(f"{data_dir(scale)}/{name}.parquet")
    rows, keyless = {}, set()
    for row in table.to_pylist():
        key = tuple(row[k] for k in keys)
        if None in key:
            keyless.add(tuple(row.values()))
        rows[key] = row
    records, _ = brute_force(landing_rows(scale, "intake_files"), kind)
    names = [f.name for f in master.L.LAYOUTS[kind]]
    for record in sorted(records, key=lambda r: (r[2], r[0], r[1])):
        values = dict(zip(names, record[3:]))
        key = tuple(values[k] for k in keys)
        if None not in key:
            rows[key] = {**dict.fromkeys(table.column_names), **rows.get(key, {}), **values}
    return [tuple(r.values()) for key, r in rows.items() if None not in key] + sorted(keyless, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_master_data_refresh(spark, scratch, scale):
    base = data_dir(scale)
    got = jobs.master_data_refresh(spark, base, warehouse_root=scratch)
    wh = Warehouse(spark, scratch)
    for kind, (name, _) in master.REFERENCE_TABLES.items():
        assert_same_rows([tuple(r) for r in wh.read("reference", name).collect()], expected_table(scale, kind), label=name)

    # as if silver had been built over the new tables, but for the load time
    raw = RawTables(spark, base)
    new = {name: wh.read("reference", name) for name, _ in master.REFERENCE_TABLES.values()}
    lines = silver.refresh_lineitem_silver(raw.order_line, new["part_catalog"], new["supplier_accounts"], jobs.LATER_TS)
    columns, rows = spark_rows(got, drop=("load_timestamp",))
    assert_same_rows(rows, spark_rows(lines, drop=("load_timestamp",))[1], columns)
    customers = silver.refresh_customer_silver(raw.cust_accounts, new["geo_nation"], new["geo_region"], jobs.LATER_TS)
    columns, rows = spark_rows(wh.read("silver", "customer_silver"), drop=("load_timestamp",))
    assert_same_rows(rows, spark_rows(customers, drop=("load_timestamp",))[1], columns)

    # only corrected lines carry the new time
    before = {(r.l_orderkey, r.l_linenumber): (r.l_part_name, r.l_part_type, r.l_supplier_name) for r in jobs.lineitem_silver(spark, base).collect()}
    changed = 0
    for r in got.collect():
        differs = before[r.l_orderkey, r.l_linenumber] != (r.l_part_name, r.l_part_type, r.l_supplier_name)
        assert r.load_timestamp == (jobs.MASTER_TS if differs else jobs.LATER_TS)
        changed += differs
    assert changed

    again = jobs.master_data_refresh(spark, base, run_ts=dt.datetime(2026, 1, 1), warehouse_root=scratch)
    assert_same_rows(spark_rows(again)[1], spark_rows(got)[1])


def test_merge_reads_each_side_once(spark):
    parts = RawTables(spark, data_dir("sf0.001")).part_catalog
    plan = upsert(parts, parts.where("p_size > 3"), ["p_partkey"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2


ORDERS = "o_orderkey long, o_custkey long, o_totalprice decimal(12,2), o_orderdate date"
DAY, OTHER = dt.date(2025, 1, 5), dt.date(2025, 1, 6)


def at(hour):
    return dt.datetime(2025, 1, 10, hour)
