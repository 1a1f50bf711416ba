"""Successive refresh cycles against one cycle over everything."""

import datetime as dt

import pytest

from strata import jobs
from strata.sources.warehouse import Warehouse
from tests.support import assert_same_rows, data_dir, duck_rows

FIRST, LAST = dt.datetime(2025, 2, 15), jobs.LATER_TS
# when and by which file a row was written differs with the number of cycles
AUDIT = {"source_file", "first_loaded_at", "last_updated_at", "load_timestamp", "calculated_at"}


@pytest.fixture(scope="module")
def warehouses(spark, tmp_path_factory):
    base, roots = data_dir("sf0.01"), [str(tmp_path_factory.mktemp(n)) for n in ("twice", "once")]
    for until in (FIRST, LAST):
        jobs.hourly_refresh_cycle(spark, base, until=until, warehouse_root=roots[0]).collect()
    jobs.hourly_refresh_cycle(spark, base, until=LAST, warehouse_root=roots[1]).collect()
    return [Warehouse(spark, root) for root in roots]


@pytest.mark.parametrize("layer, name", [("silver", "orders_silver"), ("silver", "customer_silver"), ("silver", "lineitem_silver"),
                                         ("gold", "customer_ltv"), ("gold", "daily_sales_summary")])
def test_two_cycles_equal_one(warehouses, layer, name):
    twice, once = (w.read(layer, name) for w in warehouses)
    columns = [c for c in once.columns if c not in AUDIT]
    if name == "daily_sales_summary":  # a day that lost all its orders keeps its row
        days = {r.o_orderdate for r in warehouses[0].read("silver", "orders_silver").select("o_orderdate").distinct().collect()}
        rows = [tuple(r) for r in twice.select(columns).collect() if r.summary_date in days]
    else:
        rows = [tuple(r) for r in twice.select(columns).collect()]
    assert_same_rows(rows, [tuple(r) for r in once.select(columns).collect()], columns, name)


def test_second_cycle_touches_only_what_landed(warehouses):
    orders = warehouses[0].read("silver", "orders_silver")
    updated = orders.where(orders.last_updated_at == LAST).count()
    assert 0 < updated < orders.count() / 2
    keys = duck_rows("SELECT count(DISTINCT o_orderkey) FROM order_header WHERE landed_at <= TIMESTAMP '2025-02-15'", data_dir("sf0.01"))[1][0][0]
    assert orders.where(orders.last_updated_at == FIRST).count() > keys / 2
