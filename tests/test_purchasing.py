"""The purchase plan over small tables with figures worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from strata.plans.purchasing import purchase_plan


def test_cheapest_offers_first_and_the_rest_without_supplier(spark):
    day, landed = dt.date(2024, 6, 1), dt.datetime(2024, 7, 1)
    orders = spark.createDataFrame(
        [(1, day, "a", landed), (2, dt.date(2025, 1, 1), "a", landed), (3, dt.date(2024, 1, 1), "a", landed), (4, None, "a", landed)],
        "o_orderkey long, o_orderdate date, source_file string, landed_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(1, 1, 10, D(99), "a", landed), (1, 1, 10, D(25), "b", landed),  # the later row counts
         (3, 1, 10, D(5), "a", landed), (2, 1, 10, D(70), "a", landed), (4, 1, 10, D(70), "a", landed),
         (1, 2, 20, D("1.5"), "a", landed), (1, 3, 30, D(0), "a", landed), (1, 4, None, D(9), "a", landed), (1, 5, 40, None, "a", landed)],
        "l_orderkey long, l_linenumber int, l_partkey long, l_quantity decimal(12,2), source_file string, landed_at timestamp_ntz")
    offers = spark.createDataFrame(
        [(10, 3, 8, D("2.00")), (10, 2, 8, D("2.00")), (10, 2, 8, D("2.00")), (10, 1, 10, D("1.50")), (10, 4, 0, D("0.10")), (10, 5, 9, None), (30, 1, 9, D(1))],
        "ps_partkey long, ps_suppkey long, ps_availqty int, ps_supplycost decimal(12,2)")
    found = {(r.part_key, r.supplier_key): (r.quantity, r.total_cost) for r in purchase_plan(lines, orders, offers, dt.date(2025, 1, 1)).collect()}
    assert found == {
        (10, 1): (D(10), D(15)), (10, 2): (D(8), D(16)), (10, 3): (D(8), D(16)), (10, None): (D(4), None),
        (20, None): (D("1.5"), None),
    }
