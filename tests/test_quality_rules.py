"""Each quality rule catches a planted fault and lets its edge cases pass,
on small tables built here."""

import datetime as dt
from decimal import Decimal

from strata.plans import quality as Q


def counts(df):
    return {r.check_type: r.violation_count for r in df.collect()}


def test_orphans_count_null_and_unknown_keys(spark):
    orders = spark.createDataFrame([(1, 10), (2, 11), (3, None), (3, 99)], "o_orderkey bigint, o_custkey bigint")
    customers = spark.createDataFrame([(10, 1), (10, 1), (11, None), (12, 99)], "c_custkey bigint, c_nationkey bigint")
    lines = spark.createDataFrame([(1, 5), (4, 5), (None, None)], "l_orderkey bigint, l_partkey bigint")
    parts = spark.createDataFrame([(5,)], "p_partkey bigint")
    nations = spark.createDataFrame([(1,)], "n_nationkey bigint")
    got = counts(Q.orphan_counts(orders, customers, lines, parts, nations))
    assert got == {
        "ORDERS with invalid CUSTKEY": 2,          # NULL and 99
        "LINEITEM with invalid ORDERKEY": 2,       # 4 and NULL
        "LINEITEM with invalid PARTKEY": 1,        # NULL
        "CUSTOMER with invalid NATIONKEY": 2,      # NULL and 99
    }


def test_ranges_boundaries_and_nulls(spark):
    orders = spark.createDataFrame([(Decimal("-0.01"),), (Decimal("0.00"),), (None,)], "o_totalprice decimal(12,2)")
    lines = spark.createDataFrame(
        [(Decimal("-1.00"), Decimal("1.00"), Decimal("0.00")), (Decimal("1.00"), Decimal("-2.00"), Decimal("1.00")),
         (None, None, None), (Decimal("1.00"), Decimal("1.00"), Decimal("-0.01")),
         (Decimal("1.00"), Decimal("1.00"), Decimal("1.01"))],
        "l_quantity decimal(12,2), l_extendedprice decimal(12,2), l_discount decimal(12,2)")
    assert counts(Q.range_violations(orders, lines)) == {
        "ORDERS with negative TOTALPRICE": 1, "LINEITEM with negative QUANTITY": 1,
        "LINEITEM with negative EXTENDEDPRICE": 1, "LINEITEM with DISCOUNT < 0 or > 1": 2}


def test_ship_before_order_meets_every_version(spark):
    d = dt.date
    orders = spark.createDataFrame(
        [(1, d(2024, 1, 10)), (1, d(2024, 1, 10)), (1, d(2024, 1, 1)), (2, d(2024, 1, 5)), (3, None)],
        "o_orderkey bigint, o_orderdate date")
    lines = spark.createDataFrame(
        [(1, d(2024, 1, 5)), (2, d(2024, 1, 5)), (2, d(2024, 1, 4)), (3, d(2024, 1, 1)), (9, d(2000, 1, 1)),
         (1, None)],
        "l_orderkey bigint, l_shipdate date")
    # Line (1, Jan 5) is before both stored copies of the Jan 10 version: 2 pairs.
    # Line (2, Jan 4) is before Jan 5: 1 pair; same-day shipping passes; orphans and NULLs do not count.
    assert counts(Q.ship_before_order(lines, orders)) == {"LINEITEM with SHIPDATE before ORDERDATE": 3}


def test_duplicate_keys_group_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k bigint")
    got = sorted((r.k is None, r.k, r.duplicate_count) for r in Q.duplicate_keys(df, ["k"]).collect())
    assert got == [(False, 1, 2), (True, None, 2)]


def test_null_counts_empty_table(spark):
    empty = spark.createDataFrame([], "a bigint, b string")
    rows = Q.null_counts({"t": (empty, ["a", "b"])}).collect()
    assert [(r.column_name, r.null_count, r.total_rows) for r in rows] == [("a", 0, 0), ("b", 0, 0)]
