"""Table layouts, keys and declared text widths of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
GOLD_MONEY = T.DecimalType(15, 2)

# Bronze column order of each loadable table, as CSV exports carry them.
ORDER_COLUMNS = [
    ("o_orderkey", T.LongType()),
    ("o_custkey", T.LongType()),
    ("o_orderstatus", T.StringType()),
    ("o_totalprice", MONEY),
    ("o_orderdate", T.DateType()),
    ("o_orderpriority", T.StringType()),
    ("o_clerk", T.StringType()),
    ("o_shippriority", T.LongType()),
    ("o_comment", T.StringType()),
]

LINE_COLUMNS = [
    ("l_orderkey", T.LongType()),
    ("l_partkey", T.LongType()),
    ("l_suppkey", T.LongType()),
    ("l_linenumber", T.LongType()),
    ("l_quantity", MONEY),
    ("l_extendedprice", MONEY),
    ("l_discount", MONEY),
    ("l_tax", MONEY),
    ("l_returnflag", T.StringType()),
    ("l_linestatus", T.StringType()),
    ("l_shipdate", T.DateType()),
    ("l_commitdate", T.DateType()),
    ("l_receiptdate", T.DateType()),
    ("l_shipinstruct", T.StringType()),
    ("l_shipmode", T.StringType()),
    ("l_comment", T.StringType()),
]

CUSTOMER_COLUMNS = [
    ("c_custkey", T.LongType()),
    ("c_name", T.StringType()),
    ("c_address", T.StringType()),
    ("c_nationkey", T.LongType()),
    ("c_phone", T.StringType()),
    ("c_acctbal", MONEY),
    ("c_mktsegment", T.StringType()),
    ("c_comment", T.StringType()),
]

REGION_COLUMNS = [
    ("r_regionkey", T.LongType()),
    ("r_name", T.StringType()),
    ("r_comment", T.StringType()),
]

NATION_COLUMNS = [
    ("n_nationkey", T.LongType()),
    ("n_name", T.StringType()),
    ("n_regionkey", T.LongType()),
    ("n_comment", T.StringType()),
]

SUPPLIER_COLUMNS = [
    ("s_suppkey", T.LongType()),
    ("s_name", T.StringType()),
    ("s_address", T.StringType()),
    ("s_nationkey", T.LongType()),
    ("s_phone", T.StringType()),
    ("s_acctbal", MONEY),
    ("s_comment", T.StringType()),
]

PART_COLUMNS = [
    ("p_partkey", T.LongType()),
    ("p_name", T.StringType()),
    ("p_mfgr", T.StringType()),
    ("p_brand", T.StringType()),
    ("p_type", T.StringType()),
    ("p_size", T.LongType()),
    ("p_container", T.StringType()),
    ("p_retailprice", MONEY),
    ("p_comment", T.StringType()),
]

OFFER_COLUMNS = [
    ("ps_partkey", T.LongType()),
    ("ps_suppkey", T.LongType()),
    ("ps_availqty", T.LongType()),
    ("ps_supplycost", MONEY),
    ("ps_comment", T.StringType()),
]

ORDER_NAMES = [c for c, _ in ORDER_COLUMNS]
LINE_NAMES = [c for c, _ in LINE_COLUMNS]
CUSTOMER_NAMES = [c for c, _ in CUSTOMER_COLUMNS]

ORDER_KEY = ["o_orderkey"]
LINE_KEY = ["l_orderkey", "l_linenumber"]
CUSTOMER_KEY = ["c_custkey"]

# Declared widths of the text columns of the raw tables (characters).
TEXT_WIDTHS = {
    "cust_accounts": [("c_name", 25), ("c_address", 40), ("c_phone", 15),
                      ("c_mktsegment", 10), ("c_comment", 117)],
    "supplier_accounts": [("s_name", 25), ("s_address", 40), ("s_phone", 15),
                          ("s_comment", 101)],
    "part_catalog": [("p_name", 55), ("p_mfgr", 25), ("p_brand", 10), ("p_type", 25),
                     ("p_container", 10), ("p_comment", 23)],
    "part_supply": [("ps_comment", 199)],
    "order_header": [("o_orderstatus", 1), ("o_orderpriority", 15), ("o_clerk", 15),
                     ("o_comment", 79)],
    "order_line": [("l_returnflag", 1), ("l_linestatus", 1), ("l_shipinstruct", 25),
                   ("l_shipmode", 10), ("l_comment", 44)],
}

# The same for the two small reference tables, whose rows are checked only as
# they are loaded.
REFERENCE_TEXT_WIDTHS = {
    "geo_region": [("r_name", 25), ("r_comment", 152)],
    "geo_nation": [("n_name", 25), ("n_comment", 152)],
}

# The raw tables of the warehouse, in the names their loads give them.
RAW_TABLES = [
    "geo_region", "geo_nation", "cust_accounts", "supplier_accounts", "part_catalog",
    "part_supply", "order_header", "order_line", "landing_files",
]

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns])


ORDERS_SILVER_COLUMNS = [
    "o_orderkey", "o_custkey", "o_orderstatus", "o_orderstatus_desc", "o_totalprice",
    "o_orderdate", "o_order_year", "o_order_month", "o_order_quarter", "o_orderpriority",
    "o_priority_rank", "o_clerk", "o_clerk_id", "o_shippriority", "o_comment",
    "source_file", "first_loaded_at", "last_updated_at",
]

CUSTOMER_SILVER_COLUMNS = [
    "c_custkey", "c_name", "c_address", "c_nationkey", "c_nation_name", "c_regionkey",
    "c_region_name", "c_phone", "c_acctbal", "c_mktsegment", "c_comment", "load_timestamp",
]

LINE_SILVER_COLUMNS = [
    "l_orderkey", "l_linenumber", "l_partkey", "l_part_name", "l_part_type", "l_suppkey",
    "l_supplier_name", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
    "l_returnflag", "l_linestatus", "l_shipdate", "l_commitdate", "l_receiptdate",
    "l_shipinstruct", "l_shipmode", "l_comment", "l_net_price", "l_final_price",
    "l_ship_delay_days", "load_timestamp",
]

CUSTOMER_LTV_COLUMNS = [
    "c_custkey", "c_name", "c_nation_name", "c_region_name", "c_mktsegment",
    "total_orders", "total_spent", "avg_order_value", "first_order_date",
    "last_order_date", "customer_tenure_days", "customer_tier", "is_active",
    "load_timestamp",
]

DAILY_SALES_COLUMNS = [
    "summary_date", "order_year", "order_month", "order_quarter", "total_orders",
    "total_customers", "total_revenue", "avg_order_value", "min_order_value",
    "max_order_value", "load_timestamp",
]
