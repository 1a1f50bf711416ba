"""Current versions of the raw exports, the starting point of most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.key_filter import split_by_keys
from strata.operators.versions import latest_versions


def current_orders(order_header: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per non-NULL o_orderkey, the latest-landed order_header row."""
    return latest_versions(order_header, schemas.ORDER_KEY, columns=columns)


def current_customers(cust_accounts: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per non-NULL c_custkey, the latest-landed cust_accounts row."""
    return latest_versions(cust_accounts, schemas.CUSTOMER_KEY, columns=columns)


def current_lines(order_line: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per (l_orderkey, l_linenumber), both non-NULL, the latest-landed row.

    Lines are hash-partitioned by order key alone: that already groups each
    (order, line number) for the version window, and a later join with
    orders on the order key reuses it, so the largest table crosses the
    network once.  An order has a handful of lines, so no order key can
    make a partition hot."""
    return latest_versions(order_line.repartition("l_orderkey"), schemas.LINE_KEY, columns=columns)


def current_lines_in_place(order_line: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of :func:`current_lines`, for a job that writes wide lines.

    Most lines are exported once.  Which are not is found from the keys alone,
    and only those lines are shuffled with all their columns."""
    lines = order_line.dropna(subset=schemas.LINE_KEY)
    repeated = lines.groupBy(*schemas.LINE_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    several, single = split_by_keys(lines, repeated, schemas.LINE_KEY)
    return current_lines(several, columns).unionByName(single.select(*columns))


def distinct_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` of a table whose rows with equal keys are exact
    copies, with ``columns``.

    The copies are removed with a distinct over the selected columns rather
    than by key: the result is the same, but a distinct by key would leave
    an aggregate partitioned by the key directly under the next join, and
    adaptive execution can only split a skewed join partition (the large
    distributor's lines, say) when a shuffle sits there."""
    cols = [key] + [c for c in columns if c != key]
    return df.select(*cols).distinct()


def distinct_parts(part_catalog: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One catalog row per part key (repeated rows are exact copies)."""
    return distinct_rows(part_catalog, "p_partkey", columns)


def distinct_suppliers(supplier_accounts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One supplier row per supplier key (repeated rows are exact copies)."""
    return distinct_rows(supplier_accounts, "s_suppkey", columns)


def nations(geo_nation: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The 25-row nation reference table, marked for broadcast: its size is
    fixed, so broadcasting it never grows with the data."""
    return F.broadcast(geo_nation.select(*columns))


def regions(geo_region: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The 5-row region reference table, marked for broadcast."""
    return F.broadcast(geo_region.select(*columns))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Fragments shared by the reference statements of the jobs: the same
# current-version rule written as a window, to check the aggregation above.

def latest_rows_sql(table: str, keys: Sequence[str]) -> str:
    part = ", ".join(keys)
    filled = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
            f"ORDER BY landed_at DESC, source_file DESC) AS _rn FROM {table} WHERE {filled}) WHERE _rn = 1)")


CURRENT_ORDERS_SQL = latest_rows_sql("order_header", ["o_orderkey"])
CURRENT_CUSTOMERS_SQL = latest_rows_sql("cust_accounts", ["c_custkey"])
CURRENT_LINES_SQL = latest_rows_sql("order_line", ["l_orderkey", "l_linenumber"])
DISTINCT_PARTS_SQL = "(SELECT DISTINCT * FROM part_catalog)"
DISTINCT_SUPPLIERS_SQL = "(SELECT DISTINCT * FROM supplier_accounts)"
DISTINCT_OFFERS_SQL = "(SELECT DISTINCT * FROM part_supply)"


def mean_cents_sql(total: str, n: str, dtype: str = "DECIMAL(15,2)") -> str:
    """Mean of a 2-place decimal sum rounded half away from zero to cents,
    in integer arithmetic."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    return (f"CAST(CASE WHEN ({n}) > 0 THEN CAST(sign({cents}) * ((2 * abs({cents}) + ({n})) // (2 * ({n}))) "
            f"AS DECIMAL(38,0)) * 0.01 END AS {dtype})")
