"""Data-quality checks on the raw tables.  They report; they reject nothing.

Every stored row counts here, versions and repeats included.  Rule reports
have one row per rule even when the rule finds nothing.  Each table is
scanned once per report: several rules over one table become several
``count_if`` aggregates of a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_counts(row: DataFrame, labels: dict[str, str], name: str = "check_type",
                    value: str = "violation_count") -> DataFrame:
    """A one-row frame of counts -> one row per label."""
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(label).alias(name), F.col(c).cast("bigint").alias(value))
                            for c, label in labels.items()])).alias("_r")
    ).select(f"_r.{name}", f"_r.{value}")


def null_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``table_name``, ``column_name``, ``null_count`` and ``total_rows`` for
    each checked column; one scan per table."""
    parts = []
    for table_name, (df, columns) in tables.items():
        aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
        row = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_n{i}").cast("bigint").alias("null_count"), F.col("_total").cast("bigint").alias("total_rows"))
            for i, c in enumerate(columns)])).alias("_r")).select("_r.*"))
    return _union(parts)


NULL_CHECKED = {
    "cust_accounts": ["c_custkey", "c_name", "c_nationkey", "c_acctbal"],
    "order_header": ["o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"],
    "order_line": ["l_orderkey", "l_partkey", "l_extendedprice", "l_quantity"],
}


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``duplicate_count``.
    NULL groups as a value of its own.  Partial aggregation makes a key held
    by many rows cost one row per task before the shuffle."""
    return (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose foreign key matches no parent key (NULL matches
    nothing, so it counts).

    Child rows are first counted per foreign-key value, so a value held by
    many rows (NULL included) becomes one row before any join, and the anti
    join probes each distinct value once against the distinct parent keys."""
    keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    per_value = child.groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_rows"))
    return per_value.join(keys, F.col("_fk") == F.col("_pk"), "left_anti").agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("violation_count"))


def orphan_counts(order_header: DataFrame, cust_accounts: DataFrame, order_line: DataFrame,
                  part_catalog: DataFrame, geo_nation: DataFrame) -> DataFrame:
    checks = [
        ("ORDERS with invalid CUSTKEY", order_header, "o_custkey", cust_accounts, "c_custkey"),
        ("LINEITEM with invalid ORDERKEY", order_line, "l_orderkey", order_header, "o_orderkey"),
        ("LINEITEM with invalid PARTKEY", order_line, "l_partkey", part_catalog, "p_partkey"),
        ("CUSTOMER with invalid NATIONKEY", cust_accounts, "c_nationkey", geo_nation, "n_nationkey"),
    ]
    return _union([
        orphan_count(child, fk, parent, pk).select(F.lit(label).alias("check_type"),
                                                   F.col("violation_count").cast("bigint"))
        for label, child, fk, parent, pk in checks
    ])


def range_violations(order_header: DataFrame, order_line: DataFrame) -> DataFrame:
    """Negative amounts and discounts outside [0, 1]; NULL never violates.
    One scan of each table."""
    o = order_header.agg(F.count_if(F.col("o_totalprice") < 0).alias("price"))
    l = order_line.agg(
        F.count_if(F.col("l_quantity") < 0).alias("qty"),
        F.count_if(F.col("l_extendedprice") < 0).alias("ext"),
        F.count_if((F.col("l_discount") < 0) | (F.col("l_discount") > 1)).alias("disc"),
    )
    return _union([
        _unpivot_counts(o, {"price": "ORDERS with negative TOTALPRICE"}),
        _unpivot_counts(l, {"qty": "LINEITEM with negative QUANTITY",
                            "ext": "LINEITEM with negative EXTENDEDPRICE",
                            "disc": "LINEITEM with DISCOUNT < 0 or > 1"}),
    ])


def ship_before_order(order_line: DataFrame, order_header: DataFrame) -> DataFrame:
    """Pairs of a line and a stored version of its order where the line
    shipped before the order date.

    Order rows are first reduced to (order key, order date, copies), so a
    line meets each distinct date of its order once and the copies count
    is summed instead of joining every repeated row.  They are partitioned
    by order key before that reduction, which the join then reuses.
    """
    dates = (
        order_header.filter(F.col("o_orderkey").isNotNull() & F.col("o_orderdate").isNotNull())
        .select("o_orderkey", "o_orderdate")
        .repartition("o_orderkey")
        .groupBy("o_orderkey", "o_orderdate").agg(F.count(F.lit(1)).alias("_copies"))
    )
    lines = order_line.select("l_orderkey", "l_shipdate").filter(F.col("l_shipdate").isNotNull())
    pairs = lines.join(dates, (lines["l_orderkey"] == dates["o_orderkey"]) & (lines["l_shipdate"] < dates["o_orderdate"]))
    return pairs.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("violation_count")).select(
        F.lit("LINEITEM with SHIPDATE before ORDERDATE").alias("check_type"), "violation_count")


def data_quality_report(order_header: DataFrame, cust_accounts: DataFrame, order_line: DataFrame,
                        part_catalog: DataFrame, geo_nation: DataFrame) -> DataFrame:
    """All integrity, range and date rules in one scorecard."""
    return _union([
        orphan_counts(order_header, cust_accounts, order_line, part_catalog, geo_nation),
        range_violations(order_header, order_line),
        ship_before_order(order_line, order_header),
    ])


def text_length_violations(tables: dict[str, DataFrame], widths=None) -> DataFrame:
    """Values longer than the declared width of their column (Unicode code
    points, white space included); one scan per table."""
    widths = widths or schemas.TEXT_WIDTHS
    parts = []
    for table_name, cols in widths.items():
        df = tables[table_name]
        row = df.agg(*[F.count_if(F.length(F.col(c)) > w).alias(f"_v{i}") for i, (c, w) in enumerate(cols)])
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(w).cast("int").alias("max_width"), F.col(f"_v{i}").cast("bigint").alias("violation_count"))
            for i, (c, w) in enumerate(cols)])).alias("_r")).select("_r.*"))
    return _union(parts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS total_rows FROM {t}"
    for t, cols in NULL_CHECKED.items() for c in cols)

DUPLICATE_ORDER_KEYS_SQL = ("SELECT o_orderkey, count(*) AS duplicate_count FROM order_header "
                            "GROUP BY o_orderkey HAVING count(*) > 1")
DUPLICATE_CUSTOMER_KEYS_SQL = ("SELECT c_custkey, count(*) AS duplicate_count FROM cust_accounts "
                               "GROUP BY c_custkey HAVING count(*) > 1")
DUPLICATE_LINE_KEYS_SQL = ("SELECT l_orderkey, l_linenumber, count(*) AS duplicate_count FROM order_line "
                           "GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1")

ORPHAN_COUNTS_SQL = """
SELECT 'ORDERS with invalid CUSTKEY' AS check_type, count(*) AS violation_count FROM order_header o
  WHERE NOT EXISTS (SELECT 1 FROM cust_accounts c WHERE c.c_custkey = o.o_custkey)
UNION ALL SELECT 'LINEITEM with invalid ORDERKEY', count(*) FROM order_line l
  WHERE NOT EXISTS (SELECT 1 FROM order_header o WHERE o.o_orderkey = l.l_orderkey)
UNION ALL SELECT 'LINEITEM with invalid PARTKEY', count(*) FROM order_line l
  WHERE NOT EXISTS (SELECT 1 FROM part_catalog p WHERE p.p_partkey = l.l_partkey)
UNION ALL SELECT 'CUSTOMER with invalid NATIONKEY', count(*) FROM cust_accounts c
  WHERE NOT EXISTS (SELECT 1 FROM geo_nation n WHERE n.n_nationkey = c.c_nationkey)
"""

RANGE_VIOLATIONS_SQL = """
SELECT 'ORDERS with negative TOTALPRICE' AS check_type, count(*) AS violation_count FROM order_header
  WHERE o_totalprice < 0
UNION ALL SELECT 'LINEITEM with negative QUANTITY', count(*) FROM order_line WHERE l_quantity < 0
UNION ALL SELECT 'LINEITEM with negative EXTENDEDPRICE', count(*) FROM order_line WHERE l_extendedprice < 0
UNION ALL SELECT 'LINEITEM with DISCOUNT < 0 or > 1', count(*) FROM order_line WHERE l_discount < 0 OR l_discount > 1
"""

SHIP_BEFORE_ORDER_SQL = """
SELECT 'LINEITEM with SHIPDATE before ORDERDATE' AS check_type, count(*) AS violation_count
FROM order_line l JOIN order_header o ON l.l_orderkey = o.o_orderkey WHERE l.l_shipdate < o.o_orderdate
"""

DATA_QUALITY_REPORT_SQL = f"{ORPHAN_COUNTS_SQL} UNION ALL {RANGE_VIOLATIONS_SQL} UNION ALL {SHIP_BEFORE_ORDER_SQL}"

TEXT_LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {w} AS max_width, "
    f"count(*) FILTER (WHERE length({c}) > {w}) AS violation_count FROM {t}"
    for t, cols in schemas.TEXT_WIDTHS.items() for c, w in cols)
