"""Net row changes of an export table between two instants.

The state of a key at instant t is its latest version landed at or before
t.  Both states come out of one aggregation (``states_at``), so the diff
needs no self-join: each key's row holds its t1 and t2 versions side by
side and is classified in a projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.defaults import CHANGES_FROM, CHANGES_TO
from strata.operators.versions import states_at


def _differs(columns: Sequence[str]) -> Column:
    diff = F.lit(False)
    for c in columns:
        diff = diff | ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    return diff


def _keys_landed_between(df: DataFrame, keys: Sequence[str], t1, t2) -> DataFrame:
    """The rows of keys that have a row landed in (t1, t2].

    Only those keys can have different states at t1 and t2, so the state
    aggregation runs over their rows alone.  The landing-time filter reaches
    the scan, and the (usually few) keys meet the full table in a semi join
    that the adaptive planner broadcasts while they are small."""
    lo, hi = (F.lit(t).cast("timestamp_ntz") for t in (t1, t2))
    landed = df.filter((F.col("landed_at") > lo) & (F.col("landed_at") <= hi)).select(*keys).distinct()
    return df.join(landed, list(keys), "left_semi")


def table_changes(df: DataFrame, keys: Sequence[str], columns: Sequence[str], t1, t2) -> DataFrame:
    """Keys whose state differs between ``t1`` and ``t2``: the key,
    ``change_type`` ('insert', 'update' or 'delete') and the ``columns``
    of the state at ``t2`` (all NULL for a delete).  Only ``columns`` are
    compared, NULL equal to NULL."""
    payload = [c for c in columns if c not in keys]
    states = states_at(_keys_landed_between(df, keys, t1, t2), keys, {"_old": t1, "_new": t2}, payload)
    old_there, new_there = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    change = (
        F.when(~old_there & new_there, "insert")
        .when(old_there & ~new_there, "delete")
        .when(old_there & new_there & _differs(payload), "update")
    )
    return states.select(*keys, change.alias("change_type"), *[F.col(f"_new.{c}").alias(c) for c in payload]).filter(
        F.col("change_type").isNotNull())


def pending_changes(changes: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``changes_count`` and ``has_changes`` per table; a
    table without changes still has its row."""
    parts = [df.agg(F.count(F.lit(1)).alias("changes_count")).select(F.lit(name).alias("table_name"), "changes_count")
             for name, df in changes.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("has_changes", F.col("changes_count") > 0)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def state_at_sql(table: str, keys, t: str) -> str:
    part = ", ".join(keys)
    filled = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} "
            f"ORDER BY landed_at DESC, source_file DESC) AS _rn FROM {table} WHERE {filled} "
            f"AND landed_at <= TIMESTAMP '{t}') WHERE _rn = 1)")


def table_changes_sql(table: str, keys, columns, t1: str, t2: str) -> str:
    payload = [c for c in columns if c not in keys]
    on = " AND ".join(f"a.{k} = b.{k}" for k in keys)
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in payload)
    key_cols = ", ".join(f"coalesce(b.{k}, a.{k}) AS {k}" for k in keys)
    return f"""
SELECT {key_cols},
  CASE WHEN a.{keys[0]} IS NULL THEN 'insert' WHEN b.{keys[0]} IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  {', '.join(f'b.{c}' for c in payload)}
FROM {state_at_sql(table, keys, t1)} a FULL OUTER JOIN {state_at_sql(table, keys, t2)} b ON {on}
WHERE a.{keys[0]} IS NULL OR b.{keys[0]} IS NULL OR {differs}
"""


_T1, _T2 = (t.strftime("%Y-%m-%d %H:%M:%S") for t in (CHANGES_FROM, CHANGES_TO))

ORDER_CHANGE_CAPTURE_SQL = table_changes_sql("order_header", ["o_orderkey"], schemas.ORDER_NAMES, _T1, _T2)


def _count_sql(name, table, keys, columns):
    return f"SELECT '{name}' AS table_name, count(*) AS changes_count, count(*) > 0 AS has_changes FROM ({table_changes_sql(table, keys, columns, _T1, _T2)})"


PENDING_CHANGE_COUNTS_SQL = " UNION ALL ".join([
    _count_sql("orders", "order_header", ["o_orderkey"], schemas.ORDER_NAMES),
    _count_sql("customer", "cust_accounts", schemas.CUSTOMER_KEY, schemas.CUSTOMER_NAMES),
    _count_sql("lineitem", "order_line", schemas.LINE_KEY, schemas.LINE_NAMES),
])
