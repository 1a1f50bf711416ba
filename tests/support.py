"""Helpers shared by the tests: data folders, DuckDB reference runs and an
order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from strata import schemas

TABLES = schemas.RAW_TABLES


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test data, under ``TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, float) else (False, "float", round(v, 4)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(left: list[tuple], right: list[tuple], columns=None, label: str = "") -> None:
    """Multiset equality of two row lists, numbers compared as floats."""
    lrows = sorted([tuple(_norm(v) for v in r) for r in left], key=_sort_key)
    rrows = sorted([tuple(_norm(v) for v in r) for r in right], key=_sort_key)
    assert len(lrows) == len(rrows), f"{label}: {len(lrows)} rows vs {len(rrows)}"
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            diff = [(columns[j] if columns else j, x, y) for j, (x, y) in enumerate(zip(a, b)) if not _close(x, y)]
            raise AssertionError(f"{label}: row {i} differs: {diff[:5]}\n{a}\n{b}")


def spark_rows(df, drop=()) -> tuple[list[str], list[tuple]]:
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(r) for r in df.select(*cols).collect()]
