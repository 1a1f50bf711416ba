"""Streams and incremental runs: any batch split, and a stop and restart,
end in the same tables as the batch jobs over the same rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from strata import jobs, schemas
from tests.support import assert_same_rows, data_dir
from tests.test_landing import brute_force, landing_rows

SCALE = "sf0.01"


def split_table(src: str, dst_dir: str, name: str, parts: int, order_col: str) -> list[str]:
    """Write ``name`` as ``parts`` Parquet files ordered by ``order_col``;
    returns their paths (not yet in ``dst_dir`` until moved by the test)."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending"), ("file_name" if name ==
                                                          "landing_files" else "source_file", "ascending")]))
    n = table.num_rows
    paths = []
    staging = os.path.join(dst_dir, "_staging")
    os.makedirs(staging, exist_ok=True)
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(staging, f"{name}_{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def land(paths, folder):
    """Make staged files visible to the stream, as a landing process would."""
    for p in paths:
        os.rename(p, os.path.join(folder, os.path.basename(p)))


def compare(df, expected_df, drop):
    cols = [c for c in expected_df.columns if c not in drop]
    assert_same_rows([tuple(r) for r in df.select(*cols).collect()],
                     [tuple(r) for r in expected_df.select(*cols).collect()], cols)


def replay_orders(base, run_ts0, scale=SCALE):
    """Orders silver after applying accepted orders files one at a time, in
    landing order, in plain Python."""
    header = pq.read_table(f"{base}/order_header.parquet").to_pylist()
    current = {}
    for r in header:
        k = r["o_orderkey"]
        if k is None:
            continue
        if k not in current or (r["landed_at"], r["source_file"]) > (current[k]["landed_at"], current[k]["source_file"]):
            current[k] = r
    table = {k: {**{c: r[c] for c in schemas.ORDER_NAMES}, "source_file": r["source_file"],
                 "first_loaded_at": run_ts0, "last_updated_at": run_ts0} for k, r in current.items()}
    loaded, _ = brute_force(landing_rows(scale), "orders")
    by_file = {}
    for rec in loaded:
        by_file.setdefault((rec[2], rec[0]), []).append(rec)
    for (landed_at, name), recs in sorted(by_file.items()):
        last = {}
        for rec in sorted(recs, key=lambda x: x[1]):
            if rec[3] is not None:
                last[rec[3]] = rec
        for k, rec in last.items():
            values = dict(zip(schemas.ORDER_NAMES, rec[3:]))
            if k in table:
                table[k].update(values)
                table[k]["last_updated_at"] = landed_at
            else:
                table[k] = {**values, "source_file": name, "first_loaded_at": landed_at, "last_updated_at": landed_at}
    return table


def test_incremental_gold_equals_gold_of_final_silver(spark, scratch):
    base = data_dir(SCALE)
    ltv = jobs.incremental_customer_ltv(spark, base)
    orders = jobs.incremental_orders_silver(spark, base)
    customers = jobs.incremental_customer_silver(spark, base)
    from strata.plans import gold

    expected = gold.customer_ltv(customers, orders, jobs.AS_OF, jobs.RUN_TS)
    compare(ltv, expected, ("load_timestamp",))
    daily = jobs.incremental_daily_sales(spark, base)
    fresh = gold.daily_sales(orders, jobs.RUN_TS)
    # Days that still have orders equal a fresh summary; emptied days keep their old row.
    kept = daily.join(fresh.select("summary_date"), daily["summary_date"].eqNullSafe(fresh["summary_date"]), "left_semi")
    compare(kept, fresh, ("load_timestamp",))
