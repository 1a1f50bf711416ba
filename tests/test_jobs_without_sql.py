"""Jobs whose result SQL cannot state exactly, checked against exact or
brute-force computations, round trips and their laws."""

import math
import os

import numpy as np
import pytest

from strata import jobs
from strata.oracles import ORACLES
from tests.support import data_dir, duck_rows
from tests.test_landing import brute_force, landing_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_error(spark, scale):
    base = data_dir(scale)
    got = {r.summary_date: (r.total_orders, r.approx_customers)
           for r in jobs.approx_daily_distinct_customers(spark, base).collect()}
    exact = {r.summary_date: (r.total_orders, r.total_customers) for r in jobs.daily_sales_gold(spark, base).collect()}
    assert set(got) == set(exact)
    for day, (orders, approx) in got.items():
        n_orders, n = exact[day]
        assert orders == n_orders
        assert math.floor(n * 0.95) <= approx <= math.ceil(n * 1.05), (day, approx, n)


def test_quintile_scores_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    metrics = jobs.rfm_metrics(spark, base).collect()
    scores = {r.c_custkey: r for r in jobs.rfm_quantile_scores(spark, base).collect()}
    n = len(metrics)
    tol = max(1, int(0.01 * n))

    def bounds(values):
        v = np.sort(np.array([x for x in values if x is not None], dtype=float))
        out = []
        for p in (0.2, 0.4, 0.6, 0.8):
            i = int(math.ceil(p * len(v))) - 1
            out.append((v[max(0, i - tol)], v[min(len(v) - 1, i + tol)]))
        return out

    def allowed(value, bnds, le):
        # Every score a boundary inside its rank window can give.
        if value is None:
            return {1}
        lo_scores, hi_scores = [], []
        for choice in (0, 1):
            b = [pair[choice] for pair in bnds]
            if le:
                s = 5 if value <= b[0] else 4 if value <= b[1] else 3 if value <= b[2] else 2 if value <= b[3] else 1
            else:
                s = 5 if value >= b[3] else 4 if value >= b[2] else 3 if value >= b[1] else 2 if value >= b[0] else 1
            (lo_scores if choice == 0 else hi_scores).append(s)
        return set(range(min(lo_scores + hi_scores), max(lo_scores + hi_scores) + 1))

    rb = bounds([m.recency_days for m in metrics])
    fb = bounds([m.frequency for m in metrics])
    mb = bounds([float(m.monetary) if m.monetary is not None else None for m in metrics])
    for m in metrics:
        s = scores[m.c_custkey]
        assert s.r_score in allowed(m.recency_days, rb, True)
        assert s.f_score in allowed(m.frequency, fb, False)
        assert s.m_score in allowed(float(m.monetary) if m.monetary is not None else None, mb, False)
        assert s.rfm_score == 100 * s.r_score + 10 * s.f_score + s.m_score


def test_table_sizes(spark, scratch):
    base = data_dir("sf0.01")
    rows = {(r.schema_name, r.table_name): r for r in jobs.table_sizes(spark, base, warehouse_root=scratch).collect()}
    assert len(rows) == 14
    assert rows[("bronze", "order_header")].row_count == spark.read.parquet(f"{base}/order_header.parquet").count()
    assert rows[("bronze", "order_header")].bytes == os.path.getsize(f"{base}/order_header.parquet")
    assert rows[("silver", "orders_silver")].row_count == jobs.orders_silver_refresh(spark, base).count()
    for r in rows.values():
        assert r.size_mb == round(r.bytes / 1048576 + 1e-12, 2)


def test_hourly_cycle_gates_on_changes(spark, scratch):
    base = data_dir("sf0.01")
    first = {r.table_name: (r.refreshed, r.row_count) for r in jobs.hourly_refresh_cycle(spark, base, warehouse_root=scratch).collect()}
    assert all(refreshed for refreshed, _ in first.values())
    until = jobs.LATER_TS
    again = {r.table_name: (r.refreshed, r.row_count)
             for r in jobs.hourly_refresh_cycle(spark, base, since=until, until=until, warehouse_root=scratch).collect()}
    assert {n: ref for n, (ref, _) in again.items()} == {
        "orders_silver": False, "customer_silver": False, "lineitem_silver": False,
        "customer_ltv": True, "daily_sales_summary": True}
    assert {n: c for n, (_, c) in again.items()} == {n: c for n, (_, c) in first.items()}


def test_revenue_reconciliation_balances(spark):
    base = data_dir("sf0.01")
    r = jobs.revenue_reconciliation(spark, base).collect()[0]
    silver = duck_rows(f"SELECT sum(o_totalprice) FROM ({ORACLES['latest_order_versions']})", base)[1][0][0]
    assert r.silver_revenue == silver and r.daily_gold_revenue == silver
    assert r.ltv_gold_revenue + r.unmatched_revenue == silver and r.is_balanced


def test_upsert_counts_match_loaded_keys(spark):
    base = data_dir("sf0.01")
    loaded, _ = brute_force(landing_rows("sf0.01"), "orders")
    keys = {rec[3] for rec in loaded if rec[3] is not None}
    current = {r[0] for r in duck_rows(ORACLES["latest_order_versions"], base)[1]}
    r = jobs.upsert_row_counts(spark, base).collect()[0]
    assert (r.inserted, r.updated, r.rows_processed) == (len(keys - current), len(keys & current), len(keys))
    merged = jobs.orders_silver_upsert_from_files(spark, base)
    assert merged.count() == len(current | keys)
