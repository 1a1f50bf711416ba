"""Jobs over stored layers, the quarantine log and churn, by the laws they keep."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.plans.churn import churn_risk
from strata.sources.quarantine import log_rejected_files
from strata.sources.warehouse import Warehouse
from tests.support import data_dir
from tests.test_landing import brute_force, landing_rows


@pytest.fixture(scope="module")
def warehouse(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.full_layer_refresh(spark, data_dir("sf0.001"), warehouse_root=root)
    return Warehouse(spark, root)


def test_quarantine_log_does_not_depend_on_when_it_runs(spark, scratch):
    tables = [spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet") for name in ("landing_files", "intake_files")]
    files = tables[0].union(tables[1])
    at_once = log_rejected_files(files, f"{scratch}/once")
    assert at_once.count() == log_rejected_files(files, f"{scratch}/once").count()  # nothing new
    for until in (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 20, 9, 30), dt.datetime(2025, 4, 11, 11), None):
        stepwise = log_rejected_files(files, f"{scratch}/steps", until)
    rows = sorted(map(tuple, stepwise.collect()))
    assert rows == sorted(map(tuple, at_once.collect()))

    landed = landing_rows("sf0.01") + landing_rows("sf0.01", "intake_files")
    hours = {t: t.replace(minute=0, second=0) + dt.timedelta(hours=t != t.replace(minute=0, second=0)) for _, _, t, _ in landed}
    numbers = {hour: i for i, hour in enumerate(sorted(set(hours.values())), 1)}
    kinds = ("orders", "lineitem", "customer", "region", "nation", "supplier", "part", "partsupp")
    rejected = [r for kind in kinds for r in brute_force(landed, kind)[1]]
    rejected += [(name, target, t, None, None) for name, target, t, _ in landed if target not in kinds]
    assert rows == sorted((*r, numbers[hours[r[2]]], hours[r[2]]) for r in rejected)


def test_churn_follows_what_customers_did_before(spark):
    # Made-up customers: even ones order every month to the end, odd ones stop halfway.
    rng, as_of = random.Random(2), dt.date(2024, 10, 1)
    rows = [(None, as_of), (3, None)]
    for customer in range(200):
        end = 36 if customer % 2 == 0 else rng.randrange(5, 30)
        rows += [(customer, as_of + dt.timedelta(days=30 * (k - 33) + rng.randrange(20))) for k in range(end)]
    orders = spark.createDataFrame(rows, "o_custkey long, o_orderdate date")
    found = {r.c_custkey: r for r in churn_risk(orders, as_of).collect()}
    assert set(found) == set(range(200))
    assert all(r.churned == (r.c_custkey % 2 == 1) for r in found.values())
    assert min(r.churn_probability for r in found.values() if r.churned) > max(r.churn_probability for r in found.values() if not r.churned)
    past = {r.c_custkey: r.churn_probability for r in churn_risk(orders.where(F.col("o_orderdate") < as_of), as_of).collect()}
    assert past == {k: r.churn_probability for k, r in found.items()}
    assert churn_risk(orders.where("false"), as_of).count() == 0
    assert [r.churn_probability for r in churn_risk(orders.limit(3).selectExpr("1L o_custkey", "date'2024-09-01' o_orderdate"), as_of).collect()] == [0.5]
