"""Keyed upsert and current-version selection on small built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators import key_filter
from strata.operators.key_filter import split_by_keys
from strata.operators.merge import marked_upsert, upsert, upsert_counts
from strata.operators.versions import latest_versions, states_at
from strata.plans.current import current_lines, current_lines_in_place
from strata.sources.tables import RawTables
from tests.support import data_dir

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 2, 1)


def test_upsert_updates_inserts_and_keeps(spark):
    target = spark.createDataFrame(
        [(1, "a", "f1", T0), (2, "b", "f1", T0), (None, "n", "f1", T0)],
        "k bigint, v string, source_file string, first_loaded_at timestamp_ntz")
    source = spark.createDataFrame(
        [(2, None, "f2", T1), (3, "c", "f2", T1), (None, "m", "f2", T1)],
        "k bigint, v string, source_file string, first_loaded_at timestamp_ntz")
    merged = upsert(target, source, ["k"], keep=["source_file", "first_loaded_at"])
    rows = sorted(merged.collect(), key=lambda r: (r.k is None, r.k or 0))
    assert [tuple(r) for r in rows] == [
        (1, "a", "f1", T0),            # untouched
        (2, None, "f1", T0),           # takes the source NULL, keeps file and first load
        (3, "c", "f2", T1),            # inserted
        (None, "n", "f1", T0),         # NULL keys never match and are never inserted
    ]
    counts = upsert_counts(marked_upsert(target, source, ["k"], keep=["source_file"])).collect()[0]
    assert (counts.inserted, counts.updated, counts.rows_processed) == (1, 1, 2)


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    source = spark.createDataFrame([(2, "x"), (3, "y")], "k bigint, v string")
    once = upsert(target, source, ["k"])
    twice = upsert(once, source, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_null_safe_upsert_matches_null_key(spark):
    target = spark.createDataFrame([(None, 1), (dt.date(2024, 1, 1), 2)], "d date, n bigint")
    source = spark.createDataFrame([(None, 5)], "d date, n bigint")
    merged = upsert(target, source, ["d"], null_safe=True).collect()
    assert sorted((r.d is None, r.n) for r in merged) == [(False, 2), (True, 5)]


def test_latest_versions_picks_latest_then_greatest_file(spark):
    rows = [
        (1, "old", "a.csv", T0), (1, "new", "b.csv", T1), (1, "tie-lower", "a.csv", T1),
        (2, "only", "a.csv", T0), (2, "only", "a.csv", T0),  # an exact repeat inside a file
        (None, "nokey", "z.csv", T1),
    ]
    df = spark.createDataFrame(rows, "k bigint, v string, source_file string, landed_at timestamp_ntz")
    got = {r.k: r.v for r in latest_versions(df, ["k"]).collect()}
    assert got == {1: "new", 2: "only"}
    # The result does not depend on input order.
    shuffled = df.orderBy(F.rand(7)).repartition(3)
    assert sorted(latest_versions(shuffled, ["k"]).collect()) == sorted(latest_versions(df, ["k"]).collect())


def test_states_at_two_instants(spark):
    rows = [(1, "v1", "a", T0), (1, "v2", "b", T1), (2, "w", "a", T1)]
    df = spark.createDataFrame(rows, "k bigint, v string, source_file string, landed_at timestamp_ntz")
    out = {r.k: (r.s0.v if r.s0 else None, r.s1.v if r.s1 else None)
           for r in states_at(df, ["k"], {"s0": T0, "s1": T1}, ["v"]).collect()}
    assert out == {1: ("v1", "v2"), 2: (None, "w")}


@pytest.mark.parametrize("skew", [1, 5])
def test_latest_versions_hot_key(spark, skew):
    # One key holding most rows still reduces to one row.
    rows = [(7, f"v{i}", f"f{i:04d}", T0) for i in range(200 * skew)] + [(8, "x", "f", T0)]
    df = spark.createDataFrame(rows, "k bigint, v string, source_file string, landed_at timestamp_ntz")
    got = {r.k: r.v for r in latest_versions(df.repartition(8), ["k"]).collect()}
    assert got == {7: f"v{200 * skew - 1}", 8: "x"}


def test_changes_applied_to_first_state_give_second_state(spark):
    from strata import jobs, schemas
    from strata.operators.changes import table_changes
    from tests.support import data_dir

    base = data_dir("sf0.01")
    raw = spark.read.parquet(f"{base}/order_header.parquet")
    t1, t2 = jobs.CHANGES_FROM, jobs.CHANGES_TO

    def state(t):
        landed = raw.filter(F.col("landed_at") <= F.lit(t).cast("timestamp_ntz"))
        return {r.o_orderkey: tuple(r) for r in latest_versions(landed, schemas.ORDER_KEY, columns=schemas.ORDER_NAMES).collect()}

    before, after = state(t1), state(t2)
    applied = dict(before)
    for r in table_changes(raw, schemas.ORDER_KEY, schemas.ORDER_NAMES, t1, t2).collect():
        if r.change_type == "delete":
            del applied[r.o_orderkey]
        else:
            applied[r.o_orderkey] = tuple(r[c] for c in schemas.ORDER_NAMES)
    assert applied == after


def test_only_rows_that_may_match_are_parted_for_a_join(spark, monkeypatch):
    rows = spark.range(5000).selectExpr("if(id % 50 = 0, null, id div 2) k", "cast(id % 2 as int) n", "id")
    wanted = spark.range(100).selectExpr("cast(id * 40 as int) k", "1L n")
    touched, others = split_by_keys(rows, wanted, ["k", "n"])
    hit = {r.id for r in rows.join(wanted, ["k", "n"]).collect()}
    found, rest = ([r.id for r in part.collect()] for part in (touched, others))
    assert hit and hit <= set(found) and len(found) < len(hit) + 10 and sorted(found + rest) == list(range(5000))
    assert "hashpartitioning(k" not in others._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(key_filter, "MOST_KEYS", 99)
    assert [part.count() for part in split_by_keys(rows, wanted, ["k", "n"])] == [5000, 0]


def test_lines_exported_once_are_current_where_they_lie(spark):
    stored = RawTables(spark, data_dir("sf0.01")).order_line
    some = stored.orderBy("l_orderkey", "l_linenumber", "source_file").limit(300)
    lines = stored.union(some).union(some.withColumn("l_linenumber", F.lit(None).cast(stored.schema["l_linenumber"].dataType)))
    found, expected = (f(lines, schemas.LINE_NAMES) for f in (current_lines_in_place, current_lines))
    assert found.count() == expected.count() and found.exceptAll(expected).count() == 0
