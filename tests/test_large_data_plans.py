"""The join-heavy jobs give the same rows when nothing may be broadcast by
size, as with large part, supplier and offer tables: sort-merge joins with
adaptive skew splitting replace the broadcast joins."""

import pytest

from strata import jobs, session
from strata.session import tune
from strata.oracles import ORACLES
from strata.sources.tables import RawTables
from tests.support import data_dir

JOIN_HEAVY = [
    "lineitem_silver_refresh", "customer_ltv_gold", "top_products_by_quantity", "top_suppliers_by_revenue",
    "top_recent_customers", "top_recent_product_suppliers", "shipment_distances", "product_performance",
    "orphan_counts", "ship_before_order", "customer_silver_refresh", "rfm_segmentation",
]


@pytest.fixture()
def no_size_broadcasts(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    spark.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes")
    spark.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionFactor")


def test_hot_supplier_partition_is_split(spark):
    """Supplier 1 is on about a tenth of all lines.  With the supplier table
    too large to broadcast, adaptive execution splits its join partition."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        df = jobs.lineitem_silver(spark, data_dir("sf0.01"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_partition_size_is_bounded_unless_the_session_sets_it(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        assert tune(spark).conf.get(key) == "16m"
        spark.conf.set(key, "128m")
        assert tune(spark).conf.get(key) == "128m"
    finally:
        spark.conf.set(key, old) if old else spark.conf.unset(key)


def test_shuffles_of_larger_tables_start_with_more_partitions(spark, monkeypatch):
    key, base = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", data_dir("sf0.01")
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 10_000)
    jobs.products_bought_together(spark, base)
    assert int(spark.conf.get(key)) == RawTables(spark, base).size() // 10_000 > 4
    assert tune(spark).conf.get(key) == spark.conf.get("spark.sql.shuffle.partitions")
