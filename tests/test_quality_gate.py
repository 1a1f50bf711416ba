"""Every judged row is in silver or in quarantine, never in both."""

from strata import jobs
from strata.sources.warehouse import Warehouse
from tests.support import data_dir


def test_rows_are_either_in_silver_or_in_quarantine(spark, scratch):
    base = data_dir("odd")
    found = jobs.silver_quality_gate(spark, base, warehouse_root=scratch)
    wh = Warehouse(spark, scratch)
    for table, name, keys in (("customer", "customer_silver", ["c_custkey"]), ("orders", "orders_silver", ["o_orderkey"]),
                              ("lineitem", "lineitem_silver", ["l_orderkey", "l_linenumber"])):
        kept = {tuple(r) for r in wh.read("silver", name).select(*keys).collect()}
        held = [tuple(r)[:len(keys)] for r in found.where(found.table_name == table).select("row_key", "line_number").collect()]
        assert kept and held and not kept & set(held)
        assert len(kept) + len(held) == wh.read("judged", table).count()
    whole = wh.read("quarantine", "rows").where("table_name = 'orders'").first()
    assert whole.orders.o_orderkey == whole.row_key and whole.lineitem is None
