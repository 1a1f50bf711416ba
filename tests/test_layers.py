"""Full refresh of all layers: silver before gold, and a rerun over the
same inputs changes nothing but audit timestamps."""

import datetime as dt

from strata import jobs
from strata.plans import layers
from strata.sources.warehouse import Warehouse
from tests.support import assert_same_rows, data_dir

AUDIT = {"first_loaded_at", "last_updated_at", "load_timestamp"}


def test_second_run_changes_only_audit_columns(spark, scratch):
    base = data_dir("sf0.01")
    first = {r.table_name: r.row_count for r in
             jobs.full_layer_refresh(spark, base, run_ts=dt.datetime(2025, 1, 2), warehouse_root=scratch).collect()}
    wh = Warehouse(spark, scratch)
    before = {n: wh.read(layer, n) for layer, names in (("silver", layers.SILVER_TABLES), ("gold", layers.GOLD_TABLES))
              for n in names}
    second = {r.table_name: r.row_count for r in
              jobs.full_layer_refresh(spark, base, run_ts=dt.datetime(2025, 1, 3), warehouse_root=scratch).collect()}
    assert first == second
    assert set(first) == set(layers.SILVER_TABLES + layers.GOLD_TABLES)
    for layer, names in (("silver", layers.SILVER_TABLES), ("gold", layers.GOLD_TABLES)):
        for name in names:
            after = wh.read(layer, name)
            cols = [c for c in after.columns if c not in AUDIT]
            assert_same_rows([tuple(r) for r in after.select(*cols).collect()],
                             [tuple(r) for r in before[name].select(*cols).collect()], cols, name)
    orders = wh.read("silver", "orders_silver")
    assert orders.filter("first_loaded_at != timestamp_ntz'2025-01-02 00:00:00'").count() == 0
    assert orders.filter("last_updated_at != timestamp_ntz'2025-01-03 00:00:00'").count() == 0
    assert wh.versions("silver", "orders_silver") == [0, 1]
