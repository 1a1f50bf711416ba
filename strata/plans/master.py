"""Keeping the reference tables current, and the names that silver took from them.

Files of regions, nations, suppliers, parts and offers are upserted into the
five reference tables.  Silver copies some of their columns into its rows, so
a renamed part or supplier leaves the old name on order lines that have long
been loaded.  The lines are found by the changed keys alone: an order line
whose part and supplier didn't change isn't compared with any catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.merge import upsert
from strata.operators.versions import latest_versions
from strata.plans.current import nations, regions
from strata.sources import landing as L
from strata.sources.tables import RawTables
from strata.sources.warehouse import Warehouse, run_together

# Per kind of file: the raw table that it updates and its key.
REFERENCE_TABLES = {
    "region": ("geo_region", ["r_regionkey"]),
    "nation": ("geo_nation", ["n_nationkey"]),
    "supplier": ("supplier_accounts", ["s_suppkey"]),
    "part": ("part_catalog", ["p_partkey"]),
    "partsupp": ("part_supply", ["ps_partkey", "ps_suppkey"]),
}
LAYER = "reference"


def latest_records(bronze: DataFrame, kind: str) -> DataFrame:
    """The record that counts per key of loaded reference rows: the last one
    landed, then of the greatest file name, then with the highest number."""
    columns = [f.name for f in L.LAYOUTS[kind]]
    return latest_versions(bronze, REFERENCE_TABLES[kind][1], order=("landed_at", "source_file", "record_no"), columns=columns)


def merge_reference(table: DataFrame, records: DataFrame, keys: list[str]) -> DataFrame:
    """``table`` with ``records`` upserted.  Columns that the files don't
    carry keep their values and are NULL in new rows."""
    extra = [c for c in table.columns if c not in records.columns]
    filled = records.select("*", *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in extra])
    return upsert(table, filled, keys, keep=extra)


def _corrected(rows: DataFrame, new: dict[str, Column], run_ts) -> DataFrame:
    """``rows`` with the values ``new``; those that differ from before get
    ``run_ts`` as their load time."""
    differs = F.lit(False)
    for name, value in new.items():
        differs = differs | ~F.col(name).eqNullSafe(value)
    stamped = F.when(differs, F.lit(run_ts).cast("timestamp_ntz")).otherwise(F.col("load_timestamp"))
    columns = {**new, "load_timestamp": stamped}
    return rows.select(*[columns.get(c, F.col(c)).alias(c) for c in rows.columns if not c.startswith("_")])


def rename_lines(lines: DataFrame, parts: DataFrame, suppliers: DataFrame, run_ts) -> DataFrame:
    """Line silver with the names and types of the changed ``parts`` and the
    names of the changed ``suppliers`` (each one row per key)."""
    p = parts.select(F.col("p_partkey").alias("_p"), F.col("p_name").alias("_p_name"), F.col("p_type").alias("_p_type"))
    s = suppliers.select(F.col("s_suppkey").alias("_s"), F.col("s_name").alias("_s_name"))
    found = lines.join(p, F.col("l_partkey") == F.col("_p"), "left").join(s, F.col("l_suppkey") == F.col("_s"), "left")
    return _corrected(found, {
        "l_part_name": F.when(F.col("_p").isNull(), F.col("l_part_name")).otherwise(F.col("_p_name")),
        "l_part_type": F.when(F.col("_p").isNull(), F.col("l_part_type")).otherwise(F.col("_p_type")),
        "l_supplier_name": F.when(F.col("_s").isNull(), F.col("l_supplier_name")).otherwise(F.col("_s_name")),
    }, run_ts)


def rename_places(customers: DataFrame, geo_nation: DataFrame, geo_region: DataFrame, run_ts) -> DataFrame:
    """Customer silver with the nation and region names of the given tables."""
    n = nations(geo_nation, [F.col("n_nationkey").alias("_n"), F.col("n_name").alias("_n_name"), F.col("n_regionkey").alias("_n_region")])
    r = regions(geo_region, [F.col("r_regionkey").alias("_r"), F.col("r_name").alias("_r_name")])
    found = customers.join(n, F.col("c_nationkey") == F.col("_n"), "left").join(r, F.col("_n_region") == F.col("_r"), "left")
    return _corrected(found, {"c_nation_name": F.col("_n_name"), "c_regionkey": F.col("_n_region"), "c_region_name": F.col("_r_name")}, run_ts)


def refresh_master_data(raw: RawTables, files: DataFrame, wh: Warehouse, bronze_root: str, run_ts) -> dict[str, DataFrame]:
    """Apply the accepted reference ``files`` to the five reference tables of
    ``wh`` (which start as the raw tables, repeated rows once), then correct
    the names in the line and customer silver that ``wh`` holds.

    Returns the tables as written, by name.  Applying the same files again
    changes no row."""
    bronze = L.load_reference_tables(files, bronze_root)
    changes = {kind: latest_records(bronze[kind], kind) for kind in REFERENCE_TABLES}

    def update(kind: str) -> DataFrame:
        name, keys = REFERENCE_TABLES[kind]
        stored = wh.read(LAYER, name)
        table = raw.table(name).distinct() if stored is None else stored
        return wh.write(merge_reference(table, changes[kind], keys), LAYER, name)

    tables = run_together({REFERENCE_TABLES[kind][0]: (lambda k=kind: update(k)) for kind in REFERENCE_TABLES})
    lines, customers = wh.read("silver", "lineitem_silver"), wh.read("silver", "customer_silver")
    silver = run_together({
        "lineitem_silver": lambda: wh.write(rename_lines(lines, changes["part"], changes["supplier"], run_ts), "silver", "lineitem_silver"),
        "customer_silver": lambda: wh.write(
            rename_places(customers, tables["geo_nation"], tables["geo_region"], run_ts), "silver", "customer_silver"),
    })
    return tables | silver
