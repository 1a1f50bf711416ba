"""Scans of stored tables.

Raw tables are Parquet data sets under one base folder, one per table name.
Scans are lazy: Catalyst prunes columns and pushes filters into the Parquet
reader, so callers select what they need and nothing else is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.sources.warehouse import stored_size


def table_path(base: str, name: str) -> str:
    base = base.rstrip("/")
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazy scan of the raw table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


class RawTables:
    """Named access to the raw tables of one warehouse folder.

    ``RawTables(spark, base).order_header`` is a lazy scan of that table.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def size(self) -> int:
        """Bytes of the files that hold the raw tables."""
        return sum(stored_size(self.spark, table_path(self.base, name)) for name in schemas.RAW_TABLES)
