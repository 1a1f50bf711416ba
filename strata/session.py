"""Session settings the jobs rely on, and where durable scratch data goes."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# SQL settings applied at run time; they change planning only, never results.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# Partitions are joined together up to this many compressed bytes.  Rows take
# some thirty times as much memory once a task sorts or groups them.
PARTITION_SIZE = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}

# Small partitions are joined at run time, but large ones are only split where
# a join is skewed.  So a shuffle starts with one for this many stored bytes;
# the most is there to keep the number of shuffled blocks bearable.
STORED_BYTES_PER_PARTITION = 4 << 20
MOST_PARTITIONS = 10_000


def tune(spark: SparkSession, stored_bytes: int = 0) -> SparkSession:
    """Turn on adaptive execution (runtime re-planning, skew-join splitting),
    with partitions that tasks can hold unless the session sets their size.

    ``stored_bytes`` is the size of the tables that a job reads.  The number of
    partitions that its shuffles start with grows with it, so that the memory
    of a task doesn't."""
    unset = {key: value for key, value in PARTITION_SIZE.items() if spark.conf.get(key, None) is None}
    for key, value in (RUNTIME_SETTINGS | unset).items():
        spark.conf.set(key, value)
    partitions = min(stored_bytes // STORED_BYTES_PER_PARTITION, MOST_PARTITIONS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                   str(max(partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` in memory (spilling to disk) while it is used several
    times, and release it afterwards.  This caches; it does not cut lineage,
    so a lost executor's blocks are recomputed from the source."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()
