"""Rows of a large table parted by whether a smaller one has their key,
without a shuffle of the large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_GROUP = 16

# Above this many wanted keys their hashes are too much to broadcast.
MOST_KEYS = 10_000_000


def split_by_keys(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows that may have a key of ``wanted``, rows that surely have none).

    Only 32-bit hashes of the wanted keys are broadcast, in groups, which take
    some 10 bytes a key.  Two keys may share a hash, so the first part can hold
    a few other rows and still needs an exact join.  With more than
    ``MOST_KEYS`` wanted keys it holds all rows."""
    def key_hash() -> F.Column:  # integers of any width hash alike as text
        return F.xxhash64(*[F.col(k).cast("string") for k in keys])

    count = wanted.count()
    if count > MOST_KEYS:
        return rows, rows.limit(0)
    groups = count // KEYS_PER_GROUP + 1
    hashes = wanted.select(F.pmod(key_hash(), F.lit(groups)).alias("_group"), F.hash(key_hash()).alias("_hash")).groupBy("_group").agg(
        F.collect_set("_hash").alias("_hashes"))
    marked = rows.withColumn("_group", F.pmod(key_hash(), F.lit(groups))).join(F.broadcast(hashes), "_group", "left")
    found = F.coalesce(F.array_contains("_hashes", F.hash(key_hash())), F.lit(False))
    return tuple(marked.filter(part).select(*rows.columns) for part in (found, ~found))
