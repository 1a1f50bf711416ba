"""Keyed upsert of a source DataFrame into a target table, on plain Parquet.

``MERGE INTO`` needs a table format; here the merge is a pure DataFrame
function whose result the caller writes to a new location.  Semantics:

* a target row whose key is in the source takes every source value, NULLs
  included, except the ``keep`` columns, which keep the target's values;
* a source key absent from the target is inserted as given;
* target rows with other keys stay unchanged;
* NULL keys never match (NULL-key source rows are ignored, NULL-key target
  rows stay), unless ``null_safe`` is set, in which case NULL matches NULL,
  as a table keyed by a nullable date needs.

The source must hold one row per key (reduce it first, for example with
``latest_versions``).  Both sides are read once and meet in one full outer
join, where markers tell which side a row came from.  A merge into an empty
table plans as an insert.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.versions import _not_null

MATCHED = "_matched"


def marked_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """The merged table, with a boolean ``_matched`` column: NULL for target
    rows left alone, True for updated rows and False for inserted rows."""
    columns = list(target.columns)
    src = source.select(*columns, F.lit(True).alias("_new"))
    if not null_safe:
        src = src.filter(_not_null(list(keys)))
    old = target.select(*[F.col(c).alias(f"_old_{c}") for c in columns], F.lit(True).alias("_stored"))
    same = [old[f"_old_{k}"].eqNullSafe(src[k]) if null_safe else old[f"_old_{k}"] == src[k] for k in keys]
    joined = old.join(src, reduce(lambda a, b: a & b, same), "full")
    merged = [
        (F.when(F.col("_stored"), F.col(f"_old_{c}")).otherwise(F.col(c)) if c in keep
         else F.when(F.col("_new"), F.col(c)).otherwise(F.col(f"_old_{c}"))).alias(c)
        for c in columns
    ]
    return joined.select(*merged, F.when(F.col("_new"), F.coalesce("_stored", F.lit(False))).alias(MATCHED))


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    null_safe: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys`` (see the module notes)."""
    return marked_upsert(target, source, keys, keep, null_safe).drop(MATCHED)


def upsert_counts(marked: DataFrame) -> DataFrame:
    """One row: ``inserted``, ``updated`` and ``rows_processed`` of a merge
    produced by :func:`marked_upsert`."""
    return marked.agg(
        F.count_if(F.col(MATCHED) == F.lit(False)).alias("inserted"),
        F.count_if(F.col(MATCHED)).alias("updated"),
    ).select("inserted", "updated", (F.col("inserted") + F.col("updated")).alias("rows_processed"))
