"""Current version per key of a table that receives repeated exports.

Raw exports carry every version of a row, each tagged with the file it came
in (``source_file``) and when that file landed (``landed_at``).  The current
version of a key is the row with the latest ``landed_at``, ties going to the
greatest ``source_file``.

The reduction is ``row_number() over (partition by key order by version
desc) = 1``.  Spark plans that filter as a group limit on both sides of the
shuffle: each task first keeps the newest row per key of its own input, so a
key that holds a large share of all rows crosses the shuffle as one row per
task instead of landing whole in one task.  Column pruning passes through
the window, so only the columns a job reads are scanned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION_ORDER = ("landed_at", "source_file")


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_versions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = VERSION_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-NULL key: the row that is greatest by ``order``.

    ``columns`` limits the columns returned (by default all columns of
    ``df``, in their order).  Rows equal in the key and in ``order`` must be
    copies of each other, which makes the result independent of input
    order."""
    keys = list(keys)
    cols = list(columns) if columns is not None else list(df.columns)
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    ranked = df.filter(_not_null(keys)).withColumn("_rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("_rank") == 1).select(*cols)


def states_at(
    df: DataFrame,
    keys: Sequence[str],
    instants: dict[str, object],
    columns: Sequence[str],
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """The current version of every key as of several instants, in one pass.

    For each ``name -> t`` of ``instants`` the result has a struct column
    ``name`` holding the latest version landed at or before ``t`` (NULL when
    none had landed).  One aggregation serves all instants: ``max_by``
    ignores rows whose ordering value is NULL, so each instant's ordering is
    NULL for rows that landed after it.  No self-join is needed.
    """
    keys = list(keys)
    payload = [c for c in columns if c not in keys]
    latest = max(instants.values())
    aggs = []
    for name, t in instants.items():
        ts = F.lit(t).cast("timestamp_ntz")
        ordering = F.when(F.col(order[0]) <= ts, F.struct(*order))
        aggs.append(F.max_by(F.struct(*payload), ordering).alias(name))
    return (
        df.filter(_not_null(keys) & (F.col(order[0]) <= F.lit(latest).cast("timestamp_ntz")))
        .groupBy(*keys)
        .agg(*aggs)
    )
