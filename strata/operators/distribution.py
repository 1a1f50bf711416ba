"""Share of rows per stored value of one column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """``column``, ``count`` and ``percentage`` (of all rows, to 2 places,
    half away from zero).  NULL is one group.

    The grand total is a window over the grouped counts: one row per
    distinct value, not per input row, so the single-partition window sees
    only the small grouped result.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    pct = F.round(F.col("count").cast("decimal(20,0)") * F.lit(100) / total, 2)
    return counts.select(column, "count", pct.cast("double").alias("percentage"))
