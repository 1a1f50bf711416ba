"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import persist


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is
    its smallest node.

    Alternates two steps until nothing changes: every node's larger
    neighbours, then its smaller ones, are tied to the smallest neighbour.
    Both group by node with no more rows than there are edges, and a group is
    reduced to its minimum before the shuffle.  An empty graph has no rows.
    """
    edges = persist(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = persist(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct(), "edges")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = persist(
            large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")).where("a <> b").distinct(),
            "edges",
        )
        after = _fingerprint(small)
        if after == before:
            return small.select(F.col("a").alias("node"), F.col("b").alias("component")).union(small.select("b", "b").distinct())
        edges, before = small, after


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and a checksum that doesn't depend on their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
