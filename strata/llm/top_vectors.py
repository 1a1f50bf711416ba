"""Exact top-k inner products by MaxScore.

Each component of a query is a term whose postings are the vectors' values
there.  In a shard, a term can add no more than its bound to a score.  Terms
with large bounds are essential: their postings are traversed for all
vectors.  The others are probed step by step, and only for vectors that can
still reach the k-th best score.  Shards return their k best, which are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD = 8192      # vectors, and queries, that meet in one task at a time
STEP = 8          # terms probed between two looks at who is still competitive


def best_of_shard(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best vectors of a shard, without the query's own."""
    high, low = query * vectors.max(0), query * vectors.min(0)
    high, low = np.maximum(high, low), np.minimum(high, low)
    order = np.argsort(low - high, kind="stable")
    rest = np.append(np.cumsum(high[order][::-1])[::-1], 0)   # the most that terms from here on add
    spread = np.append(np.cumsum((high - low)[order][::-1])[::-1], 0)
    essential = max(1, int(np.searchsorted(-spread, -spread[0] / 2)))
    alive = np.flatnonzero(ids != own)
    scores = vectors[:, order[:essential]] @ query[order[:essential]]
    scores = scores[alive]
    if len(alive) > k:
        first = alive[np.argpartition(-scores, k - 1)[:k]]
        least = (vectors[first] @ query).min()
        done = essential
        while True:
            competitive = scores + rest[done] >= least
            alive, scores = alive[competitive], scores[competitive]
            if done == len(order):
                break
            terms = order[done:done + STEP]
            scores, done = scores + vectors[np.ix_(alive, terms)] @ query[terms], min(done + STEP, len(order))
    elif essential < len(order):
        scores = scores + vectors[np.ix_(alive, order[essential:])] @ query[order[essential:]]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive][best], scores[best]


def top_inner_products(df: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score) of the k rows of ``df`` with the highest inner
    products for each row of ``queries``, components taken as
    floor(scale * x).

    Ties go to the smaller id; rows with the query's id are left out.  Rows
    without an id, and vectors that are null or hold null or non-finite
    components, take no part.  Vectors are compared with those of the same
    length; empty ones have none.  Repeated rows are candidates of their own.
    Every query meets every vector, in blocks of SHARD by SHARD.
    """

    def whole(rows: DataFrame) -> DataFrame:
        vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
        fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        kept = rows.where(F.col(id_col).isNotNull() & fine & (F.size(vector_col) > 0))
        return kept.select(F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), F.size(vector_col).alias("width"))

    vectors, asked = whole(df), whole(queries)
    shards, blocks = vectors.count() // SHARD + 1, asked.count() // SHARD + 1
    here = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards).cast("long"))).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    there = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long"))).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            ids, matrix = left["id"].to_numpy(), np.stack(left["vector"].to_numpy())
            wanted = np.stack(right["vector"].to_numpy())
            # doubles are exact while sums stay below 2**53
            if float(np.abs(matrix).max()) * float(np.abs(wanted).max()) * matrix.shape[1] < 2**53:
                matrix, wanted = matrix.astype(float), wanted.astype(float)
            for own, query in zip(right["id"].tolist(), wanted):
                found, scores = best_of_shard(ids, matrix, own, query, k)
                out += zip([own] * len(found), found.tolist(), scores.astype(np.int64).tolist())
        return pd.DataFrame(out, columns=["query_id", "id", "score"]).astype("int64")

    keys = ["width", "shard", "block"]
    found = here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
