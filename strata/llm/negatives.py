"""Hard negatives: vectors of another label that score just below a positive.

Every anchor has positives, its best matches of the same label.  A negative is
hard if its score lies within a range below a positive's.  Both searches are
exact, and most vectors are ruled out without their score.  A vector is cut
into segments, of which the means and deviations are stored.  Over a segment,
the inner product of two vectors is the length times (the product of their
means, plus or minus at most the product of their deviations).  Summed up,
that bounds the score from both sides.  Vectors that may still count are
looked at again in finer segments, and at last in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import persist

SHARD = 8192              # vectors, and anchors, that meet in one task at a time
LEVELS = (1, 4, 16)       # segments that a vector is cut into, coarse to fine
SEEDS = 64                # vectors scored first, to know what the others must reach


@dataclass
class Summary:
    """Means and deviations of all segments at one level, times the root of
    the segments' lengths."""

    means: np.ndarray
    deviations: np.ndarray


def summarise(vectors: np.ndarray) -> list[Summary]:
    out = []
    for parts in LEVELS:
        starts = np.unique(np.linspace(0, vectors.shape[1], min(parts, vectors.shape[1]) + 1).astype(int))
        lengths = np.diff(starts).astype(float)
        sums = np.add.reduceat(vectors, starts[:-1], axis=1).astype(float)
        squares = np.add.reduceat(vectors.astype(float) ** 2, starts[:-1], axis=1)
        means = sums / np.sqrt(lengths)
        out.append(Summary(means, np.sqrt(np.maximum(squares - means**2, 0))))
    return out


def _best(scores: np.ndarray, ids: np.ndarray, low: int | None, high: int | None, k: int) -> np.ndarray:
    """Places of the first k scores from high to low in a list sorted that way."""
    start = 0 if high is None else int(np.searchsorted(-scores, -high))
    stop = len(scores) if low is None else int(np.searchsorted(-scores, -low, "right"))
    return np.arange(start, max(start, min(stop, start + k)))


def search(
    ids: np.ndarray, vectors: np.ndarray, summaries: list[Summary], query: np.ndarray, query_summary: list[tuple[np.ndarray, np.ndarray]],
    alive: np.ndarray, ranges: list[tuple[int | None, int | None]], k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each range of scores (lowest, highest; None is open), ids and scores
    of the k best among the vectors ``alive``, ties by the smaller id."""
    least = [-np.inf if low is None else low for low, _ in ranges]
    most = max(np.inf if high is None else high for _, high in ranges)
    for level, (summary, (means, deviations)) in enumerate(zip(summaries, query_summary)):
        centre, spread = summary.means[alive] @ means, summary.deviations[alive] @ deviations
        slack = 0.5 + 1e-9 * (np.abs(centre) + spread)   # scores are whole numbers, bounds are rounded
        if level == 0 and len(alive) > 4 * SEEDS:
            # the k best of any vectors in a range are a bar for all others
            likely = np.argpartition(-np.where(centre - spread <= most, centre, -np.inf), SEEDS)[:SEEDS]
            scores = -np.sort(-(vectors[alive[likely]] @ query))
            for i, (low, high) in enumerate(ranges):
                found = _best(scores, ids, low, high, k)
                if len(found) == k:
                    least[i] = max(least[i], scores[found[-1]])
        kept = (centre + spread + slack >= min(least)) & (centre - spread - slack <= most)
        alive = alive[kept]
    scores = vectors[alive] @ query
    order = np.lexsort((ids[alive], -scores))
    alive, scores = alive[order], scores[order]
    places = [_best(scores, ids, low, high, k) for low, high in ranges]
    return [(ids[alive[at]], scores[at]) for at in places]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of whole numbers; doubles hold their scores exactly below 2**53."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return values.astype(float) if width * float(np.abs(values).max(initial=0)) ** 2 < 2**53 else values


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """(id, label, vector, width) of the rows that take part."""
    vector = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & fine & (F.size(vector_col) > 0))
    return kept.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), F.size(vector_col).alias("width"),
    )


def _meet(vectors: DataFrame, anchors: DataFrame, shards: int, blocks: int, best, schema: str) -> DataFrame:
    """Bring every block of anchors together with every shard of vectors."""

    def all_of(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n).cast("long")).cast("int")

    keys = ["width", "shard", "block"]
    here = vectors.withColumn("shard", part(shards)).withColumn("block", all_of(blocks))
    there = anchors.withColumn("block", part(blocks)).withColumn("shard", all_of(shards))
    names = [field.split()[0] for field in schema.split(", ")]

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            width = left["width"][0].as_py()
            ids, labels, matrix = left["id"].to_numpy(), left["label"].to_numpy(), _matrix(left["vector"], width)
            wanted, summaries = _matrix(right["vector"], width), summarise(matrix)
            if matrix.dtype != wanted.dtype:
                matrix, wanted = matrix.astype(np.int64), wanted.astype(np.int64)
            asked, own = summarise(wanted), right.drop_columns(["vector"]).to_pylist()
            for i, anchor in enumerate(own):
                rows += best(anchor, ids, labels, lambda alive, ranges, k, i=i: search(ids, matrix, summaries, wanted[i], [(s.means[i], s.deviations[i]) for s in asked], alive, ranges, k))
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.table({name: pa.array(np.array(column, np.int64)) for name, column in zip(names, columns)})

    return here.groupBy(*keys).cogroup(there.groupBy(*keys)).applyInArrow(meet, schema)


def hard_negatives(
    df: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, most_percent: int = 100,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) for every row of ``anchors`` against all rows of ``df``.

    Scores are inner products of the components taken as floor(scale * x).  An
    anchor's positives are its best matches of the same label.  For each, the
    best ``negatives`` rows of other labels follow whose score is between
    ``least_percent`` and ``most_percent`` hundredths of the positive's, ranked
    from 1.  Ties go to the smaller id.  A positive without such rows is left out.

    Rows without an id or a label, and vectors that are null, empty or hold null
    or non-finite components, take no part.  Rows with the anchor's id are never
    its matches.  Repeated rows are matches of their own; a repeated anchor
    counts once.  Vectors are compared with those of the same length.
    """
    vectors = persist(whole_vectors(df, id_col, vector_col, label_col, scale), "vectors")
    asked = persist(whole_vectors(anchors, id_col, vector_col, label_col, scale).dropDuplicates(["id"]), "anchors")
    shards, blocks = vectors.count() // SHARD + 1, asked.count() // SHARD + 1

    def matches(anchor, ids, labels, find):
        alive = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        return [(anchor["id"], *pair) for pair in zip(*find(alive, [(None, None)], positives)[0])]

    found = _meet(vectors, asked, shards, blocks, matches, "id long, positive_id long, positive_score long")
    best = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
    pairs = found.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    paired = persist(asked.join(pairs, "id"), "positives")

    def misleading(anchor, ids, labels, find):
        alive = np.flatnonzero((labels != anchor["label"]) & (ids != anchor["id"]))
        own = anchor["positives"]
        ranges = [(-(-least_percent * p["positive_score"] // 100), most_percent * p["positive_score"] // 100) for p in own]
        return [(anchor["id"], p["place"], p["positive_id"], p["positive_score"], *pair) for p, pairs in zip(own, find(alive, ranges, negatives)) for pair in zip(*pairs)]

    columns = "id long, place long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _meet(vectors, paired, shards, blocks, misleading, columns)
    best = Window.partitionBy("id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return ranked.select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
