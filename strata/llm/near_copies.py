"""Exact join of documents by the Jaccard similarity of their word shingles.

The join follows a token-group matrix.  Similar documents form groups, the
matrix holds the union of each group's shingles, and a document is compared
with the members of a group only if enough of its shingles are in the union.

Most documents resemble no other, and a part of their shingles shows it: take
each set in the order of its hashes.  If two sets reach the similarity, then
at most ``spare`` shingles of either lack a partner in the other, so of the
first ``spare + 1 + n // 10`` more than ``n // 10`` are among the other's first
ones too (for the set whose part ends earlier).  A set that shares fewer with
any others has no link.  The matrix then holds all shingles of the sets that
are left.  There, ``spare + 1`` shingles of a set, such as its rarest, lead to
every partner, and a partner's group holds all but ``spare``.

Groups are made so that few of them share a shingle, whether it comes from a
document with thousands of near copies or from a passage that thousands of
otherwise different documents quote: a set belongs to the group of its most
frequent shingle, which nearly all of them have in common.  Large clusters
whose links are known already form groups of their own, which their members
needn't search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.storage import persist
from strata.llm.words import Texts, grouped, mix, powers, signed, text_blocks, word_hashes
from strata.operators.key_filter import split_by_keys

SHINGLE = 5
PERCENT = 80
ORDERS = 4                  # sorts in which close sets are compared
NEAREST = 5                 # sets before it that each is compared with
CLUSTER = 1000              # linked sets that make up a group of their own
BLOCK_SHINGLES = 500_000    # of a group's members that one task holds at a time
HELD_SHINGLES = 1_000_000
SHINGLES_A_SHARD = 1_000_000


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """Each text's different shingles as sorted 64-bit hashes.  A text of fewer
    than ``size`` words has one, the whole of it; one without words has none."""
    words, first = word_hashes(texts, lower=True)
    sums = np.zeros(len(words), np.uint64)
    text_end = np.repeat(first[1:], np.diff(first))
    for k, factor in enumerate(powers(size + 1)[1:]):
        inside = np.arange(len(words) - k)[np.arange(k, len(words)) < text_end[:len(words) - k]]
        sums[inside] += words[inside + k] * factor
    sums = mix(sums)
    return [np.unique(sums[a:max(a + 1, b - size + 1)]) if b > a else sums[:0] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def _set_id(shingles: np.ndarray) -> int:
    return int(signed(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))))[0])


def _spare(n, percent: int):
    """How many of n shingles may lack a partner."""
    return n - (percent * n + 99) // 100


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, set_id, n) for rows (id, text)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                own = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array([_set_id(x) for x in own], pa.int64()), pa.array([len(x) for x in own], pa.int64())],
                    names=["id", "set_id", "n"],
                )

    return docs.select("id", "text").mapInArrow(sets, "id long, set_id long, n long")


def shared_shingles(docs: DataFrame, size: int, percent: int, shards: int, whole: bool) -> DataFrame:
    """(token, set_id) of shingles that at least two different sets have, from
    the ``whole`` sets or the first part of each."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def deal():
            tokens, sets = (np.concatenate(x) for x in zip(*held))
            held.clear()
            once, _ = grouped(mix(tokens + mix(sets)))  # copies within the task
            shard = (mix(tokens[once]) % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                rows = once[at]
                yield pa.RecordBatch.from_arrays([pa.array([int(shard[at[0]])]), pa.array([tokens[rows].tobytes()]), pa.array([sets[rows].tobytes()])], names=["shard", "tokens", "sets"])

        for batch in batches:
            for texts in text_blocks(batch.column(0)):
                for own in shingle_sets(texts, size):
                    if len(own):
                        first = own if whole else own[:_spare(len(own), percent) + 1 + len(own) // 10]
                        held.append((first, np.full(len(first), _set_id(own), np.int64).view(np.uint64)))
                        n += len(first)
                if n >= HELD_SHINGLES:
                    yield from deal()
                    n = 0
        if held:
            yield from deal()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.frombuffer(t, np.uint64), np.frombuffer(s, np.uint64)) for batch in batches for t, s in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        if held:
            tokens, sets = (np.concatenate(x) for x in zip(*held))
            once, _ = grouped(mix(tokens + mix(sets)))
            tokens, sets = tokens[once], sets[once]
            _, which = grouped(tokens)
            rows = np.flatnonzero(np.bincount(which)[which] > 1)
            for at in range(0, len(rows), 100_000):
                part = rows[at:at + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(signed(tokens[part])), pa.array(signed(sets[part]))], names=["token", "set_id"])

    dealt = docs.select("text").mapInArrow(index, "shard long, tokens binary, sets binary")
    return dealt.repartition(shards, "shard").mapInArrow(match, "token long, set_id long")


def _possible(matrix: DataFrame, sets: DataFrame, least: str) -> DataFrame:
    """Matrix rows, with the number of sets that share the shingle, of the sets
    that have ``least`` shared shingles."""
    counts = matrix.groupBy("set_id").agg(F.count("*").alias("shared"))
    live = counts.join(sets.select("set_id", "n"), "set_id").where(f"shared >= {least}").select("set_id")
    # counted in a window, as rows would be shuffled twice to count and join them
    return matrix.join(live, "set_id").withColumn("df", F.count("*").over(Window.partitionBy("token"))).where("df > 1")


def group_members(matrix: DataFrame, sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """(set_id, n, group_id, blocks, searched) for the sets of the matrix.

    ``clusters`` (set_id, cluster) has the links known so far.  ``blocks`` is
    the number of parts that the group is opened in, and ``searched`` whether
    its members have partners to look for within it."""
    hubs = matrix.groupBy("set_id").agg(F.max(F.struct("df", "token"))["token"].alias("hub"))
    known = hubs.join(sets.select("set_id", "n"), "set_id").join(clusters, "set_id", "left").withColumn("cluster", F.coalesce("cluster", "set_id"))
    known = known.join(known.groupBy("cluster").agg(F.count("*").alias("linked")), "cluster")
    placed = known.withColumn("group_id", F.when(F.col("linked") >= CLUSTER, F.col("cluster")).otherwise(F.col("hub")))
    groups = placed.groupBy("group_id").agg(
        F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"), (F.min("cluster") < F.max("cluster")).alias("searched"))
    return placed.join(groups, "group_id").select("set_id", "n", "group_id", "blocks", "searched")


def groups_to_open(matrix: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(set_id, group_id) for every group that may hold partners of a set: its
    own and those that share one of its rarest shingles.  Of two groups, the
    sets of the one with the smaller id ask for the other."""
    placed = matrix.select("token", "set_id").join(members.select("set_id", "group_id"), "set_id")
    union = placed.select("token", F.col("group_id").alias("other")).distinct()
    wide = union.groupBy("token").agg(F.count("*").alias("width")).where("width > 1")
    shared = placed.join(wide, "token").join(members.select("set_id", "n"), "set_id")
    own = Window.partitionBy("set_id")
    # the shingles that no other group has are the rarest, and lead nowhere
    place = F.row_number().over(own.orderBy("width", "token")) + F.col("n") - F.count("*").over(own)
    rare = shared.withColumn("place", place).where(f"place <= n - floor(({percent} * n + 99) / 100) + 1")
    others = rare.join(union, "token").where("group_id < other").select("set_id", F.col("other").alias("group_id")).distinct()
    return others.union(members.where("searched").select("set_id", "group_id"))


def open_groups(asked: DataFrame, members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that tie every set to its partners in the groups that it
    asks for.

    A group is opened in blocks, and its queries are dealt into as many parts.
    Each block meets each part in one task, which first checks how much of the
    query the union of the block holds.  Partners that a task has tied
    together before are named by one of them, so there are no more pairs than
    queries and members."""
    part, every = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    block = F.xxhash64("group_id", "part", "deal")
    inside = members.select("group_id", "set_id", part.alias("part"), every.alias("deal")).select(block.alias("block"), F.lit(0).alias("role"), "set_id")
    groups = members.select("group_id", "blocks").distinct()
    queries = asked.join(groups, "group_id").select("group_id", "set_id", part.alias("deal"), every.alias("part")).select(block.alias("block"), F.lit(1).alias("role"), "set_id")
    rows = inside.join(queries.select("block").distinct(), "block").union(queries).join(texts, "set_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, own_ids, own_sets, tokens, owner, tied = None, [], [], None, None, None
        for batch in batches:
            blocks, roles, ids = (batch.column(k).to_pylist() for k in range(3))
            pairs = []
            for part in text_blocks(batch.column(3)):
                for i, query in enumerate(shingle_sets(part, size), part.first):
                    if blocks[i] != block:
                        block, own_ids, own_sets, tokens = blocks[i], [], [], None
                    if roles[i] == 0:
                        own_ids.append(ids[i])
                        own_sets.append(query)
                        continue
                    if not own_sets:  # a block that no member fell into
                        continue
                    if tokens is None:
                        sizes = np.array([len(x) for x in own_sets])
                        tokens, owner, tied = np.concatenate(own_sets), np.repeat(np.arange(len(own_sets)), sizes), np.arange(len(own_sets))
                        order = np.argsort(tokens, kind="stable")
                        tokens, owner = tokens[order], owner[order]
                    low, high = np.searchsorted(tokens, query), np.searchsorted(tokens, query, "right")
                    if 100 * int((high > low).sum()) < percent * len(query):
                        continue
                    counts = high - low
                    at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
                    both = np.bincount(owner[at], minlength=len(own_sets))
                    partners = np.unique(tied[100 * both >= percent * (len(query) + sizes - both)])
                    pairs += [(ids[i], own_ids[k]) for k in partners.tolist() if own_ids[k] != ids[i]]
                    if len(partners) > 1:
                        tied[np.isin(tied, partners)] = partners[0]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return rows.repartition("block").sortWithinPartitions("block", "role").select("block", "role", "set_id", "text").mapInArrow(compare, "a long, b long")


def link_near_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Per row: the id, ``n_shingles`` and ``component_id``, the smallest id that
    it reaches over links.

    Two documents link if their shingle sets (of ``size`` words, A-Z taken as
    a-z) have a Jaccard similarity of at least ``percent`` hundredths.  A null
    text or one without words has no shingles, links with nothing and is its
    own component.  Rows with a null id take part and come back with a null
    id; they never name a component unless all of it lacks ids.  Repeated rows
    come back as often.  Other columns aren't returned.  Shingles and sets are
    compared by 64-bit hashes.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = persist(document_sets(docs, size), "document-sets")
    sets = persist(rows.where("n > 0").groupBy("set_id").agg(F.min("id").alias("low"), F.first("n").alias("n")), "sets")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    total = sets.agg(F.sum("n")).first()[0] or 0
    part = shared_shingles(docs, size, percent, max(cores, 3 * total // 10 // SHINGLES_A_SHARD + 1), whole=False)
    counts = part.groupBy("set_id").agg(F.count("*").alias("shared"))
    possible = persist(counts.join(sets, "set_id").where("shared > floor(n / 10)").select("set_id", "low", "n"), "possible")
    texts = persist(docs.join(possible.select("set_id", F.col("low").alias("id")), "id").select("set_id", "text"), "texts")

    total = possible.agg(F.sum("n")).first()[0] or 0
    needed = f"floor(({percent} * n + 99) / 100)"
    matrix = persist(shared_shingles(texts, size, percent, max(cores, total // SHINGLES_A_SHARD + 1), whole=True), "matrix")
    matrix = persist(_possible(matrix, sets, needed), "matrix")
    # a few texts too many do no harm, while an exact join would shuffle them all
    texts, _ = split_by_keys(texts, matrix.select("set_id").distinct(), ["set_id"])

    links = persist(neighbours(texts, size, percent), "links")
    clusters = components(links).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    members = persist(group_members(matrix, sets, clusters), "members")
    more = persist(open_groups(groups_to_open(matrix, members, percent), members, texts, size, percent), "more-links")
    found = components(links.union(more)).select(F.col("node").alias("set_id"), F.col("component").alias("part"))

    parts = persist(sets.join(found, "set_id", "left").withColumn("part", F.coalesce("part", "set_id")), "parts")
    names = parts.groupBy("part").agg(F.min("low").alias("component_id"))
    named = persist(parts.join(names, "part").select("set_id", "component_id"), "named")
    alone = rows.where("n = 0").select("id", F.col("n").alias("n_shingles"), F.col("id").alias("component_id"))
    linked = rows.where("n > 0").join(named, "set_id").select("id", F.col("n").alias("n_shingles"), "component_id")
    return linked.union(alone).withColumnRenamed("id", id_col)


def neighbours(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Similar pairs (a, b) among sets that stand close together when sorted by
    their smallest shingles under several orders of the hashes.

    Very similar sets mostly begin alike, so nearly every near copy meets
    another, each after a fixed number of comparisons.  These pairs only form
    the groups; links that they miss are found through the matrix."""

    def sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch.column(1)):
                keys, rows = [], []
                for i, own in enumerate(shingle_sets(part, size)):
                    for order in range(ORDERS):
                        low = np.sort(mix(own + np.uint64(order)))[:6] if order else own[:6]
                        keys.append(bytes([order]) + low.astype(">u8").tobytes())
                        rows.append(part.first + i)
                yield pa.RecordBatch.from_arrays([pa.array(keys), *(c.take(pa.array(rows)) for c in batch.columns)], names=["sort_key", "set_id", "text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: list[tuple[int, np.ndarray]] = []
        for batch in batches:
            ids, pairs = batch.column(0).to_pylist(), []
            for part in text_blocks(batch.column(1)):
                for i, own in enumerate(shingle_sets(part, size), part.first):
                    pairs += [(ids[i], other) for other, theirs in before if other != ids[i] and _reaches(own, theirs, percent)]
                    before = [*before[1 - NEAREST:], (ids[i], own)]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    keyed = texts.select("set_id", "text").mapInArrow(sort_keys, "sort_key binary, set_id long, text string")
    return keyed.repartitionByRange("sort_key", "set_id").sortWithinPartitions("sort_key", "set_id").select("set_id", "text").mapInArrow(compare, "a long, b long")


def _reaches(own: np.ndarray, other: np.ndarray, percent: int) -> bool:
    if 100 * min(len(own), len(other)) < percent * max(len(own), len(other)):
        return False
    both = int((other[np.minimum(np.searchsorted(other, own), len(other) - 1)] == own).sum())
    return 100 * both >= percent * (len(own) + len(other) - both)
