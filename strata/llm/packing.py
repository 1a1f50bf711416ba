"""Best-fit decreasing packing of tokenised documents into training windows.

Documents are cut into full windows and a rest.  Rests are placed from the
longest to the shortest, each into the open window that it fills best; a
segment tree over remaining capacities finds that window.  Documents are
dealt by a hash into shards of tens of thousands, each packed by one task,
so the few windows that a shard leaves open are all that sharding costs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import persist
from strata.llm.subwords import encoder, tokenizer_path
from strata.llm.words import text_blocks

WINDOW = 2048
END_ID = 1
SHARD_PIECES = 20_000


class OpenWindows:
    """Open windows by remaining capacity: a segment tree whose leaf c tells
    how many windows have exactly c left."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, capacity: int, n: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += n
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        if capacity:
            self.windows[capacity].append(window)
            self._add(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least capacity of at least
        ``need``, and that capacity."""
        node = need + self.leaves
        while not self.tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.windows[capacity].pop(), capacity


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; ``lengths`` must fall."""
    opened, number, offset, n = OpenWindows(window), np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        found = opened.take(length) if length < window else None
        if found is None:
            found, n = (n, window), n + 1
        number[i], offset[i] = found[0], window - found[1]
        opened.put(found[0], found[1] - length)
    return number, offset


def cut_documents(df: DataFrame, id_col: str, text_col: str, tokenizer: str | None, window: int, keep_ids: bool) -> DataFrame:
    """One row per piece: full windows and the rest of each document's ids,
    with the end id behind the last."""
    path = tokenizer_path(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                ids, first = encoder(path).encode(texts)
                ids, out = ids.astype("<u4"), []
                for i in range(len(texts)):
                    own = np.append(ids[first[i]:first[i + 1]], np.uint32(END_ID)).astype("<u4").tobytes()
                    for at in range(0, len(own), 4 * window):
                        piece = own[at:at + 4 * window]
                        out.append((i, at // 4, len(piece) // 4, zlib.crc32(piece), len(own) // 4, piece if keep_ids else None))
                row, *columns = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first).take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                    names=["id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
                )

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def pack_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Place every document's ids in sequences of at most ``window`` ids.

    Per piece: the document's id, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id``, ``offset`` there and, with ``keep_ids``, the ids as bytes.
    A null or empty text is the end id alone.  Repeated rows are documents of
    their own; other columns aren't returned.  An empty table gives no rows.
    """
    pieces = persist(cut_documents(df, id_col, text_col, tokenizer, window, keep_ids), "pieces")
    shards = pieces.count() // SHARD_PIECES + 1
    schema = "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, sequence_id long, offset long"

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [frame for frame in frames if len(frame)]
        if own:
            # rows come in any order after a retry, sequences must not change
            shard = pd.concat(own).sort_values(["length", "id", "start", "ids_crc32"], ascending=[False, True, True, True], kind="stable", ignore_index=True)
            number, offset = best_fit(shard["length"].to_numpy(), window)
            yield shard.assign(sequence_id=number + (TaskContext.get().partitionId() << 40), offset=offset)

    packed = pieces.repartition(shards, F.xxhash64("id", "start", "ids_crc32")).mapInPandas(place, schema)
    return (packed if keep_ids else packed.drop("ids")).withColumnRenamed("id", id_col)
