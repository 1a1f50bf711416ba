"""Removal of passages that an earlier document already has.

A document is parsed against the texts of all documents with a smaller id, as
in relative Lempel-Ziv parsing: from left to right it falls into factors that
occur in the reference, and words between them.  Factors of at least
``window`` words are repeats.  A greedy factor can hide a repeat that crosses
its end, so every window across factor ends is looked up too; a factor is
then a maximal run of windows found in the reference.

The reference is indexed in blocks.  The block of a window is the smallest
hash among the short word runs inside it, so equal windows of any two
documents are in the same block, and neighbouring windows nearly always are.
Only blocks that two documents share are opened.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import persist
from strata.llm.words import Texts, grouped, mix, signed, text_blocks, window_hashes, word_hashes, word_spans

WINDOW = 50
RUN = 12                    # words of the runs that name a block
HELD_WINDOWS = 1_000_000    # windows that a task gathers before it combines them
BLOCKS_A_SHARD = 60_000


def _block_names(words: np.ndarray, window: int) -> np.ndarray:
    """For each window the smallest hash of a run of RUN words inside it."""
    run = min(RUN, window)
    low, span, width = window_hashes(words, run), window - run + 1, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    return low if width == span else np.minimum(low[:width - span], low[span - width:])


def _windows(texts: Texts, window: int) -> tuple[np.ndarray, ...]:
    """Text, first word and block of all windows of a block of texts; then the
    hashes of all its words and where each text's words begin."""
    words, first = word_hashes(texts)
    counts = np.maximum(np.diff(first) - window + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    names = _block_names(words, window) if len(words) >= window else np.empty(0, np.uint64)
    return text, start, names[start + first[text]], words, first


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive starts: document, first start, number of starts."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(doc)) - 1
    return doc[at], start[at], start[last] - start[at] + 1


def _later(window: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries have an equal window with a smaller document id."""
    order = np.lexsort((doc, window))
    window, doc = window[order], doc[order]
    new = np.ones(len(window), bool)
    new[1:] = window[1:] != window[:-1]
    first = doc[new][np.cumsum(new) - 1]
    out = np.empty(len(window), bool)
    out[order] = doc > first
    return out


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """(id, key, spans) for rows (id, key, text) with words to remove; a span is
    the first start and the number of windows, as pairs of 32-bit integers."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in text_blocks(batch.column(1)):
                text, _, block, _, _ = _windows(texts, window)
                change = np.ones(len(text), bool)
                change[1:] = (block[1:] != block[:-1]) | (text[1:] != text[:-1])
                text, block = text[change], block[change]
                once, _ = grouped(mix(block + text.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(signed(block[once])), pa.array(ids[text[once] + texts.first])], names=["block", "id"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare windows within the task; pass on the first of each for the
        comparison across tasks, so a passage in many documents stays small."""
        held: list[tuple] = []

        def combine():
            doc, key, start, block, content = (np.concatenate(x) for x in zip(*held))
            held.clear()
            later = _later(content, doc)
            # repeats that are known are dealt by document, the rest by block
            yield from dealt(mix(doc[later].view(np.uint64)), doc[later], key[later], start[later], None)
            yield from dealt(mix(block[~later]), doc[~later], key[~later], start[~later], content[~later])

        def dealt(by, doc, key, start, content):
            shard = (by % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                if len(at):
                    columns = doc[at], key[at], start[at].astype(np.int32), None if content is None else content[at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(shard[at[0]])]), *(pa.array([x if x is None else x.tobytes()], pa.binary()) for x in columns)],
                        names=["shard", "doc", "key", "start", "content"],
                    )

        for batch in batches:
            ids, keys = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            shared = batch.column(3)
            flat, ends = shared.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(shared.value_lengths().to_numpy())])
            for texts in text_blocks(batch.column(2)):
                text, start, block, words, first = _windows(texts, window)
                own = np.repeat(np.arange(len(texts)), np.diff(ends[texts.first:texts.first + len(texts) + 1]))
                known = np.unique(mix(flat[ends[texts.first]:ends[texts.first + len(texts)]]) + own.astype(np.uint64))
                asked = mix(block) + text.astype(np.uint64)
                at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                found = np.flatnonzero(known[at] == asked) if len(known) else np.empty(0, np.int64)
                if len(found):
                    content = window_hashes(words, window)[start[found] + first[text[found]]]
                    row = text[found] + texts.first
                    held.append((ids[row], keys[row], start[found], block[found], content))
                if sum(len(x[0]) for x in held) >= HELD_WINDOWS:
                    yield from combine()
        if held:
            yield from combine()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, firsts = [], []
        for batch in batches:
            for _, doc, key, start, content in zip(*(c.to_pylist() for c in batch.columns)):
                row = np.frombuffer(doc, np.int64), np.frombuffer(key, np.int64), np.frombuffer(start, np.int32)
                (known if content is None else firsts).append(row + (() if content is None else (np.frombuffer(content, np.uint64),)))
        if firsts:
            doc, key, start, content = (np.concatenate(x) for x in zip(*firsts))
            later = _later(content, doc)
            known.append((doc[later], key[later], start[later]))
        if known:
            doc, key, start = (np.concatenate(x) for x in zip(*known))
            if len(doc):
                both, _ = grouped(mix(mix(doc.view(np.uint64)) + key.view(np.uint64)))
                row = {(int(doc[i]), int(key[i])): n for n, i in enumerate(both)}
                number = np.fromiter((row[x] for x in zip(doc.tolist(), key.tolist())), np.int64, len(doc))
                which, start, length = _runs(number, start.astype(np.int64))
                pairs = np.stack([start, length], 1).astype(np.int32)
                cut = np.flatnonzero(np.diff(which)) + 1
                head = both[which[np.append(0, cut)]]
                yield pa.RecordBatch.from_arrays([pa.array(doc[head]), pa.array(key[head]), pa.array([x.tobytes() for x in np.split(pairs, cut)], pa.binary())], names=["id", "key", "spans"])

    ided = docs.where("id is not null and text is not null")
    blocks = persist(ided.select("id", "text").mapInArrow(names, "block long, id long"), "blocks")
    shared = persist(blocks.groupBy("block").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("block"), "shared-blocks")
    shards = max(blocks.sparkSession.sparkContext.defaultParallelism, shared.count() // BLOCKS_A_SHARD + 1)
    asked = blocks.join(shared, "block").groupBy("id").agg(F.collect_set("block").alias("blocks"))
    found = ided.join(asked, "id").select("id", "key", "text", "blocks").mapInArrow(look_up, "shard long, doc binary, key binary, start binary, content binary")
    return found.repartition(shards, "shard").mapInArrow(compare, "id long, key long, spans binary").groupBy("id", "key").agg(F.collect_list("spans").alias("spans"))


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Take out every word that lies in a run of ``window`` words which also
    starts somewhere in a document with a smaller id.

    Returns per row the id, ``n_words``, ``n_removed``, ``kept_text`` (kept
    words joined by one space) and ``kept_sha256``.  Words are judged on the
    texts as given.  A null text has no words.  Rows without an id keep their
    words and are no reference; rows that repeat an id are judged one by one
    and never against each other.  Other columns aren't returned.  Windows are
    compared by 64-bit hashes.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2).to_pylist()
            for texts in text_blocks(batch.column(1)):
                starts, ends, first = word_spans(texts)
                raw, out = texts.data.tobytes(), []
                for i in range(len(texts)):
                    n = int(first[i + 1] - first[i])
                    kept = np.ones(n, bool)
                    for span in spans[texts.first + i] or ():
                        for at, length in np.frombuffer(span, np.int32).reshape(-1, 2).tolist():
                            kept[at:at + length + window - 1] = False
                    at = np.flatnonzero(kept) + first[i]
                    text = b" ".join([raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
                    out.append((n, n - len(at), text.decode("utf-8", "replace"), hashlib.sha256(text).hexdigest()))
                columns = list(zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                    names=["id", "n_words", "n_removed", "kept_text", "kept_sha256"],
                )

    joined = docs.join(repeated_spans(docs, window), ["id", "key"], "left").select("id", "text", "spans")
    return joined.mapInArrow(keep, "id long, n_words long, n_removed long, kept_text string, kept_sha256 string").withColumnRenamed("id", id_col)
