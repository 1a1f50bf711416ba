"""Drawing the documents that most resemble a target, by importance resampling.

The features of a text are its n-grams of words, hashed into buckets by the
CRC-32 of their bytes.  A bucket gains by being more frequent in the target
than in the documents, and a document weighs the mean gain of its features.
Adding noise from a Gumbel distribution to the weights and taking the highest
sums draws without replacement, each document by its weight.

N-grams are never cut out.  One scan over the words, taken as joined by single
spaces, stores the running CRC at every word.  The CRC of two strings in a row
is that of the first, shifted by the length of the second, xor that of the
second; so two stored values give the CRC of any n-gram between them.  Shifting
by a length is linear over GF(2), one table lookup a byte for each power of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import persist
from strata.llm.words import text_blocks

SPACE = 32
# Lower-case ASCII letters, digits and everything beyond ASCII make up words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else SPACE for b in range(256))


@cache
def _step() -> np.ndarray:
    """What each low byte of a CRC register turns into over one zero byte."""
    # crc32 inverts its start and its result, which cancels between two inputs
    return np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], np.uint32)


@cache
def _shift_tables(power: int) -> np.ndarray:
    """Effect of 2**power zero bytes on each of a CRC's four bytes."""
    if power == 0:
        return np.stack([_step(), *(np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3))])
    half = _shift_tables(power - 1)
    return np.stack([_apply(half, row) for row in half])


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = tables[0][crc & 255]
    for k in (1, 2, 3):
        out = out ^ tables[k][crc >> np.uint32(8 * k) & 255]
    return out


def shifted(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What each CRC contributes after ``lengths`` more bytes."""
    out = crc.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> power & 1)
        out[at] = _apply(_shift_tables(power), out[at])
    return out


def ngram_crcs(texts: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``longest``: the CRC of every run of n words, and the
    text that it is in."""
    split = [text.translate(WORD_BYTES).split() for text in texts]
    text = np.repeat(np.arange(len(split)), [len(words) for words in split])
    words = [word for own in split for word in own]
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    register = ~ends[:-1]
    starts = ~(_step()[(register ^ SPACE) & 255] ^ (register >> np.uint32(8)))   # with the space before the word
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    stop = np.cumsum(sizes + 1)
    for n in range(1, longest + 1):
        first = np.arange(len(words) - n + 1)
        first = first[text[first] == text[first + n - 1]]
        last = first + n - 1
        yield ends[last + 1] ^ shifted(starts[first], stop[last] - stop[first] + sizes[first]), text[first]


def _blocks(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts of a batch as bytes, a few megabytes at a time."""
    for block in text_blocks(column):
        data, at = block.data.tobytes(), block.offsets.tolist()
        yield block.first, [data[a:b] for a, b in zip(at, at[1:])]


def feature_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one column) each bucket holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, block in _blocks(batch.column(0)):
                for crcs, _ in ngram_crcs(block, longest):
                    total += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent a bucket is in the
    target, with one more feature counted in every bucket of either side."""
    all_target, all_source = int(target.sum()) + len(target), int(source.sum()) + len(source)
    return np.array([floor(1000 * log((t + 1) * all_source / ((s + 1) * all_target))) for t, s in zip(target.tolist(), source.tolist())], np.int64)


def weigh(df: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(id, n_words, n_features, weight) for rows (id, text)."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in _blocks(batch.column(1)):
                n_words, n_features, total = (np.zeros(len(block), np.int64) for _ in range(3))
                for n, (crcs, text) in enumerate(ngram_crcs(block, longest), 1):
                    found = np.bincount(text, minlength=len(block))
                    n_words += found if n == 1 else 0
                    n_features += found
                    total += np.bincount(text, weights=gains[crcs % np.uint32(len(gains))], minlength=len(block)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(block)), pa.array(n_words), pa.array(n_features), pa.array(total // np.maximum(n_features, 1))],
                    names=["id", "n_words", "n_features", "weight"],
                )

    return df.mapInArrow(weights, "id long, n_words long, n_features long, weight long")


def resample(
    df: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    longest: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Per row of ``df``: the id, ``n_features``, ``weight``, ``score`` (weight
    with noise) and ``rank``, from 1 for the highest score; rows not drawn have
    no rank.

    Draws ``percent`` hundredths, rounded down, of the rows with at least
    ``least_words`` words, ties by the smaller id.  Features are the runs of 1
    to ``longest`` words; all texts of both sides are counted.  The noise
    depends on ``seed`` and the id alone, so a run can be repeated.  Null texts
    have no features and weigh 0.  Rows without an id have no score and are
    never drawn.  Repeated rows are drawn each by itself, one after the other.
    An empty target makes rare words weigh most.  Other columns aren't returned.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(feature_counts(target.select(target_text_col), longest, buckets), feature_counts(docs.select("text"), longest, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    scored = weigh(docs, gains, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = persist(scored, "weights")

    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Noise spreads the rows over thousands of scores, none with more than one
    # in 2000 of them, so places are counted within a score, after the number of
    # higher ones.  There are only as many scores as weights and noise can take.
    scores = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = scores.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("ahead"))
    place = F.row_number().over(Window.partitionBy("score").orderBy("id")) + F.col("ahead")
    drawn = scored.where(able).count() * percent // 100
    columns = ["id", "n_features", "weight", "score"]
    ranked = scored.where(able).join(ahead, "score").select(*columns, place.alias("rank"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.union(scored.where(~able).select(*columns, F.lit(None).cast("long"))).withColumnRenamed("id", id_col)
