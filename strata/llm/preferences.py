"""Text quality learned from preferences between documents.

Each pair of a good and a bad document is a preference for the good one.  The
Bradley-Terry model gives every document a strength, here a weighted sum of
its features, and the better of two wins with a probability that is the
logistic function of the difference.  Fitting it takes the logistic loss over
the differences of the pairs' features.  A document passes if its strength
lies above a quantile of those of the labelled documents.

The features describe how a text is written, not what about: which kinds of
characters follow each other, and how long and how varied its words are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import persist
from strata.llm.words import LOWER_CODES, Texts, span_hashes, text_blocks, word_spans

BLOCK = 4000      # labelled documents that are compared with each other
LEAST = 50        # of them with either label, by repeating those of a rare one
PAIRS = 20        # bad documents that each good one is compared with, and the reverse
PASS = 0.7        # score of a document at the threshold
STEPS = 25

KINDS = 10
KIND = np.full(256, 9, np.uint8)                         # bytes beyond ASCII
KIND[:128] = 8                                           # other signs and controls
for kind, characters in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".!?", ",;:", "'\"-()"]):
    KIND[[ord(c) for c in characters]] = kind
N_FEATURES = KINDS * KINDS + 6


@dataclass
class Preference:
    weights: np.ndarray
    centre: np.ndarray
    width: np.ndarray       # spread of each feature, 0 for those that never vary
    threshold: float        # strength from which a document passes
    scale: float            # how fast the score rises there

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip(np.divide(features - self.centre, self.width, out=np.zeros_like(features), where=self.width > 0), -8, 8)

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((self.standard(features) @ self.weights - self.threshold) * self.scale + np.log(PASS / (1 - PASS)), -30, 30)))


def describe(texts: Texts) -> np.ndarray:
    """One row of features for each text, all zero if it is empty."""
    n = len(texts)
    out = np.zeros((n, N_FEATURES))
    sizes = np.diff(texts.offsets)
    if not len(texts.data):
        return out
    kinds = KIND[texts.data]
    owner = np.repeat(np.arange(n), sizes)
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    steps = (owner[inside] * KINDS + kinds[inside]) * KINDS + kinds[inside + 1]
    counts = np.bincount(steps, minlength=n * KINDS * KINDS).reshape(n, -1)
    out[:, :KINDS * KINDS] = np.sqrt(counts / np.maximum(sizes - 1, 1)[:, None])

    starts, ends, first = word_spans(texts)
    own = np.diff(first)
    word_owner = np.repeat(np.arange(n), own)
    lengths = (ends - starts).astype(float)
    mean = np.bincount(word_owner, weights=lengths, minlength=n) / np.maximum(own, 1)
    square = np.bincount(word_owner, weights=lengths**2, minlength=n) / np.maximum(own, 1)
    hashes = span_hashes(texts.data, starts, LOWER_CODES)
    order = np.lexsort((hashes, word_owner))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (word_owner[order][1:] != word_owner[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(order)))
    alike = np.bincount(word_owner[order][new], weights=runs.astype(float)**2, minlength=n) / np.maximum(own, 1)**2
    different = np.bincount(word_owner[order][new], minlength=n)
    out[:, -6:] = np.stack([
        np.log1p(own), np.log1p(mean), np.log1p(np.sqrt(np.maximum(square - mean**2, 0))),
        different / np.maximum(own, 1), np.log1p(different), np.sqrt(alike),
    ], 1)
    return out


def compare(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of standardised features that tell good documents from bad ones."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    random = np.random.default_rng(7)
    winner = np.concatenate([np.repeat(better, PAIRS), random.choice(better, PAIRS * len(worse))])
    loser = np.concatenate([random.choice(worse, PAIRS * len(better)), np.repeat(worse, PAIRS)])
    ahead = x[winner] - x[loser]
    weights, ridge = np.zeros(N_FEATURES), 1e-3 * len(ahead) * np.eye(N_FEATURES)
    for _ in range(STEPS):  # Newton steps on the logistic loss
        wins = 1 / (1 + np.exp(-np.clip(ahead @ weights, -30, 30)))
        slope = ahead.T @ (1 - wins) - ridge @ weights
        step = np.linalg.solve((ahead * (wins * (1 - wins))[:, None]).T @ ahead + ridge, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES).astype(float)


def learn_preference(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> Preference:
    """Learn from every document with a label, 1 the good ones.

    Documents are dealt into blocks.  Each block compares its own, and the
    weights of all blocks are averaged.  Of a rare label, documents take part in
    several blocks, so that each has some.  Only averages and the threshold
    reach the driver.  Without examples of both labels, all texts score alike:
    ``PASS`` if most labelled documents are good, else 1 - ``PASS``."""
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("good")).where("id is not null and good in (0, 1)")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                rows = pa.FixedSizeListArray.from_arrays(pa.array(describe(texts).ravel().astype(np.float32)), N_FEATURES).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), rows], names=["id", "features"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    rows = persist(texts.mapInArrow(features, "id long, features array<float>").join(known, "id"), "features")
    good, n = rows.agg(F.count_if(F.col("good") == 1), F.count("*")).first()
    if good in (0, n):
        flat = np.zeros(N_FEATURES)
        return Preference(flat, flat, flat, 0.0 if good else 2 * np.log(PASS / (1 - PASS)), 1.0)
    vector = array_to_vector("features")
    centre, width = (x.toArray() for x in rows.agg(Summarizer.mean(vector), Summarizer.std(vector)).first())
    width = np.where(width < 1e-6, 0, width * np.sqrt(1 - 1 / n))  # a feature that never varies may show rounding
    model = Preference(np.zeros(N_FEATURES), centre, width, 0.0, 1.0)

    blocks, rare = n // BLOCK + 1, min(good, n - good)
    copies = min(blocks, -(-LEAST * blocks // rare))
    repeats = F.when(F.col("good") == int(good == rare), copies).otherwise(1)
    dealt = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), repeats))).withColumn("block", F.pmod(F.xxhash64("id") + F.col("copy"), F.lit(blocks)))

    def teach(block: pa.Table) -> pa.Table:
        x, label = model.standard(_matrix(block["features"].combine_chunks())), block["good"].to_numpy()
        # the order in which rows arrive is left to chance, and the pairs drawn depend on it
        order = np.lexsort((*x.T, label))
        x, label = x[order], label[order] == 1
        weights = [] if label.all() or not label.any() else [compare(x, label)]
        return pa.table({"weights": pa.array(weights, pa.list_(pa.float64())), "n": pa.array([float(len(x))] * len(weights))})

    taught = dealt.select("block", "good", "features").groupBy("block").applyInArrow(teach, "weights array<double>, n double")
    model.weights = taught.agg(Summarizer.mean(array_to_vector("weights"), F.col("n")).alias("weights")).first()["weights"].toArray()

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"strength": model.standard(_matrix(batch.column(0))) @ model.weights})

    # between the strengths that end the bad share and begin the good one
    ends = [(n - good - 0.5) / n, (n - good + 0.5) / n]
    model.threshold = float(np.mean(rows.select("features").mapInArrow(strengths, "strength double").agg(F.percentile_approx("strength", ends, 100_000)).first()[0]))
    return model


def score_quality(df: DataFrame, preference: Preference, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``score`` (0 to 1) and ``predicted``, 1 if the score
    is at least ``PASS``, which is where the quantile lies.

    A null text counts as empty.  Every row is scored by its text alone, so
    repeated rows and null ids come back as they are.  Other columns aren't
    returned.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                found = preference.score(describe(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(found), pa.array((found >= PASS).astype(np.int32))],
                    names=["id", "score", "predicted"],
                )

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double, predicted int").withColumnRenamed("id", id_col)
