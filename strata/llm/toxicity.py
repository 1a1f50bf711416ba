"""Toxic spans by a linear-chain conditional random field over words.

Every word is in one of two states, clean or toxic.  The field scores a
sequence by a weight for each toxic word and for each pair of neighbouring
states, so a doubtful word counts more beside a toxic one.  Labels are known
for documents only; the training tokens take theirs from them: a word of a
toxic document is toxic if it is markedly more frequent in toxic documents.
Forward-backward marginals give each word's probability; a logistic curve
over their sum and maximum gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import LOWER_CODES, Texts, grouped, mix, span_hashes, text_blocks, word_spans

SAMPLE = 1500     # labelled documents of either label that the field learns from
STEPS = 60
MARKED_SHARE = 0.9  # of a word's places that are in toxic documents, for it to mark toxic tokens

CODES = LOWER_CODES.copy()  # signs around a word don't count
CODES[[ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = 0


@dataclass
class Field:
    words: np.ndarray       # sorted hashes of the words with a weight
    weights: np.ndarray
    other: float            # weight of every other word
    pairs: np.ndarray       # 2 x 2 weights of neighbouring states, clean first
    curve: np.ndarray       # constant and slopes of the document score


def _known(field_words: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word among the weighted ones, or their number."""
    if not len(field_words):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(field_words, words), len(field_words) - 1)
    return np.where(field_words[at] == words, at, len(field_words))


def marginals(scores: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic.  All texts advance together, the
    longest first, by the ratio of the two states' forward and backward sums."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, falling = first[:-1][order], -lengths[order]
    (cc, ct), (tc, tt) = np.exp(pairs)
    own = np.exp(np.clip(scores, -30, 30))
    ahead, behind = np.empty_like(own), np.ones_like(own)
    active = np.searchsorted(falling, -np.arange(int(lengths.max(initial=0))), "left").tolist()
    ratio = None
    for t, n in enumerate(active):
        at = starts[:n] + t
        ratio = own[at] if ratio is None else own[at] * (ct + tt * ratio[:n]) / (cc + tc * ratio[:n])
        ahead[at] = ratio
    ratio = np.ones(len(starts))
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        after = own[at] * ratio[:active[t]]
        ratio[:active[t]] = (tc + tt * after) / (cc + ct * after)
        behind[at - 1] = ratio[:active[t]]
    both = ahead * behind
    return both / (1 + both)


def _features(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Constant, expected toxic words (log), and the highest probability of a text."""
    out = np.zeros((len(first) - 1, 3))
    out[:, 0] = 1
    full = np.flatnonzero(np.diff(first) > 0)
    if len(full):
        out[full, 1] = np.log1p(np.add.reduceat(p, first[full]))
        out[full, 2] = np.maximum.reduceat(p, first[full])
    return out


def _words(texts: Texts) -> tuple[np.ndarray, ...]:
    starts, ends, first = word_spans(texts)
    return span_hashes(texts.data, starts, CODES), first, starts, ends


def _entropy_term(own: np.ndarray, rate: float) -> np.ndarray:
    return own * np.log(np.maximum(own, 1e-12) / rate)


def train(texts: list[str], toxic: np.ndarray) -> Field:
    """Fit the field by gradient ascent on the likelihood of the token labels,
    then the document curve.  Without examples of both labels every text
    scores the share of toxic examples (a half without any)."""
    blocks = [_words(block)[:2] for block in text_blocks(pa.array(texts, pa.string()))]
    words = np.concatenate([w for w, _ in blocks]) if blocks else np.empty(0, np.uint64)
    first = np.append(0, np.cumsum(np.concatenate([np.diff(f) for _, f in blocks]))) if blocks else np.zeros(1, np.int64)
    share = float(np.clip(toxic.mean(), 0.01, 0.99)) if len(toxic) else 0.5
    if not len(words) or toxic.all() or not toxic.any():
        return Field(words[:0], np.empty(0), -20.0, np.zeros((2, 2)), np.array([np.log(share / (1 - share)), 0, 0]))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    vocabulary, which = np.unique(words, return_inverse=True)
    # copies of a document repeat its words between the same neighbours, which counts once
    around = mix(words) + np.roll(words, 1) * np.uint64(3) + np.roll(words, -1) * np.uint64(5)
    once, _ = grouped(mix(around))
    seen_in = np.bincount(which[once], minlength=len(vocabulary))
    toxic_in = np.bincount(which[once], weights=toxic[text[once]], minlength=len(vocabulary))
    # so one-sided that chance hardly yields it for any word of the vocabulary
    rate, own = toxic[text[once]].mean(), toxic_in / np.maximum(seen_in, 1)
    surprise = seen_in * (_entropy_term(own, rate) + _entropy_term(1 - own, 1 - rate))
    marked = (own > MARKED_SHARE) & (surprise > np.log(len(vocabulary)))
    labels = marked[which] & toxic[text].astype(bool)

    kept = np.flatnonzero(seen_in >= 3)
    field = Field(vocabulary[kept], np.full(len(kept), -4.0), -4.0, np.zeros((2, 2)), np.zeros(3))
    at = _known(field.words, words)
    weights, totals = np.append(field.weights, field.other), np.bincount(at, minlength=len(kept) + 1)
    inner = np.ones(len(words), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    second = np.flatnonzero(inner)
    seen = np.array([[np.sum(~labels[second - 1] & ~labels[second]), np.sum(~labels[second - 1] & labels[second])], [np.sum(labels[second - 1] & ~labels[second]), np.sum(labels[second - 1] & labels[second])]], float)
    for _ in range(STEPS):
        p = marginals(weights[at], first, field.pairs)
        gradient = np.bincount(at, weights=labels - p, minlength=len(weights)) - 0.02 * (weights + 4)
        weights += 2.0 * gradient / np.sqrt(totals + 1)
        np.clip(weights, -12, 12, out=weights)
        a, b = p[second - 1], p[second]
        mean = np.array([[np.sum((1 - a) * (1 - b)), np.sum((1 - a) * b)], [np.sum(a * (1 - b)), np.sum(a * b)]])
        field.pairs += 0.2 * (seen - mean) / (seen + mean + 10)
    field.weights, field.other = weights[:-1], float(weights[-1])

    x = _features(marginals(weights[at], first, field.pairs), first)
    for _ in range(30):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ field.curve, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * field.curve
        field.curve = field.curve + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return field


def learn(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int = SAMPLE) -> Field:
    """Train on at most ``sample`` documents of either label, chosen by a hash
    of their id.  Only their ids and texts reach the driver."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("id"), "id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("text", "toxic").toArrow()
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy().astype(float))


def score_toxicity(df: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``score`` (0 to 1), ``predicted`` (1 from 0.5) and
    ``spans``, the byte offsets of the words that are probably toxic.

    A null text counts as empty and gets the score of a text without toxic
    words.  Every row is scored by its text alone, so repeated rows and null
    ids come back as they are.  Other columns aren't returned.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.append(field.weights, field.other)
        for batch in batches:
            for texts in text_blocks(batch.column(1)):
                words, first, starts, ends = _words(texts)
                p = marginals(weights[_known(field.words, words)], first, field.pairs)
                found = 1 / (1 + np.exp(-np.clip(_features(p, first) @ field.curve, -30, 30)))
                hits = np.flatnonzero(p >= 0.5)
                text = np.searchsorted(first, hits, "right") - 1
                flat = np.stack([starts[hits] - texts.offsets[text], ends[hits] - texts.offsets[text]], 1)
                pairs = pa.ListArray.from_arrays(pa.array(np.arange(0, 2 * len(flat) + 1, 2), pa.int32()), pa.array(flat.ravel(), pa.int64()))
                spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pairs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(found), pa.array((found >= 0.5).astype(np.int32)), spans],
                    names=["id", "score", "predicted", "spans"],
                )

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, "id long, score double, predicted int, spans array<array<long>>").withColumnRenamed("id", id_col)
