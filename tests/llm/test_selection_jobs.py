"""Resampling, quality and hard negatives against plain Python.

All texts, labels and vectors are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from strata.llm.negatives import hard_negatives, search, summarise
from strata.llm.preferences import PASS, learn_preference, score_quality
from strata.llm.resampling import WORD_BYTES, ngram_crcs, resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [None, "", " -- ", "one", "Été à «a» b2", "x" * 5000]


def sentence(rng, vocabulary, n):
    return " ".join(rng.choice(vocabulary) for _ in range(n))


# ---------------------------------------------------------------- resampling

def test_ngram_crcs_equal_those_of_the_cut_out_text():
    texts = [(t or "").encode() for t in ODD] + [b"Ab c-d  e", b"\x00a\x7fb" * 50]
    for n, (crcs, owner) in enumerate(ngram_crcs(texts, 4), 1):
        expected = []
        for i, text in enumerate(texts):
            words = text.translate(WORD_BYTES).split()
            expected += [(zlib.crc32(b" ".join(words[k:k + n])), i) for k in range(len(words) - n + 1)]
        assert list(zip(crcs.tolist(), owner.tolist())) == expected


def drawn_by_hand(rows, target, percent, longest, buckets, least_words, seed):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        grams = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]

    own = [(i, *features(t)) for i, t in rows]
    source, wanted = [0] * buckets, [0] * buckets
    for _, _, found in own:
        for b in found:
            source[b] += 1
    for text in target:
        for b in features(text)[1]:
            wanted[b] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(source) + buckets) / ((s + 1) * (sum(wanted) + buckets)))) for s, t in zip(source, wanted)]
    out = []
    for i, n_words, found in own:
        weight, score = (sum(gains[b] for b in found) // len(found) if found else 0), None
        if i is not None:
            h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([i, len(found), weight, score, None, n_words])
    able = sorted((r for r in out if r[5] >= least_words and r[3] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[4] = rank
    return [tuple(r[:5]) for r in out]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_draws_the_same_rows_as_plain_python(spark, longest):
    rng = random.Random(5)
    near, far = ["apple", "Pear", "plum", "fig"], ["bolt", "nut", "été", "gear", "fig"]
    rows = [(i, sentence(rng, near if i % 3 == 0 else far, rng.randrange(1, 60))) for i in range(200)]
    rows += [*enumerate(ODD, 300), (None, sentence(rng, near, 40)), (None, None)]
    rows += [rows[0], (0, rows[0][1])]  # repeated rows
    target = [sentence(rng, near, 30), None, ""]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, score int").repartition(3)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest=longest, buckets=500, least_words=10, seed=9)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = drawn_by_hand(rows, target, 30, longest, 500, 10, 9)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)
    drawn = found.where("rank is not null").collect()
    assert sum(r.doc_id % 3 == 0 for r in drawn) > len(drawn) / 2  # a third of the rows resemble the target


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    assert resample(none, some, 10).count() == 0
    assert {r.doc_id: r.rank for r in resample(some, none, 100, least_words=1).collect()} == {1: 1, 2: None}


# ---------------------------------------------------------------- quality

def page(rng, good):
    text = sentence(rng, ["the", "river", "ran", "slowly,", "and", "nobody", "Mary", "spoke.", "of", "it"], rng.randrange(20, 200))
    return text if good else " | ".join(w.upper() + rng.choice(["!!", " $$$", "..."]) for w in text.split())


def test_quality_of_held_out_documents(spark):
    rng = random.Random(8)
    rows = [(i, page(rng, i % 4 > 0), i % 4 > 0) for i in range(400)]
    odd = [*enumerate(ODD, 1000), (None, rows[1][1]), (1, rows[1][1])]
    docs = spark.createDataFrame([(i, t, 5) for i, t, _ in rows] + [(i, t, 5) for i, t in odd], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i < 200] + [(None, 1), (3, None), (4, 9)], "doc_id long, quality int")
    preference = learn_preference(docs, labels, "doc_id", "text", "quality")
    found = score_quality(docs, preference).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= PASS) for r in found)
    held_out = {r.doc_id: r.predicted for r in found if r.doc_id and 200 <= r.doc_id < 400}
    assert sum(held_out[i] == good for i, _, good in rows if i > 200) >= 0.98 * 199
    same = [r.score for r in found if r.doc_id in (1, None)]
    assert len(same) == 3 and len(set(same)) == 1


def test_quality_threshold_counts_every_labelled_document(spark):
    """As many labelled documents pass as are good, also when texts hardly tell which."""
    rng = random.Random(9)
    words = ["the", "River", "ran", "slowly,", "and", "42", "Mary", "spoke.", "(of)", "it", "no-one", "x"]
    rows = [(i, sentence(rng, words, rng.randrange(10, 40)), int(rng.random() < 0.4)) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = score_quality(docs, learn_preference(docs, docs, "doc_id", "text", "quality"))
    assert abs(found.where("predicted = 1").count() - sum(good for *_, good in rows)) <= 2


def test_quality_with_few_bad_examples(spark):
    rng = random.Random(10)
    rows = [(i, page(rng, i % 1000 > 0), int(i % 1000 > 0)) for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = score_quality(docs, learn_preference(docs, docs, "doc_id", "text", "quality")).where("predicted = 0")
    assert sorted(r.doc_id for r in found.collect()) == list(range(0, 9000, 1000))


def test_quality_without_examples_of_both_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for label, passed in ((1, 1), (0, 0)):
        labels = spark.createDataFrame([(1, label)], "doc_id long, quality int")
        found = score_quality(docs, learn_preference(docs, labels, "doc_id", "text", "quality")).collect()
        assert [r.predicted for r in found] == [passed, passed]
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(none, learn_preference(none, labels, "doc_id", "text", "quality")).count() == 0


# ---------------------------------------------------------------- hard negatives

def negatives_by_hand(rows, anchors, k):
    out = set()
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    for i, label, v in {r[0]: r for r in whole if anchors(r[0])}.values():
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i and len(w) == len(v)))
        for positive, p, _ in [s for s in scored if s[2] == label][:k]:
            hard = [s for s in scored if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive]
            out |= {(i, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(hard[:k], 1)}
    return sorted(out)


def test_hard_negatives_equal_a_full_comparison(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 12))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 4] * 0.3 + rng.normal(size=12) * 0.2], (i + i % 7 // 6) % 4) for i in range(600)]
    rows += [(700 + i, list(rows[5][1]), i % 3) for i in range(30)]        # ties
    rows += [(800, None, 1), (801, [1.0, None] * 6, 1), (802, [math.nan] * 12, 1), (803, [math.inf] * 12, 2), (804, rows[0][1], None)]
    rows += [(None, rows[0][1], 1), (810, [], 1), (811, [0.5, 0.5], 1), (820, [0.4, 0.4], 1), (821, [0.45, 0.4], 2)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, rank int").repartition(3)
    found = hard_negatives(df, df.where("vec_id % 10 = 0"), 5, 5)
    expected = negatives_by_hand(rows, lambda i: i % 10 == 0, 5)
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == expected
    assert hard_negatives(df.where("false"), df.where("false")).count() == 0


def test_segment_bounds_never_lose_a_match():
    rng = np.random.default_rng(6)
    vectors = np.floor(rng.normal(size=(3000, 33)) * 200 * rng.random((3000, 1)))
    ids = rng.permutation(3000)
    summaries = summarise(vectors)
    for query in vectors[:20]:
        scores = vectors @ query
        order = np.lexsort((ids, -scores))
        top = int(scores[order[50]])
        own = [(s.means[0], s.deviations[0]) for s in summarise(query[None])]
        ranges = [(None, None), (None, top), (top // 2, top), (top, top - 1)]
        for (low, high), (got, values) in zip(ranges, search(ids, vectors, summaries, query, own, np.arange(3000), ranges, 7)):
            fits = [i for i in order if (low is None or scores[i] >= low) and (high is None or scores[i] <= high)][:7]
            assert got.tolist() == ids[fits].tolist() and values.tolist() == scores[fits].tolist()
