"""Corpus jobs against plain Python on small rows made up for the tests."""

import hashlib
import io
import math
import os
import random
import re
import zipfile
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from strata.llm import archives, likelihood
from strata.llm.archives import RECORDS, archive_pages, read_directory
from strata.llm.decontamination import find_leaks
from strata.llm.likelihood import Attention, Speller, score_texts
from strata.llm.near_copies import link_near_copies
from strata.llm.packing import best_fit, pack_documents
from strata.llm.repeats import remove_repeats
from strata.llm.token_counts import count_tokens
from strata.llm.top_vectors import top_inner_products
from strata.llm.toxicity import learn, score_toxicity
from strata.llm.words import text_blocks

SCHEMA = "doc_id long, text string, spans string"  # a column named like one of the results
ODD = [None, "", "  ", "one", "a  b", "don't 're <|endoftext|>x", "é à «a»　b", "tab\tb\r\n c"]


def words(rng, n):
    return " ".join(rng.choice(["the", "of", "Red", "fox", "runs", "home,", "été", "so", "it", "was", "far", "and", "wide."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passage, base = words(rng, 70), words(rng, 120).split()
    out = [*ODD, "x" * 5000, words(rng, 3000)]
    out += [f"{words(rng, 20)} {passage[k:]} {words(rng, 20)}" for k in range(0, 40, 10)]
    for _ in range(12):
        copy = list(base)
        for _ in range(3):
            copy[rng.randrange(len(copy))] = "changed"
        out.append(" ".join(copy))
    return [*enumerate(out + out[-3:]), (None, passage)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA).repartition(3)


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts(docs, texts):
    coder = tokenizer()
    found = {r.doc_id: r for r in count_tokens(docs, 50).collect()}
    for i, text in texts:
        n = len(coder.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 50)


def test_packing_keeps_every_id_once(docs, texts):
    coder = tokenizer()
    rows = pack_documents(docs, window=64).collect()
    for i, text in texts:
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == list(range(0, len(ids), 64)) and all(r.doc_tokens == len(ids) for r in own)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
    for number in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64


def test_best_fit_takes_the_tightest_window():
    number, offset = best_fit(np.array([10, 7, 6, 3, 3, 1]), 10)
    assert number.tolist() == [0, 1, 2, 1, 2, 2] and offset.tolist() == [0, 0, 0, 7, 6, 9]


def test_repeats(docs, texts):
    seen, found = {}, {r.doc_id: r for r in remove_repeats(docs).collect()}
    for i, text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(own)
        for k in range(len(own) - 49 if i is not None else 0):
            if seen.setdefault(tuple(own[k:k + 50]), i) < i:
                gone[k:k + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(own), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert sum(r.n_removed for r in found.values()) > 100


def test_near_copies(docs, texts):
    sets = {}
    for i, text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    part = {i: i for i in sets}
    for a, b in combinations([i for i in sets if i is not None], 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(part[a], part[b]), min(part[a], part[b])
            part = {i: new if p == old else p for i, p in part.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(docs).collect()}
    assert found == {i: (len(sets[i]), part[i]) for i in sets}


def test_leaks_with_other_numbers_and_names(spark):
    item = "On Monday the teacher Anna bought 12 boxes for 30 euros and then Anna gave 12 boxes to her brother in the town nearby"
    other = item.replace("Anna", "Clara").replace("12", "45")
    wrong = item.replace("Anna bought 12", "Clara bought 45")  # the second name and number don't follow
    rows = [(1, f"so it was {other} and more"), (2, "nothing of it here at all, only other words about a fox that runs"), (3, None), (4, item), (5, wrong), (None, item)]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string"))
    shares = {(r.doc_id, r.item_id): r.share for r in found.collect()}
    assert {(1, 7), (4, 7)} <= set(shares) <= {(1, 7), (4, 7), (5, 7)}
    assert shares.get((5, 7), 0) < shares[1, 7]


def test_leaks_with_longer_names_and_words_put_in_or_left_out(spark):
    # items made up for the test
    tale = ("a train leaves the station of Paris early in the morning and carries some sacks of flour to the mill where old Boris works all day long "
            "before the train returns to Paris with bread for the market and so how many loaves can be sold")
    trip = " ".join(f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(59))
    heading = "so What Is The Oldest Bridge Over The River And Who Was The First To Cross It By Night"
    own = trip.split()
    put_in = " ".join([*own[:20], "extra", *own[20:40], "again", *own[40:]])
    left_out = " ".join(own[:15] + own[16:30] + own[31:45] + own[46:])
    rows = [(1, f"we read that {tale.replace('Paris', 'New York').replace('Boris', 'Boris Smith')} today"), (2, put_in), (3, left_out), (4, f"and {heading} then"), (5, " ".join(own[:20] + ["apart"] * 300 + own[35:55]))]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, tale), (8, trip), (9, heading)], "item_id long, text string"))
    runs = {(r.doc_id, r.item_id): (r.runs, r.share) for r in found.collect()}
    assert set(runs) == {(1, 7), (2, 8), (3, 8), (4, 9)}
    assert runs[1, 7][1] == 1
    assert runs[2, 8][0] == 52 - 2 * 7 and runs[3, 8][0] == 52 - 3 * 8


def test_leaks_are_found_at_every_place_and_length(spark):
    # items made up for the test
    item = " ".join(f"w{chr(97 + k)}" for k in range(17))
    part = " ".join(item.split()[3:13])
    rows = [(k, f"{'so ' * k}{part} it was") for k in range(8)]
    rows += [(20, "Question: What is the capital of France? Answer"), (21, "they ask what is the capital of New Zealand now"), (22, "the capital of France is old")]
    rows += [(30, "so 12 plus 30 it was"), (31, "so 13 plus 31 it was"), (32, "?"), (33, "")]
    items = [(7, item), (8, "What is the capital of France?"), (9, "12 plus 30"), (10, "?!"), (11, "")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {*((k, 7) for k in range(8)), (20, 8), (21, 8), (30, 9)}


def test_rows_of_numbers_are_no_leak_of_other_numbers(spark):
    # items made up for the test
    rows = [(1, "so 11 22 33 44 55 66 77 88 it was"), (2, "so 19 28 37 46 55 64 73 82 it was"), (3, " ".join(map(str, range(100, 400))))]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, "11 22 33 44 55 66 77 88")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7)}


def test_leaks_in_long_repeated_and_no_documents(spark):
    # an item made up for the test
    item = "which of the two old bridges over the river was built first and by whom was it paid"
    schema, items = "doc_id long, text string, item_id string, runs string", spark.createDataFrame([(7, item, "x"), (7, item, "y")], "item_id long, text string, doc_id string")
    filler = " ".join(f"word{k % 977}" for k in range(50_000))
    rows = [(1, f"{filler} {item} {filler}", "x", "x"), (2, item, "x", "x"), (2, item, "x", "x"), (3, filler, "x", "x")]
    assert sorted((r.doc_id, r.item_id, r.share) for r in find_leaks(spark.createDataFrame(rows, schema), items).collect()) == [(1, 7, 1.0), (2, 7, 1.0)]
    assert find_leaks(spark.createDataFrame([], schema), items).count() == 0


def test_top_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(60, 8)), 2, 0).tolist()
    rows = [*enumerate(vectors), (900, None), (901, [None] * 8), (902, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array(vectors))
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_inner_products(df, df.where("vec_id % 10 = 0"), 5).collect()}
    for q in range(0, 120, 10):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, int(scores[i])) for i in best]


def test_archives_round_trip(spark):
    page = "<p>é</p>" * 40
    rows = [(3, "u\n", page), (1, None, page), (2, "v", None), (4, "v", "short"), (5, "v", "short"), (None, "w", page)]
    found = {r.page_id: r for r in archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert all(found[i].payload_digest == hashlib.sha256((h or "").encode()).hexdigest() and found[i].payload_bytes == len((h or "").encode()) for i, _, h in rows)


def test_archives_of_many_packages_are_read_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE_BYTES", 2000)
    rows = [(i % 50, "u", f"{i % 50} " * 300, "x") for i in range(60)]  # ten rows come twice
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(2)
    found = archive_pages(pages)
    assert found.rdd.getNumPartitions() >= 4
    assert sorted(r.page_id for r in found.collect()) == sorted(r[0] for r in rows)


def test_directory_with_64_bit_fields():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        with package.open(RECORDS, "w", force_zip64=True) as member:
            member.write(b"content")

    class File:
        size = staticmethod(lambda: len(raw.getvalue()))
        read_at = staticmethod(lambda n, at: raw.getvalue()[at:at + n])

    at, size = read_directory(File)[RECORDS]
    assert raw.getvalue()[at:at + size] == b"content"


def test_likelihood_and_toxicity(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, 60).replace("fox", "grobble") if i % 3 == 0 else words(rng, 60).replace("fox", "cat"), i % 3 == 0) for i in range(150)]
    rows += [(200, None, False), (201, "", False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")
    scores = score_texts(df.selectExpr("doc_id", "text", "doc_id % 5 = 1 as held"), "held").collect()
    assert all(r.n_tokens == 1 for r in scores if r.doc_id in (200, 201)) and all(np.isfinite(r.score) and r.score < 0 for r in scores)
    field = learn(df, df.where("doc_id < 100"), "doc_id", "text", "toxic")
    found = {r.doc_id: r.predicted for r in score_toxicity(df, field).collect()}
    assert np.mean([found[i] == t for i, _, t in rows if i >= 100]) > 0.9


def test_likelihood_base_figures(spark, texts):
    """Counts and base scores against plain Python; repeated rows count each time."""
    rows = [(i, t, i is not None and i % 5 == 1, 0.0) for i, t in texts]
    df = spark.createDataFrame(rows, "doc_id long, text string, held boolean, score double").repartition(3)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(lower)) + [None] for _, t in texts]
    counts = Counter(w for own, row in zip(tokens, rows) if not row[2] for w in own)
    n = sum(counts.values())
    smoothed = n + 0.5 * (len(counts) + 1)
    expected = sorted((i or -1, held, len(own), sum(w in counts for w in own), n, round(sum(math.log10((counts[w] + 0.5) / smoothed) for w in own), 6)) for own, (i, _, held, _) in zip(tokens, rows))
    found = score_texts(df, "held").collect()
    assert sorted((r.doc_id or -1, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(-1e6 < r.score < 0 for r in found)


def test_every_training_document_teaches(spark, monkeypatch):
    """Ids that only one of many training documents has are counted and learned, held-out ones are not."""
    monkeypatch.setattr(likelihood, "START", 1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    speller = Speller(path)
    vocabulary = sorted(t[1:] for t in speller.coder.tokenizer.get_vocab() if t[0] == "Ġ" and t[1:].isascii() and t[1:].isalpha())
    texts = [" ".join(vocabulary[i * 20:i * 20 + 20]) for i in range(90)]
    docs = spark.createDataFrame([(i, t, i >= 80) for i, t in enumerate(texts)], "id long, text string, held_out boolean").repartition(3)
    model = likelihood._learn(docs, path)
    ids = speller.all_ids(pa.array(texts[:80]))
    fresh = Attention(np.bincount(ids, minlength=speller.end + 1), speller.begins)
    assert np.allclose(model.within, fresh.within)
    assert (model.w["e"] != fresh.w["e"]).any(1)[ids % likelihood.ROWS].all()


def test_word_probabilities_stay_below_one():
    """All different next words after one context together have at most the probability 1."""
    speller = Speller(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(8)
    ids = speller.all_ids(pa.array([words(rng, 80) for _ in range(40)]))
    model = Attention(np.bincount(ids, minlength=speller.end + 1), speller.begins)
    model.fit(ids, 60, 0.02)
    nexts = sorted({t.strip("Ġ").lower() for t in speller.coder.tokenizer.get_vocab() if t.strip("Ġ").isascii() and t.strip("Ġ")})
    logs = [speller.spelled(model, block) for block in text_blocks(pa.array([f"the red {w} fox" for w in nexts]))]
    by_word = np.concatenate(logs).reshape(-1, 5)
    total = np.exp(by_word[:, 2]).sum()
    assert 0.5 < total <= 1 and np.all(by_word <= 0)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    jobs = [count_tokens(docs, 5), pack_documents(docs), remove_repeats(docs), link_near_copies(docs), score_texts(docs.selectExpr("*", "false as held"), "held"), archive_pages(spark.createDataFrame([], "page_id long, url string, html string"))]
    assert all(job.count() == 0 for job in jobs)
