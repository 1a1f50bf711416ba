"""Near copies whose shingles are shared far beyond their own group."""

import random
from itertools import combinations

import pytest

from strata.llm import near_copies


def shingles(text, size=5):
    words = text.lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("cluster, block", [(1000, 500_000), (5, 300)])
def test_documents_around_one_passage(spark, monkeypatch, cluster, block):
    """Texts that are mostly one passage, some just short of the similarity,
    and changed copies of one document; groups are small enough in one of the
    runs to be opened in several blocks."""
    monkeypatch.setattr(near_copies, "CLUSTER", cluster)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    passage, base = [word() for _ in range(80)], [word() for _ in range(100)]
    texts = []
    for _ in range(60):
        own = [word() for _ in range(rng.randrange(4, 24))]
        texts += [" ".join(passage + own), " ".join(passage + own[:-1])]
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    rng.shuffle(texts)

    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    assert 2 < len(set(component)) < 100

    found = near_copies.link_near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(component))


def test_shared_shingles_are_shuffled_once_by_token(spark):
    """Shingles that one set alone has go; the others tell how many sets have them."""
    matrix = spark.createDataFrame([(1, 10), (1, 11), (2, 10), (2, 11), (3, 11), (3, 12), (2, 12), (4, 12)], "token long, set_id long")
    sets = spark.createDataFrame([(10, 2), (11, 2), (12, 2)], "set_id long, n long")
    found = near_copies._possible(matrix, sets, "n")
    assert sorted((r.token, r.set_id, r.df) for r in found.collect()) == [(1, 10, 2), (1, 11, 2), (2, 10, 3), (2, 11, 3), (2, 12, 3), (3, 11, 2), (3, 12, 2)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" in plan and plan.count("Join") == 2  # none to bring the counts back
