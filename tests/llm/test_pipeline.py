"""All stages of the corpus pipeline on rows whose ids are missing or repeated."""

import os
import random

import corpus_pipeline
from strata.llm.storage import persist

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def test_rows_without_an_id_of_their_own(spark, scratch):
    # Texts, labels and benchmark items are made up for the test.
    rng = random.Random(11)
    plain = [words(rng, 120) for _ in range(60)]
    item, passage = words(rng, 40), words(rng, 80)
    toxic = [f"{words(rng, 15)} you vile scum {words(rng, 10)} vile scum" for _ in range(40)]
    labelled = [(i, t, 0) for i, t in enumerate(plain[:40])] + [(100 + i, t, 1) for i, t in enumerate(toxic[:38])]
    rows = [(i, t) for i, t, _ in labelled]
    rows += [(None, plain[50]), (None, toxic[38]), (None, None), (None, "")]
    rows += [(7, plain[51]), (7, toxic[39])]                                     # one id, two texts
    rows += [(200, plain[52]), (200, plain[52]), (None, plain[52] + " more")]    # copies
    rows += [(201, f"{plain[53]} {passage}"), (201, f"{plain[54]} {passage} {plain[55]}")]
    rows += [(None, f"{plain[56]} {item} {plain[57]}"), (202, plain[58])]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)
    base = os.path.join(scratch, "tables")
    docs.coalesce(1).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, toxic in labelled], "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")

    left = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = left
        left = persist(stage(spark, left, base), "stage")
        assert left.schema == before.schema, name
    kept = sorted((r.text for r in left.collect()), key=str)
    expected = [*plain[:40], plain[50], None, "", plain[51], plain[52], f"{plain[53]} {passage}", f"{plain[54]} {plain[55]}", plain[58]]
    assert kept == sorted(expected, key=str)
    assert all(r.n_chars == len(r.text or "") for r in left.collect())

    packed = corpus_pipeline.pack(spark, left, base).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) == len(kept)
