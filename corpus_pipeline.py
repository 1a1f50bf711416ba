"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame
that is stored and read again as the next one's ``docs``.  All but the last
return the columns of ``documents``.

Decisions are applied by row, not by ``doc_id``: ids may be missing or occur
twice.  A row's key is its place in the stored table, so ``docs`` must be read
from files.  Of rows that copy each other, or a passage, the first one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_leaks
from strata.llm.near_copies import link_near_copies
from strata.llm.packing import pack_documents
from strata.llm.repeats import remove_repeats
from strata.llm.storage import persist
from strata.llm.toxicity import learn, score_toxicity
from strata.sources.tables import read_table


ROW = "_row"


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def texts(rows: DataFrame) -> DataFrame:
    """What the operators see of keyed rows."""
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Keyed rows whose key isn't among the ``doc_id`` of ``found``."""
    return rows.join(found.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.  Labels without a
    document, or with an id that several have, teach as much as they can."""
    field, rows = learn(docs, read_table(spark, base, "labels"), "doc_id", "text", "toxic"), keyed(docs)
    return without(rows, score_toxicity(texts(rows), field).where("predicted = 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near copies, and all without words."""
    rows = keyed(docs)
    return without(rows, link_near_copies(texts(rows)).where("doc_id <> component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that an earlier one has.  Texts without
    repeats stay as they are; documents of which nothing is left go."""
    rows = keyed(docs)
    cut = remove_repeats(texts(rows)).where("n_removed > 0").select(F.col("doc_id").alias(ROW), "kept_text")
    kept = rows.join(cut, ROW, "left").where("kept_text is null or kept_text <> ''")
    whole = F.col("kept_text").isNull()
    new = {"text": F.when(whole, F.col("text")).otherwise(F.col("kept_text")), "n_chars": F.when(whole, F.col("n_chars")).otherwise(F.char_length("kept_text"))}
    return kept.withColumns(new).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark items."""
    rows = keyed(docs)
    return without(rows, find_leaks(texts(rows), read_table(spark, base, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = persist(stage(spark, docs, base), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base)
