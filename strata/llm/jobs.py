"""The corpus jobs: each reads its table below ``base`` and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.archives import archive_pages
from strata.llm.decontamination import find_leaks
from strata.llm.likelihood import score_texts
from strata.llm.near_copies import link_near_copies
from strata.llm.packing import pack_documents
from strata.llm.page_text import main_text
from strata.llm.preferences import learn_preference, score_quality
from strata.llm.repeats import remove_repeats
from strata.llm.resampling import resample
from strata.llm.token_counts import count_tokens
from strata.llm.toxicity import learn, score_toxicity
from strata.llm.top_vectors import top_inner_products
from strata.sources.tables import read_table


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 1024."""
    return count_tokens(read_table(spark, base, "documents"), budget=1024).drop("budget_bytes")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one."""
    return remove_repeats(read_table(spark, base, "documents")).drop("kept_text")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_near_copies(read_table(spark, base, "documents"))


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    field = learn(docs, labels.where(~held_out), "doc_id", "text", "toxic")
    return score_toxicity(docs, field).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def leaked_benchmark_items(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, base, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page and list the records as read back."""
    return archive_pages(read_table(spark, base, "pages")).drop("payload", "url")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    return main_text(read_table(spark, base, "pages"))


def text_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """Log-likelihood of every document, learned from four fifths of them."""
    docs = read_table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), "held_out")


def documents_like_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark."""
    return resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"), percent=10)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    preference = learn_preference(docs, labels.where(~held_out), "doc_id", "text", "quality")
    return score_quality(docs, preference).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
