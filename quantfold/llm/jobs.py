"""The text operators applied to whole tables below a folder.

Every job is ``job(spark, folder) -> DataFrame`` over ``documents`` or
``pages``, with the settings used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe,
    class_ngrams,
    exact_dedup,
    html_text,
    kd_search,
    licenses,
    line_crf,
    merkle,
    mixing,
    near_dedup,
    quality_rules,
    url_filter,
    vectors,
    whitening,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the url rules and host lists allow."""
    return url_filter.filter_urls(table(spark, folder, "pages")).select(
        "page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix with weights 3, 1, 2 over the sources."""
    return mixing.mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which of several equal documents stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"), keep="largest")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measurements of every document, and whether it passes."""
    ledger = quality_rules.rule_ledger(table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return byte_bpe.encode_texts(table(spark, folder, "documents"), rank_file(), keep_ids=False)


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names, with the places of the main phrases."""
    return licenses.scan_licenses(table(spark, folder, "documents")).drop("detections")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality, learned from three quarters of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    field = line_crf.learn_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return line_crf.score_quality(docs, field).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned from four fifths of them."""
    return class_ngrams.score_texts(table(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 1))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A manifest of all documents, and the proof of each row of a copy.

    In the copy half of the texts have lost their line ends; the proofs must tell them.
    """
    docs = table(spark, folder, "documents")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    return merkle.prove_rows(docs.select(
        "doc_id", "source", merkle.row_digest(*others, F.col("text")).alias("leaf"),
        merkle.row_digest(*others, text).alias("claim")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    found, length, _ = vectors.whole_vectors(table(spark, folder, "embeddings"), scale=64)
    return kd_search.top_products(found, found.filter("vec_id % 20 = 0"), length, k=20).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight leading components, with unit variance."""
    found, length, n = vectors.whole_vectors(table(spark, folder, "embeddings"), scale=1024, offset=100_000)
    return whitening.whiten(found, length, n, components=8)
